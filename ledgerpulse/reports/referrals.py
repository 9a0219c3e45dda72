"""User referral hierarchy report."""

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators.trees import resolve_hierarchy
from ledgerpulse.sources.bank import Bank, Source


def referral_trees(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's root referrer, referral chain depth and descendant count.

    Users whose referral chain contains a cycle have no root referrer and get nulls.
    """
    referrals_df = Bank.open(spark, source).users.select("user_id", "referred_by")
    hierarchy_df = resolve_hierarchy(referrals_df.toDF("node", "parent"))
    return hierarchy_df.toDF("user_id", "root_user_id", "chain_depth", "nb_descendants")
