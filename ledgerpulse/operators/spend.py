"""National and international spend metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import COMPLETED
from ledgerpulse.functions.numbers import as_double, ratio
from ledgerpulse.operators.profile import ACTIVITY_TOTALS, build_activity_partials
from ledgerpulse.operators.skew import HotKeys, broadcast_codes, join_lookup
from ledgerpulse.operators.totals import BY_USER, merge_totals

SPEND_TOTALS = {
    "international_amount": F.sum,
    "national_amount": F.sum,
    "global_amount": F.sum,
}
PAYMENT_TOTALS = ACTIVITY_TOTALS | SPEND_TOTALS


def tag_international_transactions(
    transactions: DataFrame,
    users: DataFrame,
    country_code: DataFrame,
    hot: HotKeys | None = None,
    *,
    keep_unlocated: bool = True,
) -> DataFrame:
    """Add the user's `country`, the merchant's `alpha_2_code` and the `is_international` flag.

    A payment is national only when both countries are known and equal. The flag is null when the
    merchant country is missing or not in `country_code`; `keep_unlocated=False` drops those rows.
    """
    with_codes_df = transactions.join(
        broadcast_codes(country_code),
        F.col("ea_merchant_country") == F.col("alpha_3_code"),
        "left" if keep_unlocated else "inner",
    )
    is_international = (
        F.when(F.col("alpha_2_code") == F.col("country"), 0)
        .when(F.col("alpha_3_code").isNotNull(), 1)
        .cast("long")
    )
    user_countries = users.select("user_id", "country")
    enriched_df = join_lookup(
        with_codes_df, user_countries, hot or HotKeys.of(transactions)
    )
    return enriched_df.withColumn("is_international", is_international).drop(
        "alpha_3_code"
    )


def is_abroad() -> Column:
    """Return whether a tagged transaction is international."""
    return F.col("is_international") == 1


def foreign_country() -> Column:
    """Return the merchant country for an international transaction, otherwise null."""
    return F.when(is_abroad(), F.col("ea_merchant_country"))


def _split_amount(tagged_df: DataFrame, amount_col: str) -> DataFrame:
    """Derive the `SPEND_TOTALS` columns from `amount_col`; null for an unknown merchant country."""
    amount = F.col(amount_col)
    is_international = is_abroad()
    return tagged_df.withColumns(
        {
            "international_amount": F.when(is_international, amount).when(
                ~is_international, 0
            ),
            "national_amount": F.when(is_international, 0).when(
                ~is_international, amount
            ),
            "global_amount": F.when(is_international.isNotNull(), amount),
        }
    )


def tag_cross_border(
    transactions: DataFrame,
    users: DataFrame,
    country_code: DataFrame,
    state: str = COMPLETED,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Filter to transactions in `state` with a known merchant country and classify their amounts.

    `international_amount` and `national_amount` hold the amount or 0; `global_amount` always holds
    the amount.
    """
    filtered_df = transactions.where(F.col("transactions_state") == state)
    tagged_df = tag_international_transactions(
        filtered_df, users, country_code, hot, keep_unlocated=False
    )
    return _split_amount(tagged_df, "amount_usd")


def payments_by_country(
    transactions: DataFrame,
    users: DataFrame,
    country_code: DataFrame,
    *,
    period: Column | None = None,
    keep_unlocated: bool = False,
) -> DataFrame:
    """Aggregate `ACTIVITY_TOTALS` per user and merchant country, tagged as in `tag_cross_border`.

    Aggregating before the joins removes key skew: each user has one row per country, or per
    country and `period` if that named column is given.
    """
    group_cols = [
        "user_id",
        "ea_merchant_country",
        *([] if period is None else [period]),
    ]
    country_totals = merge_totals(
        build_activity_partials(transactions), ACTIVITY_TOTALS, group_cols
    )
    return tag_international_totals(
        country_totals, users, country_code, keep_unlocated=keep_unlocated
    )


def tag_international_totals(
    country_totals: DataFrame,
    users: DataFrame,
    country_code: DataFrame,
    *,
    keep_unlocated: bool = True,
) -> DataFrame:
    """Add `is_international` and the `SPEND_TOTALS` to totals per user and merchant country."""
    tagged_df = tag_international_transactions(
        country_totals,
        users,
        country_code,
        HotKeys.listed([]),
        keep_unlocated=keep_unlocated,
    )
    return _split_amount(tagged_df, "completed_amount")


def compute_payment_totals(
    transactions: DataFrame, users: DataFrame, country_code: DataFrame
) -> DataFrame:
    """Compute each user's `PAYMENT_TOTALS` in a single pass over the transactions."""
    country_totals = payments_by_country(
        transactions, users, country_code, keep_unlocated=True
    )
    return merge_totals(country_totals, PAYMENT_TOTALS)


def spend_measures() -> dict[str, Column]:
    """Return amounts and ratios from aggregated `SPEND_TOTALS`; a total of 0 gives null ratios."""
    return {
        **{name: as_double(name) for name in SPEND_TOTALS},
        "ratio_international": ratio("international_amount", "global_amount"),
        "ratio_national": ratio("national_amount", "global_amount"),
    }


def compute_spend_split(tagged_df: DataFrame, by: Sequence[str] = BY_USER) -> DataFrame:
    """Compute each user's international, national and total spend, and the ratios to the total."""
    return merge_totals(tagged_df, SPEND_TOTALS, by).withColumns(spend_measures())


def count_foreign_countries(
    tagged_df: DataFrame, by: Sequence[str] = BY_USER
) -> DataFrame:
    """Count distinct foreign merchant countries per user; 0 if all payments are national."""
    return tagged_df.groupBy(*by).agg(
        F.count_distinct(foreign_country()).alias("nb_international_country")
    )
