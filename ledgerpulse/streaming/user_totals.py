"""Lifetime totals per user. Late rows are always included, so state holds one row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators import profile, spend
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.totals import BY_USER, merge_totals
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import resolve_output_folder
from ledgerpulse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    build_upsert_writer,
)


def stream_ratio_amount(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-user international and domestic spend and foreign country count in `spend`."""
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "live-spend")
    tagged = spend.tag_cross_border(
        pace.read(bank, "bank_transactions"),
        bank.users,
        bank.country_code,
        hot=bank.hot_spenders,
    )
    totals = (
        tagged.groupBy("user_id")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in spend.SPEND_TOTALS.items()
            ),
            # The set size is bounded by the number of country codes.
            F.collect_set(spend.foreign_country()).alias("visited"),
        )
        .withColumns(spend.spend_measures())
        .withColumn("nb_international_country", F.size("visited").cast("long"))
        .drop("visited")
    )
    table = StoredTable(spark, f"{folder}/spend")
    pace.run(folder, spend=build_upsert_writer(totals, table, BY_USER))
    return table.read()


def stream_activity_summary(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's activity dates, counts and mean amount in the `activity` table."""
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "live-activity")
    transactions = profile.build_activity_partials(pace.read(bank, "bank_transactions"))
    notifications = pace.read(bank, "notifications").select(
        "user_id", F.lit(1).alias("notif_count")
    )
    partials = union_all([transactions, notifications]).dropna(subset="user_id")
    measures = profile.activity_measures()
    totals = (
        merge_totals(partials, {**profile.ACTIVITY_TOTALS, "notif_count": F.sum})
        .withColumns(measures)
        .select("user_id", *measures, "notif_count")
    )
    table = StoredTable(spark, f"{folder}/activity")
    pace.run(folder, activity=build_upsert_writer(totals, table, BY_USER))
    return table.read()
