"""Hourly activity per home country, for a live dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import is_completed
from ledgerpulse.functions.dates import hour_start
from ledgerpulse.functions.numbers import sum_money
from ledgerpulse.operators.spend import is_abroad, tag_international_transactions
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import materialize, resolve_output_folder
from ledgerpulse.streaming.lateness import is_on_time
from ledgerpulse.streaming.runner import AVAILABLE_NOW, TriggerConfig

HOURLY_KEY = ["hour_start", "country"]


class HourlyActivity:
    """Maintains the `hourly` table from `visits`, each batch's partial totals by user and hour.

    Hours affected by a batch are re-aggregated from `visits`, reading only the files for those
    days. Hours are never finalized, so files may arrive in any order.
    """

    def __init__(self, bank: Bank, folder: str):
        self._bank = bank
        self.hourly = StoredTable(bank.spark, f"{folder}/hourly")
        self.visits = StoredTable(bank.spark, f"{folder}/visits")

    def apply(self, transactions: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of on-time transactions."""
        if self.visits.has_batch(batch_id):
            return
        bank = self._bank
        amount = F.when(is_completed(), F.col("amount_usd"))
        tagged = tag_international_transactions(
            transactions, bank.users, bank.country_code, bank.hot_spenders
        )
        partials = materialize(
            tagged.withColumn("hour_start", hour_start("created_date"))
            .groupBy(*HOURLY_KEY, "user_id")
            .agg(
                F.count("*").alias("nb_transactions"),
                F.count_if(is_completed()).alias("nb_completed"),
                F.sum(amount).alias("amount"),
                F.sum(F.when(is_abroad(), amount)).alias("international_amount"),
            )
        )
        day = F.to_date("hour_start")
        date_range = [
            bound or date.min for bound in partials.agg(F.min(day), F.max(day)).first()
        ]
        if not self.hourly.has_batch(batch_id):
            totals = _aggregate_hourly(
                partials.union(self.visits.read_days(*date_range, like=partials))
            )
            updates = totals.join(
                partials.select("hour_start").distinct(), "hour_start", "left_semi"
            )
            self.hourly.upsert(updates, HOURLY_KEY, batch=batch_id)
        self.visits.append_days(partials, *date_range, batch=batch_id)


def _aggregate_hourly(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*HOURLY_KEY).agg(
        F.sum("nb_transactions").alias("nb_transactions"),
        F.count_distinct("user_id").alias("nb_users"),
        F.sum("nb_completed").alias("nb_completed"),
        sum_money("amount").alias("amount"),
        sum_money("international_amount").alias("international_amount"),
    )


def stream_hourly_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain transaction counts, exact active users and spend per home country in `hourly`.

    Rows that are late or lack an event time or user ID go to the `ignored` Parquet folder instead.
    """
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "hourly-activity")
    transactions = pace.read(bank, "bank_transactions")
    activity = HourlyActivity(bank, folder)
    ignored_writer = transactions.where(~is_on_time()).writeStream.format("parquet")
    pace.run(
        folder,
        hourly=transactions.where(is_on_time()).writeStream.foreachBatch(
            activity.apply
        ),
        ignored=ignored_writer.option("path", f"{folder}/ignored"),
    )
    return activity.hourly.read()
