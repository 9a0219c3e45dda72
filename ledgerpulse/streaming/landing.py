"""Ingest the transaction stream, deduplicating redelivered records."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import resolve_output_folder
from ledgerpulse.streaming.lateness import is_late
from ledgerpulse.streaming.runner import AVAILABLE_NOW, TriggerConfig


def append_unseen(table: StoredTable, transactions: DataFrame, batch: int) -> None:
    """Deduplicate the transactions and append those not already in the table.

    Duplicates can arrive arbitrarily far apart, so Spark's state store would need every ID forever.
    The table already has the IDs, and since duplicates share `loaded_on`, only those days are read.
    """
    if table.has_batch(batch):
        return
    min_date, max_date = transactions.agg(
        F.min("loaded_on"), F.max("loaded_on")
    ).first()
    date_range = min_date or date.min, max_date or date.min
    existing_df = table.read_days(*date_range, like=transactions)
    new_df = transactions.distinct().join(existing_df, "transaction_id", "left_anti")
    table.append_days(new_df, *date_range, batch=batch)


def stream_distinct_transactions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write each transaction exactly once to the `transactions` table, flagging late arrivals."""
    folder = resolve_output_folder(spark, output, "landed-transactions")
    stream_df = (
        pace.read(Bank.open(spark, source), "bank_transactions")
        .drop("description")
        .withColumns({"is_late": is_late(), "loaded_on": F.to_date("loaded_at")})
    )
    table = StoredTable(spark, f"{folder}/transactions")
    pace.run(
        folder,
        transactions=stream_df.writeStream.foreachBatch(partial(append_unseen, table)),
    )
    return table.read().drop("loaded_on")
