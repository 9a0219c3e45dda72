"""Export a globally sorted timeline for tools that read files sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.ranking import number_rows
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import Source
from ledgerpulse.sources.files import Journal, is_missing_or_empty, move_files
from ledgerpulse.sources.workspace import resolve_output_folder


def number_events(timeline: DataFrame) -> DataFrame:
    """Sort events by all columns, nulls first, and add a sequential `event_number`."""
    # Use scan position as a tiebreaker, so that duplicate events can be split across tasks.
    with_tiebreaker = timeline.withColumn("copy", F.monotonically_increasing_id())
    numbered = number_rows(with_tiebreaker, with_tiebreaker.columns, "event_number")
    return numbered.select("event_number", *timeline.columns)


def sorted_timeline_export(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Export all events, numbered in order of user and time, replacing the previous export.

    `output` is a plain Parquet folder. The files are sorted and cover non-overlapping ranges in
    file name order. The previous export's files are moved to a `_replaced` subfolder, which readers
    skip. Raises `ValueError` if the folder contains data other than an export.
    """
    folder = resolve_output_folder(spark, output, "timeline")
    journal = Journal(spark, f"{folder}/_exports")
    if not journal.number and not is_missing_or_empty(spark, folder):
        raise ValueError(
            f"{folder} holds something other than an export of the timeline"
        )
    numbered = number_events(Customers(spark, source).timeline)
    journal.add({"columns": numbered.columns})
    for prefix in ("_SUCCESS", "part-"):
        move_files(spark, folder, prefix, f"{folder}/_replaced/{journal.number - 1}")
    numbered.write.parquet(folder, mode="append")
    return spark.read.schema(numbered.schema).parquet(folder)
