"""Stage wide rows so that narrow results can be joined back without shuffling the rows.

Ranks, placements and findings are computed from a few columns, but joining them back by row would
shuffle all the texts or token ids. Instead, consecutive rows are grouped into chunks ("bays") and
written to a table bucketed by chunk, which needs no shuffle. Only the results are then shuffled, as
one array per chunk.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.runtime import freeing_shuffles, unused_column_name
from ledgerpulse.operators.skew import get_shuffle_partitions
from ledgerpulse.sources.workspace import resolve_output_folder

# A chunk holds at most 2**BAY_BITS rows, all from one input partition.
BAY_BITS = 14


class StagedRows:
    """Rows staged in shared storage to survive executor loss, each with a unique id (`ticket`).

    Duplicate rows get different ids, so frequent values cannot cause skew. The ids depend on the
    input partitioning. The table is dropped from the catalog as soon as it has been opened.
    """

    def __init__(self, rows: DataFrame, compression: str | None = None):
        self._spare = unused_column_name(rows)
        self._ticket, self._bay = f"{self._spare}ticket", f"{self._spare}bay"
        with_row_ids = rows.withColumn(self._ticket, F.monotonically_increasing_id())
        chunked = with_row_ids.withColumn(
            self._bay, F.shiftright(self._ticket, BAY_BITS)
        )
        self._stored = _bucket_by_last_column(chunked, compression)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the row id (`ticket`) and the given columns."""
        return self._stored.select(F.col(self._ticket).alias("ticket"), *columns)

    def attach(self, results: DataFrame, column: Column | str) -> tuple[DataFrame, str]:
        """Left join `column` from `results`, which must have at most one row per `ticket`.

        Returns the joined rows and the name of the new column, chosen to avoid collisions. The
        column is null for unmatched rows.
        """
        result_col = self._spare
        by_chunk = _collect_arrays_by_chunk(results.select("ticket", column)).toDF(
            self._bay, result_col
        )
        joined = self._stored.join(by_chunk.hint("shuffle_hash"), self._bay, "left")
        with_result = joined.withColumn(
            result_col, F.get(result_col, _index_in_chunk(self._ticket))
        )
        return with_result.drop(self._ticket, self._bay), result_col


def _index_in_chunk(row_id_col: str) -> Column:
    return F.col(row_id_col).bitwiseAND(2**BAY_BITS - 1).cast("int")


def _collect_arrays_by_chunk(results: DataFrame) -> DataFrame:
    """Collect (row id, value) pairs into one positional array per chunk, with nulls in the gaps."""
    null_value = F.lit(None).cast(results.schema[1].dataType)
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(_index_in_chunk("ticket").alias("place"), "value"))
    )

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap_start = F.coalesce(F.get("given", index - 1).place + 1, F.lit(0))
        return F.concat(
            F.array_repeat(null_value, entry.place - gap_start), F.array(entry.value)
        )

    return (
        results.toDF("ticket", "value")
        .groupBy(F.shiftright("ticket", BAY_BITS).alias("bay"))
        .agg(sorted_entries.alias("given"))
        .select("bay", F.flatten(F.transform("given", pad_with_nulls)))
    )


def _bucket_by_last_column(rows: DataFrame, compression: str | None) -> DataFrame:
    spark = rows.sparkSession
    table = f"parked_{uuid.uuid4().hex}"
    # The catalog may reject column names that a DataFrame allows.
    safe_names = [f"c{index}" for index in range(len(rows.columns))]
    writer = rows.toDF(*safe_names).write.bucketBy(
        get_shuffle_partitions(rows), safe_names[-1]
    )
    options = {"compression": compression} if compression else {}
    with freeing_shuffles(spark):
        writer.saveAsTable(
            table,
            "parquet",
            path=resolve_output_folder(spark, None, "parked"),
            **options,
        )
    try:
        return spark.table(table).toDF(*rows.columns)
    finally:
        # The table is external, so dropping it leaves the data files in place.
        spark.sql(f"DROP TABLE {table}")
