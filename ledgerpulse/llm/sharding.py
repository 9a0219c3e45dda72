"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The mapping from row number to shuffled position is invertible, so a data loader can find the row in
any slot without a lookup table. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpulse.llm.parking import StagedRows
from ledgerpulse.llm.runtime import document_key, checkpoint_and_count
from ledgerpulse.operators.ranking import number_rows

_DOUBLE_ROUNDS = 3


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers in `[0, size)`.

    Uses a Feistel network on a near-square grid just large enough to hold the range (Black and
    Rogaway, 2002). Out-of-range results are handled by cycle walking: the network is reapplied
    until the value is back in range.
    """

    size: int
    seed: int = 0

    def place(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(self._encipher, row_number.cast("long"))

    def number(self, position: Column) -> Column:
        """Return the row number at a shuffled position; the inverse of `place`."""
        return self._walk(self._decipher, position.cast("long"))

    @property
    def _grid(self) -> tuple[int, int]:
        width = math.isqrt(max(self.size, 1) - 1) + 1
        return -(-max(self.size, 1) // width), width

    def _shift(self, half: Column, round_number: int, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(round_number), half), F.lit(modulus)
        )

    def _encipher(self, value: Column) -> Column:
        height, width = self._grid
        row = _integer_divide(value, width)
        column = value % width
        for step in range(_DOUBLE_ROUNDS):
            row = (row + self._shift(column, 2 * step, height)) % height
            column = (column + self._shift(row, 2 * step + 1, width)) % width
        return row * width + column

    def _decipher(self, value: Column) -> Column:
        height, width = self._grid
        row = _integer_divide(value, width)
        column = value % width
        for step in reversed(range(_DOUBLE_ROUNDS)):
            column = (column + width - self._shift(row, 2 * step + 1, width)) % width
            row = (row + height - self._shift(column, 2 * step, height)) % height
        return row * width + column

    def _walk(self, network: Callable[[Column], Column], value: Column) -> Column:
        """Apply `network` until the result is in range (cycle walking).

        No out-of-range cell is visited twice, which bounds the number of steps. Fewer than
        `sqrt(size)` inputs need any extra steps.
        """
        initial = network(value)
        steps = F.array_repeat(F.lit(True), math.prod(self._grid) - self.size)
        cycle_walked = F.aggregate(
            steps,
            initial,
            lambda acc, _: F.when(acc < self.size, acc).otherwise(network(acc)),
        )
        return F.when(initial < self.size, initial).otherwise(cycle_walked)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number` (zero-based, ordered by `doc_id`), `shard` and `slot` columns.

    Shuffled position `p` maps to slot `p // n_shards` of shard `p % n_shards`, so slots are
    contiguous and shard row counts differ by at most one. The result depends on the rows and the
    seed, not on the input partitioning. Duplicate texts are distributed like any other rows.

    Every row gets a unique slot: null ids are numbered last, ties on id are broken by `text`, and
    duplicate rows are numbered consecutively. Existing columns with the same names are overwritten.
    Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # Sort only the keys, so the texts are not shuffled until they are repartitioned into shards.
    staged = StagedRows(docs)
    keys_df, n_rows = checkpoint_and_count(staged.select(document_key().alias("key")))
    numbered_df, temp_col = staged.attach(
        number_rows(keys_df, ["key", "ticket"], "number"), "number"
    )
    position = F.col(temp_col)
    return (
        numbered_df.withColumn("row_number", F.col(temp_col) - 1)
        .withColumn(
            temp_col, FeistelPermutation(n_rows, seed).place(F.col("row_number"))
        )
        .withColumns(
            {
                "shard": (position % n_shards).cast("int"),
                "slot": _integer_divide(position, n_shards),
            }
        )
        .drop(temp_col)
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as `shard=<n>/part=<m>` and sorted by slot.

    Large shards are written by multiple tasks; slot `s` is row `s % rows_per_file` of its part.
    """
    parts_df = sharded_df.withColumn(
        "part", _integer_divide(F.col("slot"), rows_per_file)
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
