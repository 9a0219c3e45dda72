"""Utilities for running batched text UDFs on executors and checkpointing intermediate results."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import ledgerpulse
from ledgerpulse.llm.arrays import string_bytes
from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.sources.files import write_bytes
from ledgerpulse.sources.workspace import resolve_output_folder, write_scratch

# Target text size per batch function call; a single longer text may exceed it. This bounds worker
# memory and keeps arrays in the CPU cache.
SLICE_BYTES = 2 * 1024 * 1024
# Spark closes an Arrow batch at the row that reaches this size. A result of the same size fits in
# the socket buffer, so a worker does not block on writing while its next input batch is pending.
BATCH_BYTES = 1_000_000

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_library_shipped_to: WeakSet = WeakSet()
_replaced_settings: WeakKeyDictionary = WeakKeyDictionary()
_settings_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers once, so it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(ledgerpulse.__file__).parent
    # A package loaded from an archive was already distributed with `--py-files`.
    if sc in _library_shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{resolve_output_folder(spark, None, package_dir.name)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _library_shipped_to.add(sc)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to `BATCH_BYTES`, unless it is already configured.

    Each task holds several off-heap copies of a batch, and text batches reach 64 MB by default.
    The setting is not restored because Spark only reads it at query execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release this process's unused memory to the OS on entry and exit.

    Workers are reused across tasks, so the Arrow and NumPy allocators would otherwise each retain
    their peak allocation from earlier tasks.
    """

    def release() -> None:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    release()
    try:
        yield
    finally:
        release()


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive (row slice, texts) chunks of a batch, treating nulls as empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets, start = string_bytes(texts)[1], 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        row_slice = slice(start, max(end, start + 1))
        yield row_slice, texts[row_slice]
        start = row_slice.stop


def apply_text_udf(
    batch_fn: Callable[..., pa.Array | list],
    return_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `batch_fn(texts, *extra_cols)` as an Arrow UDF with one `return_type` value per text."""
    spark = SparkSession.active()
    ship_library(spark)
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with returning_memory():
            for batch in batches:
                texts, *extra_arrays = batch if isinstance(batch, tuple) else (batch,)
                for row_slice, chunk in iter_text_slices(texts):
                    result = batch_fn(
                        chunk, *(array[row_slice] for array in extra_arrays)
                    )
                    yield (
                        result.cast(arrow_type)
                        if isinstance(result, pa.Array)
                        else pa.array(result, arrow_type)
                    )

    # Mark as nondeterministic so the optimizer does not duplicate the call in a filter on its result.
    return F.arrow_udf(evaluate, spark_type).asNondeterministic()(text, *extra_cols)


def flatten_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same name."""
    struct_col = unused_column_name(rows)
    struct_df = rows.select("*", struct.alias(struct_col))
    field_names = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, rows.columns), default=0))


def document_key() -> Column:
    """Build a document join and sort key that handles null or duplicate `doc_id` values.

    Null IDs sort last. Rows with the same ID and text share a key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(doc_id.alias("id"), F.hash("text").alias("variant"))


def attach(docs: DataFrame, lookup_df: DataFrame, column: str) -> tuple[DataFrame, str]:
    """Left join `column` onto the documents from a lookup table with one row per document `key`.

    Returns the joined DataFrame and the column's collision-free alias. Unmatched documents get null.
    """
    temp_col = unused_column_name(docs)
    keyed_df = lookup_df.select(
        F.col("key").alias(f"{temp_col}key"), F.col(column).alias(temp_col)
    )
    joined_df = docs.withColumn(f"{temp_col}key", document_key()).join(
        keyed_df, f"{temp_col}key", "left"
    )
    return joined_df.drop(f"{temp_col}key"), temp_col


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per key, salting hot keys to spread them across all tasks."""
    return join_lookup(rows, table, HotKeys.of(rows, key), how)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each query's shuffle files as soon as it finishes.

    The setting is session-wide, so it also affects queries started by other threads. They may have
    to recompute a shuffle, but their results are unaffected. The last context to exit restores the
    original setting.
    """
    with _settings_lock:
        previous_values = _replaced_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_values.pop())


def checkpoint(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write rows to shared storage, where they survive executor loss, and read them back.

    Upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    with freeing_shuffles(rows.sparkSession):
        return write_scratch(rows, compression)


def checkpoint_and_count(
    rows: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Run `checkpoint` and also return the row count, or the sum of `weight`, from the same pass."""
    observation = Observation()
    total = F.count(F.lit(1)) if weight is None else F.sum(weight.cast("long"))
    checkpointed_df = checkpoint(rows.observe(observation, total.alias("total")))
    return checkpointed_df, observation.get.get("total") or 0
