"""Erase the data of users who closed their accounts from all of the bank's tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.changes import row_digest, total_digest
from ledgerpulse.operators.plan_periods import is_delete
from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import (
    resolve_output_folder,
    create_small_dataframe,
    write_scratch,
)
from ledgerpulse.upkeep.lines import extract_user_id

# Each table is listed after the tables whose erasure depends on it, so the copies can be used as
# their own source even if a run is interrupted.
PERSONAL_TABLES = (
    "transaction_updates",
    "transaction_lines",
    "bank_transactions",
    "notifications",
    "campaign_assignments",
    "campaign_transactions",
    "devices",
    "bank_users",
    "user_updates",
)
AUDIT_COUNT_COLUMNS = ("rows_before", "rows_erased", "rows_unlinked", "rows_after")
DEFAULT_NUM_BUCKETS = 16

_BUCKET_COLUMN = "user_bucket"
_log = logging.getLogger(__name__)


def get_account_closures(updates: DataFrame) -> DataFrame:
    """Return the users whose latest change is a delete, with its timestamp as `closed_at`."""
    latest = F.max(F.struct("changed_at", "update_id", is_delete().alias("deleted")))
    deletes = (
        updates.groupBy("user_id").agg(latest.alias("latest")).where("latest.deleted")
    )
    return deletes.select("user_id", F.col("latest.changed_at").alias("closed_at"))


def get_closed_user_ids(updates: DataFrame) -> DataFrame:
    """Return only the user ids from `get_account_closures`."""
    return get_account_closures(updates).select("user_id")


def _mark(
    df: DataFrame, join_key: Column, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, indicating whether `join_key` is in `ids`, which must be distinct."""
    keyed = df.withColumn("_id", join_key)
    lookup = ids.toDF("_id").withColumn(flag_column, F.lit(True))
    return (
        join_lookup(keyed, lookup, HotKeys.of(keyed, "_id"))
        .fillna({flag_column: False})
        .drop("_id")
    )


def _erasure_key(table_name: str) -> Column:
    """Return the key expression used to match a table's rows for erasure."""
    if table_name == "transaction_updates":
        return F.col("transaction_id")
    return (
        extract_user_id(F.col("raw_line"))
        if table_name == "transaction_lines"
        else F.col("user_id")
    )


def _flag_for_erasure(bank: Bank, table_name: str, closed_ids: DataFrame) -> DataFrame:
    """Add the `_erased` and `_unlinked` flags, and null out references to closed accounts."""
    ids_to_erase = closed_ids
    if table_name == "transaction_updates":
        transactions_to_erase = join_lookup(
            bank.transactions, closed_ids, bank.hot_spenders, "left_semi"
        )
        ids_to_erase = write_scratch(
            transactions_to_erase.select("transaction_id").distinct()
        )
    rows = _mark(
        bank.whole(table_name), _erasure_key(table_name), ids_to_erase, "_erased"
    )
    if "referred_by" not in rows.columns:
        return rows.withColumn("_unlinked", F.lit(False))
    rows = _mark(rows, F.col("referred_by"), closed_ids, "_unlinked")
    return rows.withColumn(
        "referred_by", F.when(~F.col("_unlinked"), F.col("referred_by"))
    )


class ErasedCopies:
    """Stored copies of the personal data tables, with closed accounts removed.

    Each table is hash-partitioned by user into `buckets`, and its journal records a digest per
    bucket. Only changed buckets are rewritten, so more buckets make a single closure cheaper.
    Readers see the changes one table at a time.

    The library never deletes files from earlier runs. An erasure is complete once the storage owner
    has deleted the folders listed by `superseded`, which `audit_erasure` then verifies.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ):
        self._spark, self._buckets = spark, buckets
        self._tables = {
            name: StoredTable(spark, f"{folder}/{name}") for name in PERSONAL_TABLES
        }

    def bank(self) -> Bank:
        """Return the copies as a source for any job, including `sync`."""
        tables = {
            name: table.read().drop(_BUCKET_COLUMN)
            for name, table in self._tables.items()
        }
        return Bank(self._spark, tables)

    def sync(self, source: Bank) -> DataFrame:
        """Sync the copies with the source, excluding closed accounts, and return the audit counts.

        To erase from the copies only, pass their own `bank` with a newer `user_updates`.
        """
        source.tables(*PERSONAL_TABLES)
        closed_ids = write_scratch(get_closed_user_ids(source.table("user_updates")))
        rows = [
            (name, *self._store(name, _flag_for_erasure(source, name, closed_ids)))
            for name in self._tables
        ]
        counts_ddl = ", ".join(f"{name} long" for name in AUDIT_COUNT_COLUMNS)
        return create_small_dataframe(
            self._spark, rows, f"table_name string, {counts_ddl}"
        )

    def superseded(self) -> list[str]:
        """List the superseded and orphaned folders, which may still contain erased rows."""
        return [
            path for table in self._tables.values() for path in table.unused_folders()
        ]

    def _store(self, table_name: str, flagged: DataFrame) -> list[int]:
        table = self._tables[table_name]
        is_retained = ~F.col("_erased")
        columns = flagged.drop("_erased", "_unlinked").columns
        rows = flagged.withColumn(
            _BUCKET_COLUMN,
            F.pmod(F.xxhash64(_erasure_key(table_name)), F.lit(self._buckets)),
        )
        conditions = (
            F.lit(True),
            ~is_retained,
            is_retained & F.col("_unlinked"),
            is_retained,
        )
        aggregates = total_digest(F.when(is_retained, row_digest(columns))), *map(
            F.count_if, conditions
        )
        bucket_stats = (
            rows.groupBy(F.col(_BUCKET_COLUMN).cast("string"))
            .agg(*aggregates)
            .collect()
        )

        new_digests = {bucket: digest for bucket, digest, *_ in bucket_stats if digest}
        stored_digests = table.notes.get("digests", {})
        stale_buckets = {
            int(bucket) for bucket, _ in new_digests.items() ^ stored_digests.items()
        }
        if stale_buckets or not table.version:
            retained = rows.where(
                is_retained & F.col(_BUCKET_COLUMN).isin(stale_buckets)
            ).select(*columns, _BUCKET_COLUMN)
            # Rebalancing lets Spark split a bucket skewed by a large account across several tasks.
            table.replace_partitions(
                retained.hint("rebalance", _BUCKET_COLUMN),
                _BUCKET_COLUMN,
                stale_buckets,
                digests=new_digests,
            )
        return [
            sum(row[index] for row in bucket_stats)
            for index in range(-len(AUDIT_COUNT_COLUMNS), 0)
        ]


def erase_closed_accounts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Store copies of the personal data tables without closed accounts, and return audit counts.

    Removes their rows, including their transaction corrections and the export lines that reference
    them, and clears `referred_by` for the users they referred. Accounts that are already closed are
    never written to a file. Rerunning with the same `output` resumes an interrupted run or erases
    newly closed accounts; see `ErasedCopies.superseded` for the files that still need deleting.
    """
    folder = resolve_output_folder(spark, output, "erased")
    copies = ErasedCopies(spark, folder, buckets)
    counts = copies.sync(Bank.open(spark, source))
    for path in copies.superseded():
        _log.warning("delete %s to complete the erasure", path)
    return counts
