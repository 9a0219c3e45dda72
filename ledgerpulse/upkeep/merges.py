"""Merge the change feeds idempotently, in batches of any size and in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import EPOCH, day_index, timestamp_ntz_literal
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.plan_periods import (
    build_initial_versions,
    is_delete,
    build_update_versions,
    build_plan_intervals,
)
from ledgerpulse.operators.skew import HotKeys, join_lookup
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.schemas import SCHEMAS
from ledgerpulse.sources.tables import StoredTable, TableSet, open_table
from ledgerpulse.sources.workspace import materialize, resolve_output_folder

CORRECTED_COLUMNS = ("transactions_state", "amount_usd")
PERIOD_DAYS = 30


def _null_timestamp() -> Column:
    return F.lit(None).cast("timestamp_ntz")


class CorrectedTransactions:
    """Deduplicated transactions with their corrections applied.

    Tables under the folder: `transactions`; `updates`, every distinct correction received; and
    `unmatched`, the corrections for unknown transactions. Transactions are partitioned by load date
    into periods of `period_days` days. A change rewrites only the affected partitions, and reads
    need no shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period_days: int = PERIOD_DAYS
    ):
        self.transactions = StoredTable(spark, f"{folder}/transactions")
        self.updates = StoredTable(spark, f"{folder}/updates")
        self.unmatched = StoredTable(spark, f"{folder}/unmatched")
        self._period_days = period_days

    def start_from(
        self,
        transactions: DataFrame,
        fingerprint: str | None = None,
        updates: DataFrame | None = None,
    ) -> None:
        """Sync the table with the base `transactions`, leaving already stored rows unchanged.

        `fingerprint` identifies the source files. If it matches the last call's, nothing is read.
        `updates` are the corrections about to be merged. The initial load applies them in the same
        pass, which saves the merge from shuffling and writing every transaction a second time.
        """
        if fingerprint is not None and fingerprint == self.transactions.notes.get(
            "origin"
        ):
            return
        load_day = day_index(
            F.coalesce("loaded_at", "created_date", timestamp_ntz_literal(EPOCH))
        )
        source = transactions.withColumns(
            {
                "updates_applied": F.lit(0).cast("long"),
                "last_changed_at": _null_timestamp(),
                "source_digest": F.xxhash64(*transactions.columns),
                "load_period": F.floor(load_day / self._period_days),
            }
        )
        if not self.transactions.version:
            if updates is not None:
                self._receive(updates)
            self._rewrite(self._corrected_once(source), source, origin=fingerprint)
            return
        stored = self.transactions.read()
        join_keys = ["transaction_id", "source_digest"]
        added = materialize(source.join(stored, join_keys, "left_anti").distinct())
        removed = materialize(
            stored.join(source, join_keys, "left_anti").select(
                *join_keys, "load_period"
            )
        )
        if self.updates.version:
            added = _apply_corrections(added, self._corrections(added))
        rows = (
            stored.join(removed, join_keys, "left_anti")
            .unionByName(added)
            .select(stored.columns)
        )
        self._rewrite(rows, union_all([added, removed]), origin=fingerprint)

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of corrections; a null value leaves that column unchanged.

        Each transaction in the batch is recomputed from its full correction history, so a
        late-arriving correction cannot overwrite a newer one, and duplicates count once. Previously
        unmatched corrections are retried.
        """
        self._receive(updates)
        pending = updates.unionByName(self.unmatched.read(or_like=updates)).distinct()
        stored = self.transactions.read()
        corrections = materialize(self._corrections(pending))
        matched = stored.join(corrections, "transaction_id")
        stale = matched.where(F.col("updates_applied") != F.col("new_updates_applied"))
        self._rewrite(_apply_corrections(stored, corrections), stale)
        unmatched = pending.join(stored, "transaction_id", "left_anti")
        self.unmatched.replace(unmatched.select(updates.columns))

    def _receive(self, updates: DataFrame) -> None:
        existing = self.updates.read(or_like=updates).select(updates.columns)
        new_updates = updates.join(existing, "update_id", "left_anti").select(
            updates.columns
        )
        self.updates.append(new_updates.subtract(existing.where(F.isnull("update_id"))))

    def _corrected_once(self, transactions: DataFrame) -> DataFrame:
        """Deduplicate rows and apply all stored corrections, using one shuffle by id for both."""
        hot_keys = HotKeys.of(transactions, "transaction_id")
        pre_deduplicated = (
            hot_keys.split(transactions).hot_only(lambda df: df.distinct()).union()
        )
        deduplicated = hot_keys.spread(pre_deduplicated).distinct()
        if not self.updates.version:
            return deduplicated
        return _apply_corrections(
            deduplicated, hot_keys.spread(get_latest_corrections(self.updates.read()))
        )

    def _corrections(self, df: DataFrame) -> DataFrame:
        """Return the latest corrected values for the transaction ids in `df`."""
        ids = df.select("transaction_id").distinct()
        return get_latest_corrections(
            self.updates.read().join(ids, "transaction_id", "left_semi")
        )

    def _rewrite(self, rows: DataFrame, changed_rows: DataFrame, **metadata) -> None:
        """Write `rows`, overwriting only the partitions that appear in `changed_rows`."""
        periods = [
            row.load_period
            for row in changed_rows.select("load_period").distinct().collect()
        ]
        if periods or not self.transactions.version:
            rows_to_write = rows.where(F.col("load_period").isin(periods))
            self.transactions.replace_partitions(
                rows_to_write, "load_period", periods, **metadata
            )
        else:
            self.transactions.note(**metadata)


def get_latest_corrections(updates: DataFrame) -> DataFrame:
    """Return each transaction's latest non-null values and update count as `new_*` columns."""

    def get_last_non_null(name: str) -> Column:
        versioned_value = F.when(
            F.isnotnull(name), F.struct("changed_at", "update_id", name)
        )
        return F.max(versioned_value)[name].alias(f"new_{name}")

    return updates.groupBy("transaction_id").agg(
        *map(get_last_non_null, CORRECTED_COLUMNS),
        F.count("*").alias("new_updates_applied"),
        F.max("changed_at").alias("new_last_changed_at"),
    )


def _apply_corrections(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    update_columns = (*CORRECTED_COLUMNS, "updates_applied", "last_changed_at")
    return (
        transactions.join(corrections, "transaction_id", "left")
        .withColumns({name: F.coalesce(f"new_{name}", name) for name in update_columns})
        .select(transactions.columns)
    )


class CurrentUsers:
    """One row per user, as of the latest change received.

    Users are soft-deleted, so that a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str, within: TableSet | None = None):
        self.table = open_table(spark, path, within)

    def start_from(self, users: DataFrame) -> None:
        """Sync the table with the base `users`, preserving rows updated by the change feed."""
        tracking_defaults = {
            "last_changed_at": _null_timestamp(),
            "update_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
        source = users.withColumns(tracking_defaults)
        if not self.table.version:
            self.table.replace(source)
            return
        stored = self.table.read()
        upserts = source.subtract(stored).join(
            stored.dropna(subset="update_id"), "user_id", "anti"
        )
        removed = stored.where("update_id IS NULL AND NOT deleted").join(
            users, "user_id", "anti"
        )
        self.table.upsert(
            upserts.union(removed.withColumn("deleted", F.lit(True))), ["user_id"]
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert each user's latest change in the batch, if it is newer than their stored row."""
        stored = self.table.read()
        value_columns = [
            name for name in SCHEMAS["bank_users"].names if name != "user_id"
        ]
        change = F.struct(
            F.col("changed_at").alias("last_changed_at"),
            "update_id",
            is_delete().alias("deleted"),
            *value_columns,
        )
        latest_changes = updates.groupBy("user_id").agg(F.max(change).alias("change"))
        version = F.struct("last_changed_at", "update_id")
        upserts = (
            latest_changes.select("user_id", "change.*")
            .join(stored.select("user_id", version.alias("stored")), "user_id", "left")
            .where(F.isnull("stored") | (version > F.col("stored")))
        )
        self.table.upsert(upserts.select(stored.columns), ["user_id"])

    def read(self) -> DataFrame:
        """Return the users who are not deleted, with the timestamp of their last change."""
        return self.table.read().where(~F.col("deleted")).drop("update_id", "deleted")


class PlanHistory:
    """The history of each user's plan as validity periods (SCD Type 2).

    Tables under the folder: `periods`; and `first_plans` and `versions`, from which a user's
    periods are rebuilt when either changes. Late-arriving changes can split or merge closed periods.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        self.first_plans = StoredTable(spark, f"{folder}/first_plans")
        self.versions = StoredTable(spark, f"{folder}/versions")
        self.periods = StoredTable(spark, f"{folder}/periods")
        self._users = users

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch from the user change feed, and any changes to the base users table."""
        batch = build_update_versions(updates).distinct()
        initial = build_initial_versions(self._users)
        new_versions = batch.join(
            self.versions.read(or_like=batch), "update_id", "left_anti"
        )
        self.versions.append(new_versions.select(batch.columns))

        versions = initial.unionByName(self.versions.read())
        hot_keys = HotKeys.of(versions)
        if self.periods.version:
            stored_initial = self.first_plans.read(or_like=initial)
            affected_users = union_all(
                [
                    batch,
                    initial.subtract(stored_initial),
                    stored_initial.subtract(initial),
                ]
            )
            affected_users = materialize(affected_users.select("user_id").distinct())
            rebuilt = build_plan_intervals(
                join_lookup(versions, affected_users, hot_keys, "left_semi"), hot_keys
            )
            # A placeholder row per user ensures old periods are replaced even if no periods remain.
            self.periods.upsert(union_all([rebuilt, affected_users]), ["user_id"])
        else:
            self.periods.upsert(build_plan_intervals(versions, hot_keys), ["user_id"])
        self.first_plans.replace(initial)

    def read(self) -> DataFrame:
        """Return one row per user and period; `valid_from` is inclusive, `valid_to` exclusive."""
        return self.periods.read().dropna(subset="period_number")


def merge_transaction_updates(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Merge late-arriving state and amount corrections into the stored transactions."""
    bank = Bank.open(spark, source)
    target = CorrectedTransactions(
        spark, resolve_output_folder(spark, output, "transactions"), period_days
    )
    updates = bank.table("transaction_updates")
    target.start_from(bank.transactions, bank.fingerprint("bank_transactions"), updates)
    target.merge(updates)
    return target.transactions.read().select(
        "transaction_id",
        "user_id",
        "created_date",
        *CORRECTED_COLUMNS,
        "updates_applied",
        "last_changed_at",
    )


def merge_user_updates(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes from the change feed to the stored users."""
    bank = Bank.open(spark, source)
    target = CurrentUsers(spark, resolve_output_folder(spark, output, "users"))
    target.start_from(bank.users)
    target.merge(bank.table("user_updates"))
    return target.read()


def plan_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Update and return the history of each user's plan."""
    bank = Bank.open(spark, source)
    history = PlanHistory(
        spark, resolve_output_folder(spark, output, "plan-history"), bank.users
    )
    history.merge(bank.table("user_updates"))
    return history.read()
