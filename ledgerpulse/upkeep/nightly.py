"""Incrementally update all five models from batches of loads and change feeds."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import timestamp_ntz_literal
from ledgerpulse.operators.changes import (
    AffectedUsers,
    diff_snapshots,
    row_digest,
    to_signed_changes,
    replay_changelog,
)
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.operators.totals import BY_USER
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.run import (
    MODELS,
    OVERVIEW_COLUMNS,
    PER_USER_MODELS,
    RAW_TABLES,
    build_overview,
)
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.schemas import (
    EXPORTED_COLUMNS,
    COLUMNS_UNUSED_BY_MODELS,
    fill_unused_columns,
)
from ledgerpulse.sources.tables import TableSet
from ledgerpulse.sources.workspace import resolve_output_folder, write_scratch
from ledgerpulse.upkeep.lines import LineLoader
from ledgerpulse.upkeep.merges import (
    CORRECTED_COLUMNS,
    CurrentUsers,
    get_latest_corrections,
)

BATCH_BOUNDARIES = (date(2019, 1, 1), date(2019, 3, 1))
CORRECTION_FEEDS = ("transaction_updates", "line_updates")
# Broadcast up to this many revised transaction ids; above that, the join shuffles the changelog.
MAX_BROADCAST_IDS = 2_000_000

# The column that assigns each table's rows to a batch. Other tables arrive as full snapshots.
ARRIVAL_TIME_COLUMNS = {
    "bank_transactions": "loaded_at",
    "notifications": "loaded_at",
    "user_updates": "changed_at",
    **dict.fromkeys(CORRECTION_FEEDS, "changed_at"),
    "transaction_lines": "file_name",
}
SUMMARY_COLUMNS = OVERVIEW_COLUMNS | {
    "ratio_amount": ("global_amount", "ratio_international"),
    "user_dash": ("plan", "nb_transactions"),
    "engagement_score_kpi": ("receptive_notif_in_hours", "nb_international_country"),
}


class NightlyModels:
    """A snapshot of the five models and their restated input tables as of a `batch`.

    Defaults to the latest batch. Each batch is committed atomically across all tables, so an
    instance never mixes models from different batches, and a batch that fails partway has no
    effect.

    Transactions are a signed changelog: a correction retracts the old row and appends the new one.
    A batch therefore writes only its changes and shuffles only the affected users' histories.
    """

    def __init__(self, spark: SparkSession, folder: str, batch: int | None = None):
        self._tables = TableSet(spark, folder, batch)

    @property
    def batch(self) -> int:
        """The number of batches applied."""
        return self._tables.version

    def read(self, model: str) -> DataFrame:
        """Read one of the five models."""
        return self._tables.read(model)

    def users(self) -> DataFrame:
        """Return the latest record for each user, excluding deleted users."""
        return _current_users(self._tables).read()

    def transactions(self) -> DataFrame:
        """Return deduplicated, corrected transactions; those from export lines have a `line_id`."""
        return replay_changelog(self._tables.read("transactions"))

    def quarantine(self) -> DataFrame:
        """Return the export lines that failed to load, with the rejection reason."""
        return _line_loader(self._tables).quarantine.read()

    def held_corrections(self) -> DataFrame:
        """Return pending corrections whose transaction has not arrived yet."""
        changelog = self._tables.read("transactions")
        return (
            self._tables.read("corrections")
            .join(changelog, "transaction_id", "anti")
            .distinct()
        )

    def headlines(self) -> DataFrame:
        """Return each scored user's summary metrics from all five models."""
        batch_number = F.lit(self.batch).cast("long").alias("batch_number")
        return build_overview(self.read, SUMMARY_COLUMNS, with_null_id=False).select(
            batch_number, "*"
        )

    def apply(
        self, incoming: Bank, number: int, dates: ReportingDates = DEFAULT_DATES
    ) -> None:
        """Apply batch `number`, skipping it if it has already been applied.

        `incoming` holds the batch's rows for the tables in `ARRIVAL_TIME_COLUMNS` and full
        snapshots of the others. Changing the dates or country codes recomputes all users.
        """
        tables = TableSet(self._tables.spark, self._tables.path)
        if number > tables.version + 1:
            raise ValueError(
                f"batch {number} does not start where {tables.path} left off"
            )
        if number > tables.version:
            incoming.tables(*RAW_TABLES, *ARRIVAL_TIME_COLUMNS)
            changes = [
                _merge_user_updates(tables, incoming),
                _log_transaction_changes(tables, incoming),
                tables.table("notifications").append(incoming.notifications),
            ]
            rules = Customers(incoming.spark, incoming, dates).rules()
            affected = (
                AffectedUsers(*changes) if tables.notes.get("rules") == rules else None
            )
            _refresh_models(
                tables,
                _load_user_histories(tables, incoming, affected),
                affected,
                dates,
            )
            tables.commit(rules=rules)
        self._tables = tables


def _current_users(tables: TableSet) -> CurrentUsers:
    return CurrentUsers(tables.spark, "users", within=tables)


def _line_loader(tables: TableSet) -> LineLoader:
    return LineLoader(tables.spark, "lines", within=tables)


def _merge_user_updates(tables: TableSet, incoming: Bank) -> DataFrame:
    """Merge the user feed; return inserted, deleted and updated users, including device changes."""
    users = _current_users(tables)
    digests = tables.table("user_digests")
    users.start_from(incoming.users)
    users.merge(incoming.table("user_updates"))
    users_df = Customers(incoming.spark, incoming).with_devices(
        users.read().drop("last_changed_at")
    )
    current = users_df.select("user_id", row_digest(users_df.columns).alias("digest"))
    previous = digests.read(or_like=current)
    digests.replace(current)
    joined = digests.read().join(previous.toDF("user_id", "before"), "user_id", "full")
    return joined.where(~F.col("digest").eqNullSafe(F.col("before")))


def _log_transaction_changes(tables: TableSet, incoming: Bank) -> DataFrame:
    """Append the batch's transaction changes to the changelog and return them.

    A directly loaded transaction takes precedence over any export line with the same id.
    """
    changelog = tables.table("transactions")
    corrections = tables.table("corrections")
    lines = _line_loader(tables).load(incoming.table("transaction_lines"))
    new_rows = union_all(
        [incoming.transactions, lines.select("line_id", *EXPORTED_COLUMNS)]
    )
    new_corrections = corrections.append(union_all(incoming.tables(*CORRECTION_FEEDS)))

    latest_corrections = get_latest_corrections(corrections.read())
    if not changelog.version:
        return changelog.append(
            to_signed_changes(_corrected_once(new_rows, latest_corrections))
        )

    # Most ids in a batch are new. Only existing ids have changelog rows to fetch and retract.
    logged = changelog.read()
    incoming_ids = union_all([new_rows, new_corrections]).select("transaction_id")
    existing_ids = write_scratch(
        incoming_ids.distinct().join(logged, "transaction_id", "semi")
    )
    if existing_ids.count() <= MAX_BROADCAST_IDS:
        existing_ids = F.broadcast(existing_ids)
    before = write_scratch(
        replay_changelog(logged.join(existing_ids, "transaction_id", "semi"))
    )
    after = _corrected_once(union_all([before, new_rows]), latest_corrections)
    return changelog.append(diff_snapshots(before, after, "transaction_id"))


def _corrected_once(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Deduplicate and partition by id, then apply the values from `get_latest_corrections`."""
    row = F.struct(*transactions.drop("transaction_id").columns)
    first_row = F.min_by(row, F.struct("line_id")).alias("row")
    deduplicated = transactions.groupBy("transaction_id").agg(first_row)
    return (
        deduplicated.join(corrections, "transaction_id", "left")
        .select(
            "transaction_id", "row.*", *(f"new_{name}" for name in CORRECTED_COLUMNS)
        )
        .withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in CORRECTED_COLUMNS}
        )
        .select(transactions.columns)
    )


def _load_user_histories(
    tables: TableSet, incoming: Bank, affected: AffectedUsers | None
) -> Bank:
    """Return the restated bank, filtered to the affected users if given."""
    users = _current_users(tables).read()
    notifications = tables.read("notifications")
    changelog = tables.read("transactions").drop("line_id", *COLUMNS_UNUSED_BY_MODELS)
    if affected:
        users = affected.rows_in(users, HotKeys.listed([]))
        notifications = write_scratch(affected.rows_in(notifications))
        transactions = write_scratch(affected.standing_in(changelog))
    else:
        transactions = (
            write_scratch(replay_changelog(changelog)) if tables.version else changelog
        )
    return incoming.replacing(
        bank_users=write_scratch(users),
        bank_transactions=fill_unused_columns(transactions, "bank_transactions"),
        notifications=notifications,
    )


def _refresh_models(
    tables: TableSet,
    histories: Bank,
    affected: AffectedUsers | None,
    dates: ReportingDates,
) -> None:
    customers = Customers(tables.spark, histories, dates)
    rebuilt = {}
    for name, model in MODELS.items():
        table = tables.table(name)
        if affected and name in PER_USER_MODELS:
            model_df = model.build(
                customers, *(rebuilt[upstream] for upstream in model.reads)
            )
            rebuilt[name] = table.upsert(model_df, BY_USER, retired=affected.ids)
        else:
            table.replace(model.build(customers, *map(tables.read, model.reads)))


def get_batch_between(bank: Bank, start: date | None, end: date | None) -> Bank:
    """Return the batch with arrival times in [`start`, `end`); None leaves that side unbounded."""

    def arrived_before(column: str, day: date) -> Column:
        return F.col(column) < (
            f"export_{day}" if column == "file_name" else timestamp_ntz_literal(day)
        )

    batch = {}
    for (name, column), df in zip(
        ARRIVAL_TIME_COLUMNS.items(), bank.tables(*ARRIVAL_TIME_COLUMNS)
    ):
        since_start = df.where(~arrived_before(column, start)) if start else df
        batch[name] = (
            since_start.where(arrived_before(column, end)) if end else since_start
        )
    return bank.with_tables(**batch)


def apply_nightly_batch(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    number: int = 1,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Apply the source as one batch to the five models and return each user's updated metrics."""
    folder = resolve_output_folder(spark, output, "nightly")
    NightlyModels(spark, folder).apply(Bank.open(spark, source), number, dates)
    return NightlyModels(spark, folder, number).headlines()


def nightly_refresh(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    boundaries: Sequence[date] = BATCH_BOUNDARIES,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Backfill the five models in batches and return the metrics after each batch.

    Batches already applied to `output` are skipped. Use `apply_nightly_batch` for later batches.
    """
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "nightly")
    batches = (
        get_batch_between(bank, *interval)
        for interval in pairwise([None, *boundaries, None])
    )
    return union_all(
        apply_nightly_batch(spark, batch, output=folder, number=number, dates=dates)
        for number, batch in enumerate(batches, start=1)
    )
