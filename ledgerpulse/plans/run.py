"""Build all five models as stored tables, in dependency order."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import join_null_safe
from ledgerpulse.operators.spend import compute_spend_split
from ledgerpulse.plans import models
from ledgerpulse.plans.customers import Customers
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Location, Source
from ledgerpulse.sources.files import Journal
from ledgerpulse.sources.publish import register_table
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import resolve_output_folder

RAW_TABLES = (
    "bank_users",
    "devices",
    "bank_transactions",
    "notifications",
    "country_code",
)


class Model(NamedTuple):
    """A model's upstream dependencies and the function that builds it from them and raw tables."""

    reads: tuple[str, ...]
    build: Callable[..., DataFrame]


def _build_ratio_amount(raw: Customers) -> DataFrame:
    return compute_spend_split(raw.stored_payments)


def _build_user_dash(raw: Customers, ratios: DataFrame) -> DataFrame:
    bank = raw.bank
    table_name = "transactions_devices"
    transactions = (
        bank.table(table_name) if table_name in bank.prepared else bank.transactions
    )
    return models.user_dash(
        raw.users_devices, transactions, bank.notifications, ratios, raw.dates
    )


def _build_churners(raw: Customers, dash: DataFrame) -> DataFrame:
    return models.churners(
        raw.timeline, raw.bank.users, dash, raw.dates, raw.bank.hot_users
    )


def _build_kpis(raw: Customers, dash: DataFrame, churn: DataFrame) -> DataFrame:
    payments = raw.stored_payments
    return models.engagement_score_kpi(
        raw.timeline, dash, payments, churn, raw.bank.hot_users
    )


def _build_scores(_: Customers, kpis: DataFrame, dash: DataFrame) -> DataFrame:
    return models.engagement_score_by_user(kpis, dash)


# Listed in build order.
MODELS = {
    "ratio_amount": Model((), _build_ratio_amount),
    "user_dash": Model(("ratio_amount",), _build_user_dash),
    "churners": Model(("user_dash",), _build_churners),
    "engagement_score_kpi": Model(("user_dash", "churners"), _build_kpis),
    "engagement_score_by_user": Model(
        ("engagement_score_kpi", "user_dash"), _build_scores
    ),
}

# Models computed independently per user. The score is excluded: it is normalized across all users.
PER_USER_MODELS = tuple(name for name in MODELS if name != "engagement_score_by_user")

# Upstream model columns included in the overview alongside the score.
OVERVIEW_COLUMNS = {
    "ratio_amount": ("global_amount",),
    "user_dash": ("nb_transactions", "notif_count"),
    "churners": ("churned_date", "churned"),
    "engagement_score_kpi": ("consecutive_notification", "receptive_notif_in_hours"),
}


class DuplicateUserError(ValueError):
    """Raised when a model has multiple rows for a user, indicating duplicates in an input."""


def _validate_unique_users(written: DataFrame) -> dict:
    row_count, user_count = written.agg(
        F.count("*"), F.count_distinct(F.struct("user_id"))
    ).first()
    if row_count != user_count:
        raise DuplicateUserError(f"{row_count} rows for {user_count} users")
    return {"rows": row_count}


def build_models(
    bank: Bank,
    output: str,
    dates: ReportingDates = DEFAULT_DATES,
    rebuild: str | None = None,
    schema: str | None = None,
) -> dict[str, StoredTable]:
    """Build missing or stale model tables under `output` and return all five keyed by name.

    A table is skipped if its input files, reporting dates and upstream model versions are
    unchanged, so an interrupted run resumes where it stopped. `rebuild` forces a rebuild of only
    the named model and its downstream dependents. If `schema` is set, each completed table is also
    registered in the catalog as `<schema>.<model>`.
    """
    if rebuild is not None and rebuild not in MODELS:
        raise ValueError(f"rebuild must be one of {list(MODELS)}, not {rebuild!r}")
    inputs = {
        "files": bank.fingerprint(*RAW_TABLES, *bank.prepared),
        "dates": repr(dates),
    }
    customers = Customers(bank.spark, bank, dates)
    tables = {name: StoredTable(bank.spark, f"{output}/{name}") for name in MODELS}
    log = Journal(bank.spark, f"{output}/_status")

    def record_status(name: str, status: str, row_count: int | None = None) -> None:
        entry = log.latest | {name: {"status": status, "rows": row_count}}
        if entry != log.latest:
            log.add(entry)

    for name, model in MODELS.items():
        table = tables[name]
        lineage = inputs | {dep: tables[dep].version for dep in model.reads}
        if name == rebuild or table.notes.get("built_from") != lineage:
            record_status(name, "running")
            try:
                model_df = model.build(
                    customers, *(tables[dep].read() for dep in model.reads)
                )
                table.replace(
                    model_df, audit=_validate_unique_users, built_from=lineage
                )
            except Exception:
                record_status(name, "failed")
                raise
        if schema:
            register_table(table, schema, name)
        record_status(name, "built", table.notes["rows"])
    return tables


def get_model_status(spark: SparkSession, output: str) -> dict[str, dict]:
    """Return each model's last recorded status ("running", "failed" or "built") and row count."""
    return Journal(spark, f"{output}/_status").latest


def build_overview(
    read_model: Callable[[str], DataFrame],
    columns_by_model: Mapping[str, Sequence[str]] = OVERVIEW_COLUMNS,
    with_null_id: bool = True,
) -> DataFrame:
    """Join user scores with `columns_by_model`, loading each model by name with `read_model`."""
    df = read_model("engagement_score_by_user").select("user_id", "engagement_score")
    for name, columns in columns_by_model.items():
        model_df = read_model(name).select("user_id", *columns)
        if with_null_id:
            df = join_null_safe(df, model_df, ["user_id"], "left")
        else:
            df = df.dropna(subset="user_id").join(model_df, "user_id", "left")
    return df.select(
        "user_id", *chain.from_iterable(columns_by_model.values()), "engagement_score"
    )


def run_all_models(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    dates: ReportingDates = DEFAULT_DATES,
    rebuild: str | None = None,
    schema: str | None = None,
    total_timeline: Location | None = None,
    users_devices: Location | None = None,
    transactions_devices: Location | None = None,
) -> DataFrame:
    """Build the five model tables and return each user's key metrics from them.

    `total_timeline`, `users_devices` and `transactions_devices` accept precomputed inputs by path
    or table name. These are validated before any write and used as is instead of being derived.
    """
    bank = Bank.open(spark, source).replacing(
        total_timeline=total_timeline,
        users_devices=users_devices,
        transactions_devices=transactions_devices,
    )
    tables = build_models(
        bank, resolve_output_folder(spark, output, "models"), dates, rebuild, schema
    )
    return build_overview(lambda name: tables[name].read())
