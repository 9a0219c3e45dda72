"""Incrementally update the profile and churn tables, one load at a time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import is_completed
from ledgerpulse.operators import profile, spend
from ledgerpulse.operators.changes import AffectedUsers
from ledgerpulse.operators.joins import join_null_safe
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.operators.totals import BY_USER, merge_totals
from ledgerpulse.plans.customers import Customers
from ledgerpulse.plans.models import USER_DASH_COLUMNS
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.tables import StoredTable
from ledgerpulse.sources.workspace import materialize, resolve_output_folder
from ledgerpulse.upkeep.loads import Loads, is_from_feed, is_event_retraction

LOAD_BOUNDARIES = (date(2019, 4, 1), date(2019, 5, 1))

# Store totals per merchant country so they stay valid if a user changes country or signs up later.
USER_COUNTRY_KEYS = ("user_id", "ea_merchant_country")
LOAD_AGGREGATIONS = {"notif_count": F.sum, "last_batch": F.max}
STORED_AGGREGATIONS = profile.ACTIVITY_TOTALS | LOAD_AGGREGATIONS


def _aggregate_load_totals(df: DataFrame, batch_number: int) -> DataFrame:
    contributions = {
        name: F.when(is_completed(), expr)
        for name, expr in profile.activity_contributions().items()
    }
    contributions["notif_count"] = F.when(is_from_feed("notifications"), 1)
    contributions["last_batch"] = F.when(
        ~is_from_feed("bank_users"), F.lit(batch_number).cast("long")
    )
    return merge_totals(
        df.withColumns(contributions), STORED_AGGREGATIONS, USER_COUNTRY_KEYS
    )


def _get_users_with_tombstones(loads: Loads, batch_number: int) -> DataFrame:
    """Return the users with retractions in a load, who may have no rows left after it."""
    return (
        loads.read(F.col("batch") == batch_number)
        .where("sign < 0")
        .select("user_id")
        .distinct()
    )


def _add_to_totals(loads: Loads, totals: StoredTable, batch_number: int) -> DataFrame:
    """Merge one load into the running totals and return all totals for the users in that load.

    Min and max dates cannot be subtracted, so users with a retracted event are re-aggregated from
    all loads. Earlier events are not read for any other user.
    """
    if totals.has_batch(batch_number):
        return totals.read().where(F.col("batch") == batch_number)
    load = loads.read(F.col("batch") == batch_number)
    totals_df = _aggregate_load_totals(load, batch_number)
    if totals.version:
        delta = materialize(totals_df)
        previous = totals.read().join(delta, "user_id", "left_semi").drop("batch")
        merged = merge_totals(
            previous.unionByName(delta), STORED_AGGREGATIONS, USER_COUNTRY_KEYS
        )
        totals_df = merged.select(
            *(F.col(name).cast(dtype) for name, dtype in delta.dtypes)
        )
    if batch_number in loads.taking_back:
        users_to_recompute = AffectedUsers(
            load.where(is_event_retraction()).dropna(subset="user_id")
        )
        recomputed = _aggregate_load_totals(
            loads.histories(users_to_recompute, batch_number), batch_number
        )
        totals_df = totals_df.join(
            users_to_recompute.ids, "user_id", "left_anti"
        ).unionByName(recomputed)
    totals_df = totals_df.dropna(subset="user_id").withColumn(
        "batch", F.lit(batch_number)
    )
    return totals.upsert(
        totals_df,
        BY_USER,
        retired=_get_users_with_tombstones(loads, batch_number),
        batch=batch_number,
    )


def refresh_profiles(
    loads: Loads,
    table: StoredTable,
    totals: StoredTable,
    batch_number: int,
    dates: ReportingDates = DEFAULT_DATES,
) -> None:
    """Upsert or delete the `user_dash` rows of one load's users; the first load has all users."""
    if not _is_batch_pending(table, batch_number):
        return
    bank = loads.bank
    country_totals = _add_to_totals(loads, totals, batch_number)
    tagged_totals = spend.tag_international_totals(
        country_totals, bank.users, bank.country_code
    )
    users = profile.age_generation(
        Customers(bank.spark, bank).users_devices, dates.age_year
    )
    profiles = (
        profile.add_signup_cohort(users)
        .join(
            merge_totals(tagged_totals, spend.PAYMENT_TOTALS | LOAD_AGGREGATIONS),
            "user_id",
        )
        .withColumns(profile.activity_measures())
        .withColumns(profile.tenure_measures())
        .withColumn(
            "ratio_international", spend.spend_measures()["ratio_international"]
        )
        .fillna({"last_batch": 1})
        .select(*USER_DASH_COLUMNS, "last_batch")
    )
    table.upsert(
        profiles,
        BY_USER,
        retired=_get_users_with_tombstones(loads, batch_number),
        batch=batch_number,
    )


def _is_batch_pending(table: StoredTable, batch_number: int) -> bool:
    if batch_number > table.notes.get("batch", 0) + 1:
        raise ValueError(
            f"load {batch_number} does not start where {table.path} left off"
        )
    return not table.has_batch(batch_number)


def _load_affected_histories(
    loads: Loads, batch_number: int
) -> tuple[Bank, AffectedUsers | None]:
    """Return the histories of users whose churn a load can change, and the users (None if all)."""
    # Churn ignores notifications that have a reason, so they do not mark a user as affected.
    is_action = F.isnull("reason")
    incoming = loads.read((F.col("batch") == batch_number) & is_action)
    if batch_number == 1:
        return loads.as_bank(incoming), None
    affected = AffectedUsers(incoming)
    histories = loads.as_bank(
        materialize(loads.histories(affected, batch_number).where(is_action))
    )
    users = affected.rows_in(loads.bank.users, HotKeys.listed([]))
    return histories.with_tables(bank_users=users), affected


def refresh_churn(
    loads: Loads,
    table: StoredTable,
    changelog: StoredTable,
    batch_number: int,
    dates: ReportingDates = DEFAULT_DATES,
) -> None:
    """Recompute the stored `churners` rows of one load's users and log their status changes.

    A late-arriving row can split an old inactivity gap, so these users' full histories are read,
    once. If a user has no actions left, their row is deleted and logged with a null `churned`.
    """
    if not _is_batch_pending(table, batch_number):
        return
    histories, affected = _load_affected_histories(loads, batch_number)
    churners = materialize(Customers(table.spark, histories, dates).churners)
    # Write the changelog first: it needs the table's previous state, even when retrying a failed run.
    if not changelog.has_batch(batch_number):
        status = F.struct("churned_date", "churned")
        before = table.read(or_like=churners).select("user_id", status.alias("before"))
        after = churners.select("user_id", status.alias("after"))
        after = (
            join_null_safe(affected.ids, after, BY_USER, "left") if affected else after
        )
        changes = (
            join_null_safe(after, before, BY_USER, "left")
            .where(~F.col("after").eqNullSafe(F.col("before")))
            .select(
                F.lit(batch_number).cast("long").alias("batch_number"),
                "user_id",
                "after.*",
                F.col("before.churned_date").alias("previous_churned_date"),
                F.col("before.churned").alias("previous_churned"),
            )
        )
        changelog.append(changes, batch=batch_number)
    table.upsert(
        churners,
        BY_USER,
        retired=affected.ids if affected else None,
        batch=batch_number,
    )


def incremental_user_dash(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
    until: date | None = None,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Build the profile table incrementally; return its activity columns and each user's last load.

    Rerunning with the same `output` picks up inserted, updated and deleted rows and users.
    """
    folder = resolve_output_folder(spark, output, "user-dash")
    table = StoredTable(spark, folder)
    totals = StoredTable(spark, f"{folder}/totals")
    loads = Loads(Bank.open(spark, source), f"{folder}/loads")
    loads.take_in(boundaries, until, Customers(spark, loads.bank, dates).rules())
    for batch_number in loads.numbers:
        refresh_profiles(loads, table, totals, batch_number, dates)
    return table.read().select(
        "user_id",
        "first_action_date",
        "last_action_date",
        "days_sub_first",
        "days_sub_last",
        "nb_transactions",
        "avg_amount_usd_completed",
        "ratio_international",
        "notif_count",
        "last_batch",
    )


def incremental_churners(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
    until: date | None = None,
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Build the `churners` table incrementally and return its status changelog, `changes`.

    Rerunning with the same `output` picks up inserted, updated and deleted rows and users.
    """
    folder = resolve_output_folder(spark, output, "churners")
    table = StoredTable(spark, f"{folder}/churners")
    changelog = StoredTable(spark, f"{folder}/changes")
    loads = Loads(Bank.open(spark, source), f"{folder}/loads")
    loads.take_in(boundaries, until, repr(dates))
    for batch_number in loads.numbers:
        refresh_churn(loads, table, changelog, batch_number, dates)
    return changelog.read()
