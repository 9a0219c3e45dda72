"""Data quality checks for invalid rows in the raw tables that would silently affect the models."""

import operator
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import plan_tier
from ledgerpulse.functions.numbers import flag
from ledgerpulse.operators.joins import union_all
from ledgerpulse.operators.skew import broadcast_codes, join_lookup
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.schemas import SCHEMAS
from ledgerpulse.sources.tables import store
from ledgerpulse.sources.workspace import resolve_output_folder

DUPLICATE_CHECK = "repeated"
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


class TableChecks(NamedTuple):
    """A table's distinct rows with their `copies` count, and failure conditions by check name."""

    rows: DataFrame
    checks: Mapping[str, Column]


def _flag_lookup_matches(
    df: DataFrame, join_key: str, keys: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true if `join_key` matches the single-column table `keys`, else null."""
    lookup = keys.toDF(join_key).withColumn(flag_column, F.lit(True))
    return df.join(lookup, join_key, "left")


def _build_user_checks(bank: Bank) -> TableChecks:
    country_codes = broadcast_codes(bank.country_code.select("alpha_2_code").distinct())
    rows = _flag_lookup_matches(bank.users, "country", country_codes, "known_country")
    rows = _flag_lookup_matches(
        rows, "user_id", bank.devices.select("user_id"), "has_device"
    )
    checks = {
        "null_time": F.isnull("created_date"),
        "unknown_country": F.isnull("known_country"),
        "unknown_plan": plan_tier(F.col("plan")).isNull(),
        "no_device": F.isnull("has_device"),
    }
    return TableChecks(rows.withColumn("copies", F.lit(1)), checks)


def _build_device_checks(bank: Bank) -> TableChecks:
    rows = _flag_lookup_matches(
        bank.devices, "user_id", bank.users.select("user_id"), "known_user"
    )
    return TableChecks(
        rows.withColumn("copies", F.lit(1)), {"unknown_user": F.isnull("known_user")}
    )


def _build_event_checks(bank: Bank, events: DataFrame, type_column: str) -> TableChecks:
    deduplicated = events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    signups = bank.users.select(
        "user_id",
        F.col("created_date").alias("signed_up_at"),
        F.lit(True).alias("known_user"),
    )
    checks = {
        "null_user": F.isnull("user_id"),
        "null_time": F.isnull("created_date"),
        "unknown_user": F.isnotnull("user_id") & F.isnull("known_user"),
        "before_signup": F.col("created_date") < F.col("signed_up_at"),
        "null_kind": F.isnull(type_column),
        DUPLICATE_CHECK: F.col("copies") > 1,
    }
    return TableChecks(join_lookup(deduplicated, signups, bank.hot_users), checks)


def _build_transaction_checks(bank: Bank) -> TableChecks:
    rows, event_checks = _build_event_checks(
        bank, bank.transactions, "transactions_type"
    )
    country_codes = broadcast_codes(bank.country_code.select("alpha_3_code"))
    transaction_checks = {
        "null_amount": F.isnull("amount_usd"),
        "unknown_country": F.isnotnull("ea_merchant_country")
        & F.isnull("known_country"),
    }
    flagged = _flag_lookup_matches(
        rows, "ea_merchant_country", country_codes, "known_country"
    )
    return TableChecks(flagged, {**event_checks, **transaction_checks})


def _get_failing_rows(table: str, table_checks: TableChecks) -> DataFrame:
    rows, checks = table_checks
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return rows.where(reduce(operator.or_, checks.values())).select(
        F.lit(table).alias("table_name"),
        F.array_compact(failed_checks).alias("failed_checks"),
        "copies",
        F.to_json(F.struct(*SCHEMAS[table].names), _JSON_OPTIONS).alias("row"),
    )


def source_checks(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Count the rows that fail each data quality check on the raw tables.

    Writes the counts to `report`. Each distinct failing row is written to `failing_rows` as JSON,
    along with its occurrence count and the checks it fails.
    """
    bank = Bank.open(spark, source)
    folder = resolve_output_folder(spark, output, "source-checks")
    checks_by_table = {
        "bank_users": _build_user_checks(bank),
        "devices": _build_device_checks(bank),
        "bank_transactions": _build_transaction_checks(bank),
        "notifications": _build_event_checks(bank, bank.notifications, "reason"),
    }
    failing_rows = union_all(
        _get_failing_rows(table, suite) for table, suite in checks_by_table.items()
    )
    failing_rows = store(failing_rows, f"{folder}/failing_rows")

    # A row's first occurrence is not a duplicate, but it counts towards every other failed check.
    failure_count = F.col("copies") - flag(F.col("check_name") == DUPLICATE_CHECK)
    failures = (
        failing_rows.withColumn("check_name", F.explode("failed_checks"))
        .groupBy("table_name", "check_name")
        .agg(F.sum(failure_count).alias("failing_rows"))
    )
    all_checks = union_all(
        bank.table(table)
        .agg(F.count("*").alias("total_rows"))
        .withColumn("table_name", F.lit(table))
        .withColumn("check_name", F.explode(F.lit(list(suite.checks))))
        for table, suite in checks_by_table.items()
    )
    report = all_checks.join(failures, ["table_name", "check_name"], "left").select(
        "table_name",
        "check_name",
        F.zeroifnull("failing_rows").alias("failing_rows"),
        "total_rows",
    )
    return store(report, f"{folder}/report")
