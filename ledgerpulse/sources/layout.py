"""Catalog tables bucketed and sorted by user to avoid shuffles in per-user operations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.sources.bank import EVENT_TABLES, Bank
from ledgerpulse.sources.publish import define_view, ensure_schema, quote_identifier

USER_TABLES = ("bank_users", "devices", *EVENT_TABLES)

# DESCRIBE EXTENDED properties that determine how a table's files are read.
_LAYOUT_PROPERTIES = (
    "Provider",
    "Num Buckets",
    "Bucket Columns",
    "Sort Columns",
    "Partition Provider",
)


def store_table(
    df: DataFrame,
    name: str,
    folder: str,
    buckets: int | None = None,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Save `df` as the external table `<schema>.<table>` and return the table.

    With `buckets`, write one file per user bucket, sorted by user and then by `sort_cols`.
    Files are written to a new directory under `folder` before the table location is switched, so
    readers never see a partial write. The table is briefly unavailable only if its schema or
    layout changes. Old files are retained. Raises `ValueError` if `name` is a view or managed table.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex[:12]
    table = quote_identifier(name)
    staging_table = quote_identifier(f"{name}_{version}")
    location = f"{folder}/{name}/{version}"
    ensure_schema(spark, name)
    table_exists = spark.catalog.tableExists(table)
    if table_exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not an external table, and is left as it is")

    writer = df.write
    if buckets:
        repartitioned_writer = df.repartition(buckets, "user_id").write
        writer = repartitioned_writer.bucketBy(buckets, "user_id").sortBy(
            "user_id", *sort_cols
        )
    writer.saveAsTable(staging_table, "parquet", path=location)
    if table_exists and _get_table_layout(spark, table) == _get_table_layout(
        spark, staging_table
    ):
        escaped_location = (
            _describe_table(spark, staging_table)["Location"]
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped_location}'")
        spark.sql(f"DROP TABLE {staging_table}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"ALTER TABLE {staging_table} RENAME TO {quote_identifier('.'.join(name.split('.')[-2:]))}"
        )
    return spark.table(table)


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}


def _get_table_layout(spark: SparkSession, table: str) -> list:
    return [
        spark.table(table).dtypes,
        *map(_describe_table(spark, table).get, _LAYOUT_PROPERTIES),
    ]


class BucketedBank:
    """The models' raw tables in a catalog schema, bucketed by user.

    `<table>_by_user` is bucketed. Each bucket is read by a single task, so hot users are stored
    separately in the unbucketed `<table>_large`. The view `<table>` unions both, which lets any job
    read the schema through `Bank.in_catalog`.

    Attributes:
        ordinary, large: Banks holding all rows of the non-hot and hot users, respectively.
    """

    def __init__(self, spark: SparkSession, schema: str):
        def read_table(name: str) -> DataFrame:
            # Spark preserves bucketing through a union only if columns have no table qualifier.
            df = spark.table(quote_identifier(f"{schema}.{name}"))
            return df.toDF(*df.columns)

        def load_split(suffix: str) -> Bank:
            tables = {name: read_table(f"{name}_{suffix}") for name in USER_TABLES}
            return Bank(spark, tables | {"country_code": read_table("country_code")})

        self.ordinary = load_split("by_user")
        self.large = load_split("large")
        self.ordinary.hot_users = self.ordinary.hot_spenders = HotKeys.listed([])

    @classmethod
    def store(cls, bank: Bank, schema: str, folder: str, buckets: int) -> BucketedBank:
        """Write a bank's tables bucketed by user, at the cost of one shuffle per table."""
        *user_dfs, country_codes_df = bank.tables(*USER_TABLES, "country_code")
        store_table(country_codes_df, f"{schema}.country_code", folder)
        is_hot = bank.hot_users.matches
        for name, df in zip(USER_TABLES, user_dfs):
            split_tables = f"{schema}.{name}_by_user", f"{schema}.{name}_large"
            sort_cols = ["created_date"] if name in EVENT_TABLES else []
            store_table(df.where(~is_hot), split_tables[0], folder, buckets, sort_cols)
            store_table(df.where(is_hot), split_tables[1], folder)
            union_query = " UNION ALL ".join(
                f"SELECT * FROM {quote_identifier(table)}" for table in split_tables
            )
            define_view(bank.spark, f"{schema}.{name}", union_query)
        return cls(bank.spark, schema)

    def parts(self) -> list[Bank]:
        """Return the `ordinary` split, plus the `large` split if it has any events."""
        has_hot_events = not all(
            df.isEmpty() for df in self.large.tables(*EVENT_TABLES)
        )
        return [self.ordinary, self.large] if has_hot_events else [self.ordinary]
