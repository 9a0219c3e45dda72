"""Access to the bank's raw tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.functions.bands import is_completed
from ledgerpulse.functions.dates import timestamp_ntz_literal
from ledgerpulse.operators.skew import HotKeys
from ledgerpulse.sources.files import fingerprint_files, is_file
from ledgerpulse.sources.schemas import PREPARED_SCHEMAS, SCHEMAS, conform_to_schema

Location = str | DataFrame

EVENT_TABLES = ("bank_transactions", "notifications")
TIMELINE_TABLES = ("bank_users", *EVENT_TABLES)
SPEND_TABLES = ("bank_transactions", "bank_users", "country_code")


def read_location(spark: SparkSession, location: Location) -> DataFrame:
    """Read a Parquet path (any string with a slash) or catalog table; return a DataFrame as is."""
    if isinstance(location, DataFrame):
        return location
    return spark.read.parquet(location) if "/" in location else spark.table(location)


class Bank:
    """The raw tables of one bank, each validated against its declared schema on first use.

    Attributes:
        hot_spenders: Hot keys for users with too many transactions for a single task.
        hot_users: Hot keys based on transactions and notifications combined.
        prepared: Names of the precomputed model inputs that were supplied.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, Location]):
        unknown_tables = sorted(set(locations) - set(SCHEMAS) - set(PREPARED_SCHEMAS))
        if unknown_tables:
            raise ValueError(
                f"unknown tables {unknown_tables}; expected some of {sorted(SCHEMAS)}"
            )
        self.spark = spark
        self._locations = dict(locations)
        self._opened: dict[str, DataFrame] = {}
        self._checked: dict[str, DataFrame] = {}
        self.hot_spenders = self.hot_among("bank_transactions")
        self.prepared = [name for name in PREPARED_SCHEMAS if name in locations]
        event_tables = (
            ["total_timeline"] if "total_timeline" in locations else EVENT_TABLES
        )
        self.hot_users = self.hot_among(*event_tables)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Bank:
        """Create a Bank from a directory of `<table>.parquet` tables, or return a Bank as is."""
        if isinstance(source, Bank):
            return source
        return cls(spark, {name: f"{source}/{name}.parquet" for name in SCHEMAS})

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Bank:
        """Create a Bank from `<database>.<table>` tables; `database` may be catalog-qualified."""
        return cls(spark, {name: f"{database}.{name}" for name in SCHEMAS})

    def whole(self, name: str) -> DataFrame:
        """Return a raw table with all its columns, including undeclared ones."""
        if name not in self._opened:
            self._opened[name] = read_location(self.spark, self._locations[name])
        return self._opened[name]

    def table(self, name: str) -> DataFrame:
        """Return a table's declared columns; raise `SchemaError` if any is missing or mistyped."""
        if name not in self._checked:
            self._checked[name] = conform_to_schema(
                self.whole(name), (SCHEMAS | PREPARED_SCHEMAS)[name], name
            )
        return self._checked[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Return several raw tables, listing files and validating schemas in parallel."""
        unopened_names = set(names) - set(self._opened)
        if len(unopened_names) > 1:
            with ThreadPoolExecutor() as pool:
                list(
                    pool.map(
                        inheritable_thread_target(self.spark)(self.table),
                        unopened_names,
                    )
                )
        return [self.table(name) for name in names]

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read a raw table as a stream of its existing and newly added files."""
        schema = self.table(name).schema
        location = self._locations[name]
        if isinstance(location, DataFrame):
            raise ValueError(
                f"{name} must be a path or a catalog table to be read as a stream"
            )
        reader = self.spark.readStream.options(**(options or {}))
        if "/" not in location:
            return reader.table(location).select(*schema.names)
        if is_file(self.spark, location):
            # File streams require a directory or glob, so express a single file as a glob.
            folder, _, file_name = location.rpartition("/")
            location = f"{folder}/{{{file_name}}}"
        return reader.schema(schema).parquet(location).select(*schema.names)

    def hot_among(self, *names: str) -> HotKeys:
        """Return hot user keys based on the tables' combined row counts, computed lazily."""
        return HotKeys(lambda: self.tables(*names))

    def with_tables(self, **tables: DataFrame) -> Bank:
        """Return a copy with the given tables replaced; they must not introduce new hot keys."""
        new_bank = Bank(self.spark, {**self._locations, **self._opened, **tables})
        new_bank.hot_spenders, new_bank.hot_users = self.hot_spenders, self.hot_users
        return new_bank

    def replacing(self, **tables: Location | None) -> Bank:
        """Return a Bank with table overrides or precomputed model inputs (`PREPARED_SCHEMAS`)."""
        overrides = {
            name: location for name, location in tables.items() if location is not None
        }
        return Bank(self.spark, self._locations | overrides) if overrides else self

    def where(self, condition: Column, *names: str) -> Bank:
        """Return a copy with the named tables filtered by `condition`."""
        filtered_dfs = (df.where(condition) for df in self.tables(*names))
        return self.with_tables(**dict(zip(names, filtered_dfs)))

    def before(self, cutoff: date) -> Bank:
        """Return a copy with only users, transactions and notifications created before `cutoff`."""
        is_before_cutoff = F.col("created_date") < timestamp_ntz_literal(cutoff)
        return self.where(is_before_cutoff, *TIMELINE_TABLES)

    def with_load_day(self, name: str) -> DataFrame:
        """Return an event table with `loaded_on` (the date of `loaded_at`) and `file_stamp`.

        If the table is partitioned by `loaded_on`, filtering on it prunes partitions. `file_stamp`
        changes when the row's source file changes, or on every call if the table is not file-based.
        """
        raw_df = self.whole(name)
        file_stamp = F.xxhash64(F.lit(uuid.uuid4().hex))
        if not isinstance(self._locations[name], DataFrame):
            with suppress(AnalysisException):
                metadata = raw_df.metadataColumn("_metadata")
                file_stamp = F.xxhash64(
                    metadata.file_path,
                    metadata.file_size,
                    metadata.file_modification_time,
                )
        load_date = (
            F.col("loaded_on")
            if "loaded_on" in raw_df.columns
            else F.to_date("loaded_at")
        )
        declared_cols = self.table(name).columns
        return raw_df.select(
            *declared_cols, load_date.alias("loaded_on"), file_stamp.alias("file_stamp")
        )

    def fingerprint(self, *names: str) -> str:
        """Validate the tables' schemas and hash their file paths, sizes and modification times.

        A DataFrame input cannot be fingerprinted from files, so it yields a new value on each call.
        """
        paths = []
        for name, df in zip(names, self.tables(*names)):
            location = self._locations[name]
            if isinstance(location, DataFrame):
                return uuid.uuid4().hex
            paths += [location] if "/" in location else map(unquote, df.inputFiles())
        return fingerprint_files(self.spark, paths)

    def sends(self, *extra_cols: str) -> DataFrame:
        """Return distinct (user, time, `extra_cols`) notifications with non-null user and time."""
        key_cols = ["user_id", "created_date"]
        return (
            self.notifications.dropna(subset=key_cols)
            .select(*key_cols, *extra_cols)
            .distinct()
        )

    @property
    def users(self) -> DataFrame:
        return self.table("bank_users")

    @property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @property
    def transactions(self) -> DataFrame:
        return self.table("bank_transactions")

    @property
    def completed(self) -> DataFrame:
        """Completed transactions."""
        return self.transactions.where(is_completed())

    @property
    def activity(self) -> DataFrame:
        """Completed transactions with a non-null user ID and timestamp."""
        return self.completed.dropna(subset=["user_id", "created_date"])

    @property
    def notifications(self) -> DataFrame:
        return self.table("notifications")

    @property
    def country_code(self) -> DataFrame:
        return self.table("country_code")


# Input type for every job: a directory of Parquet tables or a preconfigured Bank.
Source = str | Bank
