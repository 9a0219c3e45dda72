"""Parquet tables with atomic commits."""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerpulse.operators.joins import join_null_safe, union_all
from ledgerpulse.sources.files import Journal, exists, list_subfolders
from ledgerpulse.sources.workspace import create_small_dataframe

# Each upsert is stored as a separate layer. The table is compacted at this many layers.
MAX_UPSERT_LAYERS = 16
# Likewise, this many appends within one date range are compacted into a single folder.
MAX_APPENDS_PER_SPAN = 16

_TOMBSTONE = "_tombstone"
_WRITE_FOLDER = re.compile(r"/v[0-9]{6,}-[0-9a-f]{12}$")


@dataclass
class _StagedJournal:
    """In-memory journal that stages a table's changes until its `TableSet` commits."""

    number: int = 0
    latest: dict = field(default_factory=dict)

    def add(self, entry: dict) -> None:
        self.number, self.latest = self.number + 1, entry


class StoredTable:
    """A table at `path`, stored as Parquet folders plus a journal that tracks the live ones.

    Every write goes to a new folder and is committed by a journal entry, so an interrupted write
    leaves the table unchanged. The entry also stores the writer's metadata (`notes`), such as the
    last batch applied, so data and metadata commit atomically. Files are never deleted; a
    retention job can remove the `unused_folders`.
    """

    def __init__(
        self, spark: SparkSession, path: str, draft: _StagedJournal | None = None
    ):
        self.spark = spark
        self.path = path
        self._journal = draft or Journal(spark, f"{path}/_journal")

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._journal.number

    @property
    def notes(self) -> dict:
        """The commit metadata, with the latest value for each key."""
        return self._journal.latest.get("notes", {})

    @property
    def partitions(self) -> set[str]:
        """The partition values processed by `replace_partitions`, as strings."""
        return set(self._journal.latest.get("partitions", ()))

    def note(self, **notes) -> None:
        """Update the `notes` of an existing table without changing its data."""
        if self.notes | notes != self.notes:
            self._journal.add(self._journal.latest | {"notes": self.notes | notes})

    def has_batch(self, batch: int) -> bool:
        """Return whether this `batch`, or a later one, has been committed."""
        return self.notes.get("batch", -1) >= batch

    def live_folders(self) -> list[str]:
        """List the folders referenced by the current version."""
        entry = self._journal.latest
        partitions = filter(None, entry.get("partitions", {}).values())
        names = [
            name
            for key in ("folders", "tail", "upserts")
            for name in entry.get(key, ())
        ]
        names += partitions
        return [f"{self.path}/{name}" for name in names]

    def unused_folders(self) -> list[str]:
        """List folders from superseded or interrupted writes. Only safe while no job is writing."""
        live, unused = set(self.live_folders()), []
        live_parents = {folder.rpartition("/")[0] for folder in live}
        for path in list_subfolders(self.spark, self.path):
            if _WRITE_FOLDER.search(path):
                unused += (
                    list_subfolders(self.spark, path)
                    if path in live_parents
                    else [path]
                )
        return [folder for folder in unused if folder not in live]

    def read(self, or_like: DataFrame | None = None) -> DataFrame:
        """Read the current version, or return an empty `or_like` if the table was never written."""
        entry = self._journal.latest
        if not entry:
            if or_like is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return or_like.where(F.lit(False))
        schema = StructType.fromJson(entry["schema"])
        if "partitions" in entry:
            return self._read_partitions(schema)
        base_df = self._scan(schema, [*entry["folders"], *entry.get("tail", ())])
        if not entry.get("upserts"):
            return base_df

        layer_schema = StructType([*schema, StructField(_TOMBSTONE, BooleanType())])
        layers = union_all(
            self._scan(layer_schema, [folder]).withColumn("_layer", F.lit(layer_number))
            for layer_number, folder in enumerate(entry["upserts"], start=1)
        )
        latest_layers = layers.groupBy(*entry["key"]).agg(
            F.max("_layer").alias("_newest")
        )
        upserted_df = layers.where(F.isnull(_TOMBSTONE)).drop(_TOMBSTONE)
        row_versions = base_df.withColumn("_layer", F.lit(0)).unionByName(upserted_df)
        return (
            join_null_safe(row_versions, latest_layers, entry["key"], "left")
            .where(F.col("_layer") == F.zeroifnull("_newest"))
            .drop("_layer", "_newest")
        )

    def replace(
        self, rows: DataFrame, audit: Callable[[DataFrame], dict] | None = None, **notes
    ) -> None:
        """Overwrite the table with `rows`.

        `audit` runs on the written data before the commit. It returns additional notes, or raises
        to abort the commit.
        """
        folder = self._write(rows)
        if audit:
            notes |= audit(self._scan(rows.schema, [folder]))
        self._commit(rows, {"folders": [folder]}, notes)

    def append(self, rows: DataFrame, **notes) -> DataFrame:
        """Append `rows` to the table and return them, read back from storage."""
        self._refuse_if_it_has("key", "partitions")
        folders = [*self._journal.latest.get("folders", ()), self._write(rows)]
        self._commit(rows, {"folders": folders}, notes)
        return self._scan(rows.schema, folders[-1:])

    def append_days(self, rows: DataFrame, first: date, last: date, **notes) -> None:
        """Append rows dated `first` through `last`, recording the range for `read_days`."""
        self._refuse_if_it_has("key", "partitions")
        spans, bounds = self._spans(), [str(first), str(last)]
        contained = [
            name
            for name, (start, end) in spans.items()
            if bounds[0] <= start and end <= bounds[1]
        ]
        if len(contained) >= MAX_APPENDS_PER_SPAN:
            rows = rows.union(self._scan(rows.schema, contained))
            spans = {
                name: span for name, span in spans.items() if name not in contained
            }
        spans[self._write(rows)] = bounds
        self._commit(rows, {"folders": list(spans), "spans": spans}, notes)

    def read_days(self, first: date, last: date, like: DataFrame) -> DataFrame:
        """Read only the appends that overlap the date range, using the schema of `like`."""
        spans = self._spans().items()
        names = [
            name
            for name, (start, end) in spans
            if start <= str(last) and str(first) <= end
        ]
        return self._scan(like.schema, names) if names else like.where(F.lit(False))

    def set_tail(self, rows: DataFrame) -> None:
        """Add provisional rows after the appended data. The next write discards them."""
        self._refuse_if_it_has("key", "partitions", "spans")
        folders = self._journal.latest.get("folders", [])
        self._commit(rows, {"folders": folders, "tail": [self._write(rows)]}, {})

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        retired: DataFrame | None = None,
        **notes,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with the same `key`.

        Stored rows whose key is in `retired` are deleted even if they have no replacement. Only
        the changes are written. Returns the upserted rows, read back from storage.
        """
        self._refuse_if_it_has("partitions")
        entry, layer = self._journal.latest, rows
        if entry and retired is not None:
            layer = union_all(
                [rows, retired.select(*key, F.lit(True).alias(_TOMBSTONE))]
            )
        folder = self._write(layer)
        upserts = [*entry.get("upserts", ()), folder] if entry else []
        layout = {
            "folders": entry.get("folders", [folder]),
            "upserts": upserts,
            "key": key,
        }
        self._commit(rows, layout, notes)
        if len(upserts) >= MAX_UPSERT_LAYERS:
            self.compact()
        stored = self._scan(layer.schema, [folder])
        return (
            stored
            if layer is rows
            else stored.where(F.isnull(_TOMBSTONE)).drop(_TOMBSTONE)
        )

    def compact(self) -> None:
        """Rewrite the appended or upserted rows as a single folder."""
        self._refuse_if_it_has("partitions")
        self.replace(self.read())

    def replace_partitions(
        self, rows: DataFrame, column: str, values: Iterable, **notes
    ) -> None:
        """Overwrite only the partitions in `values` (dates or numbers), one folder per value."""
        self._refuse_if_it_has("folders")
        folder = self._write(rows, column)
        partitions = dict(self._journal.latest.get("partitions", {}))
        for value in values:
            name = f"{folder}/{column}={value}"
            partitions[str(value)] = (
                name if exists(self.spark, f"{self.path}/{name}") else None
            )
        self._commit(rows, {"partitions": partitions}, notes)

    def _spans(self) -> dict[str, list[str]]:
        entry = self._journal.latest
        unbounded = [str(date.min), str(date.max)]
        return {
            name: entry.get("spans", {}).get(name, unbounded)
            for name in entry.get("folders", ())
        }

    def _refuse_if_it_has(self, *layout_keys: str) -> None:
        """Reject a write that is incompatible with the table's layout and would lose rows."""
        if not self._journal.latest.keys().isdisjoint(layout_keys):
            raise ValueError(
                f"{self.path} is kept in another way; only replace() can change that"
            )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        folder = f"v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=partition_by)
        return folder

    def _commit(self, rows: DataFrame, layout: dict, notes: dict) -> None:
        self._journal.add(
            {**layout, "notes": self.notes | notes, "schema": rows.schema.jsonValue()}
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _read_partitions(self, schema: StructType) -> DataFrame:
        folders_by_base_path: dict[str, list[str]] = {}
        for folder in self.live_folders():
            folders_by_base_path.setdefault(folder.rpartition("/")[0], []).append(
                folder
            )
        if not folders_by_base_path:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        return union_all(
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        ).select(*schema.names)


class TableSet:
    """A group of stored tables under one folder that are committed atomically.

    The tables share a single journal. Writes are visible only to this instance until `commit`.
    Readers see a snapshot as of the time they opened the set, or as of the requested `version`.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_journal")
        entry = self._journal.latest if version is None else self._journal.read(version)
        self.version = self._journal.number if version is None else version
        self.notes: dict = entry.get("notes", {})
        self._drafts = {
            name: _StagedJournal(**state)
            for name, state in entry.get("tables", {}).items()
        }

    def table(self, name: str) -> StoredTable:
        """Return the named table, which may not have been written yet."""
        staged_journal = self._drafts.setdefault(name, _StagedJournal())
        return StoredTable(self.spark, f"{self.path}/{name}", staged_journal)

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.table(name).read()

    def commit(self, **notes) -> None:
        """Commit all writes staged since the set was opened."""
        if self.version != self._journal.number:
            raise ValueError(f"version {self.version} of {self.path} can only be read")
        tables = {
            name: asdict(staged_journal)
            for name, staged_journal in self._drafts.items()
        }
        self._journal.add({"tables": tables, "notes": self.notes | notes})
        self.version, self.notes = self._journal.number, self.notes | notes


def open_table(
    spark: SparkSession, path: str, within: TableSet | None = None
) -> StoredTable:
    """Open the table at `path`. If `within` is given, `path` is a table name in that set."""
    return within.table(path) if within else StoredTable(spark, path)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return them, read back from storage."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
