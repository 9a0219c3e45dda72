"""Erasure audit: find remaining references to closed accounts, even those hidden from readers.

A deleted user's data can remain in a superseded table version, behind a tombstone, or in an
uncommitted write. The audit therefore scans the data files directly, bypassing their journals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpulse.operators.joins import union_all
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.files import list_hidden_folders
from ledgerpulse.sources.tables import store
from ledgerpulse.sources.workspace import resolve_output_folder, write_scratch
from ledgerpulse.upkeep.erasure import PERSONAL_TABLES, get_account_closures
from ledgerpulse.upkeep.lines import extract_user_id

# Columns that reference a user, in any table that has them. `row` is an invalid row as JSON.
USER_REFERENCE_COLUMNS = {
    "user_id": "long",
    "referred_by": "long",
    "raw_line": "string",
    "row": "string",
}
COUNT_COLUMNS = ("own_rows", "invitee_rows")


def _count_user_references(df: DataFrame, location: Column) -> DataFrame:
    """Count each user's `own_rows` and the `invitee_rows` that reference them, per `place`."""
    missing_columns = {
        name: dtype
        for name, dtype in USER_REFERENCE_COLUMNS.items()
        if name not in df.columns
    }
    df = df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    json_user_id = F.get_json_object("row", "$.user_id").try_cast("long")
    owner_id = F.coalesce("user_id", extract_user_id(F.col("raw_line")), json_user_id)
    referrer_id = F.coalesce(
        "referred_by", F.get_json_object("row", "$.referred_by").try_cast("long")
    )
    roles = F.stack(F.lit(2), owner_id, F.lit(True), referrer_id, F.lit(False)).alias(
        "user_id", "owns"
    )
    counts = F.count_if("owns"), F.count_if(~F.col("owns"))
    references = df.select(roles, location.alias("place")).dropna(subset="user_id")
    return (
        references.groupBy("user_id", "place")
        .agg(*counts)
        .toDF("user_id", "place", *COUNT_COLUMNS)
    )


def count_references_in_tables(bank: Bank) -> DataFrame:
    """Count references to each user in each raw table that holds personal data."""
    return union_all(
        _count_user_references(bank.table(name), F.lit(name))
        for name in PERSONAL_TABLES
    )


def count_references_in_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Count references to each user in each Parquet file under the folders, recursively.

    Only the `USER_REFERENCE_COLUMNS` are read, so file schemas may differ. A missing folder or an
    unreadable file raises an error, since the audit would be inconclusive. Spark's own state stores
    and checkpoints are not Parquet and are not scanned.
    """
    roots = [
        root
        for folder in folders
        for root in (folder, *list_hidden_folders(spark, folder))
    ]
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in USER_REFERENCE_COLUMNS.items()
    )
    reader = spark.read.schema(schema).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    df = reader.parquet(*roots, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    return _count_user_references(df, F.col("_metadata.file_path"))


def audit_erasure(
    spark: SparkSession,
    source: Source,
    *,
    folders: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Report how many rows still reference each closed account, and whether it is erased.

    Closures come from the source's user feed. The audit scans all Parquet files under `folders`, or
    the source's own tables if none are given. Each file or table that references a closed account
    is a `place`, and the `residue` table in `output` lists them per account. That table also
    contains the account ids, so keep it outside the audited folders.
    """
    bank = Bank.open(spark, source)
    closures = write_scratch(get_account_closures(bank.table("user_updates")))
    references = (
        count_references_in_files(spark, folders)
        if folders
        else count_references_in_tables(bank)
    )
    path = f"{resolve_output_folder(spark, output, 'erasure-audit')}/residue"
    remaining_references = store(
        references.join(closures, "user_id", "left_semi"), path
    )
    totals = remaining_references.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.count("*").alias("places"),
    )
    report = closures.join(totals, "user_id", "left").fillna(
        0, [*COUNT_COLUMNS, "places"]
    )
    return report.withColumn("erased", F.col("places") == 0)
