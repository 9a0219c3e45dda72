"""Publish models to the session catalog."""

from pyspark.sql import DataFrame, SparkSession

from ledgerpulse.sources.tables import StoredTable


def publish(df: DataFrame, name: str, materialized: str = "view") -> DataFrame:
    """Register `df` in the catalog as `name`, replacing any previously published version.

    A "view" is session-scoped and re-executes the query plan on each read, against the files and
    checkpoints the plan was built from. A "table" is written immediately and persists in the catalog.
    """
    spark = df.sparkSession
    if materialized == "view":
        df.createOrReplaceTempView(name)
    elif materialized == "table":
        df.write.saveAsTable(name, mode="overwrite")
        # A temp view with the same name would shadow the table.
        spark.catalog.dropTempView(name)
    else:
        raise ValueError(
            f"materialized must be 'view' or 'table', not {materialized!r}"
        )
    return spark.table(name)


def register_table(table: StoredTable, schema: str, name: str) -> None:
    """Expose a stored table's current version to SQL clients as `<schema>.<name>`.

    Creates or atomically replaces a persistent view over that version's single directory.
    """
    (folder,) = table.live_folders()
    escaped_path = folder.replace("`", "``")
    define_view(
        table.spark, f"{schema}.{name}", f"SELECT * FROM parquet.`{escaped_path}`"
    )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the persistent view `<schema>.<view>`."""
    ensure_schema(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(name)} AS\n{query}")


def ensure_schema(spark: SparkSession, name: str) -> None:
    """Create the schema of `<schema>.<table>` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(name.rpartition('.')[0])}"
    )


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote each part of a dot-separated SQL identifier."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
