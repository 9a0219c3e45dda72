"""Register the models in the catalog and generate their data dictionary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from ledgerpulse.operators.joins import union_all
from ledgerpulse.plans.run import build_models
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source
from ledgerpulse.sources.workspace import resolve_output_folder


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null and distinct counts.

    The distinct count is null for double columns.
    """

    def build_column_stats(position: int, field: StructField) -> Column:
        distinct = (
            F.lit(None)
            if field.dataType == DoubleType()
            else F.count_distinct(field.name)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("long").alias("column_number"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("nb_rows"),
            F.count_if(F.isnull(field.name)).alias("nb_nulls"),
            distinct.cast("long").alias("nb_distinct"),
        )

    column_stats = F.array(
        *(build_column_stats(*item) for item in enumerate(df.schema, start=1))
    )
    return df.agg(column_stats.alias("entries")).select(F.inline("entries"))


def model_catalog(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    schema: str = "models",
    dates: ReportingDates = DEFAULT_DATES,
) -> DataFrame:
    """Build the five models, register each as `<schema>.<model>`, and return a data dictionary."""
    folder = resolve_output_folder(spark, output, "models")
    tables = build_models(Bank.open(spark, source), folder, dates, schema=schema)
    return union_all(
        describe_columns(spark.table(f"{schema}.{name}")).select(
            F.lit(name).alias("model_name"), "*"
        )
        for name in tables
    )
