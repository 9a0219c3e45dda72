"""The shared working folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temp folder only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="ledgerpulse-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if given, otherwise a unique path under the checkpoint folder."""
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_checkpoint_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation, even on executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Replaces `materialize` in iterative joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. Parquet files
    give the optimizer the actual size.
    """
    spark = df.sparkSession
    folder = resolve_output_folder(spark, None, "scratch")
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
