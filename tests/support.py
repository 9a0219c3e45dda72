"""Helpers to build small bank datasets and compare Spark results with reference SQL."""

import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerpulse.definitions import render_sql
from ledgerpulse.settings import HOT_KEY_ROWS
from ledgerpulse.sources.schemas import MONEY, SCHEMAS, TIME

# Forces the large-scale code paths by disabling auto-broadcast joins and lowering the hot key
# threshold. The time zone observes daylight saving time, which must not affect any result.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
}


class SimulatedCrash(Exception):
    """Raised by tests to simulate a node failure."""


def sample_folder(scale: str = "sf0.01") -> str:
    """Return the path of the generated dataset for a scale factor under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table, coercing timestamps and amounts. Omitted columns are null."""

    def coerce_value(value, data_type):
        if data_type == TIME and isinstance(value, str):
            return at(value)
        return (
            Decimal(str(value)) if data_type == MONEY and value is not None else value
        )

    schema = SCHEMAS[name]
    records = [
        {key: coerce_value(value, schema[key].dataType) for key, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_bank(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as a Parquet bank dataset. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors cannot reorder them."""
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        assert all(
            map(_values_match, left, right)
        ), f"{actual_table.schema.names}\n{left}\n{right}"


def assert_matches_sql_definition(actual: DataFrame, name: str, folder: str) -> None:
    """Assert that `actual` equals the result of the SQL definition called `name`."""
    assert_tables_equal(actual, run_sql(render_sql(name), folder))


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_column_scans(df: DataFrame, column: str) -> int:
    """Count the file scans that read a column. Disable AQE so that each scan is listed once."""
    lines = physical_plan(df).splitlines()
    return sum("FileScan" in line and f"{column}#" in line for line in lines)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of `key` to the value, or tuple of values, of `columns`."""
    rows = df.select(key, *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
