"""Helpers that build small tables and compare results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thriftwatt.limits import (
    MAX_BROADCAST_BYTES_KEY,
    LARGE_INPUT_BYTES_KEY,
    ROWS_PER_TASK_KEY,
)
from thriftwatt.sources.tables import SCHEMAS
from thriftwatt.storage.files import SharedPath

# Force large-scale code paths on small tables: no broadcast joins, salted keys, split files and groups.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_BYTES_KEY: 0,
    LARGE_INPUT_BYTES_KEY: 0,
    ROWS_PER_TASK_KEY: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<struct<segment:string,counted_on:date,n_customers:int>>": pa.list_(
        pa.struct(
            {
                "segment": pa.string(),
                "counted_on": pa.date32(),
                "n_customers": pa.int32(),
            }
        )
    ),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `rows`. `schema` is a DDL string or a table name in `SCHEMAS`."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `rows`. See `make_arrow_table` for the accepted `schema` values."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def evaluate_expression(
    spark: SparkSession,
    build_expr: Callable[[Column], Column],
    values: Iterable,
    dtype: str = "string",
) -> list:
    """Evaluate a column expression on each of `values` and return the results in order."""
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return [row[0] for row in df.select(build_expr(F.col("value"))).collect()]


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table in `SCHEMAS` to `output_dir` as Parquet, empty unless rows are given."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    """Write UTF-8 text files under `output_dir` without newline translation."""
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return the rows."""
    with duckdb.connect() as connection:
        for path in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB result for `sql`."""
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in query_duckdb(data_dir, f"DESCRIBE {sql}")
    ]
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, query_duckdb(data_dir, sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` without writing to the shared stdout."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Override the session configuration for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_at(note: str) -> Iterator[None]:
    """Inject a failure just before committing a version whose path contains `note`, and expect the block to raise.

    This is the worst-case failure point: the data is written but not yet committed.
    """
    original_create = SharedPath.create

    def create_or_fail(path: SharedPath, content: bytes) -> None:
        if note in str(path):
            raise InterruptedError("stopped by the test")
        original_create(path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SharedPath, "create", create_or_fail)
        yield


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
