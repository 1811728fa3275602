"""Test helpers for building small billing tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from revtide.operators.skew import HOT_KEY_ROWS_SETTING
from revtide.plain_sql import load_plain_sql
from revtide.sources.schemas import COLUMNS, TABLES
from revtide.storage.files import SharedPath

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
DEFAULT_LOAD_TIME = "2025-12-31 18:00"

# Settings under which a few dozen rows behave like a skewed table too large to broadcast.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "6",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Sequence]) -> pa.Table:
    """Build a typed Arrow table from rows. Dates and timestamps may be ISO strings."""

    def make_column(index: int, data_type: str) -> pa.Array:
        parse = TEXT_PARSERS.get(data_type, str)
        values = [
            parse(row[index]) if isinstance(row[index], str) else row[index]
            for row in rows
        ]
        return pa.array(values, ARROW_TYPES[data_type])

    return pa.table(
        {
            name: make_column(i, data_type)
            for i, (name, data_type) in enumerate(columns.items())
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(make_arrow_table(columns, list(rows)))


def make_raw_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a raw billing table, using DEFAULT_LOAD_TIME for rows that omit loaded_at."""
    return make_arrow_table(COLUMNS[table], [(*row, DEFAULT_LOAD_TIME) for row in rows])


def write_source(source_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write each of the nine tables as a single Parquet file; omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_raw_table(table, rows.get(table, ())), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def append_source_files(source_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for table in TABLES:
        table_dir = source_dir / f"{table}.parquet"
        if table in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
            pq.write_table(
                make_raw_table(table, rows.get(table, ())), table_dir / file_name
            )
    return str(source_dir)


def run_sql(query: str, source: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(source) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return conn.sql(query).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, with float tolerance. Expected dates may be ISO strings."""
    actual_rows = _normalize_rows(to_tuples(actual))
    expected_rows = _normalize_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_equal(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, job_name: str, source: str) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(load_plain_sql(job_name), source)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    if not _tables_equal_fast(actual, expected):
        assert_rows_equal(actual, to_tuples(expected))
    return actual.num_rows


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext, with config isolated from other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def stop_before_commit(monkeypatch: pytest.MonkeyPatch, table: str, after: int = 0):
    """Inject and expect a failure between writing the table's files and committing them."""
    original_publish = SharedPath.publish_text
    allowed_commits = iter(range(after))

    def publish_or_fail(path: SharedPath, text: str) -> None:
        if f"/{table}/" in str(path) and next(allowed_commits, None) is None:
            raise OSError("stopped by the test")
        original_publish(path, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(SharedPath, "publish_text", publish_or_fail)
        yield


def _tables_equal_fast(left: pa.Table, right: pa.Table) -> bool:
    """Compare large tables by column for speed. Use a row comparison to locate any mismatch."""
    float_columns = [field.name for field in left.schema if field.type == pa.float64()]
    exact_columns = [name for name in left.schema.names if name not in float_columns]
    left, right = (
        t.sort_by([(c, "ascending") for c in exact_columns + float_columns])
        for t in (left, right)
    )
    return (
        left.num_rows == right.num_rows
        and all(left[name].equals(right[name]) for name in exact_columns)
        and all(
            left[name].is_null().equals(right[name].is_null()) for name in float_columns
        )
        and all(
            np.allclose(
                left[name].drop_null(), right[name].drop_null(), rtol=1e-10, atol=1e-9
            )
            for name in float_columns
        )
    )


def _normalize_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    normalized_rows = (
        tuple(str(v) if isinstance(v, date) else v for v in row) for row in rows
    )
    return sorted(normalized_rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right
