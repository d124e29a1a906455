"""Test helpers for building small input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tastelab.plans.sql import get_equivalent_sql
from tastelab.schemas import TABLE_SCHEMAS
from tastelab.sources.storage import list_names, get_shared_folder

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def append_rows(folder: Path, table_name: str, rows: Sequence[Mapping]) -> str:
    """Append rows to an input table as a new Parquet file. Omitted columns are null, except ``line_no``."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    numbered_rows = [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]
    pq.write_table(
        pa.Table.from_pylist(numbered_rows, schema),
        path / f"part-{len(list(path.iterdir())):03d}.parquet",
    )
    return str(folder)


def make_response(
    response_id: int,
    body,
    user_id: str = "ann",
    fetched_at: str = "2024-04-01",
    **columns,
) -> dict:
    """Build a raw API response row. The body is JSON-encoded unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "user_id": user_id,
        "fetched_at": utc_timestamp(fetched_at),
        "body": body_text,
        **columns,
    }


def make_listen(
    user_id: str, track_id: str | None, played_at: str | None = "2024-01-01", **columns
) -> dict:
    return {
        "user_id": user_id,
        "track_id": track_id,
        "played_at": played_at and utc_timestamp(played_at),
        **columns,
    }


def create_df(spark, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in column_names]
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, columns)))), schema
    )


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    column_values = [
        (
            column.cast(ARROW_TYPES["timestamp"])
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return _sort_rows(zip(*column_values))


def assert_rows_equal(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_text(folder: Path) -> str:
    """Concatenate the part files of a Spark text output directory in filename order."""
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the result has been collected."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings: Mapping[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = spark.conf.getAll
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            (
                spark.conf.set(key, original_conf[key])
                if key in original_conf
                else spark.conf.unset(key)
            )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, query_name: str, folder: str) -> None:
    """Assert that the result has the same columns, types and rows as the query's equivalent SQL."""
    actual = result.toArrow()
    expected = run_sql(get_equivalent_sql(query_name), folder)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(rows_of(actual), rows_of(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns first so that floating-point error cannot change the order."""
    rows = [tuple(row) for row in rows]
    column_order = sorted(
        range(len(rows[0])) if rows else [],
        key=lambda i: any(isinstance(row[i], float) for row in rows),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def list_scratch_tables(spark) -> set[str]:
    """Return the names of the scratch and state tables currently in the shared folder."""
    return {
        name
        for name in list_names(spark, get_shared_folder(spark))
        if name.startswith(("scratch-", "state-"))
    }
