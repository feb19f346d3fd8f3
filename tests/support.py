"""Writing small input tables and comparing results."""

import io
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from wickline.plain_sql import build_statement
from wickline.sources.files import Folder
from wickline.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_arrow_schema(table: str) -> pa.Schema:
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return pa.schema((name, _ARROW_TYPES[kind]) for name, kind in fields)


def land(folder: str, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Add one file of rows to each named table of a data folder. Omitted columns are null."""
    for name, rows in tables.items():
        target = Path(folder) / f"{name}.parquet"
        target.mkdir(parents=True, exist_ok=True)
        # The file appears whole, because a running stream may be watching the folder.
        pq.write_table(
            pa.Table.from_pylist(list(rows), get_arrow_schema(name)),
            target / "_landing",
        )
        (target / "_landing").rename(target / f"{uuid.uuid4().hex}.parquet")
    return folder


def stored_rows(folder: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view for each table of a data folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(name)
    return connection


@contextmanager
def stopped_at_publication(
    number: int = 1, once_visible: bool = False
) -> Iterator[None]:
    """Expect the block's job to die just before, or just after, that publication takes effect."""
    create_text, done = Folder.create_text, []

    def create_or_die(folder: Folder, name: str, content: str) -> bool:
        if not name.startswith("_manifests/"):
            return create_text(folder, name, content)
        done.append(name)
        if len(done) < number or once_visible:
            create_text(folder, name, content)
        if len(done) == number:
            raise OSError("stopped by the test")
        return True

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Folder, "create_text", create_or_die)
        yield


def get_physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as printed:
        frame.explain("formatted")
    return printed.getvalue()


def _sort_key(row: tuple) -> tuple:
    exact = [(value is None, value) for value in row if not isinstance(value, float)]
    return repr(exact), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, in ascending order with nulls last."""
    rows = map(tuple, frame.select(*(columns or frame.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Compare as multisets, allowing only for the order of floating-point summation."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, name: str, folder: str) -> int:
    """Compare a result with the plain SQL statement of that name, and return its row count."""
    expected = connect_duckdb(folder).sql(build_statement(name))
    assert result.columns == expected.columns
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
