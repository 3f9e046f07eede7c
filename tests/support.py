"""Helpers for writing small tables and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skillharbor.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Write one Parquet file using the table's declared schema. Rows are tuples, or dicts that may omit null fields."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    for table_name, rows in tables.items():
        write_rows(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_table(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read a table's rows directly from its Parquet files, excluding partition columns."""
    return pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", partitioning=None
    ).to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                connection.read_parquet(
                    str(path / "**/*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows_by(rows: Iterable[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    owner: type, method: str, condition: Callable[..., bool], after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) the first method call matching ``condition``; assert the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not condition(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _sort_key(value):
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 5))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both results have the same columns and rows, counting duplicates and ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    columns = sorted(
        expected[0],
        key=lambda name: any(isinstance(row[name], float) for row in actual),
    )
    sorted_results = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{columns}: {actual_row} != {expected_row}"
