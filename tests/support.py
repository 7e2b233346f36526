"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast import definitions
from closecast.sources.schemas import TableSpec

if not os.environ.get("TEST_DATA_DIR"):
    raise RuntimeError(
        "set TEST_DATA_DIR to the folder that holds the sample inputs sf0.001 and sf0.01"
    )
DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
TINY = str(DATA_DIR / "sf0.001")
SMALL = str(DATA_DIR / "sf0.01")

TODAY = date(2025, 3, 13)
YESTERDAY = date(2025, 3, 12)
NOON = datetime(2025, 3, 12, 12)
NAN, INF = float("nan"), float("inf")


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


@cache
def expected(name: str, input_dir: str | Path) -> pa.Table:
    """Return the expected rows by running the named SQL definition."""
    return run_sql(definitions.build_query(name), input_dir)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, reference: pa.ChunkedArray, tolerance: float
) -> None:
    mismatch_mask = np.asarray(pc.not_equal(actual.is_null(), reference.is_null()))
    if pa.types.is_list(actual.type) and not mismatch_mask.any():
        _assert_same_column(
            f"size({name})",
            pc.list_value_length(actual),
            pc.list_value_length(reference),
            0,
        )
        _assert_same_column(
            f"{name}[]", pc.list_flatten(actual), pc.list_flatten(reference), tolerance
        )
    elif pa.types.is_floating(actual.type):
        mismatch_mask |= ~np.isclose(
            actual.to_numpy(),
            reference.to_numpy(),
            rtol=tolerance,
            atol=tolerance,
            equal_nan=True,
        )
    elif not actual.equals(reference):
        mismatch_mask |= np.array(
            [
                left != right
                for left, right in zip(actual.to_pylist(), reference.to_pylist())
            ]
        )
    mismatch_indices = np.flatnonzero(mismatch_mask)
    examples = [
        (int(i), actual[i].as_py(), reference[i].as_py()) for i in mismatch_indices[:3]
    ]
    assert not len(
        mismatch_indices
    ), f"{name} differs in {len(mismatch_indices)} rows, such as (row, actual, expected) {examples}"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, reference = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, reference)
    )
    assert (
        actual.column_names == reference.column_names
    ), f"{actual.column_names} are not {reference.column_names}"
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} rows instead of {reference.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    for field in scalar_fields:
        assert (
            field.type == reference[field.name].type
        ), f"{field.name} is {field.type}, not {reference[field.name].type}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, reference = actual.sort_by(sort_keys), reference.sort_by(sort_keys)
    for name in actual.column_names if actual.num_rows else ():
        _assert_same_column(name, actual[name], reference[name], tolerance)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(spec.ddl))
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_input_file(
    input_dir: Path, spec: TableSpec, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append one Parquet part file to a table in ``input_dir``."""
    table_dir = input_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_input(input_dir: str | Path, spec: TableSpec) -> pa.Table:
    return pq.read_table(Path(input_dir) / f"{spec.name}.parquet")


def read_json_documents(store_dir: str, dir_pattern: str) -> list[dict]:
    """Parse the JSON Lines files in store directories matching ``dir_pattern``. Reject NaN and Infinity as invalid JSON."""

    def reject_constant(constant: str) -> None:
        raise AssertionError(f"{constant} is not JSON")

    lines = [
        line
        for file in Path(store_dir).glob(f"{dir_pattern}/*.json")
        for line in file.read_text().splitlines()
    ]
    return [json.loads(line, parse_constant=reject_constant) for line in lines]


def read_json_files(store_dir: str) -> dict[Path, str]:
    """Return the text of every JSON file in the store, keyed by path."""
    return {file: file.read_text() for file in Path(store_dir).rglob("*.json")}


def index_by_key(table: DataFrame | pa.Table, *key_cols: str) -> dict:
    """Return rows as dictionaries indexed by ``key_cols``, asserting that the key is unique."""
    records = (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()
    records_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in records
    }
    assert len(records_by_key) == len(records), f"{key_cols} is not unique"
    return records_by_key


def make_random_walk_bars(
    ticker: str, n_bars: int, seed: int, last: date = YESTERDAY, step: int = 1
) -> list[dict]:
    """Generate synthetic bars for one ticker, ``step`` days apart and ending on ``last``."""
    rng = np.random.default_rng(seed)
    closes = np.round(
        rng.uniform(20, 300) * np.exp(rng.normal(0, 0.015, n_bars).cumsum()), 2
    )
    return [
        {
            "bar_id": seed * 100_000 + index,
            "ticker": ticker,
            "bar_date": last - timedelta(days=step * (n_bars - 1 - index)),
            "open_price": round(close * rng.uniform(0.99, 1.01), 2),
            "high_price": round(close * rng.uniform(1.0, 1.02), 2),
            "low_price": round(close * rng.uniform(0.98, 1.0), 2),
            "close_price": close,
            "volume": float(rng.integers(1_000, 900_000)),
            "dividends": 0.25 if index % 90 == 40 else 0.0,
            "stock_splits": 0.0,
            "fetched_at": NOON,
        }
        for index, close in enumerate(closes.tolist())
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(plans: list[str], table: str) -> list[str]:
    """Return the FileScan lines in ``plans`` that read a full snapshot of ``table``."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if re.search(rf"FileScan.*/{table}/\d+-full", line)
    ]


def pieces(
    input_dir: str, spec: TableSpec, n_batches: int, order_by: str | None = None
) -> list[pa.Table]:
    """Split a table into consecutive batches by ``order_by``, or randomly if unset. Shuffle rows within each batch."""
    table, rng = read_input(input_dir, spec), np.random.default_rng(0)
    table = (
        table.sort_by(order_by)
        if order_by
        else table.take(rng.permutation(table.num_rows))
    )
    return [
        table.take(rng.permutation(indices))
        for indices in np.array_split(np.arange(table.num_rows), n_batches)
    ]


def read_file_contents(directory: str | Path) -> dict[Path, bytes]:
    return {
        file: file.read_bytes() for file in Path(directory).rglob("*") if file.is_file()
    }
