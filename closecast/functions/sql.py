"""Helpers for building Spark SQL expressions.

The library writes its column logic as SQL strings. With 35 features per row, this is easier to read than
chained ``Column`` calls, and it takes one JVM call per expression instead of one per operator.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="sql"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns given as ``name="sql"`` pairs."""
    columns = {name: name for name in rows.columns} | expressions
    return rows.selectExpr(
        *(name if sql == name else f"{sql} AS {name}" for name, sql in columns.items())
    )


def select_derived_columns(
    rows: DataFrame, layers: Sequence[Mapping[str, str]], columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from layers of column definitions, where each layer may reference earlier ones.

    Definitions that the selected columns do not depend on are pruned, so Spark does not have to analyze them.
    """
    if not layers:
        return rows.selectExpr(*columns)
    *earlier_layers, last_layer = layers
    available = set(rows.columns).union(*earlier_layers)
    tokens = (
        token
        for name in columns
        for token in re.findall(r"\w+", last_layer.get(name, name))
    )
    base_df = select_derived_columns(
        rows,
        earlier_layers,
        [token for token in dict.fromkeys(tokens) if token in available],
    )
    return base_df.selectExpr(
        *(
            f"{last_layer[name]} AS {name}" if name in last_layer else name
            for name in columns
        )
    )


def literal(value: str | float | date | datetime) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` (no time zone)."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value) if isinstance(value, int) else f"double('{float(value)!r}')"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def string_literal_array(values: Iterable[str]) -> str:
    return array_of(map(literal, values))


def all_not_null(expressions: Iterable[str]) -> str:
    """Build a predicate that is true when none of the expressions is null."""
    return f"({' AND '.join(f'{sql} IS NOT NULL' for sql in expressions)})"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row. Null counts as false."""
    return f"({' + '.join(f'IF({sql}, 1, 0)' for sql in conditions)})"


def collect_ordered_list(value: str, order_by: str) -> str:
    """Build an aggregate that collects a group's non-null values, sorted ascending by ``order_by``."""
    struct_expr = f"IF({value} IS NULL, NULL, named_struct('position', {order_by}, 'value', {value}))"
    return f"sort_array(collect_list({struct_expr})).value"
