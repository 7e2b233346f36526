"""Reference SQL definitions of the job outputs, independent of the Spark implementation.

The definitions live in the ``sql`` directories next to the jobs, one file per output, in the DuckDB dialect. The
tests validate the jobs against them. A definition may select from the input tables and from other definitions;
``FROM a(b)`` evaluates definition ``a`` with ``b`` substituted for the daily bars table.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"(?:FROM|JOIN)\s+(?:\w+\()?(\w+)")
_TABLE_FUNCTION_PATTERN = re.compile(r"FROM\s+(\w+)\((\w+)\)")


@cache
def _load_sql_definitions() -> dict[str, str]:
    sql_dirs = (
        files("closecast") / package / "sql" for package in ("plans", "streaming")
    )
    sql_files = (
        path
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def names() -> list[str]:
    return sorted(_load_sql_definitions())


def build_query(name: str, bars_table: str | None = None) -> str:
    """Build a self-contained query for a definition, including its dependencies as CTEs."""
    sql_by_name = _load_sql_definitions()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = sorted(
                sql_by_name.keys()
                & _TABLE_REFERENCE_PATTERN.findall(sql_by_name[current])
            )
            pending += dependencies[current]
    ctes = [f"daily_bars AS (SELECT * FROM {bars_table})"] if bars_table else []
    for cte_name in TopologicalSorter(dependencies).static_order():
        cte_sql = _TABLE_FUNCTION_PATTERN.sub(
            _expand_table_function, sql_by_name[cte_name]
        )
        ctes.append(f"{cte_name} AS (\n{cte_sql})")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _expand_table_function(application: re.Match) -> str:
    name, bars_table = application.groups()
    return (
        f"FROM ({build_query(name, bars_table)})"
        if name in _load_sql_definitions()
        else application[0]
    )
