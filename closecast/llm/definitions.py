"""SQL definitions of the corpus queries that can be expressed in SQL, stored under ``sql`` in the DuckDB dialect."""

from __future__ import annotations

from importlib.resources import files


def load_query(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
