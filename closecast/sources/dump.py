"""Dump and restore a store in a portable format: one JSON Lines folder per table or run, plus a manifest.

The manifest is written last and records each part's schema, key, layout, line count and checksum. This makes a dump
self-contained and allows incomplete or corrupt dumps to be detected.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, from_json, inline, struct, to_json

from closecast.functions.sql import to_aliased_columns
from closecast.runtime import run_in_parallel, estimate_input_bytes
from closecast.sources import schemas
from closecast.sources.files import Location, TemporaryFolder
from closecast.sources.published import Published
from closecast.sources.schemas import TableSpec
from closecast.sources.store import Store
from closecast.sources.tables import load, create_writer

_MANIFEST = "manifest.json"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
_FINGERPRINT_EXPRS = {
    "n_lines": "count(*)",
    "checksum": "string(coalesce(sum(decimal(crc32(value))), 0))",
}
_SNAPSHOT_ATTEMPTS = 3

# JSON Lines output is roughly 20x the size of the source table, so gzip it for tables larger than this.
MAX_PLAIN_BYTES = 1 << 20


class InvalidDumpError(ValueError):
    """Raised when a dump is missing, incomplete or corrupt."""


class _DumpPart(NamedTuple):
    """The data of one table, or of a single ``run`` of it. ``kind`` identifies how it is stored."""

    spec: TableSpec
    kind: str
    rows: DataFrame
    run: dict | None = None


def dump(store: Store, folder: Location) -> list[dict]:
    """Write a consistent snapshot of all the store's tables to a new folder and return the manifest entries."""
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")

    def write_part(index: int, part: _DumpPart) -> dict:
        name = f"{part.spec.name}-{index}"
        observation = Observation()
        lines = part.rows.select(
            to_json(struct(*part.spec.columns), _JSON_OPTIONS).alias("value")
        )
        compression = (
            "gzip" if estimate_input_bytes(part.rows) > MAX_PLAIN_BYTES else "none"
        )
        lines.observe(
            observation, *to_aliased_columns(**_FINGERPRINT_EXPRS)
        ).write.text((folder / name).path, compression)
        return {
            "folder": name,
            "kind": part.kind,
            "table": asdict(part.spec),
            "run": part.run,
            "lines": observation.get,
        }

    entries = run_in_parallel(
        store.spark,
        *(
            partial(write_part, *indexed_part)
            for indexed_part in enumerate(_take_snapshot(store))
        ),
    )
    (folder / _MANIFEST).write_text(json.dumps(entries, indent=1))
    return entries


def restore(folder: Location, store: Store) -> list[dict]:
    """Validate the entire dump, then restore each part to the corresponding table or run in the store."""
    if not (folder / _MANIFEST).exists():
        raise InvalidDumpError(f"{folder.path} holds no finished dump")
    entries = json.loads((folder / _MANIFEST).read_text())
    parts = run_in_parallel(
        store.spark,
        *(partial(_read_validated_part, folder, entry) for entry in entries),
    )
    run_in_parallel(
        store.spark, *(partial(_restore_part, store, part) for part in parts)
    )
    return entries


def _take_snapshot(store: Store) -> list[_DumpPart]:
    """Take a snapshot of the store. Files are immutable, so it is consistent once two consecutive listings match."""
    previous_files = None
    for _ in range(1 + _SNAPSHOT_ATTEMPTS):
        parts = list(_iter_parts(store))
        files = [sorted(part.rows.inputFiles()) for part in parts]
        if files == previous_files:
            return parts
        previous_files = files
    raise RuntimeError("jobs keep writing to the store; dump it between their runs")


def _iter_parts(store: Store) -> Iterator[_DumpPart]:
    names = store.folder.names()
    for spec in schemas.get_declared_tables():
        # Skip the watermarks: they are specific to this store's files and are recomputed when missing.
        is_stored = spec.name in names and spec != schemas.HIGH_WATER_MARKS
        has_input = (
            spec in schemas.RECORD_TABLES and store.input_location(spec).exists()
        )
        if has_input or is_stored and store.holds(spec):
            yield _DumpPart(spec, "keyed", store.read(spec))
        elif is_stored and spec in schemas.PUBLISHED_TABLES:
            yield _DumpPart(spec, "published", Published(spec, store.folder).read())
        elif is_stored and (table := store.runs(spec)).exists():
            yield _DumpPart(spec, "runs", table.read_all().limit(0))
            for run_id in table.run_ids():
                record = table.record(run_id)
                run_metadata = {
                    "run_id": run_id,
                    "made_from": record.made_from,
                    "version": record.version,
                }
                yield _DumpPart(spec, "run", table.read(run_id), run_metadata)
    for interval_match in filter(
        None, (re.search(r"_(\d+)min$", name) for name in names)
    ):
        if (
            spec := schemas.closed_bars_table(int(interval_match[1]))
        ).name == interval_match.string:
            yield _DumpPart(spec, "plain", load(spec, store.folder / spec.name))


def _read_validated_part(folder: Location, entry: dict) -> _DumpPart:
    spec_dict = entry["table"]
    spec = TableSpec(
        **spec_dict | {name: tuple(spec_dict[name]) for name in ("key", "partition_by")}
    )
    source = folder / entry["folder"]
    if not (re.fullmatch(r"\w+", spec.name) and source.exists()):
        raise InvalidDumpError(f"{source.path} is absent or names no table")
    lines = folder.spark.read.text(source.path)
    if (
        fingerprint := lines.agg(*to_aliased_columns(**_FINGERPRINT_EXPRS))
        .first()
        .asDict()
    ) != entry["lines"]:
        raise InvalidDumpError(
            f"{source.path} holds {fingerprint} instead of {entry['lines']}"
        )
    df = lines.select(inline(array(from_json("value", spec.ddl, _JSON_OPTIONS))))
    return _DumpPart(spec, entry["kind"], df, entry["run"])


def _restore_part(store: Store, part: _DumpPart) -> None:
    spec = part.spec
    target = store.folder / part.spec.name
    if part.kind == "keyed":
        store.table(spec).replace(part.rows)
    elif part.kind == "published":
        Published(spec, store.folder).replace(part.rows)
    elif part.kind == "runs":
        store.runs(spec).create()
    elif part.kind == "run":
        store.runs(spec).write(rows=part.rows, **part.run)
    elif not target.exists():
        staging_folder = TemporaryFolder(store.folder, "_restoring")
        create_writer(spec, part.rows).save((staging_folder / spec.name).path)
        (staging_folder / spec.name).move_over(target)
        staging_folder.release()
