"""Access to a job's input and output tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from closecast.functions.sql import with_sql_columns
from closecast.runtime import create_scratch_folder
from closecast.sources.files import Location
from closecast.sources.runs import RunTable
from closecast.sources.schemas import FINDINGS, TableSpec
from closecast.sources.tables import (
    KeyedTable,
    MissingTableError,
    filter_to_date_range,
    load,
)

log = logging.getLogger(__name__)


class RunConflictError(ValueError):
    """Raised when a run is restarted with different settings or baskets."""


class Store:
    """A read-only input folder of ``<table>.parquet`` entries, plus a folder for job output.

    A table is read from the input folder until a job first writes it, and from the store after that.
    Without ``store_dir``, writes go to a temporary folder that lasts as long as the application, which
    makes any job a dry run.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self._inputs = Location(spark, input_dir)
        self._folder = Location(spark, store_dir) if store_dir else None
        self._folder_lock = Lock()
        self._is_dry_run = not store_dir

    @property
    def folder(self) -> Location:
        with self._folder_lock:
            if self._folder is None:
                self._folder = create_scratch_folder(self.spark)
            return self._folder

    def input_location(self, spec: TableSpec) -> Location:
        return self._inputs / f"{spec.name}.parquet"

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has been written to the store, which takes precedence over the input folder."""
        return self._folder is not None and self.table(spec).exists()

    def read(self, spec: TableSpec, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, optionally filtered to the range of ``days``. It must exist in the store or input folder."""
        location = self.input_location(spec)
        if self.holds(spec):
            return self.table(spec).read(days)
        if not location.exists():
            raise MissingTableError(
                f"{spec.name} is neither in the store nor at {location.path}"
            )
        return filter_to_date_range(spec, load(spec, location), days)

    def table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(
            spec,
            self.folder / spec.name,
            self.input_location(spec),
            borrows=self._is_dry_run,
        )

    def imported(self, spec: TableSpec) -> KeyedTable:
        """Return the table, first importing it from the input folder if it is not yet in the store."""
        if not self.holds(spec):
            self.table(spec).replace(self.read(spec))
        return self.table(spec)

    def runs(self, spec: TableSpec) -> RunTable:
        return RunTable(spec, self.folder / spec.name)

    def report(self, subject: str, findings_df: DataFrame) -> None:
        """Save a job's basket or ticker findings under ``subject``, and log a warning if there are any."""
        missing_cols = {
            name: f"{data_type}(NULL)"
            for name, data_type in FINDINGS.columns.items()
            if name not in findings_df.columns
        }
        findings_df = with_sql_columns(findings_df, **missing_cols)
        examples = [
            tuple(row)
            for row in self.runs(FINDINGS).write(subject, findings_df).take(3)
        ]
        if examples:
            log.warning(
                "%s has findings such as %s; see the %s table",
                subject,
                examples,
                FINDINGS.name,
            )

    def claim(self, run_id: str, *scope: object) -> None:
        """Register a run's settings and scope. They must match on restart, because completed stages are skipped."""
        folder = self.folder / "progress" / run_id
        scope_marker = f"scope-{hashlib.sha256(repr(scope).encode()).hexdigest()[:32]}"
        if any(
            name.startswith("scope-") and name != scope_marker
            for name in folder.names()
        ):
            raise RunConflictError(
                f"{run_id} was begun with other settings or baskets; choose another start_time"
            )
        (folder / scope_marker).touch()

    def once(self, run_id: str, stage: str, action: Callable[[], object]) -> None:
        """Run a stage unless a previous attempt completed it. ``action`` must be idempotent."""
        marker = self.folder / "progress" / run_id / stage
        if marker.exists():
            log.info("%s: %s is already done", run_id, stage)
            return
        action()
        marker.touch()
        log.info("%s: finished %s", run_id, stage)
