"""Tables that store one set of rows per run ID, as partitions of a single Spark table.

Each write goes to a new partition ``rows/run_id=RUN/write_id=ID`` and is committed by adding a one-line JSON record to
``records/run_id=RUN``. A run is therefore replaced atomically, a failed write has no effect, and no files are deleted
while being read. Spark's built-in partition overwrite offers none of these guarantees.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_list

from closecast.columns import LOT
from closecast.operators.skew import top_n_per_key
from closecast.sources.buckets import (
    get_bucket_count,
    get_lot_partition_count,
    read_lots,
    write_lots,
)
from closecast.sources.files import SUCCESS_MARKER, Location
from closecast.sources.schemas import TableSpec
from closecast.sources.tables import (
    MissingTableError,
    create_empty_df,
    load,
    create_writer,
)

RunMetadata = Mapping[str, str | float | None]


class RunRecord(NamedTuple):
    """The commit record of a write. ``version`` identifies the content and is preserved when the store is copied."""

    write_no: int
    write_id: str
    version: str
    made_from: RunMetadata


class RunTable:
    """A table partitioned by run ID, where rewriting a run replaces only that run.

    A run can record lineage metadata in ``made_from``, such as a setting or the :meth:`version` of an upstream run.
    Reads fail if the metadata they specify does not match, which prevents the use of stale derived data.
    """

    def __init__(self, spec: TableSpec, folder: Location):
        self.spec = spec
        self.folder = folder

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return (self.folder / "schema" / SUCCESS_MARKER).exists() or (
            self.folder / "records"
        ).exists()

    def create(self) -> None:
        """Create the table with its schema and no runs."""
        create_writer(self.spec, create_empty_df(self.spec, self.folder.spark)).save(
            (self.folder / "schema").path, mode="append"
        )

    def run_ids(self) -> list[str]:
        """Return the IDs of committed runs in ascending order."""
        return list(
            filter(
                self.has,
                (
                    name.partition("=")[2]
                    for name in (self.folder / "records").names("run_id=*")
                ),
            )
        )

    def write(
        self,
        run_id: str,
        rows: DataFrame,
        made_from: RunMetadata = {},
        version: str | None = None,
    ) -> DataFrame:
        """Overwrite a run with ``rows`` and return the stored rows. Pass ``version`` only when copying a run."""
        write_id = uuid.uuid4().hex
        target = self._partition("rows", run_id) / f"write_id={write_id}"
        if get_lot_partition_count(rows):
            write_lots(
                rows.selectExpr(*self.spec.columns, LOT), target, self.spec.partition_by
            )
        else:
            create_writer(self.spec, rows).save(target.path)
        previous = self._newest(run_id)
        record = RunRecord(
            previous.write_no + 1 if previous else 1,
            write_id,
            version or write_id,
            made_from,
        )
        (self._partition("records", run_id) / f"{record.write_no:08d}").write_text(
            json.dumps(record._asdict())
        )
        return load(self.spec, target)

    def record(self, run_id: str, made_from: RunMetadata = {}) -> RunRecord:
        """Return a run's latest commit record, raising if it is missing or does not match ``made_from``."""
        record = self._newest(run_id)
        if record is None:
            raise MissingTableError(
                f"{self.folder.path} holds no finished run {run_id}"
            )
        for name, expected in made_from.items():
            if record.made_from.get(name) != expected:
                reason = f"it was made with {name} {record.made_from.get(name)}, not {expected}"
                raise MissingTableError(
                    f"run {run_id} of {self.folder.path} is out of date: {reason}"
                )
        return record

    def version(self, run_id: str) -> str:
        """Return a version ID that changes whenever the run is written."""
        return self.record(run_id).version

    def has(self, run_id: str, made_from: RunMetadata = {}) -> bool:
        try:
            return bool(self.record(run_id, made_from))
        except MissingTableError:
            return False

    def read(self, run_id: str, made_from: RunMetadata = {}) -> DataFrame:
        return load(self.spec, self._current(run_id, made_from))

    def read_in_lots(self, run_id: str, made_from: RunMetadata = {}) -> DataFrame:
        """Like :meth:`read`, but preserve the lot column and bucketing if the run was bucketed by lot."""
        folder = self._current(run_id, made_from)
        return (
            read_lots(folder, self.spec.ddl)
            if get_bucket_count(folder)
            else load(self.spec, folder)
        )

    def current_writes(self) -> DataFrame:
        """Return the ``run_id`` and latest ``write_id`` of every committed run."""
        records_df = self._scan(
            "records", "json", "write_no int, write_id string, run_id string"
        )
        return top_n_per_key(records_df, ["run_id"], "write_no DESC").select(
            "run_id", "write_id"
        )

    def read_all(self, run_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all runs, or only those listed in ``run_ids_df``, including the ``run_id`` column.

        Uses a single scan with runtime partition pruning, regardless of the number of runs. The pruning filter
        collects one ID per run, so its size is bounded by the number of job executions rather than by data volume.
        """
        writes_df = self.current_writes()
        selected_df = (
            writes_df
            if run_ids_df is None
            else writes_df.join(
                run_ids_df.select("run_id").distinct(), "run_id", "left_semi"
            )
        )
        rows = self._scan(
            "rows",
            self.spec.file_format,
            f"{self.spec.ddl}, run_id string, write_id string",
        )
        current_df = rows.filter(
            array_contains(
                selected_df.agg(collect_list("write_id")).scalar(), col("write_id")
            )
        )
        return current_df.selectExpr(*self.spec.columns, "run_id")

    def _current(self, run_id: str, made_from: RunMetadata) -> Location:
        return (
            self._partition("rows", run_id)
            / f"write_id={self.record(run_id, made_from).write_id}"
        )

    def _scan(self, subfolder: str, file_format: str, ddl: str) -> DataFrame:
        spark = self.folder.spark
        folder = self.folder / subfolder
        if not folder.exists():
            return spark.createDataFrame([], ddl).limit(0)
        return spark.read.load(folder.path, file_format, ddl)

    def _partition(self, subfolder: str, run_id: str) -> Location:
        if not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(
                f"{run_id!r} may only hold letters, digits, '_', '.' and '-'"
            )
        return self.folder / subfolder / f"run_id={run_id}"

    def _newest(self, run_id: str) -> RunRecord | None:
        folder = self._partition("records", run_id)
        record_files = folder.names("[0-9]*")
        return (
            RunRecord(**json.loads((folder / record_files[-1]).read_text()))
            if record_files
            else None
        )
