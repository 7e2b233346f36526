"""Versioned tables with atomic writes on plain files.

Every write is an ordinary Spark job that targets a new numbered folder and is committed by Spark's success
marker. Nothing is overwritten or deleted, so a failed write leaves the table unchanged, and a job can read
a table while writing its next version. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import groupby, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, to_date, trunc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.columns import TICKER_BUCKETS
from closecast.functions.sql import literal
from closecast.runtime import get_task_count
from closecast.sources.buckets import get_bucket_count, read_buckets, write_buckets
from closecast.sources.files import (
    SUCCESS_MARKER,
    SUCCESS_OPTION,
    Location,
    json_writer,
    parquet_writer,
)
from closecast.sources.schemas import TableSpec

# A keyed table's deltas (partial versions) are compacted into one beyond this count. The full table is only rewritten
# once they exceed the given fraction of its size, which limits write amplification.
MAX_PARTIAL_VERSIONS = 8
MAX_PARTIAL_SHARE = 0.1

_VERSION_FOLDER = re.compile(r"(\d{8})-([\w.-]+)")
_FULL = "full"
_APPENDED = "appended"
_UPSERTED = "upserted"
_FOLDED, _SEED, _MONTH = "all-", "seed", "month"


class MissingTableError(LookupError):
    """Raised when a required table or run has not been written."""


class Version(NamedTuple):
    label: str
    folder: Location


def days_between(first: date, last: date) -> list[date]:
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def get_distinct_days(rows: DataFrame, column: str) -> list[date]:
    """Collect the distinct non-null dates in a column. The result size is bounded by the date range."""
    return [
        day for (day,) in rows.select(to_date(column)).dropna().distinct().collect()
    ]


class VersionDirectory:
    """A directory of ``<number>-<label>`` subfolders, one per write attempt."""

    def __init__(self, folder: Location):
        self.folder = folder

    def attempts(self) -> list[Version]:
        """Return all versions, including uncommitted ones, oldest first."""
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, self.folder.names()))
        return [Version(match[2], self.folder / match[0]) for match in matches]

    def finished(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first."""
        return (
            version
            for version in reversed(self.attempts())
            if (version.folder / SUCCESS_MARKER).exists()
        )

    def newest(self, label: str) -> Location:
        for version in self.finished():
            if version.label == label:
                return version.folder
        raise MissingTableError(f"{self.folder.path} holds no finished {label}")

    def next_folder(self, label: str) -> Location:
        version_numbers = [
            int(match[1])
            for match in map(_VERSION_FOLDER.fullmatch, self.folder.names())
            if match
        ]
        name = f"{max(version_numbers, default=0) + 1:08d}-{label}"
        if not _VERSION_FOLDER.fullmatch(name):
            raise ValueError(
                f"{label!r} may only hold letters, digits, '_', '.' and '-'"
            )
        return self.folder / name

    @staticmethod
    def mark_finished(folder: Location) -> None:
        """Create the success marker for writers that do not create their own."""
        (folder / SUCCESS_MARKER).touch()


def load(spec: TableSpec, location: Location) -> DataFrame:
    """Read files with the table's declared schema."""
    return (
        location.spark.read.format(spec.file_format)
        .schema(spec.ddl)
        .load(location.path)
    )


def create_empty_df(spec: TableSpec, spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in spec.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def create_df_from_records(
    spec: TableSpec, spark: SparkSession, records: Sequence[Mapping]
) -> DataFrame:
    """Create a single-partition DataFrame from a small number of driver-side records."""
    schema = StructType.fromDDL(spec.ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def create_writer(spec: TableSpec, rows: DataFrame) -> DataFrameWriter:
    """Create a writer with the table's columns, file format and partitioning."""
    writer_factory = json_writer if spec.file_format == "json" else parquet_writer
    return (
        writer_factory(rows.selectExpr(*spec.columns))
        .option(SUCCESS_OPTION, "true")
        .partitionBy(*spec.partition_by)
    )


def filter_to_date_range(
    spec: TableSpec, rows: DataFrame, days: Collection[date] | None
) -> DataFrame:
    """Filter to the inclusive range of ``days`` using predicate pushdown. Return all rows if ``days`` is None."""
    if not days:
        return rows if days is None else rows.limit(0)
    column = spec.dated_by
    data_type = spec.columns[spec.dated_by]
    start = f"{literal(min(days))}::{data_type}"
    end = f"date_add({literal(max(days))}, 1)::{data_type}"
    return rows.where(f"{column} >= {start} AND {column} < {end}")


def _upsert_rows(spec: TableSpec, rows: DataFrame, newer: DataFrame) -> DataFrame:
    if spec.indexed and TICKER_BUCKETS in rows.schema["ticker"].metadata:
        # Using ticker as the only join key allows a bucketed join, which preserves bucketing at any data size.
        update_keys_df = (
            newer.groupBy("ticker")
            .agg(collect_list(spec.dated_by))
            .toDF("newer_ticker", "newer_days")
        )
        join_condition = (
            f"ticker = newer_ticker AND array_contains(newer_days, {spec.dated_by})"
        )
    else:
        update_keys_df = newer.selectExpr(
            *(f"{name} AS newer_{name}" for name in spec.key)
        )
        join_condition = " AND ".join(f"{name} <=> newer_{name}" for name in spec.key)
    return rows.join(update_keys_df, expr(join_condition), "left_anti").unionByName(
        newer
    )


class KeyedTable:
    """A merge-on-read table with one row per key, where appends and upserts are written as deltas.

    Until its first write, the table contains the rows at ``seed``, if any. That write imports them into the table's
    file layout. Set ``borrows`` for a temporary table that will not outlive its seed: it reads the seed in place and
    skips bucketing, since there are no later readers to benefit from it.
    """

    def __init__(
        self,
        spec: TableSpec,
        folder: Location,
        seed: Location | None = None,
        borrows: bool = False,
    ):
        self.spec = spec
        self.folder = folder
        self.versions = VersionDirectory(folder)
        self.seed = seed
        self.borrows = borrows

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return next(self.versions.finished(), None) is not None

    def create(self) -> None:
        """Write an empty initial version with the table's schema."""
        if self.exists():
            raise FileExistsError(self.folder.path)
        self.replace(create_empty_df(self.spec, self.folder.spark))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame.

        If ``days`` is given, other month partitions are pruned, and rows for other days may be omitted.
        """
        return self.combine(self._layers(), days, days)

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read the current rows for ``months``, plus all rows written since the latest full version."""
        return self.combine(self._layers(), months)

    def base_name(self) -> str | None:
        """Return the folder name of the latest full version, if there is one."""
        return next(
            (
                version.folder.name
                for version in self._layers()
                if version.label == _FULL
            ),
            None,
        )

    def read_base(self) -> DataFrame:
        return self.combine(self._layers()[:1])

    def read_since_base(self) -> DataFrame:
        return self.combine(self._layers()[1:])

    def changes(self, after: str = "") -> list[Version]:
        """Return the committed appends and upserts whose folder names sort later than ``after``, oldest first."""
        newer_versions = takewhile(
            lambda version: version.folder.name > after, self.versions.finished()
        )
        return [
            version
            for version in newer_versions
            if version.label in (_APPENDED, _UPSERTED)
        ][::-1]

    def combine(
        self,
        versions: Sequence[Version],
        months: Collection[date] | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Merge ``versions`` in order, applying each as an append or upsert to the preceding ones."""
        if not versions:
            return create_empty_df(self.spec, self.folder.spark)
        # Merge consecutive deltas of the same kind first, so the large base is joined only once per group.
        rows = self._load(versions[0], months, days)
        for kind, group in groupby(
            versions[1:], key=lambda version: version.label.removeprefix(_FOLDED)
        ):
            merge = (
                (lambda acc, df: acc.union(df))
                if kind == _APPENDED
                else partial(_upsert_rows, self.spec)
            )
            rows = merge(
                rows,
                reduce(merge, (self._load(version, months, days) for version in group)),
            )
        return rows

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows."""
        return self._write(rows, _FULL)

    def append(self, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new, so that later reads need no join."""
        self._change(rows, _APPENDED)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return them as stored."""
        return self._change(rows, _UPSERTED)

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, which a storage retention policy can expire."""
        active_paths = [
            version.folder.path for version in self._layers() if version.label != _SEED
        ]
        all_paths = [version.folder.path for version in self.versions.attempts()]
        return [
            path
            for path in all_paths
            if active_paths and path < active_paths[-1] and path not in active_paths
        ]

    def _change(self, rows: DataFrame, kind: str) -> DataFrame:
        base, *deltas = self._layers() or [None]
        if base is None:
            return self.replace(rows)
        if base.label == _SEED and not self.borrows:
            self.replace(self.read())
        elif len(deltas) >= MAX_PARTIAL_VERSIONS:
            self._compact(base, deltas)
        return self._write(rows, kind)

    def _compact(self, base: Version, deltas: Sequence[Version]) -> None:
        if (
            sum(version.folder.size() for version in deltas)
            > MAX_PARTIAL_SHARE * base.folder.size()
        ):
            self.replace(self.read())
        else:
            kind = (
                _APPENDED
                if all(version.label.endswith(_APPENDED) for version in deltas)
                else _UPSERTED
            )
            self._write(self.combine(deltas), _FOLDED + kind)

    def _is_by_month(self, label: str) -> bool:
        """Return whether a version is partitioned by month. Deltas are small, so they are not."""
        return bool(self.spec.dated_by) and label == _FULL

    def _write(self, rows: DataFrame, label: str) -> DataFrame:
        spec = self.spec
        folder = self.versions.next_folder(label)
        n_buckets = None
        if spec.indexed and not self.borrows:
            # A delta uses the same bucket count as its base version.
            n_buckets = (
                get_task_count(folder.spark)
                if label == _FULL
                else get_bucket_count(self._layers()[0].folder)
            )
        rows = rows.selectExpr(*spec.columns)
        partition_cols = [_MONTH] if self._is_by_month(label) else []
        if partition_cols:
            rows = rows.withColumn(_MONTH, trunc(spec.dated_by, "month"))
        options = {"compression": "zstd"} if spec.wide else {}
        if n_buckets:
            write_buckets(rows, folder, n_buckets, spec.dated_by, partition_cols)
        elif partition_cols:
            output_df = rows if spec.wide else rows.hint("rebalance", _MONTH)
            sorted_df = output_df.sortWithinPartitions(_MONTH, "ticker", spec.dated_by)
            parquet_writer(sorted_df).option(SUCCESS_OPTION, "true").partitionBy(
                _MONTH
            ).save(folder.path, **options)
        else:
            create_writer(spec, rows).save(folder.path, **options)
        return self.combine([Version(label, folder)])

    def _load(
        self,
        version: Version,
        months: Collection[date] | None,
        days: Collection[date] | None,
    ) -> DataFrame:
        spec = self.spec
        if self._is_by_month(version.label):
            rows = read_buckets(version.folder, f"{spec.ddl}, {_MONTH} date")
            month_filter = (
                lit(True)
                if months is None
                else col(_MONTH).isin({day.replace(day=1) for day in months})
            )
            rows = rows.where(month_filter).drop(_MONTH)
        elif spec.indexed and version.label != _SEED:
            rows = read_buckets(version.folder, spec.ddl)
        else:
            rows = load(spec, version.folder)
        return filter_to_date_range(spec, rows, days)

    def _layers(self) -> list[Version]:
        """Return the latest full version (or the seed), then its deltas not superseded by compaction, oldest first."""
        deltas = []
        for version in self.versions.finished():
            if version.label == _FULL:
                return [version, *reversed(deltas)]
            if not (deltas and deltas[-1].label.startswith(_FOLDED)):
                deltas.append(version)
        seed = [Version(_SEED, self.seed)] if self.seed and self.seed.exists() else []
        return [*seed, *reversed(deltas)]
