"""Streaming sources for input tables, and helpers for running a query over all available data."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from closecast.functions.sql import with_sql_columns
from closecast.runtime import get_task_count, compute_task_count
from closecast.sources.files import Location
from closecast.sources.schemas import TableSpec
from closecast.sources.store import Store

log = logging.getLogger(__name__)

_QUERY_START_LOCK = Lock()

# Above this input size, state is stored in RocksDB on local disk. On-heap state takes about 30 times the input size.
HEAP_STATE_BYTES = 32 << 20

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_OPTIONS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count costs an extra lookup before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_stream_reader(store: Store, spec: TableSpec) -> DataStreamReader:
    # By default Spark ignores files modified over a week before the latest one, which can affect a copied backlog.
    return store.spark.readStream.schema(spec.ddl).option("maxFileAge", "36500d")


def arrivals(
    store: Store, spec: TableSpec, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files in arrival order. Without a limit, a backlog is read as one micro-batch.

    Files whose names begin with ``_`` or ``.`` are ignored, as writers use those prefixes for in-progress files.
    """
    reader = _create_stream_reader(store, spec)
    if max_files_per_batch:
        reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(
        store.input_location(spec).path.removesuffix("parquet") + "{parquet}"
    )


def changes(store: Store, spec: TableSpec) -> DataFrame:
    """Stream a table's :func:`arrivals` and the rows written to it by jobs, with a ``version`` column for ordering.

    Only writes committed before this call are included. Later writes are picked up when the stream restarts.
    """
    table = store.table(spec)
    committed_dirs = (
        ",".join(version.folder.name for version in table.changes()) or "none"
    )
    written_rows = _create_stream_reader(store, spec).parquet(
        f"{table.folder.path}/{{{committed_dirs}}}"
    )
    version = "int(regexp_extract(_metadata.file_path, '/([0-9]+)-[^/]+/[^/]+$'))"
    return with_sql_columns(arrivals(store, spec), version="0").union(
        with_sql_columns(written_rows, version=version)
    )


def get_state_store_options(
    store: Store, spec: TableSpec, bytes_per_task: int
) -> dict[str, str]:
    """Return options for a stream with per-row state, which holds an entire backlog until its micro-batch ends.

    An existing checkpoint retains its original state store provider and partition count.
    """
    location = store.input_location(spec)
    input_bytes = location.size() if location.exists() else 0
    if input_bytes <= HEAP_STATE_BYTES:
        return {}
    return _ROCKSDB_STATE_OPTIONS | {
        "spark.sql.shuffle.partitions": str(
            compute_task_count(store.spark, input_bytes, bytes_per_task)
        )
    }


@contextmanager
def _stream_defaults(
    spark: SparkSession, emits_on_watermark: bool, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set config defaults that a query copies at startup. Explicit session settings take precedence."""
    defaults = {
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        # Unless output depends on the watermark advancing, state eviction can wait for the next micro-batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_watermark
        ).lower(),
        **options,
    }
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across actions and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def get_checkpoint_location(store: Store, stream_name: str) -> Location:
    """Return the directory that holds a stream's checkpoint and other progress files."""
    return store.folder / "streams" / stream_name


def run_until_caught_up(
    store: Store,
    stream_name: str,
    writer: DataStreamWriter,
    emits_on_watermark: bool = False,
    options: Mapping[str, str] = {},
) -> None:
    """Run a streaming query from its checkpoint until all available data has been processed."""
    checkpoint = get_checkpoint_location(store, stream_name) / "checkpoint"
    with _stream_defaults(store.spark, emits_on_watermark, options):
        query = (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    n_dropped = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if n_dropped:
        log.warning(
            "%s dropped %d rows whose files appeared out of order",
            stream_name,
            n_dropped,
        )
