"""Read and write Parquet folders that are bucketed by ticker and sorted by ticker and date.

Bucketing acts as an index: ticker filters prune buckets, and windows, joins and aggregations by ticker avoid a shuffle.
Spark keeps bucket metadata only in its catalog, but a store must outlive the session. Each folder therefore records its
own bucket count and is registered as an external table only while it is being written or resolved.

Datasets and training sets are bucketed the same way by lot (a group of basket members); see ``operators.lots``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from closecast.columns import LOT, LOT_PARTITIONS, TICKER_BUCKETS
from closecast.functions.sql import literal
from closecast.sources.files import (
    SUCCESS_MARKER,
    SUCCESS_OPTION,
    Location,
    parquet_writer,
)

_BUCKET_COUNT_MARKER = "_buckets-"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"closecast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_bucket_count(folder: Location) -> int | None:
    """Return the folder's bucket count, or None if it is not bucketed."""
    counts = (
        name.removeprefix(_BUCKET_COUNT_MARKER)
        for name in folder.names(f"{_BUCKET_COUNT_MARKER}*")
    )
    return next(map(int, counts), None)


def _save_bucketed(
    writer: DataFrameWriter, folder: Location, n_buckets: int, column: str
) -> None:
    with _temp_table_name(folder.spark) as table_name:
        writer.bucketBy(n_buckets, column).option(SUCCESS_OPTION, "false").saveAsTable(
            table_name, path=folder.qualified
        )
    (folder / f"{_BUCKET_COUNT_MARKER}{n_buckets}").touch()
    (folder / SUCCESS_MARKER).touch()


def _scan(folder: Location, ddl: str, n_buckets: int, column: str) -> DataFrame:
    layout = f"CLUSTERED BY ({column}) INTO {n_buckets} BUCKETS LOCATION {literal(folder.qualified)}"
    with _temp_table_name(folder.spark) as table_name:
        folder.spark.sql(f"CREATE TABLE {table_name} ({ddl}) USING parquet {layout}")
        return folder.spark.table(table_name)


def write_buckets(
    rows: DataFrame,
    folder: Location,
    n_buckets: int,
    sort_by: str,
    partition_by: Sequence[str],
) -> None:
    """Write one file per bucket and partition to a new folder, then add the success marker."""
    writer = parquet_writer(rows.repartition(n_buckets, "ticker"))
    _save_bucketed(
        writer.partitionBy(*partition_by).sortBy("ticker", sort_by),
        folder,
        n_buckets,
        "ticker",
    )


def read_buckets(folder: Location, ddl: str) -> DataFrame:
    """Read a folder. If it is bucketed, use a bucketed scan and record the bucket count in the ``ticker`` metadata."""
    n_buckets = get_bucket_count(folder)
    if not n_buckets:
        return folder.spark.read.schema(ddl).parquet(folder.path)
    return _scan(folder, ddl, n_buckets, "ticker").withMetadata(
        "ticker", {TICKER_BUCKETS: n_buckets}
    )


def get_lot_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count from the lot column's metadata, or None if ``rows`` is not partitioned by lot."""
    return (
        rows.schema[LOT].metadata.get(LOT_PARTITIONS) if LOT in rows.columns else None
    )


def write_lots(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write each lot partition as a bucket in a new folder without shuffling, then add the success marker."""
    writer = parquet_writer(rows).option("compression", "zstd")
    _save_bucketed(
        writer.partitionBy(*partition_by), folder, get_lot_partition_count(rows), LOT
    )


def read_lots(folder: Location, ddl: str) -> DataFrame:
    """Read the output of :func:`write_lots` as a bucketed scan with the ``ddl`` columns plus the lot column."""
    n_buckets = get_bucket_count(folder)
    return _scan(folder, f"{ddl}, {LOT} string", n_buckets, LOT).withMetadata(
        LOT, {LOT_PARTITIONS: n_buckets}
    )
