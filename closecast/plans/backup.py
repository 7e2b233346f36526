"""Back up a store as text files and restore it to another location."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from closecast.functions.sql import array_of, literal, to_aliased_columns
from closecast.runtime import create_scratch_folder
from closecast.sources import dump
from closecast.sources.files import Location
from closecast.sources.schemas import RECORD_TABLES, TableSpec
from closecast.sources.store import Store


def _summarize_dump(spark: SparkSession, entries: list[dict]) -> DataFrame:
    rows = [
        (
            entry["table"]["name"],
            entry["run"] and entry["run"]["run_id"],
            entry["lines"]["n_lines"],
        )
        for entry in entries
    ]
    return spark.createDataFrame(
        rows, "table_name string, run_id string, n_rows bigint"
    )


def store_dump(
    spark: SparkSession, input_dir: str, store_dir: str, dump_dir: str
) -> DataFrame:
    """Dump every table in the store to a new directory as JSON Lines, and return row counts per table and run.

    Records still read from the input directory are included, and the store is not modified. Streaming checkpoints,
    run progress and saved pooled models are excluded because they are not tables; their jobs regenerate them.
    """
    return _summarize_dump(
        spark, dump.dump(Store(spark, input_dir, store_dir), Location(spark, dump_dir))
    )


def store_restore(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Restore the dump in ``input_dir`` to a new or existing store, and return row counts per table and run.

    A missing, incomplete or corrupt dump is rejected before anything is written. Restoring is idempotent.
    """
    return _summarize_dump(
        spark,
        dump.restore(Location(spark, input_dir), Store(spark, input_dir, store_dir)),
    )


def profile_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return row, null and distinct non-null counts per column, plus total length for strings and arrays."""

    def build_stats_expr(name: str, data_type: str) -> str:
        length_func = {"string": "length", "array": "array_size"}.get(
            data_type.partition("<")[0]
        )
        total_length = (
            f"coalesce(sum({length_func}({name})), 0)"
            if length_func
            else "bigint(NULL)"
        )
        return f"""struct({literal(name)} AS column_name, count(*) AS n_rows, count_if({name} IS NULL) AS n_null,
                          count(DISTINCT {name}) AS n_distinct, {total_length} AS total_length)"""

    profile = df.agg(
        *to_aliased_columns(
            columns=array_of(
                build_stats_expr(*column) for column in spec.columns.items()
            )
        )
    )
    return profile.selectExpr(f"{literal(spec.name)} AS table_name", "inline(columns)")


def store_dump_restore(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a backup round trip: dump the store, restore it to a scratch directory, and profile the record tables."""
    scratch = create_scratch_folder(spark)
    dump_location = scratch / "dump"
    restored_store = Store(spark, dump_location.path, (scratch / "store").path)
    dump.dump(Store(spark, input_dir, store_dir), dump_location)
    dump.restore(dump_location, restored_store)
    return reduce(
        DataFrame.union,
        (profile_columns(spec, restored_store.read(spec)) for spec in RECORD_TABLES),
    )
