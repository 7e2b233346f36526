"""Tests that table writes are atomic, idempotent and non-destructive."""

from pathlib import Path

import pyarrow as pa
import pytest
from closecast.sources import tables
from closecast.sources.files import Location
from closecast.sources.runs import RunTable
from closecast.sources.schemas import TableSpec
from closecast.sources.store import Store
from closecast.sources.tables import KeyedTable, MissingTableError
from tests.support import write_input_file, make_df, get_physical_plan

PAIRS_SPEC = TableSpec(
    "pairs", key=("name",), columns={"name": "string", "value": "int"}
)


def pairs(spark, values):
    return make_df(
        spark,
        PAIRS_SPEC,
        [{"name": name, "value": value} for name, value in values.items()],
    )


@pytest.mark.parametrize(
    ("share", "kept"),
    [
        (0.1, ["00000009-full", "00000010-upserted", "00000011-upserted"]),
        (100, ["00000001-full", "00000011-all-upserted", "00000012-upserted"]),
    ],
)
def test_changes_apply_in_order_and_are_compacted(
    spark, store_dir, monkeypatch, share, kept
):
    monkeypatch.setattr(tables, "MAX_PARTIAL_VERSIONS", 3)
    monkeypatch.setattr(tables, "MAX_PARTIAL_SHARE", share)
    table = KeyedTable(PAIRS_SPEC, Location(spark, store_dir))
    expected_values = {}
    assert not table.exists() and table.read().isEmpty()
    changes = [
        (table.upsert, {"a": 1, None: 1}),
        (table.append, {"b": 2}),
        (table.append, {"c": 3}),
        (table.append, {"d": 4}),
        (table.upsert, {"a": 5, "b": None, None: 5}),
        (table.upsert, {"a": 6, "e": 6}),
        (table.append, {"f": 7}),
        (table.upsert, {}),
        (table.upsert, {"f": 9}),
    ]
    for write, values in changes:
        snapshot = table.read()
        write(pairs(spark, values))
        assert dict(snapshot.collect()) == expected_values
        expected_values |= values
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected_values.items(), key=str
        )
    assert (
        sorted(
            folder.name
            for folder in Path(store_dir).iterdir()
            if str(folder) not in table.superseded()
        )
        == kept
    )


def test_failed_write_leaves_table_unchanged(spark, store_dir):
    table = KeyedTable(PAIRS_SPEC, Location(spark, store_dir))
    table.replace(pairs(spark, {"a": 1}))
    failing_df = spark.range(64).selectExpr(
        "string(id) AS name", "int(IF(id = 63, raise_error('boom'), id)) AS value"
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="boom"):
            write(failing_df)
        assert table.read().collect() == [("a", 1)]
    table.upsert(pairs(spark, {"b": 2}))
    assert dict(table.read().collect()) == {"a": 1, "b": 2}


def test_run_id_with_path_traversal_is_rejected(spark, store_dir):
    with pytest.raises(ValueError, match="may only hold"):
        RunTable(PAIRS_SPEC, Location(spark, store_dir)).write(
            "../elsewhere", pairs(spark, {})
        )


def test_read_all_uses_single_scan_with_partition_pruning(
    spark, store_dir, as_if_large
):
    table = RunTable(PAIRS_SPEC, Location(spark, store_dir))
    assert not table.exists() and table.read_all().isEmpty()
    for value, run_id in enumerate(["007", "b", "c", "007"]):
        table.write(run_id, pairs(spark, {"x": value}))
    with pytest.raises(Exception, match="boom"):
        table.write(
            "b",
            spark.range(8).selectExpr(
                "'y' AS name", "int(IF(id = 7, raise_error('boom'), id)) AS value"
            ),
        )
    assert table.run_ids() == ["007", "b", "c"]
    assert sorted(table.read_all().collect()) == [
        ("x", 1, "b"),
        ("x", 2, "c"),
        ("x", 3, "007"),
    ]

    # Corrupt the files of all other writes so that the scan fails if it opens any of them.
    for file in Path(store_dir).glob("rows/*/*/*.parquet"):
        if table.record("007").write_id not in str(file):
            file.write_text("spoiled")
    selected_runs = table.read_all(
        spark.createDataFrame([("007",), ("unknown",)], "run_id string")
    )
    assert get_physical_plan(selected_runs).count("FileScan parquet") == 1
    assert selected_runs.collect() == [("x", 3, "007")]


def test_read_falls_back_to_input_until_table_is_written(spark, inputs, store_dir):
    store = Store(spark, inputs, store_dir)
    with pytest.raises(MissingTableError):
        store.read(PAIRS_SPEC)
    write_input_file(inputs, PAIRS_SPEC, [{"name": "a", "value": 1}])
    assert store.read(PAIRS_SPEC).collect() == [("a", 1)]
    store.table(PAIRS_SPEC).upsert(pairs(spark, {"b": 2}))
    assert dict(store.read(PAIRS_SPEC).collect()) == {"a": 1, "b": 2}
    assert Store(spark, inputs).read(PAIRS_SPEC).collect() == [("a", 1)]
