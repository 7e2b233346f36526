import pytest

from closecast import runtime
from closecast.runtime import build_session
from closecast.sources import buckets, tables
from closecast.sources.files import parquet_writer
from tests import awkward_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "closecast tests",
        **{
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Create an input directory of small synthetic tables covering edge cases."""
    input_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(input_dir)
    return str(input_dir)


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def inputs(spark, tmp_path):
    """Create an empty input directory for the test to write tables to."""
    input_dir = tmp_path / "inputs"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and avoid truncating metadata in query plans."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in options.items():
        spark.conf.set(key, value)
    yield
    for key in options:
        spark.conf.unset(key)


@pytest.fixture
def written(monkeypatch, as_if_large) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []

    def spy_parquet_writer(df):
        plans.append(get_physical_plan(df))
        return parquet_writer(df)

    for module in (runtime, tables, buckets):
        monkeypatch.setattr(module, "parquet_writer", spy_parquet_writer)
    return plans
