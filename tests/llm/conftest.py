import pytest

_BATCH_ROWS_OPTION = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that small tables cross many batch boundaries."""
    spark.conf.set(_BATCH_ROWS_OPTION, "7")
    yield
    spark.conf.unset(_BATCH_ROWS_OPTION)
