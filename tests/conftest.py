"""Shared fixtures for the Spark session, input data directories and trained model."""

import os

import pytest

from changescore.model.forest import ChurnModel
from changescore.operators.ordered import MIN_CHUNK_ROWS_SETTING
from changescore.session import build_session, default_settings
from changescore.sources.tables import read_table

pytest.register_assert_rewrite("tests.compare")

_JVM_OPTIONS = "-Xms3g -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Tests that count input rows read stage metrics, so stages must not be evicted.
        "spark.ui.retainedStages": "100000",
        # Use an unusual session time zone to verify that results are always in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("changescore-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_chunks(spark):
    """Treat a few dozen rows as a hot key so that small tests exercise skew handling."""
    with default_settings(spark, {MIN_CHUNK_ROWS_SETTING: "10"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, at a scale factor large enough to train a good model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model(spark, sample_dir):
    """Train a churn model on the sample training table."""
    return ChurnModel.train(read_table(spark, sample_dir, "churn_train"))


@pytest.fixture(scope="session")
def model_dir(spark, model, tmp_path_factory):
    """Save `model` to a temporary directory and return its path."""
    path = str(tmp_path_factory.mktemp("model"))
    model.save(spark, path)
    return path
