import os

import hypothesis
import pytest

from flintwork.operators import skew
from flintwork.session import build_session
from tests import awkward_tables
from tests.support import settings, write_tables

# Each example is a full table and triggers a Spark job, so use a few large examples.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the SparkSession shared by all tests. Failed tasks are retried once to mimic a cluster.

    The session time zone has daylight saving time and a fractional-hour offset; neither should affect results.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Otherwise every task would zero out memory pages far larger than the test tables.
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(awkward_tables.ROWS_BY_TABLE, [])
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: disable auto-broadcast joins and partition coalescing, and salt hot keys."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield
