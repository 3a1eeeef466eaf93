import os

import pytest

from stridelake.operators.joins import HOT_KEY_SETTING
from stridelake.session import build_session
from stridelake.sources.buckets import BUCKETS_SETTING
from stridelake.sources.store import Store

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        BUCKETS_SETTING: "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large():
    """Spark settings that force large-table query plans on small test data."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_SETTING: "20",
    }


@pytest.fixture(scope="session")
def session_with(spark):
    def create_session(settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def large(session_with, as_if_large):
    return session_with(as_if_large)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def store(spark):
    return Store.fresh(spark)
