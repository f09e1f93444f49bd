import os

import pytest

from mindgauge.operators import bounded
from mindgauge.session import build_session
from tests.builders import make_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "mindgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def larger_data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def dirty_dir(spark, data_dir, tmp_path_factory):
    """Write a copy of the smallest dataset with extra nulls, non-finite values and duplicates."""
    return write_tables(tmp_path_factory.mktemp("dirty"), **make_dirty_tables(data_dir))


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the group size limit so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(bounded, "MAX_GROUP_ROWS", 5)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(monkeypatch, configure, small_tasks):
    """Disable size-based broadcasts in addition to applying `small_tasks`."""
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
