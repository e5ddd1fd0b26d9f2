import os
from pathlib import Path

import pytest
from pyspark import SparkConf

from rowloom import get_session
from rowloom.cluster.scratch import CHECKPOINT_DIR
from rowloom.limits import (
    BROADCAST_BYTES,
    BUCKET_ROWS,
    KEY_ROWS,
    SEGMENT_ENTRIES,
    SPLIT_BYTES,
    TILE_TERMS,
)
from tests import made_up_shop

pytest.register_assert_rewrite("tests.comparison")

LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    # Above this limit Spark evicts skipped stages first, even those of an action whose stages a test is counting.
    "spark.ui.retainedStages": "100000",
    # Avoids a fixed overhead per Python task, which adds up over thousands of small tasks.
    "spark.python.unix.domain.socket.enabled": "true",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("tests", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not SparkConf().contains(CHECKPOINT_DIR):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings or library limits for the duration of one test."""
    original_values = {}

    def set_conf(setting, value):
        key = getattr(setting, "key", setting)
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the limits so that small tables exercise the code paths for large, skewed data."""
    limits = {
        BROADCAST_BYTES: 100,
        KEY_ROWS: 20,
        SEGMENT_ENTRIES: 8,
        TILE_TERMS: 400,
        BUCKET_ROWS: 30,
        SPLIT_BYTES: 2000,
    }
    for limit, value in limits.items():
        configure(limit, value)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(request):
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def given_shop():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def skewed_shop(tmp_path_factory):
    return made_up_shop.write(
        tmp_path_factory.mktemp("skewed-shop"), made_up_shop.skewed_tables()
    )


@pytest.fixture
def skewed_shop_as_if_huge(skewed_shop, as_if_huge):
    return skewed_shop


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return made_up_shop.write(
        tmp_path_factory.mktemp("empty-shop"), made_up_shop.empty_tables()
    )


@pytest.fixture
def shop_dir(request):
    """Return the directory of the shop dataset that the test is parametrized with."""
    return request.getfixturevalue(request.param)
