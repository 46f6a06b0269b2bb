"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from functools import cache

import pytest

from rosterloom.operators.skew import ROWS_PER_SLICE_SETTING
from rosterloom.session import build_session
from rosterloom.workspace import session_settings
from tests.support import awkward, unpacked

# Tuned for thousands of tiny test jobs, which generate a lot of code but little live heap data.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

# Lower the hot-key threshold to a few rows, disable automatic broadcast joins and AQE partition
# coalescing, reject implicit cross joins, and use a session time zone far from UTC.
STRESS_SETTINGS = {
    ROWS_PER_SLICE_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}

# Session settings for each dataset fixture: typical data, edge cases and empty tables.
FOLDER_SETTINGS = {"medium_dir": {}, "awkward_dir": STRESS_SETTINGS, "empty_dir": {}}


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def hostile_session(spark):
    with session_settings(spark, STRESS_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def medium_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"), row_count=600)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), row_count=0)


@pytest.fixture(params=FOLDER_SETTINGS)
def data_dir(request, spark):
    with session_settings(spark, FOLDER_SETTINGS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def with_unpacked(spark, tmp_path_factory):
    """Return a cached function that mirrors a data folder, adding parsed workbook data for SQL."""
    return cache(
        lambda source_dir: unpacked.write_folder(
            spark, source_dir, tmp_path_factory.mktemp("sql")
        )
    )
