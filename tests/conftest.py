"""Shared test fixtures. TEST_DATA_DIR is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from kerbline.catalog import reports
from kerbline.session import (
    BROADCAST_BYTES_CONF,
    IDS_PER_BUCKET_CONF,
    ROWS_PER_SPLIT_CONF,
    REPLAY_BATCHES_CONF,
    build_session,
)
from kerbline.storage.event_table import EventTable
from kerbline.storage.keyed import quarantine_table
from tests.awkward_data import write_edge_case_tables
from tests.support import collect_sorted_values, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A half-hour UTC offset and DST transitions expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.driver.memory": "6g",
    }
    session = build_session("kerbline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def huge_spark(spark):
    """Return a session that forces small tables through the large-scale code paths.

    Keys are divided into splits of 20 rows, broadcast joins are disabled, ids are stored in
    buckets of 100, and replays use one more batch than the default.
    """
    session = spark.newSession()
    session.conf.set(ROWS_PER_SPLIT_CONF, "20")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(IDS_PER_BUCKET_CONF, "100")
    session.conf.set(REPLAY_BATCHES_CONF, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def table(spark, tmp_path):
    """Return an event table that has not been created yet."""
    return EventTable(spark, tmp_path / "events")


@pytest.fixture
def quarantine(spark, tmp_path):
    return quarantine_table(spark, tmp_path / "quarantine")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a report on the given tables and collects sorted row tuples."""

    def run_report(name, **tables):
        result = reports()[name](
            spark, write_tables(tmp_path_factory.mktemp(name), **tables)
        )
        return collect_sorted_values(result, *result.columns)

    return run_report
