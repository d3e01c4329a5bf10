"""Test session configuration, scratch directories and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from martwright import configure
from martwright.queries.calendars.periods import feed_normalized_times
from martwright.session import run_concurrently
from martwright.settings import Settings
from martwright.sources import scratch
from tests.support import assert_same_rows, get_shared_tables_dir, run_reference_sql


def fake_session(master, conf):
    """Return a SparkSession stub that records its checkpoint directory, since tests have no real cluster."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {scratch.CHECKPOINT_SETTING: "hdfs:///shared"})
    assert (
        scratch.get_shared_folder(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(fake_session(master, {}))


def test_local_mode_creates_and_reuses_scratch_dir():
    session = fake_session("local[2]", {})
    scratch_dir = scratch.get_shared_folder(session)
    assert (
        Path(scratch_dir).is_dir() and scratch.get_shared_folder(session) == scratch_dir
    )


def test_configure_preserves_caller_tuning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        configure(session).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )


def test_results_do_not_depend_on_session_time_zone(spark):
    session = spark.newSession()
    data_dir = get_shared_tables_dir("sf0.001")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_same_rows(
        feed_normalized_times(session, data_dir),
        run_reference_sql("feed_normalized_times", data_dir),
    )


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("owner")), range(20)
    )
    sc.setLocalProperty("owner", None)
    assert results == [(i, "nightly") for i in range(20)]


def test_settings_reject_unknown_source():
    with pytest.raises(ValueError, match="ordres"):
        Settings(file_patterns={"ordres": ".*"})
