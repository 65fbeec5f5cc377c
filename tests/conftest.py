"""Shared fixtures, including a session-scoped SparkSession and a fresh lakehouse per test."""

from functools import partial
from unittest.mock import patch

import pytest

from tests import archives
from wardlake.layers.lakehouse import Lakehouse
from wardlake.session import create_local_session
from wardlake.sources.files import FileSystem


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry failed tasks once to mimic task retries on a cluster.
        "spark.master": "local[8,2]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC and with DST, because results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:ReservedCodeCacheSize=512m",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, f"{tmp_path}/lake")


@pytest.fixture
def wide_spark(spark):
    """Return a session that mimics large-table query plans: many shuffle partitions and no automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def awkward_archive(spark, tmp_path_factory):
    return archives.write(
        tmp_path_factory.mktemp("awkward"), archives.generate_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def empty_archive(spark, tmp_path_factory):
    return archives.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_before_publishing():
    """Within ``with stop_before_publishing(table)``, fail a job after it writes the table's rows but before it commits."""
    return partial(_patch_publish_failure, published=False)


@pytest.fixture
def stop_after_publishing():
    """Like ``stop_before_publishing``, but fail after the commit point, while files are still being moved."""
    return partial(_patch_publish_failure, published=True)


def _patch_publish_failure(table, published):
    original_publish = FileSystem.publish
    layer, _, table_name = table.rpartition("/")
    commit_paths = (f"{layer}/_loads/{table_name}/pending", f"{table}/stream_id=")
    pending_paths = []

    def publish_or_fail(fs, source, target):
        is_commit = not pending_paths and any(path in target for path in commit_paths)
        if is_commit and not published:
            raise InterruptedError(target)
        original_publish(fs, source, target)
        if is_commit and target.endswith("/pending"):
            pending_paths.append(target)
        elif is_commit or (pending_paths and pending_paths[0] in source + target):
            raise InterruptedError(target)

    return patch.object(FileSystem, "publish", publish_or_fail)
