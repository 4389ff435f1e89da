"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="rosewater-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rosewater-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def tasks_of(spark):
    """Runs a function and returns the numbers of tasks of the stages that it started."""

    def run(work) -> list[int]:
        group, sc = uuid.uuid4().hex, spark.sparkContext
        sc.setJobGroup(group, "counted")
        try:
            work()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        seen = sc.statusTracker()
        jobs = [seen.getJobInfo(j) for j in seen.getJobIdsForGroup(group)]
        stages = [seen.getStageInfo(s) for job in jobs if job for s in job.stageIds]
        return [stage.numTasks for stage in stages if stage]

    return run
