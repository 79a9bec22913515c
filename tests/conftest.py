"""Shared fixtures: one local Spark session, the test-table folder, and row helpers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from roadwatch.functions.parsing import report_schema


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write scratch data under the shared checkpoint folder; give the tests their own.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def reports_df(spark, rows):
    """A position-report DataFrame from ``(time, vid, spd, xway, lane, dir, seg, pos)`` tuples."""
    return spark.createDataFrame(rows, report_schema())


def norm(rows, digits=9):
    """Rows as a sorted list of tuples, finite doubles rounded, for multiset comparison."""
    out = []
    for r in rows:
        out.append(tuple(round(x, digits) if isinstance(x, float) and math.isfinite(x) else x for x in r))
    return sorted(out, key=repr)


def shuffled_rows(df):
    """Runs ``df`` and returns how many rows its tasks wrote to each of its shuffles."""
    df.collect()
    found, nodes = [], [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "Exchange":
            found.append(node.metrics().get("shuffleRecordsWritten").get().value())
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
    return found
