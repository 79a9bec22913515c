"""Plan shapes: filters and column pruning reach the scan, no Python in batch plans."""

from __future__ import annotations

import os

import pytest

from roadwatch.plans import catalog


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_speed_fines_is_a_pruned_pushed_scan(spark, folder):
    text = plan(catalog.speed_fines(spark, folder))
    assert "PushedFilters: [IsNotNull(spd), GreaterThan(spd,90)]" in text
    assert "ReadSchema: struct<time:int,vid:int,spd:int,xway:int,dir:int,seg:int>" in text
    assert "Exchange" not in text


def test_zone_filter_reaches_the_scan(spark, folder):
    text = plan(catalog.zone_trips(spark, folder))
    assert "GreaterThanOrEqual(seg,52)" in text and "LessThanOrEqual(seg,56)" in text
    assert "lane" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize(
    "name",
    [
        "speed_fines",
        "zone_trips",
        "avg_speed_fines",
        "avg_speed_fines_by_zone",
        "accidents",
        "accident_sites",
        "vehicle_violation_summary",
        "duplicate_reports",
        "clean_report_lines",
        "report_file_summary",
        "late_zone_reports",
        "accidents_arrival_order",
    ],
)
def test_no_python_in_batch_plans(spark, folder, name):
    text = plan(getattr(catalog, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, name


def test_trip_aggregation_is_partial_before_its_first_shuffle(spark, folder):
    text = plan(catalog.zone_trips(spark, folder))
    bottom = text[text.rindex("Exchange") :]
    assert "partial_count" in bottom and "partial_bit_or" in bottom


def test_accidents_count_copies_before_shuffling(spark, folder):
    text = plan(catalog.accidents(spark, folder))
    bottom = text[text.rindex("Exchange") :]
    assert "partial_count" in bottom


def test_zone_table_is_broadcast(spark, folder):
    text = plan(catalog.avg_speed_fines_by_zone(spark, folder))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text


@pytest.mark.parametrize(
    "name",
    [
        "zone_trips",
        "avg_speed_fines",
        "avg_speed_fines_by_zone",
        "accidents",
        "stop_windows",
        "accident_sites",
        "vehicle_violation_summary",
        "vehicle_trip_counts",
        "duplicate_reports",
        "report_file_summary",
        "speed_fines_by_segment_hour",
        "distinct_vehicles_per_segment_approx",
        "trip_speed_quantiles_approx",
        "accidents_arrival_order",
    ],
)
def test_no_single_partition_exchange(spark, folder, name):
    text = plan(getattr(catalog, name)(spark, folder))
    assert "SinglePartition" not in text, name


@pytest.mark.parametrize("name", ["accidents", "stop_windows"])
def test_shared_branches_reuse_their_shuffle(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString(), name
