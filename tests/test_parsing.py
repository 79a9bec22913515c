"""The strict line rule, the clean/quarantine split and the strict ingest."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadwatch.functions.parsing import line_is_valid
from roadwatch.sources.report_lines import (
    clean_report_lines,
    ingest_report_lines,
    quarantine_report_lines,
    split_report_lines,
)

# Lines made up for the test, with whether the strict rule accepts them.
CASES = [
    ("1,2,95,4,5,6,7,8", True),
    ("+1,-2,095,4,5,6,7,8", True),
    ("1,2,95,4,5,6,7,8,x", True),
    ("1,2,95,4,5,6,7,8,diag=1;ok=2", True),
    ("1,2,95", False),
    ("1,2,95,4,,6,7,8", False),
    ("1, 2,95,4,5,6,7,8", False),
    ("1,2,95,4,x,6,7,8", False),
    ("2147483648,2,95,4,5,6,7,8", False),
    ("-2147483648,2,95,4,5,6,7,8", True),
    ("2147483647,2,95,4,5,6,7,8", True),
    ('"1",2,95,4,5,6,7,8', False),
    ("1,2,95.0,4,5,6,7,8", False),
    ("time,vid,spd,xway,lane,dir,seg,pos", False),
    ("", False),
    ("1,2,95,4,5,6,7,8\r", False),
    ("﻿1,2,95,4,5,6,7,8", False),
    ("1,2,95,4,5,6,7,\t8", False),
    ("1;2;95;4;5;6;7;8", False),
    ("1,2,NA,4,5,6,7,8", False),
    ("1,2,95,4,5,6,7", False),
    ("1,2,95,4,5,6,7,8,", True),
    ("1,2,95,4,5,6,7,99999999999", False),
    ("1,2,95,4,5,6,7,8\n", False),
    ("١,2,95,4,5,6,7,8", False),
    ("-2147483649,2,95,4,5,6,7,8", False),
    ("+2147483647,2,95,4,5,6,7,8", True),
    ("0000000000002147483647,2,95,4,5,6,7,8", True),
    ("0000000000002147483648,2,95,4,5,6,7,8", False),
    ("-0000002147483648,2,95,4,5,6,7,8", True),
    ("+-1,2,95,4,5,6,7,8", False),
    ("--1,2,95,4,5,6,7,8", False),
    ("+0,-0,0,0,0,0,0,0", True),
    ("1,2,95,4,5,6,7,1999999999", True),
    ("1,2,95,4,5,6,7,3000000000", False),
    ("1,2,95,4,5,6,7,8 ", False),
    (" 1,2,95,4,5,6,7,8", False),
]


def lines_df(spark, texts):
    rows = [(i, f"feed/f{i % 3}.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_rule_on_each_case(spark):
    df = lines_df(spark, [t for t, _ in CASES])
    got = {r["line_id"]: r["ok"] for r in df.select("line_id", line_is_valid(F.col("line")).alias("ok")).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] is expected, repr(text)


def test_parsed_values_follow_the_rule(spark):
    df = lines_df(spark, [t for t, ok in CASES if ok])
    for row in clean_report_lines(df).collect():
        text = [t for t, ok in CASES if ok][row["line_id"]]
        assert tuple(row)[3:] == tuple(int(v) for v in text.split(",")[:8])


def test_null_line_is_invalid(spark):
    df = spark.createDataFrame([(1, "f", 1, None)], "line_id bigint, file_name string, line_no int, line string")
    assert df.select(line_is_valid(F.col("line")).alias("ok")).first()["ok"] is False


def test_clean_and_quarantine_partition_the_lines(spark):
    df = lines_df(spark, [t for t, _ in CASES])
    clean, bad = split_report_lines(df)
    clean_ids = {r["line_id"] for r in clean.collect()}
    bad_ids = {r["line_id"] for r in bad.collect()}
    assert clean_ids.isdisjoint(bad_ids)
    assert clean_ids | bad_ids == set(range(len(CASES)))
    assert clean_ids == {i for i, (_, ok) in enumerate(CASES) if ok}


def test_clean_values_and_quarantine_unchanged(spark):
    df = lines_df(spark, ["+1,-2,095,4,5,6,7,8,tail", "1, 2,95,4,5,6,7,8"])
    row = clean_report_lines(df).first()
    assert tuple(row)[3:] == (1, -2, 95, 4, 5, 6, 7, 8)
    bad = quarantine_report_lines(df).first()
    assert bad["line"] == "1, 2,95,4,5,6,7,8" and bad["line_no"] == 2


def test_strict_ingest_accepts_valid_input(spark):
    df = lines_df(spark, ["1,2,95,4,5,6,7,8", "+3,4,0,1,1,0,52,275000,extra"])
    rows = sorted(tuple(r) for r in ingest_report_lines(df).collect())
    assert rows == [(0, 1, 2, 95, 4, 5, 6, 7, 8), (1, 3, 4, 0, 1, 1, 0, 52, 275000)]


@pytest.mark.parametrize("bad", ["1,2,95,4,x,6,7,8", "", "1,2,95,4,5,6,7,8\r"])
def test_strict_ingest_fails_whatever_is_kept(spark, bad):
    df = lines_df(spark, ["1,2,95,4,5,6,7,8", bad])
    strict = ingest_report_lines(df)
    for action in (lambda: strict.count(), lambda: strict.select("spd").collect(), lambda: strict.select("line_id").collect()):
        with pytest.raises(PySparkException):
            action()
