"""The replay of deliveries against a plain-Python model that keeps a stream's state slot by slot."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from roadwatch.operators.replay import replayed_avg_speed_fines
from roadwatch.plans import catalog
from roadwatch.sources.report_lines import clean_report_lines, file_slot
from roadwatch.sources.tables import read_report_lines
from tests.conftest import norm

GAP, LATENESS = 1000, 1


def model(rows):
    """Fines of a stream fed slot by slot: late rows dropped, trips closed behind the watermark.

    ``rows`` are (slot, time, vid, xway, dir, seg, pos) within the zone.
    """
    slots = {}
    for slot, *r in rows:
        slots.setdefault(-1 if slot is None else slot, []).append(tuple(r))
    watermark, state, closed = None, {}, []
    for s in sorted(slots):
        for t, vid, xway, dir_, seg, pos in slots[s]:
            if watermark is not None and t + GAP <= watermark:
                continue
            trips = state.setdefault((vid, xway, dir_), []) + [{"t1": t, "t2": t, "lo": pos, "hi": pos, "segs": {seg}}]
            trips.sort(key=lambda e: e["t1"])
            merged = []
            for e in trips:
                if merged and e["t1"] <= merged[-1]["t2"] + GAP:
                    m = merged[-1]
                    m["t2"], m["lo"], m["hi"] = max(m["t2"], e["t2"]), min(m["lo"], e["lo"]), max(m["hi"], e["hi"])
                    m["segs"] |= e["segs"]
                else:
                    merged.append(e)
            state[(vid, xway, dir_)] = merged
        top = max(t for t, *_ in slots[s]) - LATENESS
        watermark = top if watermark is None else max(watermark, top)
        for key, trips in state.items():
            closed += [(key, e) for e in trips if e["t2"] + GAP <= watermark]
            state[key] = [e for e in trips if e["t2"] + GAP > watermark]
    closed += [(key, e) for key, trips in state.items() for e in trips]
    fines = []
    for (vid, xway, dir_), e in closed:
        lo, hi = min(e["lo"], 527999), max(e["hi"], 0)
        if len(e["segs"]) < 5:
            continue
        speed = 2.2369 * (hi - lo) / (e["t2"] - e["t1"]) if e["t2"] != e["t1"] else (float("inf") if hi > lo else None)
        if speed is not None and speed > 60:
            fines.append((e["t1"], e["t2"], vid, xway, dir_, speed))
    return norm(fines)


COLUMNS = ["slot", "time", "vid", "xway", "dir", "seg", "pos"]


def test_given_deliveries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = clean_report_lines(read_report_lines(spark, f"{folder}/report_lines.parquet"))
    zone = lines.where("seg BETWEEN 52 AND 56").withColumn("slot", file_slot(F.col("file_name")))
    expected = model([tuple(r) for r in zone.select(*COLUMNS).collect()])
    assert expected and norm(catalog.file_replay_avg_speed_fines(spark, folder).collect()) == expected


def test_late_deliveries_cut_trips_and_lose_reports(spark):
    fast, at_once = 0, 0
    for seed in range(6):
        rng = random.Random(seed)
        rows = []
        for _ in range(4000):
            time = rng.randrange(-3000, 15_000)
            slot = max(0, time // 1800 + rng.choice([0, 0, 0, 0, 1, 1, 2]))
            seg = rng.randrange(52, 57)
            rows.append((rng.choice([None, slot, slot, slot]) if seed == 5 else slot, time, rng.randrange(60), 0, 0, seg, seg * 5280 * rng.choice([1, 1, 9])))
        reports = spark.createDataFrame(rows, "slot int, time int, vid int, xway int, dir int, seg int, pos int")
        expected = model(rows)
        for bucket in (700, 3600):
            assert norm(replayed_avg_speed_fines(reports, bucket_seconds=bucket).collect()) == expected
        fast += len(expected)
        at_once += expected != model([(0, *r[1:]) for r in rows])
    assert fast > 100 and at_once == 6  # the order of deliveries matters in these rows


def test_no_reports(spark):
    reports = spark.createDataFrame([], "slot int, time int, vid int, xway int, dir int, seg int, pos int")
    assert replayed_avg_speed_fines(reports).collect() == []
