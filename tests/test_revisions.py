"""Changes of the reports from slot to slot against plain Python, one slot at a time and all at once."""

from collections import Counter
import random

import duckdb
import pytest

from roadwatch.plans import catalog
from roadwatch.plans.revisions import take_in_slot
from tests import brute

SLOTS = ["0000", "0030", "0100", "2330"]


def reports_of(rows):
    """The three reports of position rows, counted."""
    found = Counter()
    for time, vid, spd, xway, _, direction, seg, _ in rows:
        if spd > 90:
            found["speed", time, time, vid, xway, seg, direction, None, spd, None] += 1
    for time1, time2, vid, xway, direction, speed in brute.avg_fines(rows):
        found["avg_speed", time1, time2, vid, xway, None, direction, None, None, speed] += 1
    for time1, time2, vid, xway, seg, direction, pos in brute.accidents(rows):
        found["accident", time1, time2, vid, xway, seg, direction, pos, None, None] += 1
    return found


def changes_of(deliveries):
    """Plain Python: the difference of the reports after each slot to those before."""
    before, rows, changes = Counter(), [], {}
    for slot in sorted(deliveries):
        rows = rows + deliveries[slot]
        now = reports_of(rows)
        changes |= {(slot, *row): now[row] - before[row] for row in now | before if now[row] != before[row]}
        before = now
    return changes


def counted(df):
    rows = [tuple(row) for row in df.collect()]
    found = {row[:-1]: row[-1] for row in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture
def deliveries():
    """Made-up trips and standstills of a few vehicles, dealt over the slots without regard to their times."""
    numbers = random.Random(6)
    rows = []
    for trip in range(12):
        start, speed = numbers.randrange(0, 4000), numbers.choice([25, 30, 40])
        for step, seg in enumerate([51, 52, 53, 54, 55, 56, 57]):
            rows.append((start + step * 5280 // speed, trip % 3, numbers.choice([60, 95]), 0, 1, 0, seg, seg * 5280 + numbers.randrange(9)))
    rows += [(numbers.randrange(0, 9000), numbers.randrange(2), 0, 0, 1, 1, 5, 26500) for _ in range(40)]
    rows += rows[-3:] + rows[:2]
    found = {slot: [] for slot in SLOTS}
    for row in rows:
        found[numbers.choice(SLOTS)].append(row)
    return found


def lines_of(spark, deliveries):
    lines = [(f"feed/xway00/{slot}-node1.csv", ",".join(map(str, row))) for slot, rows in deliveries.items() for row in rows]
    lines.append((f"feed/xway00/{SLOTS[1]}-node2.csv", "not a report"))
    rows = [(i, name, i, line) for i, (name, line) in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_changes_equal_plain_python(spark, deliveries, scratch):
    lines = lines_of(spark, deliveries)
    lines.write.parquet(f"{scratch}/report_lines.parquet")
    expected = changes_of(deliveries)
    assert any(change < 0 for change in expected.values())
    assert counted(catalog.report_revisions(spark, scratch)) == expected


def test_slots_taken_in_one_by_one(spark, deliveries, scratch):
    lines, expected = lines_of(spark, deliveries), changes_of(deliveries)
    for slot in SLOTS:
        arrived = lines.where(lines.file_name.contains(f"/{slot}-"))
        for _ in range(2 if slot == SLOTS[2] else 1):  # as after a failure
            found = counted(take_in_slot(spark, arrived, slot, f"{scratch}/history"))
        assert found == {row: change for row, change in expected.items() if row[0] == slot}
    assert spark.read.parquet(f"{scratch}/history/*/quarantine.parquet").count() == 1
    with pytest.raises(ValueError, match="taken in already"):
        take_in_slot(spark, lines, SLOTS[0], f"{scratch}/history")
