"""Plain-Python versions of the reports, for comparing with the Spark jobs on small inputs."""

from __future__ import annotations

from collections import defaultdict

MPH = 2.2369


def trips(rows, first_seg=52, last_seg=56, gap=1000):
    """Zone trips: (vid, xway, dir, time1, time2, reports, min_pos, max_pos, segs)."""
    by_key = defaultdict(list)
    for t, v, _s, x, _l, d, sg, p in rows:
        if first_seg <= sg <= last_seg:
            by_key[(v, x, d)].append((t, sg, p))
    out = []
    for key, items in by_key.items():
        items.sort()
        current = [items[0]]
        for item in items[1:]:
            if item[0] - current[-1][0] > gap:
                out.append(_trip(key, current))
                current = []
            current.append(item)
        out.append(_trip(key, current))
    return out


def _trip(key, items):
    times = [t for t, _, _ in items]
    pos = [p for _, _, p in items]
    return (*key, min(times), max(times), len(items), min(pos), max(pos), {s for _, s, _ in items})


def speed(trip):
    """Average speed of a trip row from ``trips``: a float, inf, or None."""
    _v, _x, _d, t1, t2, _n, lo, hi, _segs = trip
    lo, hi = min(lo, 527999), max(hi, 0)
    if t2 != t1:
        return MPH * (hi - lo) / (t2 - t1)
    return float("inf") if hi > lo else None


def avg_fines(rows, first_seg=52, last_seg=56, limit=60, gap=1000):
    out = []
    for trip in trips(rows, first_seg, last_seg, gap):
        if len(trip[8]) == last_seg - first_seg + 1:
            s = speed(trip)
            if s is not None and s > limit:
                out.append((trip[3], trip[4], trip[0], trip[1], trip[2], s))
    return out


def accidents(rows, order=None, k=3):
    """Accident rows; ``order`` gives each row's sort key (time by default)."""
    by_spot = defaultdict(list)
    for i, r in enumerate(rows):
        t, v, s, x, _l, d, sg, p = r[:8]
        if s == 0:
            by_spot[(v, x, sg, d, p)].append(((order(i, r) if order else t), t))
    out = []
    for spot, items in by_spot.items():
        items.sort(key=lambda e: e[0])
        times = [t for _, t in items]
        for i in range(k, len(times)):
            out.append((times[i - k], times[i], *spot))
    return out
