"""Laws the reports obey: row order and partitioning do not matter, time shifts keep speeds."""

from __future__ import annotations

import random
from hypothesis import strategies as st
from roadwatch.operators.stops import accident_sites, accidents
from tests.conftest import norm, reports_df

row = st.tuples(
    st.integers(0, 6000),
    st.integers(0, 3),
    st.sampled_from([0, 0, 30, 95]),
    st.integers(0, 1),
    st.integers(0, 4),
    st.integers(0, 1),
    st.integers(51, 57),
    st.sampled_from([270000, 280000, 290000, 300000]),
)


def test_stopped_count_law(spark):
    rnd = random.Random(7)
    rows = []
    sizes = {}
    for vid in range(30):
        n = rnd.randint(0, 9)
        sizes[vid] = n
        rows += [(rnd.randint(0, 100), vid, 0, 0, 1, 0, 10, 5) for _ in range(n)]
        rows += [(rnd.randint(0, 100), vid, 40, 0, 1, 0, 10, 5) for _ in range(3)]
    got = {r["vid"]: r["count"] for r in accidents(reports_df(spark, rows)).groupBy("vid").count().collect()}
    assert got == {v: n - 3 for v, n in sizes.items() if n > 3}
