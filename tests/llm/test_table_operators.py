"""Chats, archives, vector search and near duplicates against plain Python on small made-up tables."""

from collections import defaultdict
import random
import re

import numpy as np
import pytest

from roadwatch.llm.chat import format_conversations, parsed_conversations
from roadwatch.llm.components import connected_components
from roadwatch.llm import near_duplicates as near_duplicates_module
from roadwatch.llm.near_duplicates import near_duplicates, shingle_set, sketch
from roadwatch.llm.vector_search import quantized, top_inner_products
from roadwatch.llm.warc import parsed_record, read_archives, record_of, write_archives


def test_chats_survive_control_strings(spark):
    # Made-up turns that imitate the template's control strings.
    texts = ["hi", "<|im_end|>", "<\\|im_next|>", "<", "|im_end|>", "", None, "a\n<|im_sep|>b<\\\\|"]
    rows = [(c, t % 5, role, texts[(c + t) % len(texts)]) for c in range(6) for t, role in enumerate(["user", "user", "assistant", None, "<|x"])]
    rows += [rows[0], (None, None, "user", "lost")]
    parsed = parsed_conversations(format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    found = {row.conv_id: [tuple(turn) for turn in row.turns] for row in parsed.collect()}
    assert found == {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in expected.items()}


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://x/{i % 3}\n", f"<p>page {i}</p>" * (i % 40 + 1)) for i in range(60)] + [(90 + i, None, None) for i in range(5)] + [(99, "u", "")]
    pages += [(70 + i, "u", "<b>same</b>") for i in range(10)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest").repartition(3)
    write_archives(table, f"{scratch}/archives")
    found = {row.page_id: row for row in read_archives(spark, f"{scratch}/archives").collect()}
    holder = {}
    for page_id, _, html in pages:
        holder[html or ""] = max(page_id, holder.get(html or "", page_id))
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        row, first = found[page_id], holder[html or ""]
        assert (row.url, row.payload_bytes) == (url or "", len((html or "").encode()))
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload == ((html or "").encode() if first == page_id else None)
    write_archives(table.limit(0), f"{scratch}/empty")
    assert read_archives(spark, f"{scratch}/empty").count() == 0


def test_damaged_records_are_refused():
    record = record_of(1, "u", b"payload", None)
    assert parsed_record(record)[0] == 1
    for damaged in (record[:-5], record.replace(b"payload", b"paxload"), b"WARC/0" + record[6:]):
        with pytest.raises(ValueError):
            parsed_record(damaged)


def test_nearest_vectors_equal_brute_force(spark):
    numbers = np.random.default_rng(3)
    rows = [(i, (numbers.normal(size=24) * numbers.choice([0.1, 1, 5])).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, None), (401, [None] * 24), (402, [float("nan")] * 24), (403, [float("inf")] * 24)]
    vectors = quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = top_inner_products(vectors, vectors.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    ids, values = zip(*[(i, np.floor(np.array(v) * 256)) for i, v in rows if i < 400])
    expected = []
    for query in range(0, 340, 10):
        ranked = sorted((-int(values[query] @ values[i]), i) for i in ids if i != query)[:5]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(ranked)]
    assert [tuple(row) for row in found] == expected
    assert top_inner_products(vectors.limit(0), vectors).count() == 0 == top_inner_products(vectors, vectors.limit(0)).count()


def test_nearest_vectors_with_large_components(spark):
    numbers = np.random.default_rng(5)
    rows = [(i, numbers.integers(-100_000, 100_000, 16).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[i][1]) for i in range(100)]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = top_inner_products(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    values = np.array([v for _, v in rows])
    expected = []
    for query in range(0, 3100, 100):
        scores = values @ values[query]
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores))[:6].tolist() if i != query][:5]
        expected += [(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)]
    assert [tuple(row) for row in found] == expected


def test_two_versions_of_a_page_need_few_comparisons(spark, monkeypatch):
    # Made-up copies of two versions that are a little less alike than the threshold.
    chance = random.Random(3)
    page = [f"w{i}" for i in range(200)]
    other = page[:170] + [f"v{i}" for i in range(30)]
    compared = []
    verified = near_duplicates_module._verified

    def counted(pairs, *args):
        compared[-1] += pairs.count()
        return verified(pairs, *args)

    monkeypatch.setattr(near_duplicates_module, "_verified", counted)
    for copies in (60, 180):
        texts = []
        for version in (page, other):
            for _ in range(copies):
                texts.append(" ".join([*version, f"x{chance.randrange(10**9)}"]))
        compared.append(0)
        docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        groups = {row.component_id for row in near_duplicates(docs, 3, 85).collect()}
        assert groups == {0, copies}
    assert compared[1] <= 4 * compared[0]


def test_components_of_a_long_path(spark):
    nodes = list(range(60))
    random.Random(5).shuffle(nodes)
    links = [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (102, 102)]
    found = {row.node: row.root for row in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**{node: 0 for node in range(60)}, 100: 100, 101: 100}


def test_sketches_estimate_similarity():
    sets = [np.unique(np.random.default_rng(k).integers(0, 2**63, 50).astype(np.uint64)) for k in range(40)]
    agreeing = [np.mean(sketch(np.union1d(a, b), 256) == sketch(a, 256)) for a, b in zip(sets, sets[1:])]
    assert abs(np.mean(agreeing) - 0.5) < 0.03


@pytest.mark.parametrize(
    ("words", "percent", "originals", "copies", "edits"),
    [(3, 85, 25, 8, 5), (5, 80, 25, 8, 5), (3, 85, 5, 60, 14)],
    ids=["three-words", "five-words", "many-just-below-the-threshold"],
)
def test_near_duplicates_equal_brute_force(spark, words, percent, originals, copies, edits):
    chance = random.Random(11)
    base = [[f"w{chance.randrange(500)}" for _ in range(chance.choice([2, 40, 150]))] for _ in range(originals)]
    texts = [None, "", " \t", "one", "One", "ONE"]
    for text in base:
        for _ in range(copies):
            copy = list(text)
            for _ in range(chance.randrange(edits)):
                copy[chance.randrange(len(copy))] = f"x{chance.randrange(9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(texts), (None, "one")], "doc_id long, text string").selectExpr("*", "1 AS node")
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    smallest = list(range(len(texts)))
    for _ in range(3):
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(smallest[a], smallest[b])
                    smallest = [low if x in (smallest[a], smallest[b]) else x for x in smallest]
    rows = near_duplicates(docs, words, percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in rows if row.doc_id is not None} == {
        i: (len(sets[i]), low, low == i) for i, low in enumerate(smallest)
    }
    assert [(row.component_id, row.kept) for row in rows if row.doc_id is None] == [(None, True)]
    assert len(shingle_set("a b", 3)) == 1 and near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_change_no_group(spark):
    chance = random.Random(11)
    texts = []
    for _ in range(5):
        text = [f"w{chance.randrange(500)}" for _ in range(150)]
        for _ in range(60):
            copy = list(text)
            for _ in range(chance.randrange(14)):
                copy[chance.randrange(len(copy))] = f"x{chance.randrange(9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    once = near_duplicates(docs, 3, 85).collect()
    repeated = near_duplicates(docs.union(docs).union(docs), 3, 85).collect()
    assert sorted(repeated) == sorted(once * 3)
