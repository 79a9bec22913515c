"""Line dedup, the Merkle manifest and the comparison of sources against plain Python on small made-up tables."""

from collections import Counter, defaultdict
from hashlib import sha256
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm.cuckoo import CuckooFilter
from roadwatch.llm.line_dedup import LineIndex, drop_repeated_lines
from roadwatch.llm.merkle import leaf_digest, merkle_manifest
from roadwatch.llm.source_audit import source_divergence


def test_cuckoo_filters_never_miss_and_forget_what_is_removed():
    keys = [sha256(str(i).encode()).digest()[:16] for i in range(60_000)]
    members = CuckooFilter()
    for start in range(0, 30_000, 7_000):
        members.add(keys[start : min(start + 7_000, 30_000)])
    assert members.contains(keys[:30_000]).all()
    assert members.contains(keys[30_000:]).mean() < 2e-3
    again = CuckooFilter(members.to_bytes())
    again.remove(keys[:20_000])
    assert again.contains(keys[20_000:30_000]).all() and again.contains(keys[:20_000]).mean() < 2e-3
    again.remove(keys[20_000:30_000])
    assert not any(table.any() for table in again.tables)
    again.add(keys[:1] * 20)
    assert again.contains(keys[:1]).all() and not CuckooFilter().contains(keys).any()


def without_repeated_lines(rows, indexed):
    """Plain Python: (id, text, lines, dropped lines) of ``rows``, given the documents of the index."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text, *_ in indexed:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    result = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        ids = [{i for i in holders[key(line)] if i is not None} for line in lines]
        left = [line for line, found in zip(lines, ids) if doc is None or len(key(line)) < 20 or len(found) < 3 or max(found) == doc]
        result.append((doc, None if text is None else "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(result, key=repr)


def made_up_documents():
    numbers = random.Random(4)
    lines = [f"line number {i} of the É collection" for i in range(30)] + ["short", "", "LINE number 3 of the É collection  ", "\tline number 3 of the É collection\r"]
    rows = [(i, "\n".join(numbers.choices(lines, k=numbers.randrange(1, 9))), "x") for i in range(60)]
    return [*rows, rows[5], (60, None, None), (61, "", "y"), (None, lines[3], "z"), (7, lines[4], "same id")]


def test_repeated_lines_are_dropped_and_come_back(spark, scratch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").withColumn("key", F.lit(1))
    index = LineIndex(spark, f"{scratch}/lines")

    def kept(docs):
        found = drop_repeated_lines(docs, LineIndex(spark, f"{scratch}/lines")).select("doc_id", "text", "n_lines", "n_dropped")
        return sorted(map(tuple, found.collect()), key=repr)

    index.insert(docs.where("doc_id < 20"))
    index.insert(docs)
    assert kept(docs) == without_repeated_lines(rows, rows)
    index.delete(docs.where("doc_id % 4 <> 1"))
    some = [row for row in rows if row[0] is not None and row[0] % 4 == 1]
    assert kept(docs.where("doc_id % 4 = 1")) == without_repeated_lines(some, some)
    index.insert(docs)
    assert kept(docs) == without_repeated_lines(rows, rows)
    assert drop_repeated_lines(docs, index).columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert kept(docs.limit(0)) == []


def test_line_index_of_no_documents(spark, scratch):
    index = LineIndex(spark, f"{scratch}/lines")
    docs = spark.createDataFrame([], "doc_id long, text string")
    index.insert(docs)
    assert drop_repeated_lines(docs, index).count() == 0


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, changed):
    """Plain Python: the manifest of (id, lang, text) rows, with ``changed`` giving the text to check."""
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def climb(nodes):
        """The top, and for each node its siblings as (left, right) on each level."""
        ways = [[] for _ in nodes]
        members = [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            for at, own in enumerate(members):
                left = nodes[at - 1] if at % 2 else ""
                right = nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else ""
                for i in own:
                    ways[i].append((left, right))
            members = [sum(members[at : at + 2], []) for at in range(0, len(nodes), 2)]
            nodes = [H(*nodes[at : at + 2]) for at in range(0, len(nodes), 2)]
        return nodes[0], ways

    trees = defaultdict(list)
    for doc, lang, text in rows:
        trees[lang].append((doc is not None, doc or 0, H(field(doc), field(text)), H(field(doc), field(changed(text)))))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {name: climb([leaf for *_, leaf, _ in sorted(trees[name])]) for name in names}
    root, upper = climb([tops[name][0] for name in names])
    result = []
    for name, above in zip(names, upper):
        for (known, doc, leaf, node), way in zip(sorted(trees[name]), tops[name][1]):
            for left, right in way + above:
                node = H(left, node, right)
            proof = H(*[left + right for left, right in way + above])
            result.append((doc if known else None, leaf, tops[name][0], root, proof, node, node == root))
    return sorted(result, key=repr)


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 3, "": 1, "de": 37, "en": 16, "fr": 5, "é": 2}
    rows = [(i * 7 % 101 - 3, lang, f"text {i}" * (i % 3) or None) for i in range(101) for lang in sizes if i < sizes[lang]]
    rows += [rows[-1], (None, "en", "without an id")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("place", F.lit("x")).repartition(5)
    altered = F.when(F.length("text") % 4 == 2, F.lit("altered")).otherwise(F.col("text"))
    leaves = leaf_digest(F.col("doc_id"), F.col("text")), leaf_digest(F.col("doc_id"), altered)
    found = merkle_manifest(docs, *leaves, siblings=True, block_levels=levels).collect()
    expected = plain_manifest(rows, lambda text: "altered" if text and len(text) % 4 == 2 else text)
    assert sorted((tuple(row)[:7] for row in found), key=repr) == expected
    assert {row.verified for row in found} == {True, False}
    for row in found:
        assert H(*[left + right for left, right in zip(row.left, row.right)]) == row.proof_sha256


def test_manifest_of_one_and_no_document(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    leaf = leaf_digest(F.col("doc_id"))
    row = merkle_manifest(docs, leaf).first()
    assert row.leaf == H("1:1") == row.root == row.folded_root and row.proof_sha256 == H("") and row.verified
    assert merkle_manifest(docs.limit(0), leaf).count() == 0


def plain_divergence(rows, min_documents, listed):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups[lang].add(source)
    result = []
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= min_documents]

        def shares(found):
            total = sum(found[term] for term in kept)
            return {term: 1 + 10**9 * (found[term] + 5) // (total + 5 * len(kept)) for term in kept}

        whole = shares(sum((counts[lang, source] for source in sources), Counter()))
        each = {source: shares(counts[lang, source]) for source in sources}
        for source in sources:
            pairs = [(-sum(abs(each[source][t] - each[other][t]) for t in kept), other) for other in sources if other != source]
            terms = [(whole[t] - each[source][t], t) for t in kept if counts[lang, source][t] and each[source][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda e: (e[0], e[1].encode()))[:listed])):
                found.sort(key=lambda e: (e[0], e[1].encode()))
                result += [(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(found)]
    return sorted(result)


def test_source_differences_equal_plain_sums(spark):
    numbers = np.random.default_rng(8)
    words = [*"abcdefghij", "É", "Été", "日本", "the", "The", "x1y"]
    rows = []
    for i in range(400):
        text = " ".join(numbers.choice(words, numbers.integers(0, 12), p=np.r_[[0.05] * 10, [0.1] * 4, [0.05] * 2]))
        rows.append((text, ["en", "de", None][i % 3], f"s{numbers.integers(0, 6)}"))
    rows += [(None, "en", "silent"), ("rare", "fr", "alone"), ("", "fr", None), ("- 1", "de", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(4)
    found = source_divergence(docs, min_documents=30, listed_terms=4).collect()
    assert sorted(map(tuple, found)) == plain_divergence(rows, 30, 4)
    assert source_divergence(docs.limit(0)).count() == 0
