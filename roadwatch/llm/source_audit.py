"""How the sources of a language differ in their use of words, source by source and term by term.

Documents are counted where they lie; only the counts are shuffled. Each term of a language is then a row
of the sources that use it, in the order of their names, with their counts. Adding up the differences of
every two sources over all terms would repeat the same work for every term with equal counts, so the
rows go into a frequent-pattern tree: those that begin alike share a path, and each node knows how many
terms pass it. What a pair of sources contributes is worked out once for a node and each of its ancestors.

That covers the terms both sources use. Where only one does, the number of terms for each count is enough,
and all other terms contribute the difference of two constants.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import column, staged

SCALE = 1_000_000_000  # shares are whole billionths, so that all sums are exact
COUNTS_IN_MEMORY = 300_000
NODES_IN_MEMORY = 1_000_000

# A to Z in lower case; all other ASCII characters but a to z separate terms.
_letters = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters and of anything beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_letters).split()


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, count`` and ``documents``, one row for each; nulls are empty texts.

    A source without any term has one row with an empty term.
    """
    names = [F.coalesce(column(name).cast("string"), F.lit("")).alias(new) for name, new in ((lang, "lang"), (source, "source"), (text, "text"))]
    schema = "lang string, source string, term string, count long, documents long"

    def batch_of(counts: dict, documents: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, documents[group][term]) for group, found in counts.items() for term, n in found.items()]
        langs, sources, terms, *numbers = zip(*rows)
        columns = [pa.array(langs), pa.array(sources), pa.array(terms, pa.binary()).cast(pa.string()), *map(pa.array, numbers)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for row in zip(*batch.columns):
                *group, value = (cell.as_py() for cell in row)
                terms, group = terms_of(value), tuple(group)
                counts[group].update(terms or [b""])
                documents[group].update(set(terms))
            if sum(map(len, counts.values())) > COUNTS_IN_MEMORY:
                yield batch_of(counts, documents)
                counts, documents = defaultdict(Counter), defaultdict(Counter)
        if counts:
            yield batch_of(counts, documents)

    found = docs.select(*names).mapInArrow(run, schema)
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the billionths of all counts that ``count`` makes up, each term counted 5 times more."""
    part = (count + 5).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + 5 * terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", part, whole) + 1


class PatternTree:
    """Rows of entries, each a source's number, its share of a term, and its share of terms it doesn't use."""

    def __init__(self):
        self._nodes: dict[tuple, int] = {}
        self._entries: list[tuple] = []
        self._parents: list[int] = []
        self._passing: list[int] = []

    def __len__(self) -> int:
        return len(self._entries)

    def insert(self, path: list[tuple], times: int) -> None:
        parent = -1
        for entry in path:
            node = self._nodes.setdefault((parent, entry), len(self._entries))
            if node == len(self._entries):
                self._entries.append(entry)
                self._parents.append(parent)
                self._passing.append(0)
            self._passing[node] += times
            parent = node

    def corrections(self) -> pd.DataFrame:
        """``a``, ``b`` and ``value``: what each two sources' common terms add to the sum of their single ones."""
        number, share, zero = np.array(self._entries, np.int64).reshape(-1, 3).T
        parents, passing = np.array(self._parents, np.int64), np.array(self._passing, np.int64)
        found, nodes, ancestors = [], np.arange(len(parents)), parents
        while len(nodes):
            nodes, ancestors = nodes[ancestors >= 0], ancestors[ancestors >= 0]
            own, other = (share[nodes], zero[nodes]), (share[ancestors], zero[ancestors])
            value = sum(
                sign * np.abs(own[i] - other[j]) for i, j, sign in ((0, 0, 1), (0, 1, -1), (1, 0, -1), (1, 1, 1))
            )
            pairs = pd.DataFrame({"a": number[ancestors], "b": number[nodes], "value": value * passing[nodes]})
            found.append(pairs.groupby(["a", "b"], as_index=False).sum())
            ancestors = parents[ancestors]
        return pd.concat(found).groupby(["a", "b"], as_index=False).sum()


def _common_terms(paths: DataFrame) -> DataFrame:
    """The corrections of all ``paths`` (lang, path and times), from trees that each task builds of its rows."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = defaultdict(PatternTree)
        for frame in frames:
            for lang, path, times in zip(frame["lang"], frame["path"], frame["times"]):
                trees[lang].insert([tuple(entry.values()) for entry in path], times)
            if sum(map(len, trees.values())) > NODES_IN_MEMORY:
                yield from (tree.corrections().assign(lang=lang) for lang, tree in trees.items())
                trees.clear()
        yield from (tree.corrections().assign(lang=lang) for lang, tree in trees.items())

    # Neighbours in order begin alike, so each task's trees share as much as they can.
    return paths.repartitionByRange("lang", "path").mapInPandas(run, "a long, b long, value long, lang string")


def source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    listed_terms: int = 50,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """``lang, source, part, item, value`` and ``rank``: how each source differs from others of its language.

    A language's terms are those that at least ``min_documents`` of its documents hold. A source's share of
    a term is in billionths, smoothed. For ``part`` pair, ``item`` is another source and ``value`` the
    difference of all shares between the two. For ``part`` term, ``item`` is a term that the source uses
    more than the language as a whole and ``value`` by how much; the first ``listed_terms`` are listed.
    Ranks count from 1, largest value first, ties in the order of the items' bytes.

    Null texts, languages and sources are empty ones. Every row is a document, repeated ones included. A
    source without terms takes part; without documents the result is empty. The result has a row for
    every two sources of a language, so it suits sources by the thousand, not one for each document.
    """
    counts = staged(count_terms(docs, text, lang, source), "term-counts")
    uses = F.collect_list(F.struct("source", "count")).alias("uses")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"), uses)
    kept = staged(kept.where(F.col("documents") >= min_documents), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("count").alias("lang_total"))
    single = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("uses"))
    totals = single.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    groups = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
    groups = staged(groups.withColumn("zero", _share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    shares = single.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "number",
        _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        "zero",
        _share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    shares = staged(shares, "shares")
    telling = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    telling = _ranked(telling.where("value > 0")).where(F.col("rank") <= listed_terms)
    return _ranked(_pairs(shares, groups)).unionByName(telling)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The difference between every two sources of a language, for both of them."""
    others = groups.select("lang", F.col("number").alias("other"), F.col("zero").alias("other_zero"))
    unused = F.abs(F.col("zero") - F.col("other_zero"))
    # All terms as if neither source used them, then those that one uses, then those that both do.
    none = groups.join(others, "lang").where("number < other").select("lang", F.col("number").alias("a"), F.col("other").alias("b"), (F.col("terms") * unused).alias("value"))
    alike = shares.groupBy("lang", "number", "zero", "share").agg(F.count(F.lit(1)).alias("times"))
    one = alike.join(others, "lang").where("number <> other").select(
        "lang",
        F.least("number", "other").alias("a"),
        F.greatest("number", "other").alias("b"),
        (F.col("times") * (F.abs(F.col("share") - F.col("other_zero")) - unused)).alias("value"),
    )
    path = F.array_sort(F.collect_list(F.struct("number", "share", "zero"))).alias("path")
    paths = shares.groupBy("lang", "term").agg(path).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("times"))
    summed = none.unionByName(one).unionByName(_common_terms(paths)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = summed.select("lang", "value", F.inline(F.array(*[F.struct(F.col(x).alias("number"), F.col(y).alias("other")) for x, y in ("ab", "ba")])))
    names = groups.select("lang", "number", "source")
    items = groups.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    found = both.join(names, ["lang", "number"]).join(items, ["lang", "other"])
    return found.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
