"""Finds benchmark items that leaked into documents.

A window of a document as long as an item gets a 64-bit SimHash of its five-word shingles. Item
fingerprints lie in a multi-index: a fingerprint within ``RADIUS`` bits of an item's differs from it
in at most ``RADIUS // BLOCKS`` bits in at least one of the blocks, so looking up each block finds all of them.
Candidates are then verified by the exact weighted similarity of the shingles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
import xxhash

from roadwatch.llm.common import CACHED_WORDS, column, slices

SHINGLE = 5
RADIUS = 20  # shingle sets of similarity 0.8 differ in 10 of 64 bits on average, in over 20 once in 5000
BLOCKS = 7
ITEMS_PER_PASS = 20_000  # the items that one scan of the documents compares; more take further scans

_not_word = re.compile(r"[\W_]+")


def words_of(text: str) -> list[str]:
    """The words that comparisons see: lower case, without punctuation."""
    return [word for raw in text.lower().split() if (word := _not_word.sub("", raw))]


class LeakIndex:
    """The benchmark items of one pass, ready to be compared with documents.

    ``total`` is the number of items in the whole benchmark, and ``shared`` has the hashes of the shingles
    that several of them hold, in order, and how many do. So an item's weights don't depend on its pass.
    """

    def __init__(self, items: list[tuple], threshold: float, total: int, shared: tuple[np.ndarray, np.ndarray]):
        self.threshold, self.items = threshold, []
        for item_id, text in items:
            if words := words_of(text or ""):
                self.items.append((item_id, words, Counter(self._shingles(words))))
        self._total, self._shared = total, shared
        self._weight = lru_cache(CACHED_WORDS)(self._weight_of)
        self.vocabulary = {word: i for i, word in enumerate(sorted({w for _, words, _ in self.items for w in words}))}
        self.word_number = lru_cache(CACHED_WORDS)(self._word_number)
        #: Where each shingle of the items stands: (item, words before it).
        self._places: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        self._blocks: list[dict[int, set[int]]] = [defaultdict(set) for _ in range(BLOCKS)]
        self.fingerprints = []
        for i, (_, words, shingles) in enumerate(self.items):
            for at, shingle in enumerate(self._shingles(words)):
                self._places[shingle].append((i, at))
            self.fingerprints.append(fingerprint := self.simhash(shingles))
            for block, value, width in self._split(fingerprint):
                for flips in range(RADIUS // BLOCKS + 1):
                    for bits in combinations(range(width), flips):
                        self._blocks[block][value ^ sum(1 << b for b in bits)].add(i)
        known = [[self.vocabulary[w] for w in shingle] for shingle in self._places if len(shingle) == SHINGLE]
        self._known = np.unique(self._mixed(np.array(known, np.int64).reshape(-1, SHINGLE).T))
        self._short = any(len(words) < SHINGLE for _, words, _ in self.items)

    @staticmethod
    def _shingles(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))]

    @staticmethod
    def _mixed(columns) -> np.ndarray:
        mixed = np.zeros(len(columns[0]), np.uint64)
        for numbers in columns:
            mixed = (mixed ^ numbers.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    @staticmethod
    def _split(fingerprint: int) -> Iterator[tuple[int, int, int]]:
        """(block, its bits, its width) for each block of a fingerprint."""
        edges = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
        for block, (low, high) in enumerate(zip(edges, edges[1:])):
            yield block, fingerprint >> low & (1 << high - low) - 1, high - low

    def _word_number(self, raw: str) -> int:
        """A word's place in the items' vocabulary, -1 if it isn't there, -2 if it is only punctuation."""
        word = _not_word.sub("", raw)
        return self.vocabulary.get(word, -1) if word else -2

    def _weight_of(self, shingle: tuple) -> float:
        """The rarer a shingle is in the benchmark, the more it weighs."""
        hashes, holders = self._shared
        hashed = np.uint64(_shingle_hash(shingle))
        at = np.searchsorted(hashes, hashed)
        return math.log(1 + self._total / (int(holders[at]) if at < len(hashes) and hashes[at] == hashed else 1))

    def simhash(self, shingles: Counter) -> int:
        votes = np.zeros(64)
        for shingle, n in shingles.items():
            hashed = np.array([_shingle_hash(shingle)], "<u8").view(np.uint8)
            votes += n * self._weight(shingle) * (2.0 * np.unpackbits(hashed, bitorder="little") - 1)
        return int(np.packbits(votes > 0, bitorder="little").view("<u8")[0])

    def similarity(self, a: Counter, b: Counter) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        both = sum(min(n, b[s]) * self._weight(s) for s, n in a.items() if s in b)
        return both / (sum(n * self._weight(s) for s, n in (a + b).items()) - both)

    def near(self, fingerprint: int) -> set[int]:
        """All items whose fingerprint differs in at most ``RADIUS`` bits."""
        found = set().union(*(self._blocks[block].get(value, ()) for block, value, _ in self._split(fingerprint)))
        return {i for i in found if (self.fingerprints[i] ^ fingerprint).bit_count() <= RADIUS}

    def leaks(self, text: str) -> dict[int, tuple[float, int]]:
        """For each leaked item: the best similarity of a window and the words before that window."""
        raw = text.lower().split()
        numbers = np.fromiter(map(self.word_number, raw), np.int64, len(raw))
        numbers = numbers[numbers != -2]
        if not len(numbers):
            return {}
        # A window without any shingle of the items has similarity 0 with all of them, so only
        # windows where a known shingle puts its item are worth a fingerprint.
        length = len(numbers)
        hits = np.zeros(0, np.int64)
        if length >= SHINGLE:
            five = [numbers[i : length - SHINGLE + 1 + i] for i in range(SHINGLE)]
            inside = np.flatnonzero(np.minimum.reduce(five) >= 0)
            if len(inside):
                mixed = self._mixed([numbers_at[inside] for numbers_at in five])
                nearest = np.minimum(np.searchsorted(self._known, mixed), len(self._known) - 1)
                hits = inside[self._known[nearest] == mixed]
        if not len(hits) and not (self._short or length < SHINGLE):
            return {}
        words = words_of(text)
        windows = set()
        for at in hits.tolist():
            for item, before in self._places.get(tuple(words[at : at + SHINGLE]), ()):
                size = len(self.items[item][1])
                windows.add((max(0, min(at - before, length - size)), size))
        if self._short:
            for shingle in (s for s in self._places if len(s) < SHINGLE):
                size = len(shingle)
                windows.update((at, size) for at in np.flatnonzero(numbers == self.vocabulary[shingle[0]]).tolist() if tuple(words[at : at + size]) == shingle)
        found: dict[int, tuple[float, int]] = {}
        for start, size in sorted(windows):
            shingles = Counter(self._shingles(words[start : start + size]))
            for item in self.near(self.simhash(shingles)):
                similarity = self.similarity(shingles, self.items[item][2])
                if similarity >= self.threshold and similarity > found.get(item, (0, 0))[0]:
                    found[item] = (similarity, start)
        return found


@lru_cache(1 << 16)
def _shingle_hash(shingle: tuple) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(shingle))


def _spread(items: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """How many distinct items have words, and the hashes of shingles in several items with their numbers of items."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[int | None] = []
            for text in batch.column(0).to_pylist():
                if words := words_of(text or ""):
                    hashed = {_shingle_hash(shingle) for shingle in LeakIndex._shingles(words)}
                    found += [None, *np.array([*hashed], np.uint64).view(np.int64).tolist()]  # the null counts the item
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["shingle"])

    shingles = items.distinct().select("text").mapInArrow(hashes, StructType([StructField("shingle", LongType())]))
    counts = shingles.groupBy("shingle").count().where("count > 1 OR shingle IS NULL").toArrow()
    own = counts.filter(counts["shingle"].is_null())["count"].to_pylist()
    several = counts.filter(counts["shingle"].is_valid())
    values, holders = several["shingle"].to_numpy().view(np.uint64), several["count"].to_numpy()
    order = np.argsort(values)
    return sum(own), (values[order], holders[order])


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: the document's id, the item's id, ``similarity`` (weighted, of five-word shingles, at
    least ``threshold``), ``first_word`` (words before the passage) and ``n_words``. Whole texts
    are searched; case and punctuation don't count. Items of fewer than five words must occur exactly.
    Null and empty texts, and items without words, match nothing. Repeated documents give repeated
    rows. The benchmark is a stated set of queries: it is compared in passes of ``ITEMS_PER_PASS`` items.
    """
    spark = docs.sparkSession
    source = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))
    items = benchmark.select(column(item_id).alias("item_id"), column(item_text).cast("string").alias("text"))
    schema = StructType(
        [
            StructField("doc_id", source.schema["doc_id"].dataType),
            StructField("item_id", items.schema["item_id"].dataType),
            StructField("similarity", DoubleType()),
            StructField("first_word", IntegerType()),
            StructField("n_words", IntegerType()),
        ]
    )
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    spread = spark.sparkContext.broadcast(_spread(items))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        rows = spark.sparkContext.broadcast([tuple(row) for row in part.distinct().collect()])
        leaks = source.mapInArrow(_search(rows, spread, threshold, schema), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(rows, spread, threshold: float, schema: StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LeakIndex(rows.value, threshold, *spread.value)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            at, found = [], []
            for i, value in enumerate(batch.column(1).to_pylist()):
                for item, (similarity, first) in index.leaks(value or "").items():
                    at.append(i)
                    found.append((index.items[item][0], similarity, first, len(index.items[item][1])))
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            types = (None, pa.float64(), pa.int32(), pa.int32())
            columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(types)]
            if found:
                yield pa.RecordBatch.from_arrays([ids, *columns], names=schema.names)

    return run
