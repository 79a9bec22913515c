"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch is filled in turns: every turn deals all shingles into bins by a new hash, and each bin keeps
the first and smallest value that reaches it. Later turns deal to one given bin at a time, so that
every coordinate is filled, however few shingles there are. Two sketches agree in a coordinate with the
probability of the sets' similarity, more tightly concentrated than with independent hashes.

Documents that agree in a whole band of coordinates are candidates. Links are confirmed on the
full shingle sets. A bucket isn't expanded into all its pairs: first its members are compared with one
of them. Buckets that this leaves unconnected are joined into families, whose members are compared by
how they differ from what most of the family have in common. Copies of one text differ in few
shingles, so this finds every further link without testing the many pairs that just miss the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
import xxhash

from roadwatch.llm.common import append_from_text, column, slices, staged
from roadwatch.llm.components import connected_components, relabelled

BANDS = 32
MISSED = 1e-4  # highest chance that two documents just at the threshold share no band

_golden = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.

    Words are separated by ASCII white space and compared without the case of A to Z. A text with
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        total = _mixed(total + hashes[k : k + count] + _golden)
    return np.unique(total)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates: the turn in which each bin was first reached, and the smallest value then."""
    filled = np.zeros(size, np.uint64)
    turn, width = 0, max(1, math.ceil(size * (math.log(size) + 2) / len(shingles)))
    missing = np.ones(size, bool)
    while missing.any():
        turns = np.arange(turn, min(turn + width, 2 * size), dtype=np.uint64)
        values = _mixed(shingles[None, :] + (turns[:, None] + np.uint64(1)) * _golden)
        bins = np.where(turns[:, None] < size, values % np.uint64(size), turns[:, None] - np.uint64(size))
        # Bin, turn and value in one number: the smallest of each bin is its coordinate.
        keys = np.sort((bins << np.uint64(52) | turns[:, None] << np.uint64(40) | values >> np.uint64(24)).ravel())
        reached, first = np.unique(keys >> np.uint64(52), return_index=True)
        new = missing[reached.astype(np.intp)]
        filled[reached[new].astype(np.intp)] = keys[first[new]]
        missing[reached.astype(np.intp)] = False
        turn += width
    return filled


def rows_per_band(threshold: float) -> int:
    """The most coordinates per band with which documents at the threshold are still found."""
    return max(r for r in range(1, 13) if r == 1 or (1 - threshold**r) ** BANDS <= MISSED)


def _sketched(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, ``node`` (a digest of the shingle set; null if it is empty) and ``bands``."""
    added = StructType(
        [StructField("n_shingles", LongType()), StructField("node", BinaryType()), StructField("bands", ArrayType(LongType()))]
    )
    rows = rows_per_band(threshold)

    def compute(texts: list) -> list[pa.Array]:
        counts, nodes, bands = [], [], []
        for text in texts:
            shingles = shingle_set(text, size)
            counts.append(len(shingles))
            nodes.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            if len(shingles):
                coordinates, total = sketch(shingles, BANDS * rows).reshape(BANDS, rows), np.arange(BANDS, dtype=np.uint64)
                for k in range(rows):
                    total = _mixed(total * _golden + coordinates[:, k])
                bands.append(total.view(np.int64))
            else:
                bands.append(np.zeros(0, np.int64))
        edges = pa.array(np.cumsum([0, *map(len, bands)]), pa.int32())
        values = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
        return [pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), pa.ListArray.from_arrays(edges, values)]

    return append_from_text(docs, "text", added, compute, keep_text=False)


def _full_sets(used: DataFrame, nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """One row per node in ``used`` with its shingles, made again from the texts; rows can share an id or a text."""
    ids = nodes.join(used, "node", "left_semi").select("doc_id")
    texts = docs.join(ids, "doc_id", "left_semi").select("text")
    schema = StructType([StructField("node", BinaryType()), StructField("shingles", ArrayType(LongType()))])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            found = [shingle_set(text, size) for text in batch.column(0).to_pylist()]
            digests = pa.array([xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in found], pa.binary())
            edges = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            values = pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
            yield pa.RecordBatch.from_arrays([digests, pa.ListArray.from_arrays(edges, values)], names=schema.names)

    return texts.mapInArrow(sets, schema).join(used, "node", "left_semi").dropDuplicates(["node"])


def _verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    one = full.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = full.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (value.values.to_numpy() for value in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")
    return joined.mapInArrow(similar, pairs.select("a", "b").schema).distinct()


def _differences(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``members`` (node, family) with how each differs from its family's core.

    The core is what more than half of the family have, so it is at most twice as large as their average set.
    ``apart`` holds the shingles that only the node or only the core has. Two nodes are linked exactly if
    their ``slack`` and 2 * (100 + percent) for each shingle that both have in ``apart`` add up to 0 or more.
    """
    sizes = staged(members.groupBy("family").agg(F.count(F.lit(1)).alias("size")), "family-sizes")
    sets = staged(members.join(sizes, "family").join(full, "node"), "family-sets")
    holders = sets.select("family", "size", F.explode("shingles").alias("shingle")).groupBy("family", "shingle")
    most = holders.agg(F.count(F.lit(1)).alias("holders"), F.first("size").alias("size")).where("2 * holders > size")
    cores = staged(most.groupBy("family").agg(F.collect_list("shingle").alias("core")), "cores")
    core = F.coalesce("core", F.array().cast("array<bigint>"))
    apart = F.concat(F.array_except("shingles", core), F.array_except(core, "shingles"))
    slack = (100 - percent) * F.size("shingles").cast("long") - (100 + percent) * F.size("apart")
    apart_rows = sets.join(cores, "family", "left").withColumn("apart", apart)
    return apart_rows.select("node", "family", "apart", slack.alias("slack"))


def _possible_links(different: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of unconnected family members that may be linked, and all that are.

    A pair has to share a number of shingles in ``apart`` that follows from its slack. With these in one
    order, the rarest first, the first shared one has to be followed by enough others on both sides.
    """
    weight = 2 * (100 + percent)
    shingles = different.select("family", "node", "slack", "best", F.size("apart").alias("length"), F.explode("apart").alias("shingle"))
    held = staged(shingles.groupBy("family", "shingle").agg(F.count(F.lit(1)).alias("holders")), "holders")
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "shingle"))
    placed = shingles.join(held, ["family", "shingle"]).withColumn("left", F.col("length") - place + 1)
    placed = relabelled(placed.where("holders > 1").withColumn("root", F.col("node")), roots, "root")
    placed = staged(placed.select("family", "shingle", "node", "slack", "best", "left", "root"), "placed-shingles")
    # Only a shingle that members of different groups hold can link them.
    groups = placed.groupBy("family", "shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    several = groups.where("low <> high").select("family", "shingle")
    placed = staged(placed.join(several, ["family", "shingle"], "left_semi"), "telling-shingles")
    # Of each pair, b is the one that is further from the core.
    a = placed.where(F.col("left") * weight >= -2 * F.col("slack")).alias("a")
    b = placed.where((F.col("slack") + F.col("best") < 0) & (F.col("left") * weight >= -(F.col("slack") + F.col("best")))).alias("b")
    enough = F.least("a.left", "b.left") * weight >= -(F.col("a.slack") + F.col("b.slack"))
    further = F.struct("a.slack", "a.node") > F.struct("b.slack", "b.node")
    same = (F.col("a.family") == F.col("b.family")) & (F.col("a.shingle") == F.col("b.shingle"))
    met = a.join(b, same & (F.col("a.root") != F.col("b.root")) & further & enough)
    return met.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _links(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """node and root for all nodes that are linked with another."""
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = buckets.select("node", F.xxhash64("band", "value").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("first"))
    buckets = staged(buckets.join(sizes.where("members > 1"), "bucket").select("bucket", "node", "first"), "buckets")
    full = staged(_full_sets(buckets.select("node").distinct(), nodes, docs, size), "shingle-sets")
    # First each node is compared with the first member of most of its buckets.
    votes = buckets.where("node <> first").groupBy("node", "first").agg(F.count(F.lit(1)).alias("votes"))
    pairs = votes.groupBy(F.col("node").alias("b")).agg(F.max_by("first", F.struct("votes", "first")).alias("a"))
    links = staged(_verified(pairs.select("a", "b"), full, percent), "links")
    roots = connected_components(links)
    # Buckets whose members are all connected have nothing left to find.
    held = relabelled(buckets.withColumn("root", F.col("node")), roots, "root")
    unconnected = held.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    buckets = staged(buckets.join(unconnected, "bucket", "left_semi"), "buckets")
    if buckets.isEmpty():
        return roots
    families = connected_components(buckets.select(F.col("first").alias("a"), F.col("node").alias("b")))
    different = staged(_differences(families.withColumnRenamed("root", "family"), full, percent), "differences")
    best = different.groupBy("family").agg(F.max("slack").alias("best"), F.max_by("node", F.struct("slack", "node")).alias("a"))
    different = different.join(staged(best, "best-members"), "family")
    # Members this close to the core are all linked with the closest one.
    close = different.where((F.col("slack") + F.col("best") >= 0) & (F.col("node") != F.col("a")))
    links = staged(links.union(close.select("a", F.col("node").alias("b"))), "links")
    possible = staged(_possible_links(different, connected_components(links), percent), "pairs")
    return connected_components(links.union(_verified(possible, full, percent)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents are linked when their sets of ``shingle_words``-word shingles are at least
    ``percent`` percent similar (Jaccard). Returns one row per row of ``docs``: doc_id, ``n_shingles``,
    ``component_id`` (the smallest id that can be reached over links, its own included) and ``kept``
    (it is that smallest one). Texts without words, null ones included, are linked with nothing. Rows that
    share an id stand or fall together with it; rows without an id are kept, with a null component.
    ``docs`` is read several times, so it should be a table or a checkpoint.
    """
    docs = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"))
    sketches = staged(_sketched(docs, shingle_words, percent / 100), "sketches")
    # Documents with equal sets are one node, so exact copies meet in no bucket.
    usable = sketches.where("node IS NOT NULL AND doc_id IS NOT NULL")
    nodes = usable.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")
    )
    nodes = staged(nodes, "nodes")
    roots = _links(nodes, docs, shingle_words, percent)
    # Ids are settled per distinct text. Both joins read plain tables, so Spark can split a large group in them.
    owners = relabelled(nodes.select("node", "doc_id", F.col("node").alias("root")), roots, "root")
    smallest = staged(owners.groupBy("root").agg(F.min("doc_id").alias("smallest")), "smallest-ids")
    owners = staged(owners.join(smallest, "root").select("node", "smallest"), "owners")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "node")
        .join(owners, "node", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
