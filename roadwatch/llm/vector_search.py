"""Exact search for the largest inner products among integer vectors.

Each task goes through its vectors by descending length. A rotation by the singular vectors of a
sample puts most of every vector into its first components, so a short partial product and, by
Cauchy-Schwarz, the product of the remaining lengths bound the whole one. Only vectors whose bound
reaches a query's k-th best score so far are multiplied in full. The scores themselves are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadwatch.llm.common import column, staged

QUERIES_PER_PASS = 16_384  # compared in one scan of the vectors; more take further scans
SAMPLE = 4_096  # vectors that the rotation is fitted on, and longest vectors that give first scores
LEADING = 16  # rotated components in the partial product
CHUNK = 4_096

_FOUND = StructType([StructField(name, LongType()) for name in ("query_id", "vec_id", "score")])


def quantized(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``values``: each component times ``scale``, rounded down.

    Null vectors and those with a null, infinite or NaN component are left out, as are null ids.
    """
    usable = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(column(vec_id).cast("long").alias("vec_id"), column(vector).cast("array<double>").alias("raw"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("raw").isNotNull() & usable)
    return rows.select("vec_id", F.transform("raw", lambda x: F.floor(x * scale).cast("long")).alias("values"))


def _matrix(values: list, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(values), width))
    for row, value in zip(out, values):
        row[: len(value)] = value
    return out


class TopK:
    """The k best (score, smaller id first) vectors for each of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int, floor: np.ndarray):
        self.ids, self.queries, self.k = ids, queries, k
        self._rotation, self._floor = rotation, floor
        rotated = queries @ rotation
        self._leading = rotated[:, :LEADING]
        self._rest = np.linalg.norm(rotated[:, LEADING:], axis=1)
        self._lengths = np.linalg.norm(queries, axis=1)
        self.scores = np.full((k, len(ids)), -np.inf)
        self.found = np.full((k, len(ids)), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares some vectors with all queries."""
        needed = np.maximum(self.scores[-1], self._floor)
        lengths = np.linalg.norm(vectors, axis=1)
        slack = 1e-9 * (1 + lengths.max() * self._lengths.max())  # for rounding in the bounds
        if (lengths.max() * self._lengths + slack < needed).all():
            return
        rotated = vectors @ self._rotation
        bounds = rotated[:, :LEADING] @ self._leading.T
        bounds += np.linalg.norm(rotated[:, LEADING:], axis=1)[:, None] * self._rest
        useful = (bounds + slack >= needed).any(axis=1)
        ids, vectors = ids[useful], vectors[useful]
        if not len(ids):
            return
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id]
        scores = vectors @ self.queries.T  # integers below 2**53, so exact
        scores[ids[:, None] == self.ids] = -np.inf
        places = np.arange(len(ids))[:, None]
        if len(ids) > self.k and lengths.max() * self._lengths.max() * len(ids) < 2**52:
            # One number orders by score and then by smaller id, so equal scores need no special care.
            best = np.argpartition(places - scores * len(ids), self.k - 1, axis=0)[: self.k]
        else:
            best = np.lexsort((np.broadcast_to(places, scores.shape), -scores), axis=0)[: self.k]
        scores = np.concatenate([self.scores, np.take_along_axis(scores, best, axis=0)])
        found = np.concatenate([self.found, ids[best]])
        ranked = np.lexsort((found, -scores), axis=0)[: self.k]
        self.scores, self.found = np.take_along_axis(scores, ranked, axis=0), np.take_along_axis(found, ranked, axis=0)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, except the query's own id.

    Both tables hold ``vec_id`` and ``values`` (integers, as ``quantized`` gives them). Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller id, and there are fewer
    rows where there are fewer vectors. Vectors of unequal length are compared as if the shorter ended in
    zeros. Queries are a stated set: each pass compares ``QUERIES_PER_PASS`` of them with all vectors.
    Repeated ids count once per row. Either table may be empty.
    """
    spark = vectors.sparkSession
    squared = F.aggregate("values", F.lit(0).cast("long"), lambda total, x: total + x * x)
    table = staged(vectors.select("vec_id", "values", squared.alias("length"), F.size("values").alias("width")), "vectors")
    asked = staged(queries.select("vec_id", "values").dropDuplicates(["vec_id"]), "queries")
    width = table.agg(F.max("width")).first()[0] or 1
    width = max(width, asked.agg(F.max(F.size("values"))).first()[0] or 1)
    sample = table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    longest = table.orderBy(F.desc("length"), "vec_id").limit(SAMPLE).collect()
    fitted = _matrix([row["values"] for row in sample], width)
    rotation = np.linalg.svd(fitted.T @ fitted)[0]
    found = spark.createDataFrame([], _FOUND)
    passes = -(-asked.count() // QUERIES_PER_PASS)
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).collect()
        ids = np.array([row["vec_id"] for row in rows], np.int64)
        block = _matrix([row["values"] for row in rows], width)
        # What the longest vectors score is reached, so nothing below can be among the best.
        first = TopK(ids, block, rotation, k, np.full(len(ids), -np.inf))
        for at in range(0, len(longest), CHUNK // 4):
            part = longest[at : at + CHUNK // 4]
            first.add(np.array([row["vec_id"] for row in part], np.int64), _matrix([row["values"] for row in part], width))
        shared = spark.sparkContext.broadcast((ids, block, rotation, first.scores[-1]))
        ordered = table.sortWithinPartitions(F.desc("length")).select("vec_id", "values")
        found = found.unionByName(ordered.mapInArrow(_search(shared, k, width), _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(shared, k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block, rotation, floor = shared.value
        best = TopK(ids, block, rotation, k, floor)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                best.add(part.column(0).to_numpy(zero_copy_only=False), _matrix(_rows(part.column(1)), width))
        rank, query = np.nonzero(np.isfinite(best.scores))
        columns = [best.ids[query], best.found[rank, query], best.scores[rank, query].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns], names=_FOUND.names)

    return run


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    values, edges = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *lists.value_lengths().to_pylist()])
    return [values[a:b] for a, b in zip(edges, edges[1:])]
