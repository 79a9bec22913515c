"""Removes lines that many documents repeat, with an index that documents can enter and leave again.

A line is compared by its key: white space at both ends and the case of A to Z don't count. The index
holds one exact reference for each document and line, and for each shard of the keys a cuckoo filter of
the lines that are repeated often enough to be dropped. Lines of arriving documents are looked up in the
filters first; only what those let through is counted exactly. Taking documents out cancels their
references, and lines that are no longer repeated leave the filters, so the index is then as if the
documents had never been in it.

Keys travel as 16 bytes of SHA-256. Only references are ever grouped by line, and always counted before
they are shuffled; no task receives all documents of a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from roadwatch.llm.common import column, staged
from roadwatch.llm.cuckoo import CuckooFilter
from roadwatch.plans.fs import exists

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1 << 14
COMMON_LINES = 10_000  # lines with a larger share of all references than 1 in so many are joined apart
REFERENCES_PER_BATCH = 50_000

_filters = "shard int, tables array<binary>"


def line_key(line: str, min_length: int) -> bytes | None:
    """What a line is compared by; None for lines that are too short to be dropped."""
    line = line.strip(WHITE_SPACE)
    if len(line) < min_length:
        return None
    return sha256(line.encode("utf-8", "surrogatepass").lower()).digest()[:16]  # bytes.lower() changes A to Z only


def _references(docs: DataFrame, doc_id: str, text: str, min_length: int) -> DataFrame:
    """``doc_id`` and ``key`` for each different line of each document; rows without an id have none."""
    source = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text")).dropna()
    schema = StructType([source.schema["doc_id"], StructField("key", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, value in enumerate(batch.column(1)):
                found = {line_key(line, min_length) for line in value.as_py().split("\n")} - {None}
                rows += [row] * len(found)
                keys += found
                if len(keys) >= REFERENCES_PER_BATCH or row + 1 == batch.num_rows:
                    ids = batch.column(0).take(pa.array(rows, pa.int64()))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary())], names=["doc_id", "key"])
                    rows, keys = [], []

    return source.mapInArrow(run, schema)


class LineIndex:
    """The lines of a changing set of documents, kept in ``folder``.

    Every change is written beside the earlier ones and counts once it is listed in the table of changes.
    One that failed half-way leaves the index as it was.
    ``min_length`` (code points) and ``min_documents`` say which repeated lines are dropped; an index
    must be opened with the values it was made with.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = 20, min_documents: int = 3):
        if min_length < 0 or min_documents < 1:
            raise ValueError("min_length must not be negative, and min_documents must be positive")
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_length, self.min_documents = min_length, min_documents

    def _changes(self) -> list[dict]:
        """The completed changes in order: where they lie, and how many shards the filters have."""
        log = f"{self.folder}/changes"
        if not exists(self.spark, log):
            return []
        return [row.asDict() for row in self.spark.read.parquet(log).orderBy("number").collect()]

    def references(self) -> DataFrame | None:
        """``key`` and ``doc_id`` of every line and document that the index holds; None if it is new."""
        changes = self._changes()
        if not changes:
            return None
        logged = self.spark.read.parquet(*[f"{self.folder}/{change['name']}/references" for change in changes])
        held = logged.groupBy("key", "doc_id").agg(F.sum("change").alias("change"))
        return held.where("change > 0").select("key", "doc_id")

    def insert(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Adds documents. Lines that a document has in the index already aren't counted again."""
        added = _references(docs, doc_id, text, self.min_length).distinct()
        held = self.references()
        self._change(added if held is None else added.join(held, ["key", "doc_id"], "left_anti"), 1)

    def delete(self, docs: DataFrame, doc_id: str = "doc_id") -> None:
        """Takes documents out again, by their ids. Ids that the index doesn't hold are ignored."""
        held = self.references()
        if held is not None:
            self._change(held.join(docs.select(column(doc_id).alias("doc_id")), "doc_id", "left_semi"), -1)

    def _change(self, references: DataFrame, change: int) -> None:
        earlier, name = self._changes(), f"change-{uuid.uuid4().hex}"
        held, folder = self.references(), f"{self.folder}/{name}"
        references.select("key", "doc_id", F.lit(change).alias("change")).write.parquet(f"{folder}/references")
        written = self.spark.read.parquet(f"{folder}/references")
        delta = written.groupBy("key").agg(F.sum("change").alias("delta"))
        if held is None:
            counts = delta.select("key", "delta", F.lit(0).alias("before"))
        else:
            before = held.groupBy("key").agg(F.count(F.lit(1)).alias("before"))
            counts = delta.join(before, "key", "left").select("key", "delta", F.coalesce("before", F.lit(0)).alias("before"))
        shards = earlier[-1]["shards"] if earlier else written.count() // KEYS_PER_SHARD + 1
        was, now = F.col("before") >= self.min_documents, F.col("before") + F.col("delta") >= self.min_documents
        crossed = counts.where(was != now).select(_shard(shards).alias("shard"), "key", now.alias("added"))
        self._filters(earlier, shards).groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(
            _updated, _filters
        ).write.parquet(f"{folder}/filters")
        entry = self.spark.createDataFrame([(len(earlier), name, shards)], "number int, name string, shards long")
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/changes")

    def _filters(self, changes: list[dict], shards: int) -> DataFrame:
        if changes:
            return self.spark.read.parquet(f"{self.folder}/{changes[-1]['name']}/filters")
        none = F.array().cast("array<binary>")
        return self.spark.range(shards).select(F.col("id").cast("int").alias("shard"), none.alias("tables"))

    def repeated(self, keys: DataFrame) -> DataFrame:
        """Of ``keys``, those repeated often enough: ``key``, ``documents`` and the largest id, ``last_id``."""
        changes, held = self._changes(), self.references()
        if held is None:
            raise ValueError("the index holds no documents")
        shards = changes[-1]["shards"]
        asked = keys.select(_shard(shards).alias("shard"), "key").distinct()
        likely = self._filters(changes, shards).groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(
            _likely, "key binary"
        )
        counts = held.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))
        return counts.where(F.col("documents") >= self.min_documents).join(likely, "key", "left_semi")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _updated(shard: tuple, filters: pd.DataFrame, crossed: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after lines became repeated or stopped being so."""
    members = CuckooFilter(_tables(filters))
    members.remove(crossed["key"][~crossed["added"].astype(bool)].tolist())
    members.add(crossed["key"][crossed["added"].astype(bool)].tolist())
    return pd.DataFrame({"shard": [shard[0]], "tables": [members.to_bytes()]})


def _likely(filters: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """The keys that a shard's filter lets through."""
    return asked.loc[CuckooFilter(_tables(filters)).contains(asked["key"].tolist()), ["key"]]


def _tables(filters: pd.DataFrame) -> list[bytes]:
    return list(filters["tables"].iloc[0]) if len(filters) else []


def drop_repeated_lines(docs: DataFrame, index: LineIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that the index finds repeated, and ``n_lines`` and ``n_dropped``.

    A repeated line stays in the document with the largest id that holds it, as often as it stands
    there. Texts are split at line feeds, and what stays is joined by them. A null text stays null and
    counts as one empty line; a document without an id keeps all its lines. Rows that repeat an id are
    one document to the index, and each keeps its own text. Columns named like the added ones are replaced.
    """
    references = staged(_references(docs, doc_id, text, index.min_length), "line-references")
    repeated = staged(index.repeated(references.select("key")), "repeated-lines")
    # At most COMMON_LINES lines have such a share, so those are few; no other line has many references.
    total = repeated.agg(F.sum("documents")).first()[0] or 0
    common = F.col("documents") * COMMON_LINES > total
    apart = F.broadcast(repeated.where(common).select("key", "last_id"))
    found = references.join(apart, "key").unionByName(
        references.join(apart, "key", "left_anti").join(repeated.where(~common).select("key", "last_id"), "key")
    )
    dropped = found.where("doc_id <> last_id").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    return _without_lines(docs, dropped, doc_id, text, index.min_length)


def _without_lines(docs: DataFrame, dropped: DataFrame, doc_id: str, text: str, min_length: int) -> DataFrame:
    added = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    kept = [name for name in docs.columns if name not in ("n_lines", "n_dropped", text)]
    fields = [docs.schema[name] for name in kept]
    source = docs.select(
        column(doc_id).alias("_id"), *[column(name).alias(f"c{i}") for i, name in enumerate(kept)], column(text).cast("string").alias("_text")
    )
    source = source.join(dropped.select(F.col("doc_id").alias("_doc"), "keys"), F.col("_id") == F.col("_doc"), "left").drop("_id", "_doc")
    schema = StructType([*fields, StructField(text, StringType()), *added])
    width = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for value, keys in zip(batch.column(width), batch.column(width + 1)):
                value, gone = value.as_py(), set(keys.as_py() or ())
                lines = (value or "").split("\n")
                left = [line for line in lines if line_key(line, min_length) not in gone] if gone else lines
                texts.append(value if len(left) == len(lines) else "\n".join(left))
                counts.append((len(lines), len(lines) - len(left)))
            columns = [pa.array(texts, pa.string()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns], names=schema.names)

    found = source.mapInArrow(run, schema)
    order = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    return found.select(*[column(name) for name in order], "n_lines", "n_dropped")
