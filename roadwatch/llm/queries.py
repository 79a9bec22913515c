"""The corpus operators over a folder of tables, with the settings that production runs use.

Each function takes a session, the folder that holds the Parquet tables, and where needed the folder
of the vocabulary files, which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import warc
from roadwatch.llm.common import staged
from roadwatch.llm.decontamination import benchmark_leaks
from roadwatch.llm.language_id import identify_languages, learn_languages
from roadwatch.llm.line_dedup import LineIndex, drop_repeated_lines
from roadwatch.llm.merkle import leaf_digest, merkle_manifest
from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.secrets import find_secrets
from roadwatch.llm.source_audit import source_divergence
from roadwatch.llm.token_counts import prefix_token_counts
from roadwatch.llm.toxicity import learn_toxicity, score_toxicity
from roadwatch.llm.vector_search import quantized, top_inner_products
from roadwatch.session import scratch_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents, by position and digest, so that the report itself leaks none."""
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "position", "length", F.sha2("secret", 256).alias("secret_sha256"), "score")


def prefix_count_table(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """The token count of every prefix of every document, written to a table in the shared folder and read back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = prefix_token_counts(docs, _vocabulary("piece_bpe_32k.model", vocabularies)).drop("text")
    return staged(counted, "prefix-counts", "zstd")


def token_counts(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and how much of it fits into 4096 tokens."""
    stored = prefix_count_table(spark, folder, vocabularies)
    return stored.select("doc_id", "n_bytes", "n_tokens", "over_limit", "chars_in_budget")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and where it stands."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json", vocabularies))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from the four folds of labels that aren't held out."""
    docs, held_out = _table(spark, folder, "documents"), _fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, exactly."""
    vectors = quantized(_table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the three folds of documents that aren't held out."""
    docs, held_out = _table(spark, folder, "documents"), _fold(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages into web archives and returns what reading those back gives."""
    archives = scratch_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85 percent similar."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the lines that three or more documents hold."""
    docs, index = _table(spark, folder, "documents").select("doc_id", "text"), LineIndex(spark, scratch_folder(spark, "line-index"))
    index.insert(docs)
    kept = drop_repeated_lines(docs, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of the documents, checked against a copy in which one document in seven has a wrong length."""
    docs = _table(spark, folder, "documents")
    altered = F.when(_fold(F.col("doc_id"), 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))

    def leaf(n_chars: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    return merkle_manifest(docs, leaf(F.col("n_chars")), checked=leaf(altered))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark each one."""
    return source_divergence(_table(spark, folder, "documents"))
