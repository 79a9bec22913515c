"""Packs tokenised documents into training sequences by best-fit decreasing."""

from __future__ import annotations

from array import array
from functools import lru_cache
import json
import re
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
import tiktoken

from roadwatch.llm.common import CACHED_WORDS, append_from_text, column, staged

# How byte-level BPE vocabularies split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = StructType(
    [StructField("start", LongType()), StructField("length", LongType()), StructField("ids_crc32", LongType())]
)


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: this gives the byte back."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class ByteBpe:
    """Token ids of a byte-level BPE vocabulary file, equal to those of the tokenizers library.

    A space before a visible character always starts a new word, so texts are encoded word by word
    and words met before are looked up.
    """

    def __init__(self, definition: str):
        parsed, byte = json.loads(definition), _printable_bytes()
        self._special = {token["content"]: token["id"] for token in parsed["added_tokens"] if token["special"]}
        ranks = {
            bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in self._special
        }
        self._bpe = tiktoken.Encoding(
            "byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self._special
        )
        self._words = re.compile(r" (?=\S)").split
        self._word = lru_cache(CACHED_WORDS)(lambda word: array("I", self._bpe.encode_ordinary(" " + word)).tobytes())

    def encode(self, text: str) -> bytes:
        """The ids as consecutive unsigned 32-bit numbers."""
        if any(token in text for token in self._special):
            return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()
        first, *rest = self._words(text)
        return array("I", self._bpe.encode_ordinary(first)).tobytes() + b"".join(map(self._word, rest))


@lru_cache(4)
def _tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: one, or if it is longer than ``size`` full ones after a first remainder."""
    first = length % size or min(length, size)
    return [(0, first)] + [(start, size) for start in range(first, length, size)]


class OpenSequences:
    """Sequences with room left, in a segment tree over their remaining capacities.

    Leaf c counts the open sequences with room for exactly c tokens and inner nodes hold sums, so
    the tightest sequence that a piece fits into is found in logarithmic time.
    """

    def __init__(self, size: int):
        self.size = size
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]
        self.started = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open sequence has."""
        count, node = self._count, length + self._leaves
        while not count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece; opens a new sequence if it fits into none."""
        room = self._tightest(length)
        if room is None:
            sequence, room = self.started, self.size
            self.started += 1
        else:
            sequence = self._open[room].pop()
            self._change(room, -1)
        if room > length:
            self._open[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self.size - room


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, text: str = "text") -> DataFrame:
    """``docs`` without the text but with ``pieces``: start, length and checksum of each piece of the text's token ids."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, of fixed size
    end = array("I", [end_id]).tobytes()
    added = StructType([StructField("pieces", ArrayType(PIECE))])

    def compute(texts: list) -> list[pa.Array]:
        encode, out = _tokenizer(definition.value).encode, []
        for value in texts:
            ids = encode(value or "") + end
            out.append([(a, n, crc32(ids[4 * a : 4 * (a + n)])) for a, n in cut(len(ids) // 4, size)])
        counts = pa.array([0, *map(len, out)], pa.int32())
        flat = [piece for pieces in out for piece in pieces]
        values = pa.StructArray.from_arrays(
            [pa.array([piece[k] for piece in flat], pa.int64()) for k in range(3)], names=PIECE.names
        )
        return [pa.ListArray.from_arrays(pa.compute.cumulative_sum(counts), values)]

    return append_from_text(docs, text, added, compute, keep_text=False)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 2048,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    group_pieces: int = 100_000,
) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of at most ``size`` tokens.

    A document is its token ids and then ``end_id``. Only longer ones are cut, into a first
    remainder and full pieces. One row per piece: the document's id, ``piece`` (from 0), ``start``
    (its document's ids before it), ``length``, ``ids_crc32`` (checksum of its little-endian 32-bit
    ids), ``sequence_id`` and ``offset`` there. Sequences are filled without gaps.

    Pieces are spread evenly over groups of about ``group_pieces``, whatever their ids, and each group
    is packed longest first into the tightest open sequence; a group leaves about one sequence
    partly empty. A null or empty text is ``end_id`` alone. Rows with the same id are packed
    one by one; an empty table gives an empty result.
    """
    source = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    pieces = (
        token_pieces(source, tokenizer_path, size, end_id)
        .select("doc_id", F.posexplode("pieces").alias("piece", "at"))
        .select("doc_id", "piece", "at.*", F.monotonically_increasing_id().alias("row"))
    )
    pieces = staged(pieces, "token-pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    schema = StructType(
        [f for f in pieces.schema.fields if f.name != "row"]
        + [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True])
        sequences = OpenSequences(size)
        placed = [sequences.place(length) for length in group["length"].tolist()]
        group["sequence_id"] = [(int(key[0]) << 40) + sequence for sequence, _ in placed]
        group["offset"] = [offset for _, offset in placed]
        return group[schema.names]

    # The row number's low part counts within a task, so its remainder deals rows out evenly.
    return pieces.groupBy((F.col("row") % groups).cast(IntegerType()).alias("group")).applyInPandas(pack, schema)
