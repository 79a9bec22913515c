"""Exact token counts of every prefix of a text, for a sentencepiece BPE vocabulary.

Byte-pair merges have a prefix property: a sequence of pieces is the encoding of its text exactly
when each piece and each adjacent pair of pieces encodes to itself. So the encoding of a prefix
ends in one piece, and what comes before it is the encoding of a shorter prefix:

    tokens(prefix of length i) = tokens(prefix of length i - len(last piece)) + 1

One pass over a text thus gives the count of all its prefixes. No piece crosses the start of a run
of spaces, so the pass works word by word, and words met before are looked up.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from operator import sub
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType
import sentencepiece

from roadwatch.llm.common import append_from_text, column

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 1 << 19  # per Python worker; only speed depends on it

_words = re.compile(" +[^ ]*").findall


class PrefixCounter:
    """Counts the tokens of all prefixes of a text, equal to encoding each prefix by itself."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._scores = {
            pieces.id_to_piece(i): pieces.get_score(i)
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))
        }
        self._pieces = ahocorasick.Automaton()
        for piece in self._scores:
            self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()
        self._adjacent = lru_cache(1 << 19)(self._encodes_to_itself)
        self.word_steps = lru_cache(CACHED_WORDS)(self._word_steps)

    def _encodes_to_itself(self, left: str, right: str) -> bool:
        parts, scores = list(left + right), self._scores
        while len(parts) > 1:
            merges = [(-scores[both], i) for i in range(len(parts) - 1) if (both := parts[i] + parts[i + 1]) in scores]
            if not merges:
                break
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def _word_steps(self, word: str) -> bytes:
        """By how much each character of a word (with its leading spaces) changes the token count."""
        word = word.replace(" ", SPACE)
        last, counts = [""], [0]

        def outside_vocabulary(end: int) -> None:
            for character in word[len(counts) - 1 : end]:  # one token for each byte
                last.append(character)
                counts.append(counts[-1] + len(character.encode("utf-8", "surrogatepass")))

        for at, piece in self._pieces.iter(word):  # every piece within the word, by its end
            if at + 1 < len(counts):
                continue  # the last piece of this prefix is found
            if at >= len(counts):
                outside_vocabulary(at)
            start = at + 1 - len(piece)
            if self._adjacent(last[start], piece):
                last.append(piece)
                counts.append(counts[start] + 1)
        outside_vocabulary(len(word))
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def prefix_counts(self, text: str) -> np.ndarray:
        """Element i: the tokens of the first i + 1 characters of ``text``."""
        if not text:
            return np.zeros(0, "<i4")
        words = _words(" " + text.replace(SPACE, " "))  # the encoder puts one space before a text
        return np.frombuffer(b"".join(map(self.word_steps, words)), "h").cumsum(dtype="<i4")[1:]


def _longest_within(counts: np.ndarray, budget: int) -> int:
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


@lru_cache(4)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_counts(
    docs: DataFrame, model_path: str, text: str = "text", budget: int = 4096, store_prefixes: bool = True
) -> DataFrame:
    """``docs`` with the token count of every prefix of its texts.

    Adds ``n_bytes`` (UTF-8), ``n_tokens`` of the whole text, ``over_limit`` (more than ``budget``
    tokens), ``chars_in_budget`` (the longest prefix, in code points, of at most ``budget`` tokens)
    and, if ``store_prefixes``, ``prefix_tokens``: one little-endian 32-bit count per code point,
    which ``tokens_of_prefix`` reads. Counts are those of sentencepiece for the text by itself,
    without begin or end tokens. A null or empty text has no bytes, tokens or prefixes. Rows are
    independent; repeated rows give repeated results, and columns of ``docs`` with the names of
    the added ones are replaced.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, of fixed size
    fields = [
        StructField("n_bytes", LongType()),
        StructField("n_tokens", LongType()),
        StructField("over_limit", BooleanType()),
        StructField("chars_in_budget", LongType()),
    ]
    if store_prefixes:
        fields.append(StructField("prefix_tokens", BinaryType()))

    def compute(texts: list) -> list[pa.Array]:
        counter = _counter(model.value)
        sizes, totals, fitting, stored = [], [], [], []
        for value in texts:
            counts = counter.prefix_counts(value or "")
            total = int(counts[-1]) if len(counts) else 0
            sizes.append(len((value or "").encode("utf-8", "surrogatepass")))
            totals.append(total)
            fitting.append(len(counts) if total <= budget else _longest_within(counts, budget))
            if store_prefixes:
                stored.append(counts.tobytes())
        arrays = [pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array([n > budget for n in totals], pa.bool_())]
        arrays.append(pa.array(fitting, pa.int64()))
        return arrays + ([pa.array(stored, pa.binary())] if store_prefixes else [])

    return append_from_text(docs, text, StructType(fields), compute)


def tokens_of_prefix(prefix_tokens: str, length: str) -> Column:
    """The token count of the first ``length`` code points, read from ``prefix_tokens`` without encoding.

    Both arguments are column names. Lengths beyond the text count the whole text.
    """
    stored, n = column(prefix_tokens), column(length).cast("int")
    at = F.least(n * 4, F.octet_length(stored))
    digits = F.hex(F.substring(stored, at - 3, F.lit(4)))
    swapped = F.concat(*[F.substring(digits, i, 2) for i in (7, 5, 3, 1)])
    return F.when(at <= 0, F.lit(0)).otherwise(F.conv(swapped, 16, 10).cast("long"))
