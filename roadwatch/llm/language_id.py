"""Identifies the language of texts with a byte convolutional network trained in numpy.

Filters of several widths run over the bytes of fixed-length windows; the strongest response of
each filter in a window feeds a softmax over the languages. A text's prediction combines all of
its windows, weighted by the bytes that they hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadwatch.llm.common import append_from_text, column

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW = 256
BLOCK = 256  # windows that are computed at once

def windows_of(data: bytes) -> np.ndarray:
    """All bytes as rows of ``WINDOW``, each followed by the next ones that a filter reaches; zeros fill up."""
    n, reach = max(1, -(-len(data) // WINDOW)), max(WIDTHS) - 1
    padded = np.zeros(n * WINDOW + reach, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + reach)[::WINDOW]


@dataclass
class LanguageModel:
    """Filter tables (one weight per position, byte value and filter), biases, and the output layer."""

    languages: tuple[str, ...]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def initial(cls, languages: tuple[str, ...], random: np.random.Generator) -> LanguageModel:
        filters = [random.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        output = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, filters, biases, output, np.zeros(len(languages), np.float32))

    def pair_tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """Each filter as sums over pairs of bytes: (position, table by pair), half as many look-ups."""
        tables = []
        for weights in self.filters:
            pairs = []
            for at in range(0, len(weights), 2):
                second = weights[at + 1] if at + 1 < len(weights) else np.zeros_like(weights[0])
                pairs.append((at, (weights[at][:, None] + second[None]).reshape(1 << 16, FILTERS)))
            tables.append(pairs)
        return tables

    def pooled(self, windows: np.ndarray, tables: list[list[tuple[int, np.ndarray]]]) -> np.ndarray:
        """The strongest response of every filter in each window."""
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        pairs = np.pad(pairs, ((0, 0), (0, 1)))
        out = []
        for parts, bias in zip(tables, self.biases):
            total = None
            for at, table in parts:
                found = table.take(pairs[:, at : at + WINDOW], axis=0)
                total = found if total is None else np.add(total, found, out=total)
            out.append(np.maximum(total.max(axis=1) + bias, 0))
        return np.concatenate(out, axis=1)

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.offset
        logits = logits - logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def step(self, windows: np.ndarray, wanted: np.ndarray, moments: dict, t: int, rate: float) -> None:
        """One step of Adam on the cross entropy of a batch."""
        rows, pooled, peaks = np.arange(len(windows)), [], []
        for weights, bias in zip(self.filters, self.biases):
            total = sum(weights[k][windows[:, k : k + WINDOW]] for k in range(len(weights)))
            peaks.append(total.argmax(axis=1))
            pooled.append(np.maximum(total.max(axis=1) + bias, 0))
        features = np.concatenate(pooled, axis=1)
        error = np.exp(self.log_probabilities(features))
        error[rows, wanted] -= 1
        error /= len(windows)
        back = error @ self.output.T * (features > 0)
        gradients = [(self.output, features.T @ error), (self.offset, error.sum(axis=0))]
        for i, (weights, bias) in enumerate(zip(self.filters, self.biases)):
            own = back[:, i * FILTERS : (i + 1) * FILTERS]
            change = np.zeros_like(weights)
            for k in range(len(weights)):  # only the strongest place of each window passes an error back
                np.add.at(change[k], (windows[rows[:, None], peaks[i] + k], np.arange(FILTERS)), own)
            gradients += [(weights, change), (bias, own.sum(axis=0))]
        for number, (values, gradient) in enumerate(gradients):
            first, second = moments.setdefault(number, (np.zeros_like(values), np.zeros_like(values)))
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            values -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)


def learn_languages(
    docs: DataFrame,
    training_rows: int = 4_000,
    training_bytes: int = 2_048,
    steps: int = 500,
    text: str = "text",
    language: str = "lang",
) -> LanguageModel | None:
    """Trains on excerpts of at most ``training_bytes`` bytes from about ``training_rows`` documents.

    Every language gets an equal share of the sample, chosen by a hash of the text. Copies of a text count
    once. Rows without text or language are ignored; without any row there is no model (None).
    """
    rows = docs.select(column(text).alias("text"), column(language).cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = rows.select("lang", F.xxhash64("text").alias("text")).distinct()
    counts = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = tuple(sorted(counts))
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, training_rows / len(counts) / count))).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).distinct()
    start = F.pmod(F.hash("text"), F.greatest(F.length("text") - training_bytes, F.lit(0)) + 1) + 1
    sample = chosen.select("lang", F.substr("text", start, F.lit(training_bytes)).alias("text"))
    sample = sample.orderBy(F.xxhash64("text"), "text", "lang").limit(2 * training_rows).collect()
    random, windows, wanted = np.random.default_rng(7), [], []
    for row in sample:
        data = row["text"].encode("utf-8", "surrogatepass")
        own = windows_of(data)
        windows += [own, windows_of(data[: random.integers(8, 80)])]  # short texts must work too
        wanted += [languages.index(row["lang"])] * (len(own) + 1)
    windows, wanted = np.concatenate(windows), np.array(wanted)
    model, moments = LanguageModel.initial(languages, random), {}
    for t in range(1, steps + 1):
        batch = random.integers(0, len(windows), 96)
        model.step(windows[batch], wanted[batch], moments, t, 0.01 * (1 - t / (steps + 1)))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability that the network gives it.

    Whole texts are read, window by window. A text that is null or has no letter is ``und`` with score 0,
    as is any text if there is no model. Columns named like the added ones are replaced.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast((model, model and model.pair_tables()))  # of fixed size

    def compute(texts: list) -> list[pa.Array]:
        network, tables = shared.value
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        known = [i for i, value in enumerate(texts) if network and value and any(map(str.isalpha, value))]
        waiting, owners, size = [], [], 0
        totals, weights = np.zeros((len(texts), len(network.languages) if network else 0)), np.zeros(len(texts))

        def flush() -> None:
            stacked, who = np.concatenate(waiting), np.concatenate(owners)
            for at in range(0, len(stacked), BLOCK):
                block, rows = stacked[at : at + BLOCK], who[at : at + BLOCK]
                held = (block[:, :WINDOW] > 0).sum(axis=1)
                np.add.at(totals, rows, network.log_probabilities(network.pooled(block, tables)) * held[:, None])
                np.add.at(weights, rows, held)

        for i in known:
            waiting.append(windows_of(texts[i].encode("utf-8", "surrogatepass")))
            owners.append(np.full(len(waiting[-1]), i))
            size += len(waiting[-1])
            if size >= 16 * BLOCK:
                flush()
                waiting, owners, size = [], [], 0
        if waiting:
            flush()
        for i in known:
            mean = np.exp(totals[i] / max(1, weights[i]))
            best = int(mean.argmax())
            names[i], scores[i] = network.languages[best], float(mean[best] / mean.sum())
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return append_from_text(docs, text, added, compute)
