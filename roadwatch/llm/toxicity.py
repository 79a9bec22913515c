"""Scores texts for toxicity with a lexicon learned from labelled documents.

Terms are whole words, or stems that any ending may follow. They lie in a trie, which a Levenshtein
automaton walks along with each word, so misspelled terms are found too. What surrounds a found
term decides how much it counts: inside quotation marks it is reported speech, near other found
terms it is abuse.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from roadwatch.llm.common import append_from_text, column, staged

STEM_LENGTHS = (4, 5, 6, 7)
MIN_DOCUMENTS = 4  # toxic documents that a term must occur in, however few there are
WINDOW = 8  # words on each side of a found term that make up its context
CACHED_TOKENS = 1 << 18
TRANSITIONS = 1 << 16  # of an automaton that are kept
FUZZY_LENGTH = 5  # shorter terms must be spelled right
# Each quotation mark with those that it closes. Some languages open with the mark that closes in others.
CLOSES = {'"': '"', "“": "„", "”": "“„”", "«": "»", "»": "«", "‹": "›", "›": "‹"}

_letters = re.compile(r"[^\W\d_]+")
_marks = re.compile("[\"“”„«»‹›]")
_opening = re.compile(r'(?<!\w)"|[“„«‹]|(?<![^\s(])[”»›](?=\w)')  # a straight mark after a word may mean inches


def quotations(text: str) -> list[tuple[int, int]]:
    """Where the quotations of a text begin and end, in order. A mark that nothing closes begins none."""
    found, opened, waiting = [], [], Counter()
    for mark in _marks.finditer(text):
        partners = CLOSES.get(mark[0], "")
        if any(waiting[partner] for partner in partners):
            while True:
                start, first = opened.pop()
                waiting[first] -= 1
                if first in partners:
                    break
            found.append((start, mark.start()))
        elif _opening.match(text, mark.start()):
            opened.append((mark.start(), mark[0]))
            waiting[mark[0]] += 1
    return sorted(found)


@dataclass
class Node:
    children: dict[str, int] = field(default_factory=dict)
    word: bool = False
    stem: bool = False
    depth: int = 0


class Lexicon:
    """A trie of terms (a stem ends in ``*``) and the automaton of everything within one edit of them."""

    def __init__(self, terms: list[str]):
        self.nodes = [Node()]
        for term in terms:
            at = 0
            for letter in term.removesuffix("*"):
                if letter not in self.nodes[at].children:
                    self.nodes[at].children[letter] = len(self.nodes)
                    self.nodes.append(Node(depth=self.nodes[at].depth + 1))
                at = self.nodes[at].children[letter]
            if term.endswith("*"):
                self.nodes[at].stem = True
            else:
                self.nodes[at].word = True
        self._start = self._with_missing_letters({(0, 0)})
        self._next: dict[tuple[frozenset, str], frozenset] = {}
        self._states: dict[frozenset, frozenset] = {}

    def _with_missing_letters(self, state: set[tuple[int, int]]) -> frozenset:
        skipped = {(child, 1) for node, edits in state if not edits for child in self.nodes[node].children.values()}
        return frozenset(state | {(node, 1) for node, _ in skipped if (node, 0) not in state})

    def _step(self, state: frozenset, letter: str) -> frozenset:
        """The automaton's state after one more letter; states are made when first reached."""
        after = set()
        for node, edits in state:
            children = self.nodes[node].children
            if letter in children:
                after.add((children[letter], edits))
            if not edits:
                after.add((node, 1))  # a letter too many
                after.update((child, 1) for child in children.values())  # another letter
        return self._with_missing_letters(after)

    def _remembered(self, state: frozenset, letter: str) -> frozenset:
        if len(self._next) >= TRANSITIONS:
            self._next.clear()
            self._states.clear()
        after = self._step(state, letter)
        self._next[state, letter] = after = self._states.setdefault(after, after)
        return after

    def edits(self, word: str) -> int | None:
        """0 if ``word`` is a term or begins with a stem, 1 if one edit makes it so, else None."""
        state, best = self._start, 2
        for letter in word:
            following = self._next.get((state, letter))
            if following is None:
                following = self._remembered(state, letter)
            state = following
            if not state:
                break
            best = min([best, *(e for node, e in state if self._ends(node, e, "stem"))])
        best = min([best, *(e for node, e in state if self._ends(node, e, "word"))])
        return best if best < 2 else None

    def _ends(self, node: int, edits: int, kind: str) -> bool:
        return getattr(self.nodes[node], kind) and (not edits or self.nodes[node].depth > FUZZY_LENGTH - (kind == "word"))


class TokenCodes(dict):
    """The codes of the tokens met last: 0 harmless, 1 holds a term, 2 a misspelled one, 3 a suspect."""

    def __init__(self, terms: Lexicon, suspects: Lexicon):
        super().__init__()
        self._terms, self._suspects = terms, suspects

    def __missing__(self, token: str) -> int:
        if len(self) >= CACHED_TOKENS:
            self.clear()
        words = _letters.findall(token)
        found = [edits for word in words if (edits := self._terms.edits(word)) is not None]
        if 0 not in found and any(self._suspects.edits(word) == 0 for word in words):
            self[token] = 3
        else:
            self[token] = 1 + min(found) if found else 0
        return self[token]


class Scanner:
    """Turns texts into the numbers that the model weighs. What it remembers is bounded, and goes with it."""

    FEATURES = ("exact", "misspelled", "quoted", "crowded", "share", "suspects", "different suspects")

    def __init__(self, terms: tuple[str, ...], suspects: tuple[str, ...]):
        self._lexicon, self._suspects = Lexicon(list(terms)), Lexicon(list(suspects))
        self._codes = TokenCodes(self._lexicon, self._suspects)

    def _quoted(self, text: str, tokens: list[str], found: list[int]) -> set[int]:
        """Those of the ``found`` tokens whose term stands inside a quotation."""
        spans = quotations(text)
        if not spans:
            return set()
        starts = [token.start() for token in re.finditer(r"\S+", text)]
        inside, following, end = set(), 0, -1
        for at in found:
            words = _letters.finditer(tokens[at])
            term = next(w for w in words if self._lexicon.edits(w[0]) is not None or self._suspects.edits(w[0]) == 0)
            place = starts[at] + term.start()
            while following < len(spans) and spans[following][0] < place:
                end = max(end, spans[following][1])
                following += 1
            if place < end:
                inside.add(at)
        return inside

    def features(self, text: str) -> list[float]:
        text = text.lower()
        tokens = text.split()
        codes = bytes(map(self._codes.__getitem__, tokens))
        if not codes.strip(b"\0"):
            return [0.0] * len(self.FEATURES)
        exact = misspelled = quoted = crowded = 0
        suspects = []
        places = np.flatnonzero(np.frombuffer(codes, np.uint8)).tolist()
        inside = self._quoted(text, tokens, places)
        for at in places:
            if at in inside:
                quoted += 1
                continue
            exact += codes[at] == 1
            misspelled += codes[at] == 2
            if codes[at] == 3:
                suspects.append(tokens[at])
            crowded += any(codes[max(0, at - WINDOW) : at]) or any(codes[at + 1 : at + 1 + WINDOW])
        found = exact + misspelled
        counts = np.log1p([exact, misspelled, quoted, crowded, len(suspects), len(set(suspects))]).tolist()
        return [*counts[:4], 100 * found / (len(tokens) + 20), *counts[4:]]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned terms and the weights of a logistic regression over their occurrences (bias last).

    ``suspects`` are terms that clean texts hold too, so that only several of them are telling.
    """

    terms: tuple[str, ...]
    suspects: tuple[str, ...]
    weights: tuple[float, ...]

    def score(self, features: np.ndarray) -> np.ndarray:
        weights = np.array(self.weights)
        return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def _terms_of(text: Column) -> Column:
    """The distinct words of a text and their stems, as terms."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))

    def stems_of(length: int) -> Column:
        return F.transform(words, lambda w: F.when(F.length(w) >= length, F.concat(F.substring(w, 1, length), F.lit("*"))))

    whole = F.transform(words, lambda w: F.when(F.length(w) >= STEM_LENGTHS[0], w))
    return F.array_compact(F.array_distinct(F.concat(whole, *map(stems_of, STEM_LENGTHS))))


def _company(text: Column) -> Column:
    """What nearly all copies of a text share and other texts don't: two of its long words, chosen by hash."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 6)
    chosen = F.slice(F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))), 1, 2)
    return F.when(F.size(chosen) > 0, chosen).otherwise(F.array(F.xxhash64(F.lower(text))))  # short words only: the text itself


def _narrowest(counts: dict[str, int]) -> tuple[str, ...]:
    """Of terms that contain each other, the longest that still has nearly all of the shortest's documents."""
    chosen: set[str] = set()
    for term in sorted(counts, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"), t)):
        longer = [
            t for t in counts if t != term and term.endswith("*") and t.startswith(term[:-1]) and counts[t] >= 0.95 * counts[term]
        ]
        covered = any(c.endswith("*") and term.startswith(c[:-1]) for c in chosen)
        if not longer and not covered:
            chosen.add(term)
    return tuple(sorted(chosen))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = 5_000,
    min_share: float = 0.015,
    min_precision: float = 0.9,
    suspect_precision: float = 0.35,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Learns terms and weights from at most ``training_rows`` labelled documents.

    A term is a word or stem that at least ``min_share`` of the toxic documents hold (so there are
    never many) and that is toxic in ``min_precision`` of its documents; from ``suspect_precision``
    on it is a suspect. Rows without a label
    or id are ignored. Without any toxic documents the model has no terms and scores near 0.
    """
    marked = labels.select(column(doc_id).alias("doc_id"), column(label).cast("int").alias("toxic")).dropna()
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text")).join(F.broadcast(marked), "doc_id")
    # Copies of one toxic text would make terms of all its words.
    sample = sample.select("text", "toxic", _company(F.col("text")).alias("company"))
    sample = staged(sample.dropDuplicates(["company", "toxic"]).drop("company"), "toxicity-sample")
    toxic = sample.where("toxic = 1").count()
    counts = (
        sample.select("toxic", F.explode(_terms_of(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all"))
        .where((F.col("toxic") >= max(MIN_DOCUMENTS, min_share * toxic)) & (F.col("toxic") >= suspect_precision * F.col("all")))
    ).collect()
    sure = {row["term"]: row["toxic"] for row in counts if row["toxic"] >= min_precision * row["all"]}
    terms = _narrowest(sure)
    suspects = _narrowest({row["term"]: row["toxic"] for row in counts if row["term"] not in sure})
    names = [f"f{i}" for i in range(len(Scanner.FEATURES))]
    added = StructType([StructField(name, DoubleType()) for name in names])
    rows = append_from_text(sample, "text", added, _feature_arrays(terms, suspects)).select("toxic", *names).toPandas()
    return ToxicityModel(terms, suspects, _fitted(rows[names].to_numpy(float), rows["toxic"].to_numpy(float)))


def _features_of(terms: tuple[str, ...], suspects: tuple[str, ...]) -> Callable[[list], np.ndarray]:
    """A function that turns texts into features. Each task makes its own scanner and drops it at its end."""
    scanner = None

    def features(texts: list) -> np.ndarray:
        nonlocal scanner
        scanner = scanner or Scanner(terms, suspects)
        return np.array([scanner.features(text or "") for text in texts]).reshape(-1, len(Scanner.FEATURES))

    return features


def _feature_arrays(terms: tuple[str, ...], suspects: tuple[str, ...]) -> Callable[[list], list[pa.Array]]:
    features_of = _features_of(terms, suspects)

    def compute(texts: list) -> list[pa.Array]:
        features = features_of(texts)
        return [pa.array(features[:, k]) for k in range(features.shape[1])]

    return compute


def _fitted(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton's method, with a small ridge penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    weights[-1] = -3.0
    for _ in range(25 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - penalty * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return tuple(weights.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored, row by row. A null or empty text scores like one without any
    known term. Columns of ``docs`` named like the added ones are replaced.
    """
    added = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    features_of = _features_of(model.terms, model.suspects)

    def compute(texts: list) -> list[pa.Array]:
        scores = model.score(features_of(texts))
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return append_from_text(docs, text, added, compute)
