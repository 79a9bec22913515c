"""Finds credentials in texts, with false positives removed by a random forest.

Everything runs as DataFrame expressions and Spark's own forest. A pattern proposes candidates:
whatever is assigned to a name like that of a credential, long unbroken strings with a digit, and
private keys from their first line to their last. The forest then judges each by its length, its changes between letters and digits,
how much of it the corpus's common words cover, the path of its document and the words around it. It
learns from findings that are labelled true or false.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import column, staged

# Names of credentials, and an assignment to one up to where its value starts.
NAMES = r"(?i:secret|token(?!s)|passw|passphrase|passcode|(?<![a-z])pass(?![a-z])|pwd|(?:api|access|private).?key|auth(?!or(?!iz))|credential)"
ANNOUNCED = (
    r"(?<![\w.-])(?:(?i:(?:api|access|private) key)|(?=[\w.-]++[\\\"'`\]]*+[ \t]*+[=:])(?=[\w.-]*?" + NAMES + r")[\w.-]++)"
    r"[\\\"'`\]]*+[ \t]*+(?::=|=>|==?|:)[ \t]*+(?:(?i:bearer|basic)[ \t]++)?+(?:\\?[\"'`])?+"
)
# A value reaches to its closing quotation mark, or else to white space, without punctuation at its end.
QUOTED = "|".join(rf"(?<=[^\\]{mark})(?:[^{mark}\\\r\n]++|\\[^\r\n])++(?={mark})" for mark in "\"'`")
UNQUOTED = r"(?:[^\s\"'`&.,;:)\]}>\\]++|&(?![\w.-]++=)|[.,;:)\]}>\\]++(?![\s\"'`]|$))++"
# Equals signs belong to an unbroken string only as padding at its end.
UNBROKEN = (
    r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z0-9_+/-]{14}(?:[A-Za-z0-9_+/-]{2}|[A-Za-z0-9_+/-]?={1,2}(?![^\s\"'`,;)<])))"
    r"[A-Za-z_+/-]*+[0-9][A-Za-z0-9_+/-]*+(?:={1,2}+(?![^\s\"'`,;)<]))?+"
)
# A private key reaches to its END line. Where that is missing, it reaches to the end of the base64 lines,
# which may follow headers and an empty line. Line breaks can also be written as \n.
BREAK = r"[ \t]*+(?:\r?\n|\r|(?:\\r)?\\n)[ \t]*+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:[ \t]*+[A-Za-z0-9+/=]{{16,}}+)*+(?:(?:{BREAK}[A-Za-z][A-Za-z-]*+: [^\r\n\\]*+)*+(?:{BREAK}(?={BREAK}))?+"
    rf"(?:{BREAK}[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\\\"'`,;]|$)))++)?+)"
)
CANDIDATE = f"{PRIVATE_KEY}|{ANNOUNCED}(?:{PRIVATE_KEY}|{QUOTED}|{UNQUOTED})|{UNBROKEN}"
CONTEXT = 40  # characters before and after a candidate that are searched for telling words

# Words near a value that announce a credential, and such as announce harmless identifiers.
SECRET_WORDS = r"(?i)(secret|token|passw|pwd|api.?key|access.?key|auth|credential|private)"
HARMLESS_WORDS = r"(?i)(sha1|sha256|md5|commit|checksum|digest|etag|uuid|isbn|phone|order|invoice)"
# Paths that hold examples rather than live credentials.
EXAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?)([/._-]|$)"
# Formats that providers reserve for credentials, formats that no credential has, and what code has in place of one.
PROVIDER_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|-----BEGIN (?s:.*))$"
HARMLESS_FORMATS = (
    r"^([0-9+/_=-]+|[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[a-z]+([-_/][a-z]+)*[-_/]?[0-9]{1,4})$"
)
PLACEHOLDERS = r"^(\\?[$%{<\[].*|[\w.]+[(\[].*|(?i:none|null|nil|undefined|true|false|str|string|x+|\*+|\.+)|\p{L}{1,3}|[0-9]{1,3})$"
# Values that also occur as ordinary words or numbers; they are credentials only where they are assigned.
ORDINARY = r"(?s)^(\p{L}+|[0-9]{1,15}|.{1,5})$"

FEATURES = [
    "length", "transitions", "coverage", "example_path", "secret_word", "harmless_word", "secret_after", "harmless_after",
    "assigned", "announced", "quoted",
]


def common_words(docs: DataFrame, text: str = "text", min_share: float = 0.01) -> list[str]:
    """Words of four letters or more that at least ``min_share`` of all documents hold.

    There can't be more of them than an average document's words divided by ``min_share``.
    """
    total = docs.count()
    words = F.array_distinct(F.split(F.lower(column(text).cast("string")), " "))
    words = docs.select(F.explode(words).alias("word")).where(F.col("word").rlike(r"^\p{L}{4,}$"))
    counts = words.groupBy("word").count().where(F.col("count") >= max(2, min_share * total))
    return sorted(row["word"] for row in counts.select("word").collect())


def secret_candidates(docs: DataFrame, text: str = "text", path: str = "source", words: list[str] | None = None) -> DataFrame:
    """One row per distinct candidate of a text, with its ``position`` (from 0) and its features.

    A candidate stands where it is assigned to the name of a credential, or else where it first occurs.
    Keeps the columns of ``docs`` but for the text, under the names they have; ``words`` are the dictionary.

    Each text is cut at its candidates once. From then on a candidate travels with a few characters of the
    gaps around it, not with the text, so the work grows with the text's length.
    """
    whole = column(text).cast("string")
    others = [column(name) for name in docs.columns if name not in (text, "value", "position", "before", "after", *FEATURES)]
    passages = F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0))
    rows = docs.where(whole.isNotNull()).select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_kept"), column(path).cast("string").alias("_path"),
        whole.alias("_text"), passages.alias("_passages"),
    )
    # The last gap has no passage after it. Texts without any passage give no rows.
    rows = rows.withColumn("_gaps", F.when(F.size("_passages") > 0, F.split("_text", CANDIDATE, -1)))
    parts = F.posexplode(F.arrays_zip("_gaps", "_passages")).alias("_at", "_part")
    rows = rows.select("_kept", "_path", "_row", parts)
    gap, passage = F.col("_part")["_gaps"], F.col("_part")["_passages"]
    rows = rows.select(
        "_kept", "_path", "_row", "_at", passage.alias("_passage"), _value_of(passage).alias("value"), F.length(gap).alias("_gap"),
        F.right(gap, F.lit(CONTEXT)).alias("_end"), F.left(gap, F.lit(CONTEXT)).alias("_start"),
    )
    in_text = Window.partitionBy("_row").orderBy("_at")
    length = F.col("_gap") + F.length("_passage")
    tail = F.right(F.concat("_end", "_passage"), F.lit(CONTEXT))
    rows = rows.select(
        "*",
        (F.sum(length).over(in_text.rowsBetween(Window.unboundedPreceding, 0)) - F.length("value")).cast("int").alias("position"),
        F.array_join(F.collect_list(tail).over(in_text.rowsBetween(-CONTEXT // 4, -1)), "").alias("_earlier"),
        F.lead("_start").over(in_text).alias("after"),
    ).where(F.col("_passage").isNotNull())
    assignment = F.left("_passage", F.length("_passage") - F.length("value"))
    rows = rows.withColumn("before", F.right(F.concat("_earlier", "_end", assignment), F.lit(CONTEXT)))
    first = F.min_by(
        F.struct("_kept", "_path", "_passage", "position", "before", "after"), F.struct(F.col("_passage") == F.col("value"), "_at")
    )
    rows = rows.groupBy("_row", "value").agg(first.alias("_first")).select("value", "_first.*")
    return rows.select("_kept.*", "value", "position", "before", "after", *_features(words or []))


def _value_of(passage: Column) -> Column:
    """A candidate without the assignment before it."""
    return F.regexp_replace(passage, f"^{ANNOUNCED}(?=.)", "")


def _features(words: list[str]) -> list[Column]:
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    changes = F.regexp_count(value, F.lit(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"))
    runs = F.regexp_extract_all(F.lower(value), F.lit(r"\p{L}{4,}"), F.lit(0))
    known = F.filter(runs, lambda run: F.array_contains(F.lit(words), run)) if words else F.array().cast("array<string>")
    covered = F.aggregate(known, F.lit(0), lambda total, run: total + F.length(run))
    flags = {
        "example_path": F.coalesce(F.col("_path").rlike(EXAMPLE_PATHS), F.lit(False)),
        "secret_word": before.rlike(SECRET_WORDS),
        "harmless_word": before.rlike(HARMLESS_WORDS),
        "secret_after": after.rlike(SECRET_WORDS),
        "harmless_after": after.rlike(HARMLESS_WORDS),
        "assigned": before.rlike(r"[=:]\s*[\"'`]?$"),
        "announced": F.col("_passage") != value,
        "quoted": before.rlike(r"[\"'`]$"),
    }
    numbers = {"length": F.length(value), "transitions": changes / F.length(value), "coverage": covered / F.length(value)}
    return [c.cast("double").alias(name) for name, c in {**numbers, **flags}.items()]


def label_by_format(candidates: DataFrame) -> DataFrame:
    """Labelled findings for a corpus without reviewed ones: those whose format or context leaves no doubt.

    A provider's own format, or a value that is assigned to something named like a credential, is a true
    finding (1). False ones (0) are placeholders, common words assigned without quotation marks, and plain
    numbers, UUIDs and numbered words that aren't assigned. Others get no label.
    """
    return candidates.withColumn("is_secret", _label_by_format()).where(F.col("is_secret").isNotNull())


def _label_by_format() -> Column:
    value, announced = F.col("value"), F.col("announced") == 1
    prose = announced & (F.col("quoted") == 0) & (F.col("coverage") == 1)
    label = F.when(value.rlike(PROVIDER_FORMATS), 1).when(value.rlike(PLACEHOLDERS) | prose, 0)
    return label.when(announced, 1).when(value.rlike(HARMLESS_FORMATS), 0)


def learn_secrets(labelled: DataFrame, training_rows: int = 20_000) -> RandomForestClassificationModel | None:
    """A forest trained on at most ``training_rows`` labelled findings; None if they are all of one kind.

    ``labelled`` has the columns of ``secret_candidates`` and ``is_secret`` (1 or 0). Each value counts
    once, so a string that many documents share doesn't outweigh the others.
    """
    once = labelled.groupBy("value", "is_secret").agg(*[F.max(name).alias(name) for name in FEATURES])
    chosen = once.orderBy(F.xxhash64("value"), "value", "is_secret").limit(training_rows)
    chosen = staged(chosen.withColumn("label", F.col("is_secret").cast("double")), "secret-findings")
    counts = {row["label"]: row["count"] for row in chosen.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    # Both kinds weigh the same, however rare true findings are.
    chosen = chosen.withColumn("weight", F.when(F.col("label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values()))
    forest = RandomForestClassifier(featuresCol="features", weightCol="weight", numTrees=30, maxDepth=5, seed=7)
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen))


def judged(candidates: DataFrame, forest: RandomForestClassificationModel | None, labelled: DataFrame | None = None) -> DataFrame:
    """``candidates`` with ``score``, the forest's probability of a true finding.

    Without a forest, values in ``labelled`` score their label. Others score 1 if they have a provider's format
    or are assigned to something named like a credential, unless ``label_by_format`` calls them false, else 0.
    """
    if forest is None:
        score = F.coalesce(_label_by_format(), F.lit(0))
        if labelled is not None:
            known = labelled.groupBy(F.col("value").alias("_known")).agg(F.max("is_secret").alias("_label"))
            candidates = candidates.join(known, F.col("value") == F.col("_known"), "left")
            score = F.coalesce("_label", score)
        return candidates.withColumn("score", score.cast("double")).drop("_known", "_label")
    scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates))
    return scored.withColumn("score", vector_to_array("probability")[1]).select(*candidates.columns, "score")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per document and credential in its text.

    Columns: doc_id, ``position`` (code points before its first occurrence), ``secret``, ``length`` and
    ``score`` (at least 0.5). Findings labelled by people can be given as ``labelled``; else they come from
    ``label_by_format``. Null and empty texts hold nothing, a null path is no example, and repeated
    rows give repeated findings. Whole texts are searched.
    """
    source = docs.select(column(doc_id).alias("doc_id"), column(text).cast("string").alias("text"), column(path).alias("path"))
    candidates = staged(secret_candidates(source, "text", "path", common_words(source)), "secret-candidates")
    forest = learn_secrets(labelled if labelled is not None else label_by_format(candidates))
    found = judged(candidates, forest, labelled)
    if labelled is None:  # few documents hold a private key, so the forest may not have learned what it looks like
        found = found.withColumn("score", F.when(F.col("value").rlike(PROVIDER_FORMATS), 1.0).otherwise(F.col("score")))
    found = found.where("score >= 0.5")
    return found.select("doc_id", "position", F.col("value").alias("secret"), F.length("value").alias("length"), "score")


def _without(text: Column, secret: Column) -> Column:
    literal = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    assigned = F.concat(F.lit(f"({ANNOUNCED})"), literal, F.lit(r"(?![\p{L}\p{N}])"))
    return F.when(secret.rlike(ORDINARY), F.regexp_replace(text, assigned, F.lit("$1[secret]"))).otherwise(F.replace(text, secret, F.lit("[secret]")))


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``docs`` with every credential in the texts replaced by ``[secret]``; all rows and columns stay.

    Credentials that are also ordinary words or numbers are replaced only where they are assigned.
    Only documents with a finding are joined with their findings; the others pass through. Rows that share an
    id have the findings of all of them removed; rows without an id pass through unchanged.
    """
    found = find_secrets(docs, labelled, doc_id, text, path).where("doc_id IS NOT NULL")
    found = found.groupBy(F.col("doc_id").alias("_found_in")).agg(F.collect_set("secret").alias("_secrets"))
    # The longest first, in case one is part of another.
    by_length = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(by_length, column(text), _without)
    joined = docs.join(found, column(doc_id) == F.col("_found_in"), "left")
    kept = [F.when(F.col("_found_in").isNull(), column(c)).otherwise(clean).alias(c) if c == text else column(c) for c in docs.columns]
    return joined.select(*kept)
