"""Token counts, packing, leaks, toxicity, languages and secrets on small made-up tables."""

from hashlib import sha1
import os
import random
import re
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql.types import LongType, StructField, StructType
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadwatch.llm import decontamination, queries
from roadwatch.llm.common import append_from_text
from roadwatch.llm.decontamination import LeakIndex, benchmark_leaks, words_of
from roadwatch.llm.language_id import identify_languages, learn_languages
from roadwatch.llm.packing import ByteBpe, pack_documents
from roadwatch.llm.secrets import find_secrets, redact_secrets, secret_candidates
from roadwatch.llm.token_counts import prefix_token_counts, tokens_of_prefix
from roadwatch.llm.toxicity import Lexicon, Scanner, learn_toxicity, score_toxicity

# Made up for the tests: odd spacing, control strings, scripts outside the vocabularies, null and empty.
ODD = [None, "", " ", "a  b \n\n c", "<s> x </s><|endoftext|> y", "▁▁x <0x41>", "日本語 😀 é", "don't  we'll\t", "word " * 900, "z" * 3000]


@pytest.fixture
def odd(spark):
    rows = [(i, text, 1.5) for i, text in enumerate([*ODD, ODD[3]])] + [(None, "no id", 2.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens double")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_of_all_prefixes_equal_encoding_each(spark, odd):
    encoder = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for row in prefix_token_counts(odd, vocabulary("piece_bpe_32k.model"), budget=7).collect():
        text = dict(enumerate([*ODD, ODD[3]])).get(row.doc_id, "no id") or ""
        counts = np.frombuffer(row.prefix_tokens, "<i4").tolist()
        some = range(len(text)) if len(text) < 100 else range(0, len(text), 997)
        assert [counts[i] for i in some] == [len(encoder.encode(text[: i + 1])) for i in some]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), len(encoder.encode(text)), row.n_tokens > 7)
        assert row.chars_in_budget == max([i + 1 for i, n in enumerate(counts) if n <= 7], default=0)
    counted = prefix_token_counts(odd.where("doc_id = 3"), vocabulary("piece_bpe_32k.model")).selectExpr("*", "4 AS n")
    assert counted.select(tokens_of_prefix("prefix_tokens", "n")).first()[0] == len(encoder.encode(ODD[3][:4]))


def test_packing_places_every_token_once(spark, odd):
    encoder, size = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 64
    packed = pack_documents(odd, vocabulary("byte_bpe_50k.json"), size=size, group_pieces=20).toPandas()
    texts = dict(enumerate([*ODD, ODD[3]]))
    for doc_id, pieces in packed[packed.doc_id.notna()].sort_values("piece").groupby("doc_id"):
        ids = np.array([*encoder.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == size).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == crc32(ids[piece.start : piece.start + piece.length].tobytes())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= size
    assert packed.sequence_id.nunique() <= packed.length.sum() / size + 4
    assert pack_documents(odd.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


def test_little_is_remembered_of_many_different_words():
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = ByteBpe(file.read())
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    index = LeakIndex([(1, "one two three four five six")], 0.8, 1, none)
    for scan in (tokenizer.encode, index.leaks):
        tracemalloc.start()
        for start in range(0, 250_000, 1000):
            scan(" ".join(f"w{i}" for i in range(start, start + 1000)))
        kept, _ = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert kept < 20e6


@pytest.mark.parametrize("keep_text", [True, False])
def test_texts_are_sent_to_python_once(spark, odd, keep_text):
    added = StructType([StructField("length", LongType())])
    measured = append_from_text(odd, "text", added, lambda texts: [pa.array([len(t or "") for t in texts], pa.int64())], keep_text)
    assert measured.columns == [name for name in odd.columns if keep_text or name != "text"] + ["length"]
    plan = measured._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"text#\d+( as string\))? AS c\d", plan)) == 1
    assert [row.length for row in measured.collect()] == [len(row.text or "") for row in odd.collect()]


def test_leaks_are_found_whole_and_nearly_whole(spark):
    words = [f"w{i}" for i in range(40)]
    near = " ".join([*words[:2], "other", *words[3:]])
    item, half = " ".join(words), " ".join(words[:20])
    docs = [(1, "before it. " + item.upper() + "! and after"), (2, near), (3, half), (4, None), (5, ""), (5, item), (None, item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS item_id", "1 AS similarity")
    items = spark.createDataFrame([(7, item), (8, "tiny item"), (9, None), (10, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in benchmark_leaks(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7), (5, 7), (None, 7)}
    assert found[1, 7].first_word == 2 and found[1, 7].n_words == 40 and found[1, 7].similarity == pytest.approx(1)
    assert 0.8 <= found[2, 7].similarity < 1
    assert benchmark_leaks(docs, items.limit(0)).count() == 0 and benchmark_leaks(docs.limit(0), items).count() == 0
    assert words_of("A-b, (C) -- d") == ["ab", "c", "d"]


def test_lexicon_allows_one_edit():
    lexicon = Lexicon(["worthless", "blarg*"])
    found = {word: lexicon.edits(word) for word in ["worthless", "wortless", "worthlesss", "worthlsss", "worths", "blargen", "blorgen", "x", ""]}
    assert found == {"worthless": 0, "wortless": 1, "worthlesss": 1, "worthlsss": 1, "worths": None, "blargen": 0, "blorgen": None, "x": None, "": None}


def test_toxicity_is_learned_from_labels(spark):
    # Made up: "grumble" stands for an abusive word.
    clean = [(i, f"plain text number {'abcdefghij'[i % 10] * (5 + i // 10)} about gardens", 0) for i in range(80)]
    toxic = [(100 + i, f"you {'klmnopqrst'[i % 10] * (6 + i // 10)} grumbler grumbler", 1) for i in range(40)]
    rows = spark.createDataFrame([*clean, *toxic, (None, "grumbler", None)], "doc_id long, text string, toxic int")
    model = learn_toxicity(rows.drop("toxic"), rows.drop("text"))
    tests = [(1, "what a grumbler grumbler"), (2, "such grumblor, grumblor"), (3, "quiet gardens"), (4, None), (5, "")]
    scored = score_toxicity(spark.createDataFrame(tests, "id int, text string").selectExpr("*", "'x' AS score"), model)
    assert [row.predicted for row in scored.orderBy("id").collect()][::2] == [1, 0, 0]
    assert all(0 <= row.score <= 1 for row in scored.collect())
    none = learn_toxicity(rows.limit(0), rows.limit(0))
    assert {row.predicted for row in score_toxicity(rows, none).collect()} == {0}


def test_held_out_quality(spark, data_dir):
    from roadwatch.llm import queries

    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic = scored[scored.toxic == 1]
    assert toxic.predicted.mean() > 0.8 and scored[scored.toxic == 0].predicted.mean() < 0.02
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).join(docs, "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98


def test_languages(spark):
    rows = [("alpha beta gamma delta " * 3 + str(i), "one") for i in range(40)] + [("ñandú über çedille " * 3 + str(i), "two") for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, "one"), ("text", None)], "text string, lang string")
    model = learn_languages(docs, steps=60)
    tests = [(1, "gamma beta alpha " * 200), (2, "über ñandú"), (3, None), (4, ""), (5, "12 !?")]
    found = identify_languages(spark.createDataFrame(tests, "id int, text string"), model).orderBy("id").collect()
    assert [row.lang_pred for row in found] == ["one", "two", "und", "und", "und"]
    assert learn_languages(docs.limit(0)) is None
    assert {row.lang_pred for row in identify_languages(docs, None).collect()} == {"und"}
    numerals = spark.createDataFrame([("½ ² ①",), ("12 _",)], "text string")
    assert {row.lang_pred for row in identify_languages(numerals, model).collect()} == {"und"}


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials: digests of a counter, and harmless order numbers.
    keys = [sha1(b"%d" % i).hexdigest() for i in range(30)]
    rows = [(i, f'settings: api token = "{key}" end', "src/app") for i, key in enumerate(keys)]
    rows += [(100 + i, f"order {10**15 + i * 7919} was sent", "mail") for i in range(30)]
    rows += [(200, None, "x"), (201, "", None), (None, f'token = "{keys[0]}"', "x"), (0, rows[0][1], "src/app")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS score", "2 AS length")
    found = find_secrets(docs).collect()
    assert {row.secret for row in found} == set(keys) and len(found) == len(keys) + 2
    assert all(rows[row.doc_id][1][row.position :].startswith(row.secret) for row in found if row.doc_id)
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert texts[0] == 'settings: api token = "[secret]" end' and texts[100] == rows[30][1] and texts[200] is None
    assert find_secrets(docs.limit(0)).count() == 0


def test_assigned_secrets_of_any_form_are_found(spark):
    # Made-up credentials, and assignments that hold none.
    keys = [sha1(b"%d" % i).hexdigest() for i in range(30)]
    secrets = {
        1: ('password = "Tr0ub4dor&3" and', "Tr0ub4dor&3"),
        2: ("DB_PASSWORD=correct-horse.battery, then", "correct-horse.battery"),
        3: (f"API_KEY={keys[0]}", keys[0]),
        4: ('{"passphrase": "four words, with commas"}', "four words, with commas"),
        5: ("the summer; pwd: 'summer'", "summer"),
        6: ("AWS_SECRET_KEY_NUMBER_2=hunter2", "hunter2"),
    }
    harmless = ["token = get_token(user)", "password: str", "secret = ${SECRET}", "password: please ask", "the author: Somebody"]
    rows = [(i, text) for i, (text, _) in secrets.items()] + [(100 + i, text) for i, text in enumerate(harmless)]
    rows += [(200 + i, f'please take token = "{key}"') for i, key in enumerate(keys)] + [(300 + i, f"order {10**15 + i * 7919}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'src' AS source")
    found = {row.doc_id: (row.secret, row.position) for row in find_secrets(docs).collect() if row.doc_id < 200 or row.doc_id >= 300}
    assert found == {i: (secret, text.rindex(secret)) for i, (text, secret) in secrets.items()}
    clean = {row.doc_id: row.text for row in redact_secrets(docs).collect()}
    assert clean[1] == 'password = "[secret]" and' and clean[5] == "the summer; pwd: '[secret]'"
    assert [clean[100 + i] for i in range(len(harmless))] == harmless


def test_private_keys_are_redacted_whole(spark):
    # Made-up keys: digests of a counter between the lines of a key file.
    lines = [sha1(b"%d" % i).hexdigest() for i in range(400)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    keys = [
        "\n".join([begin, *lines, "short==", end]),
        "\n".join([begin, "Proc-Type: 4,ENCRYPTED", "", *lines[:5], "short=="]),
        "\\n".join([begin, *lines[:5], "short=="]),
        begin,
    ]
    rows = [(i, f"see\n{key}\nand so on") for i, key in enumerate(keys)] + [(10, f'key = "{keys[2]}"'), (11, f'private_key: "{keys[0]}"')]
    rows += [(100 + i, f'token = "{key}"') for i, key in enumerate(lines[:30])] + [(200 + i, f"order {10**15 + i * 7919}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'src' AS source")
    clean = {row.doc_id: row.text for row in redact_secrets(docs).collect()}
    assert [clean[i] for i in range(4)] == ["see\n[secret]\nand so on"] * 4 and clean[10] == 'key = "[secret]"'
    assert clean[11] == 'private_key: "[secret]"'


def test_harmless_strings_alone_are_no_secrets(spark):
    # Made up: order numbers and digests without any credential among them, then one reviewed digest.
    rows = [(i, f"order {10**15 + i * 7919} has digest {sha1(b'%d' % i).hexdigest()}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'src' AS source")
    assert find_secrets(docs).count() == 0
    assert {row.text for row in redact_secrets(docs).collect()} == {text for _, text in rows}
    digest = sha1(b"3").hexdigest()
    reviewed = secret_candidates(docs).where(f"value = '{digest}'").selectExpr("*", "1 AS is_secret")
    assert [row.secret for row in find_secrets(docs, reviewed).collect()] == [digest]


def test_only_terms_inside_quotations_are_quoted():
    # Made up: "grumbler" stands for an abusive word.
    scanner = Scanner(("grumbler",), ())
    outside = ['"Go away", you grumbler, "now"', "“Go away”, you grumbler, “now”", "„Geh“, du grumbler, „jetzt“", "»Geh«, du grumbler, »jetzt«"]
    outside += ["« Va », toi grumbler, « vite »", 'a 5" pipe, grumbler, of 6" width', '"Go"—grumbler "now"', 'grumbler "', "grumbler"]
    inside = ['they said "you grumbler" then', '"grumbler"', "“he said “go” you grumbler”", "»du grumbler«", '"' + "word " * 30 + "grumbler " + "word " * 30 + '"']
    inside += ['a 5" pipe and "a grumbler"', "« toi grumbler »", "”en grumbler”"]
    exact, quoted = Scanner.FEATURES.index("exact"), Scanner.FEATURES.index("quoted")
    for texts, expected in ((outside, (True, False)), (inside, (False, True))):
        for text in texts:
            features = scanner.features(text)
            assert (features[exact] > 0, features[quoted] > 0) == expected, text


def test_similarity_of_leaks_is_the_same_in_any_number_of_passes(spark, monkeypatch):
    words = [f"w{i}" for i in range(50)]
    items = [(i, " ".join(words)) for i in range(2)] + [(10 + i, " ".join([*words[:20], *(f"x{i}y{k}" for k in range(30))])) for i in range(6)]
    docs = spark.createDataFrame([(1, " ".join([*words[:25], "other", *words[26:]])), (2, items[3][1])], "doc_id long, text string")
    items = spark.createDataFrame([*items, items[0], (20, None), (21, "")], "item_id long, text string")

    def found():
        rows = benchmark_leaks(docs, items, threshold=0.3).collect()
        return {(row.doc_id, row.item_id): round(row.similarity, 9) for row in rows}

    together = found()
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 2)
    assert found() == together and {(1, 0), (1, 1), (2, 11)} <= set(together)


def test_languages_with_many_copies_are_learned(spark):
    rows = [("alpha beta gamma delta " * 3 + str(i), "one") for i in range(40)]
    rows += [("ñandú über çedille " * 3 + str(i % 5), "two") for i in range(2000)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"), training_rows=80, steps=60)
    tests = spark.createDataFrame([(1, "gamma beta alpha"), (2, "über ñandú")], "id int, text string")
    assert [row.lang_pred for row in identify_languages(tests, model).orderBy("id").collect()] == ["one", "two"]


def test_candidates_of_a_long_text_keep_their_places(spark):
    rng = random.Random(5)
    strings = ["".join(rng.choices("abcdefGHIJK0123456789", k=20)) + "7" for _ in range(900)]  # made up for the test
    lines = [rng.choice(["é token = {} ok", "see {},", "{}", "password: '{}'"]).format(rng.choice(strings)) for _ in range(3000)]
    text = " \n".join(lines)
    docs = spark.createDataFrame([(1, text, "a", 5), (1, text, "a", 5), (2, "nothing", "a", 6)], "doc_id long, text string, source string, position int")
    found = secret_candidates(docs).collect()
    assert len(found) == 2 * len({s for s in strings if s in text})
    for row in found:
        end = row.position + len(row.value)
        assert text[row.position : end] == row.value and text[max(0, row.position - 40) : row.position] == row.before
        assert text[end:].startswith(row.after)
        places = [m.start() for m in re.finditer(row.value, text)]
        assigned = [p for p in places if text[:p].endswith(("token = ", "password: '"))]
        assert row.position == (assigned or places)[0]


def test_forest_learns_from_reviewed_findings_and_words_after_them(spark):
    rng = random.Random(6)

    def rows(start, n):  # strings made up for the test: only the words after them tell them apart
        return [
            (i, f"value {''.join(rng.choices('abcdef0123456789', k=32))}9 is the {'login token' if i % 2 else 'file checksum'} here", "a")
            for i in range(start, start + n)
        ]

    schema = "doc_id long, text string, source string"
    reviewed = secret_candidates(spark.createDataFrame(rows(0, 200), schema)).selectExpr("*", "CAST(doc_id % 2 AS INT) AS is_secret")
    fresh = spark.createDataFrame(rows(1000, 60), schema)
    assert sorted(row.doc_id for row in find_secrets(fresh, reviewed).collect()) == list(range(1001, 1060, 2))


def test_truncation_is_answered_from_the_stored_counts(spark, odd, tmp_path):
    odd.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    stored = queries.prefix_count_table(spark, str(tmp_path), folder).selectExpr("*", "7L AS cut")
    encoder = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    texts = {row.doc_id: row.text or "" for row in odd.collect()}
    for row in stored.select("doc_id", "n_tokens", tokens_of_prefix("prefix_tokens", "cut").alias("n")).collect():
        text = texts[row.doc_id]
        assert (row.n_tokens, row.n) == (len(encoder.encode(text)), len(encoder.encode(text[:7])))
    assert queries.token_counts(spark, str(tmp_path), folder).count() == len(texts)
