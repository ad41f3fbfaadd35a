"""Quality and language models: held-out accuracy on the tables, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from lotwise.llm import language, quality, queries
from lotwise.llm.texts import STRETCH, ngram_hashes, stretches, word_hashes

ODD = [(1, None, None, "a"), (2, "", "en", "a"), (3, "  \n", "en", "b"), (4, "12 34 !!", "en", "b"), (6, "ça va", "fr", "c"), (None, "no key", "de", "c"),
       (5, "x" * 300_000, "en", "c"), (5, "x" * 300_000, "en", "c")]


def test_word_hashes_tell_words_apart_and_ignore_blanks():
    (one,), (two,) = ([word_hashes(c) for c in stretches(t)] for t in ("é b  cc\tb\n", " é b cc b"))
    assert np.array_equal(one, two) and len(one) == 4 and one[1] == one[3] and len(set(one.tolist())) == 3


def test_stretches_keep_every_character_and_cut_at_blanks():
    text = "word " * (STRETCH // 2)
    parts = list(stretches(text))
    assert len(parts) > 1 and max(map(len, parts)) <= STRETCH + 2
    assert sum(len(word_hashes(p)) for p in parts) == STRETCH // 2
    assert list(stretches("")) == [] and ngram_hashes(parts[0][:2], 4).size == 0


def test_quality_on_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    scored = queries.quality_scores(spark, path).where("held_out")
    labels = spark.read.parquet(f"{path}/labels.parquet").where("quality is not null")
    found = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*"),
                                              F.avg((F.col("quality") == 0).cast("int"))).first()
    assert found[0] > 0.97 and found[1] > 500 and found[2] > 0.05


def test_quality_scores_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, body string")
    labels = spark.createDataFrame([(2, 1), (4, 0), (5, 1), (None, 1), (3, None)], "doc_id long, quality int")
    for marks in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(quality.train(docs, marks).score("text")).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert set(scores) == {0.5}


def test_language_of_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.1"
    found = queries.document_languages(spark, path).where("held_out").join(
        spark.read.parquet(f"{path}/documents.parquet").where("lang is not null").select("doc_id", "lang"), "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 and rows > 2000


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, lang string, name string")
    got = docs.select("doc_id", language.train(docs).classify("text").alias("f")).collect()
    assert [r.f.lang for r in got][:4] == ["und"] * 4 and {r.f.lang for r in got} == {"und", "en", "fr"}
    assert got[4].f.lang == "fr" and all(0 <= r.f.score <= 1 for r in got)
    assert {r[0].lang for r in docs.select(language.train(docs.limit(0)).classify("text")).collect()} == {"und"}


def test_filters_hold_all_their_ngrams():
    grams = {n: np.random.default_rng(i).integers(0, 2**63, 3000, np.uint64) for i, n in enumerate("abc")}
    model = language.build(grams)
    for i, name in enumerate("abc"):
        first, second, third = (model.table[0, s] for s in language.slots(grams[name]))
        assert ((first & second & third) >> np.uint64(i) & np.uint64(1)).all()


def test_any_number_of_languages_is_told_apart(spark):
    """Invented languages, each with letters of its own."""
    rows = [(n * 4 + i, "".join(chr(0x4E00 + 20 * n + (i + k) % 20) for k in range(60)), f"l{n}") for n in range(150) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", language.train(docs).classify("text").alias("f")).collect()
    assert len(found) == 600 and all(r.f.lang == r.lang and r.f.score > 0.9 for r in found)


def test_a_language_is_learned_though_many_of_its_texts_are_null(spark):
    """Made-up sentences in two languages, most rows of one without a text."""
    french, english = "le chat mange une pomme dans la maison", "the cat eats an apple inside the house"
    rows = [(i, french if i < 30 else None, "fr") for i in range(3030)] + [(i, english, "en") for i in range(4000, 4060)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(b"une pomme dans la maison")[0] == "fr" and model.predict(b"an apple inside the house")[0] == "en"


def test_books_send_a_bounded_number_of_features():
    book = " ".join(f"word{i * 7919} {i}" for i in range(60_000)).encode()
    found, shares = quality.strongest(book)
    assert len(found) == len(shares) == quality.MAX_FEATURES < len(quality.features(book)[0])
