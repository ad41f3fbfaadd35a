"""Packing by an exact round trip, and the counts and order of mixed sources."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm import mixing, packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pieces_restore_every_document(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "source")
    odd = [(-1, None, "x"), (-2, "", "x"), (None, "tab\t two  blanks   \n\n end ", "x"), (-3, "<|endoftext|> it's we'll ٣٤ ½ 漢字 🙂", "x"),
           (-6, "one  <|endoftext|><|endoftext|>\n two <|endoftext|", "x"), (-4, "a" * 50_000, "x"), (-5, "   　x", "x")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema))
    pieces = packing.pack(docs, VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    want = Counter((k, tuple(e.ids) + (1,)) for (k, _), e in zip(texts, tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False)))
    got, ids = Counter(), []
    for p in sorted(pieces, key=lambda p: p.sequence_id):
        part = np.frombuffer(p.tokens, "<u4").tolist()
        assert p.start == len(ids) and p.length == len(part) == 1 << p.bucket <= 2048 and p.offset == 0
        ids += part
        if len(ids) == p.doc_tokens:
            got[p.doc_id, tuple(ids)] += 1
            ids = []
    assert got == want and not ids
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_lengths_are_binary():
    assert packing.binary_lengths(2 * 2048 + 5, 2048) == [2048, 2048, 4, 1]
    assert packing.binary_lengths(1, 2048) == [1]


def test_poisson_steps_match_the_distribution(spark):
    rates = [0.01, 0.5, 1.0, 7.3, 900.0]
    for rate, steps in spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", mixing.poisson_steps(F.col("rate"))).collect():
        draws = np.random.default_rng(1).poisson(rate, 200_000)
        for k in {0, int(rate), int(rate + rate**.5)}:
            assert abs((draws <= k).mean() - steps[k]) < 0.006
        assert abs(steps[-1] - 1) < 1e-9


def test_copies_follow_the_rates(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                      F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"),
                                      F.lit(1).alias("rate"))
    rates = spark.createDataFrame([("big", 0.5), ("small", 3.0), (None, 1.0), ("absent", 9.0)], "source string, rate double")
    mixed = mixing.mix(docs, rates).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert abs(counts["big"] / 20_000 - 1) < 0.05 and abs(counts["small"] / 30_000 - 1) < 0.05 and abs(counts[None] / 10_000 - 1) < 0.05
    order = [r.doc_id for r in mixed.collect()]
    assert order == [r.doc_id for r in mixing.mix(docs, rates).collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05


def test_tempered_rates_lift_small_sources_and_keep_the_size(spark):
    rows = [(i, "x" * 10, "big") for i in range(900)] + [(i, "x" * 10, "small") for i in range(100)] + [(1, None, "none"), (2, "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rate = {r.source: r.rate for r in mixing.tempered_rates(docs).collect()}
    assert abs(rate["small"] / rate["big"] - 3) < 1e-9 and rate["none"] == 1.0
    assert abs(9000 * rate["big"] + 1000 * rate["small"] + 2 * rate[None] - 10_002) < 1e-6
    assert mixing.mix(docs.limit(0), mixing.tempered_rates(docs.limit(0))).count() == 0


def test_very_long_runs_of_blanks(spark):
    texts = ["x" + " " * 1_000_000 + "y", "a" + "\n" * 1_200_000 + "b<|endoftext|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = Tokenizer.from_file(VOCABULARY)
    for key, text in enumerate(texts):
        parts = packing.pack(rows.where(F.col("doc_id") == key), VOCABULARY).orderBy("start").collect()
        assert b"".join(p.tokens for p in parts) == np.array(whole.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()


def test_steps_of_large_rates_take_time_in_proportion(spark):
    (steps,), = spark.createDataFrame([(200_000.0,)], "rate double").select(mixing.poisson_steps(F.col("rate"))).collect()
    draws = np.random.default_rng(1).poisson(200_000, 200_000)
    assert all(abs((draws <= k).mean() - steps[k]) < 0.006 for k in (199_000, 200_000, 200_500)) and abs(steps[-1] - 1) < 1e-7
