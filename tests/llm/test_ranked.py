"""Ranked lexical search against scores of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lotwise.llm import ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(items, docs, k):
    """The best documents of each item, by the formula and in Python's own integers."""
    held = [(key, Counter(terms(text))) for key, text in docs]
    held = [(key, t) for key, t in held if t]
    size, total = len(held), sum(sum(t.values()) for _, t in held)
    df = Counter(t for _, own in held for t in own)
    found = []
    for item in {i for i, _ in items}:
        asked = Counter(t for i, text in items if i == item for t in terms(text))
        scores = []
        for key, own in held:
            m = 75 + 25 * sum(own.values()) * size // total
            scores.append((-sum(n * math.floor(1000 * math.log((2 * size + 2) / (2 * df[t] + 1)))
                                * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t, n in asked.items() if t in own), key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(found)


def test_same_ranks_as_scoring_everything(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    assert sorted(map(tuple, ranked.search(items, docs).collect())) == every_score(items.collect(), docs.collect(), 20)


def test_many_blocks_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ranked, "SHARD", 40)
    monkeypatch.setattr(ranked, "ITEMS", 3)
    monkeypatch.setattr(ranked, "FEW_TERMS", 5)  # too few for the terms, so all postings are kept
    pick = random.Random(3)
    docs = [(i // 2, " ".join(pick.choices("the Éa öb c1 D e f_g h!i".split(), k=pick.randint(0, 30)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "... \n"), (903, "rare " * 20_000), (904, "rare")]
    items = [(i, " ".join(pick.choices("the éa öb C1 d e g h".split(), k=5))) for i in range(9)]
    items += [(20, None), (21, "?"), (22, "unseen"), (23, "rare rare the"), (23, "e"), (24, " ".join(f"w{i}" for i in range(200)) + " c1")]
    rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as own", "3 as m")
    found = ranked.search(spark.createDataFrame(items, "item_id long, text string"), rows, k=7).collect()
    assert sorted(map(tuple, found)) == every_score(items, docs, 7)
    assert ranked.search(spark.createDataFrame(items, "item_id long, text string"), rows.limit(0)).count() == 0


def test_groups_beyond_64_terms():
    random = np.random.default_rng(1)
    held = [sorted(random.choice(90, random.integers(1, 80), False).tolist()) for _ in range(200)]
    docs = pa.table({"own": np.arange(200), "m": np.full(200, 100), "terms": [[f"t{t}" for t in own] for own in held],
                     "times": [[1 + t % 3 for t in own] for own in held]})
    shard = ranked.Shard(docs, pa.array([f"t{t}" for t in range(90)]))
    weights = random.integers(1, 100, 90)
    score = [sum(int(weights[t]) * (10**9 * (1 + t % 3) // (1000 * (1 + t % 3) + 1200)) for t in own) for own in held]
    ids, found = shard.best(np.arange(90), weights, 10)
    assert list(zip(found.tolist(), ids.tolist())) == sorted(zip(score, range(200)), key=lambda s: (-s[0], s[1]))[:10]
