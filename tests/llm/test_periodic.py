"""Periodic runs against a search over every distance."""

import random

from lotwise.llm import periodic
from lotwise.llm.queries import run_summary


def every_run(words):
    """All runs, from the stretches in which words agree at each distance."""
    found = []
    for q in range(1, len(words) // periodic.TIMES + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i + q < len(words) and words[i] == words[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + q - start
                part = words[start:start + length]
                smallest = all(any(part[j] != part[j + d] for j in range(length - d)) for d in range(1, q))
                if length >= max(periodic.LEAST, periodic.TIMES * q) and smallest:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(seed):
    """Words of few kinds, with repeated stretches inside repeated stretches."""
    pick = random.Random(seed)
    words = []
    while len(words) < 200:
        part = [pick.choice("abc"[:pick.randint(1, 3)]) for _ in range(pick.randint(1, 12))]
        if pick.random() < 0.3:
            part = part * pick.randint(2, 5) + [pick.choice("abc")]
        words += part * pick.choice([1, 1, 2, 4, 5, 6])
    return words


def test_same_runs_as_a_full_search():
    for seed in range(150):
        words = made_up(seed)
        number = {w: i for i, w in enumerate(sorted(set(words)))}
        assert periodic.runs([number[w] for w in words]) == every_run(words)


def test_column_keeps_texts_apart(spark):
    texts = [None, "", " \n", "one", "a a a", "a a a a a a", *(" ".join(made_up(s)) for s in range(40)), "b " * 50_000,
             "x y\tx y x\ny x y x y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    for r in rows.select("text", periodic.periodic_runs("text").alias("f")).collect():
        words = (r.text or "").split()
        expected = [(0, len(words), 1)] if len(set(words)) == 1 and len(words) > 5 else every_run(words)
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.f.runs] == expected and r.f.n_words == len(words)
        assert r.f.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_names_the_longest_run(spark):
    rows = spark.createDataFrame([(1, "z a b a b a b a b q q q q q q q q"), (2, None)], "doc_id long, text string")
    first, second = run_summary(rows).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 1, 8, 2, 4000) and tuple(second)[:6] == (2, 0, None, None, None, None)
