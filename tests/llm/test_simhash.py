"""Near-duplicates against a comparison of all pairs, on small texts made up for the tests."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lotwise.llm import simhash
from lotwise.llm.components import connected_components


def brute_print(text, width=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius):
    """The smallest member that each distinct value reaches over steps of ``radius`` bits or fewer."""
    values = sorted(set(prints))
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= radius:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {v: top(v) for v in values}


def clustered(seed, centres=20, members=12):
    draw = random.Random(seed)
    out = [0, (1 << 64) - 1]
    for _ in range(centres):
        at = draw.getrandbits(64)
        for _ in range(members):
            out.append(at)
            at ^= 1 << draw.randrange(64) | 1 << draw.randrange(64) | (1 << draw.randrange(64) if draw.random() < .3 else 0)
    return out


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_find_exactly_the_close_pairs(radius):
    values = np.array(clustered(radius), np.uint64)
    for lag in (1, 2, 7, 40):
        planes = simhash.BitPlanes(values, lag)
        want = [i for i in range(len(values) - lag) if (int(values[i]) ^ int(values[i + lag])).bit_count() <= radius]
        assert sorted(planes.close(lag, radius).tolist()) == want


def test_links_connect_the_same_groups_as_all_pairs(spark, monkeypatch):
    values = clustered(9)
    signed = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in set(values)], "print long")
    want = brute_groups(values, 2)
    for group in (simhash.GROUP, 3):
        monkeypatch.setattr(simhash, "GROUP", group)
        edges = [(r.a % 2**64, r.b % 2**64) for r in simhash.linked_prints(signed, 2).collect()]
        assert all(want[a] == want[b] for a, b in edges)
        got = {v: v for v in want}
        for _ in want:
            for a, b in edges:
                got[a] = got[b] = min(got[a], got[b])
        assert got == want


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200), (-5, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: -5, 201: -5, -5: -5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, close copies, nulls, blanks and texts of a few words."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéß", k=draw.randrange(1, 9))) for _ in range(300)]
    long = [" ".join(draw.choices(words, k=400)) for _ in range(12)]
    near = [t.replace(t.split()[draw.randrange(400)], "changed", 1) for t in long for _ in range(4)]
    odd = [None, "", " \t\n", "one", "ONE", "one two", "one two three", "one two three", "One  Two\tTHREE", "a " * 5000]
    rows = list(enumerate(long + near + odd + long[:3]))
    return rows + [rows[0], (None, "one"), (None, None), (None, "lonely text without a key"), (None, "another lonely text, longer")]


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts], "doc_id long, text string, print int, component string")
    got = simhash.near_duplicates(docs).collect()
    prints = {(k, t): brute_print(t) for k, t in texts}
    groups = brute_groups(prints.values(), 2)
    first = {}
    for (k, _), p in prints.items():
        if k is not None:
            first[groups[p]] = min(k, first.get(groups[p], k))
    want = sorted(((k, prints[k, t], first.get(groups[prints[k, t]])) for k, t in texts), key=str)
    assert sorted(((r.doc_id, r.print % 2**64, r.component_id) for r in got), key=str) == want


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = simhash.one_of_each(docs).collect()
    groups = brute_groups([brute_print(t) for _, t in texts], 2)
    assert sorted(groups[brute_print(r.text)] for r in kept) == sorted(set(groups.values()))
    assert simhash.one_of_each(docs.limit(0)).count() == 0
