"""Periodic runs: stretches of a text in which the same words come back at a fixed distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.texts import utf8

#: A run holds its period so many times at least, and so many words.
TIMES, LEAST = 4, 6
#: Words that are indexed together; a longer text is indexed whole, by itself.
WORDS_AT_ONCE = 1 << 17


def levels(longest_period: int) -> Iterator[tuple[int, int, int]]:
    """``(first, last, k)``: periods and the length of the word k-grams that find them.

    A run of period ``q`` overlaps itself by ``(TIMES - 1) * q`` words or more when it is moved by
    ``q``, so it holds every k-gram up to that length twice. With ``k >= 2 * q - 1`` the next
    occurrence of such a k-gram is exactly ``q`` words on: a nearer one would make the period
    smaller. Each ``k`` is at most twice the one before, so that its k-grams are pairs of those.
    """
    first, last, k = 1, 3, LEAST - 1
    while first <= longest_period:
        yield first, last, k
        first = last + 1
        k = min((TIMES - 1) * first, 2 * k)
        last = (k + 1) // 2


def _repeated(places: np.ndarray, names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose name occurs more than once, by name and place, and the names as numbers for all ``size`` places."""
    order = np.argsort(names, kind="stable")
    places, names = places[order], names[order]
    fresh = np.concatenate([[True], names[1:] != names[:-1]])[:len(names)]
    alone = fresh & np.concatenate([fresh[1:], [True]])[:len(names)]
    rank = np.full(size, -1)
    rank[places] = np.where(alone, -1, fresh.cumsum())
    return places[~alone], rank


def runs(symbols: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period; ``symbols`` are numbers from 0.

    K-grams seed the search: each pair of neighbouring occurrences at a distance that its level
    covers is extended to both sides while the words agree. For each distance the furthest
    covered place is kept, so that no run is extended twice.
    """
    size, found = len(symbols), []
    places, rank = _repeated(np.arange(size), np.array(symbols, np.int64), size)
    held = 1
    for first, last, k in levels(size // TIMES):
        while held < k and places.size:
            shift = min(held, k - held)
            places = np.sort(places[places + shift < size])
            places = places[rank[places + shift] >= 0]
            places, rank = _repeated(places, rank[places] * (size + 1) + rank[places + shift], size)
            held += shift
        if not places.size:
            break
        lag = np.where(rank[places[1:]] == rank[places[:-1]], places[1:] - places[:-1], 0)
        seeds = np.nonzero((lag >= first) & (lag <= last))[0]
        seeds = seeds[np.argsort(places[seeds])]
        covered: dict[int, int] = {}
        for at, q in zip(places[seeds].tolist(), lag[seeds].tolist()):
            if at < covered.get(q, 0):
                continue
            start, end = at, at + k
            while start and symbols[start - 1] == symbols[start - 1 + q]:
                start -= 1
            while end + q < size and symbols[end] == symbols[end + q]:
                end += 1
            covered[q] = end
            if end + q - start >= max(LEAST, TIMES * q):
                found.append((start, end + q - start, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period, joined by blanks."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(w for w, n in zip(words, change.cumsum().tolist()) if not n) if found else b" ".join(words)


def periodic_runs(text: Column | str) -> Column:
    """``struct<n_words, runs, collapsed>`` of a text column.

    ``runs`` is an ``array<struct<start, length, period>>``, counted in words from 0: each stretch
    that repeats its shortest period ``TIMES`` times or more, has ``LEAST`` words or more and cannot
    be made longer. ``collapsed`` is the text with each run cut to its first period and single
    blanks between words. Null and empty texts have no words and no runs.
    """
    shape = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(texts: list[bytes]) -> tuple[list, list, list]:
        """Texts are indexed together. Each numbers its words afresh from where the last one stopped, so no run crosses them."""
        symbols: list[int] = []
        words, ends, base = [t.split() for t in texts], [0], 0
        for own in words:
            number: dict[bytes, int] = {}
            symbols += [number.setdefault(w, base + len(number)) for w in own]
            base += len(number)
            ends.append(len(symbols))
        held: list[list] = [[] for _ in texts]
        found = runs(symbols)
        owner = np.searchsorted(ends, [start for start, _, _ in found], side="right") - 1
        for i, (start, length, period) in zip(owner.tolist(), found):
            held[i].append((start - ends[i], length, period))
        return [len(w) for w in words], held, [collapse(w, h) for w, h in zip(words, held)]

    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def run(texts: pa.Array) -> pa.Array:
        counts, found, short, held, size = [], [], [], [], 0

        def add() -> None:
            for whole, part in zip((counts, found, short), search(held)):
                whole += part

        for body in utf8(texts):
            held.append(body)
            size += body.count(b" ") + 1
            if size >= WORDS_AT_ONCE:
                add()
                held, size = [], 0
        add()
        spans = pa.array([[{"start": s, "length": n, "period": q} for s, n, q in own] for own in found], shape)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), spans, pa.array(short, pa.binary()).cast(pa.string())],
                                          ["n_words", "runs", "collapsed"])

    return run(text)
