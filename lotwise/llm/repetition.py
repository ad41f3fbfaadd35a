"""Repetition rules: suffix arrays find every repeated run of words in a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.texts import utf8

#: Words whose suffixes are sorted together; a longer text is sorted whole, by itself.
WORDS_AT_ONCE = 1 << 17
#: Symbols by which all matches are compared at once; longer ones then go on by themselves.
SIDE_BY_SIDE = 32
SYMBOLS = b"#*$%&|<>"


def shared_prefixes(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in the suffix array, -1 if it is the first.

    Where the symbols in front of both are equal too, the match began earlier and is one shorter
    here. Only where a match begins are symbols compared: side by side at first, then the long ones in blocks.
    """
    n = len(symbols)
    begins = np.ones(n, bool)
    inner = np.nonzero(before[1:] > 0)[0] + 1
    begins[inner] = symbols[inner - 1] != symbols[before[inner] - 1]
    shared = np.zeros(n, np.int64)
    start = np.nonzero(begins & (before >= 0))[0]
    for at in range(SIDE_BY_SIDE):
        start = start[np.maximum(start, before[start]) + at < n]
        start = start[symbols[start + at] == symbols[before[start] + at]]
        shared[start] = at + 1
    for one, other in zip(start.tolist(), before[start].tolist()):
        at, block = SIDE_BY_SIDE, SIDE_BY_SIDE
        while size := min(block, n - max(one, other) - at):
            differ = symbols[one + at:one + at + size] != symbols[other + at:other + at + size]
            if differ.any():
                at += int(differ.argmax())
                break
            at, block = at + size, 2 * block
        shared[one] = at
    places = np.arange(n)
    last = np.maximum.accumulate(np.where(begins, places, 0))
    return shared[last] - (places - last)


def longest_matches(symbols: np.ndarray) -> np.ndarray:
    """For each place the length of the longest run that starts there and also starts elsewhere.

    ``symbols`` are numbers from 0 up to their count at most.
    Builds the suffix array by prefix doubling: ``rank`` orders the suffixes by their first
    ``width`` symbols, and only suffixes that still tie are sorted again. The longer of the two
    prefixes that a suffix shares with its neighbours in the array is its longest match.
    """
    n = len(symbols)
    active, width = np.arange(n), 0
    rank = np.zeros(2 * n + 1, np.int32)
    rank[n:] = -1
    while active.size:
        second = symbols[active] if width == 0 else rank[active + width]
        order = np.argsort(rank[active].astype(np.int64) * (n + 1) + second + 1, kind="stable")
        active, second = active[order], second[order]
        old = rank[active]
        group = np.concatenate([[True], old[1:] != old[:-1]])
        fresh = group | np.concatenate([[True], second[1:] != second[:-1]])
        at = np.arange(active.size)
        first = np.maximum.accumulate(np.where(fresh, at, 0))
        rank[active] = old + first - np.maximum.accumulate(np.where(group, at, 0))
        tied = ~fresh
        tied[:-1] |= tied[1:]
        active, width = active[tied], max(1, 2 * width)
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    before = np.full(n, -1)
    before[suffixes[1:]] = suffixes[:-1]
    shared = shared_prefixes(symbols, before)
    longest = shared.copy()
    longest[suffixes[:-1]] = np.maximum(shared[suffixes[:-1]], shared[suffixes[1:]])
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a repeated run of ``least`` symbols or more."""
    starts = np.nonzero(longest >= least)[0]
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return change[:-1].cumsum() > 0


def line_repeats(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def numbered(text: bytes, base: int) -> tuple[np.ndarray, int, int]:
    """The words of a text, numbered from ``base`` on, the next free number, and the characters in them."""
    words, number = text.split(), {}
    own = np.fromiter((number.setdefault(w, base + len(number)) for w in words), np.int32, len(words))
    return own, base + len(number), len(b"".join(words).decode(errors="replace"))


FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "passage_words", "longest_repeat"]


def figures(texts: list[bytes], passage: int) -> np.ndarray:
    """One row of ``FIGURES`` for each text.

    The words of many texts are sorted together. Every text numbers its words afresh from
    where the last one stopped, so runs never match across texts.
    """
    out = np.zeros((len(texts), len(FIGURES)), np.int64)
    symbols, ends, base = [np.zeros(0, np.int32)], [0], 0
    for i, text in enumerate(texts):
        own, base, characters = numbered(text, base)
        symbols.append(own)
        ends.append(ends[-1] + len(own))
        out[i, :4] = len(own), characters, len(text) - len(text.translate(None, SYMBOLS)), line_repeats(text)
    longest = longest_matches(np.concatenate(symbols))
    short, long = covered(longest, 3), covered(longest, passage)
    for i, (start, end) in enumerate(zip(ends, ends[1:])):
        if end > start:
            out[i, 4:] = short[start:end].sum(), long[start:end].sum(), longest[start:end].max()
    return out


def repetition(text: Column | str, passage: int = 20) -> Column:
    """``FIGURES`` of a text column as a struct of longs; a null text counts as empty.

    ``n_repeat_words`` counts words in runs of three or more that occur twice in the text,
    ``passage_words`` those in runs of ``passage`` or more, and ``longest_repeat`` is the
    longest such run. Overlapping occurrences count.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in FIGURES))
    def run(texts: pa.Array) -> pa.Array:
        parts, held, size = [np.zeros((0, len(FIGURES)), np.int64)], [], 0
        for body in utf8(texts):
            held.append(body)
            size += body.count(b" ") + 1
            if size >= WORDS_AT_ONCE:
                parts.append(figures(held, passage))
                held, size = [], 0
        parts.append(figures(held, passage))
        rows = np.concatenate(parts)
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], FIGURES)

    return run(text)


def keeps(found: Column, max_share: float = 0.3, max_repeat: int = 100) -> Column:
    """Whether a text's repeated passages stay within both limits, from its ``repetition`` struct.

    At most ``max_share`` of the words may lie in repeated passages, and no passage that
    repeats may have more than ``max_repeat`` words. A heading or sentence that comes back
    is too short to count as a passage, so short texts may hold one twice.
    """
    return (found["passage_words"] <= max_share * found["n_words"]) & (found["longest_repeat"] <= max_repeat)
