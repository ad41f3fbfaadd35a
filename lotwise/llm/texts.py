"""Helpers shared by the operators that read whole texts on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Longest stretch of a text that is worked on at once; it bounds the memory of the arrays.
STRETCH = 1 << 18
#: Odd multipliers that set the places of a word or an n-gram apart.
PLACES = np.random.default_rng(0).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow column as UTF-8 bytes; a null is an empty text.

    ``bytes.split`` and ``bytes.lower`` treat exactly the ASCII blanks and letters, so
    words come out the same whatever other characters a text holds.
    """
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def stretches(text: str) -> Iterator[np.ndarray]:
    """The code points of a text, in stretches of bounded length that end at a blank where there is one.

    Every stretch begins and ends with a blank, so that n-grams mark the ends of words.
    """
    at = 0
    while at < len(text):
        end = at + STRETCH
        if end < len(text):
            end = text.rfind(" ", at + 1, end) if " " in text[at + 1:end] else end
        yield np.frombuffer(f" {text[at:end]} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        at = end


def ngram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash for each run of ``n`` characters; its high bits are the well-mixed ones."""
    total = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for i in range(n if total.size else 0):
        total += codes[i:len(total) + i] * PLACES[i]
    return (total ^ total >> np.uint64(29)) * MIX


def word_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word, in order."""
    blank = (codes == 32) | (codes - np.uint64(9) < 5)
    starts = np.nonzero(blank[:-1] & ~blank[1:])[0] + 1
    if not starts.size:
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    total = np.add.reduceat(np.where(blank, 0, codes)[starts[0]:] * PLACES[place & 63], starts - starts[0])
    return (total ^ total >> np.uint64(29)) * MIX
