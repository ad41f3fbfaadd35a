"""Secret scan: known credential forms, and strings of high entropy found by a sliding window."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.texts import utf8

#: Forms of credentials, in the order in which spans at one place are listed: pattern and least length of its last group.
FORMS = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = [*FORMS, "entropy"]
#: A text without any of these holds no match of the form.
MARKS = {"assign": ":=", "access": ["AKIA"], "hex": "0123456789abcdef"}

WINDOW = 20
#: Strings that may hold secrets.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}")
#: Names and values of a candidate, as in ``NAME=value``; a last value keeps its padding.
PART = re.compile(r"[^=]+(?:=+\Z)?")
#: Runs of one alphabet that a window is moved over, and the bits per character that give a secret
#: away: about 19 of 20 windows of random characters of that alphabet reach them.
ALPHABETS = [
    (re.compile(r"[0-9]{20,}"), 2.64), (re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}"), 3.04),
    (re.compile(r"[A-Z2-7]{20,}|[a-z2-7]{20,}"), 3.48), (re.compile(r"[A-Z0-9]{20,}|[a-z0-9]{20,}"), 3.54),
    (re.compile(r"[A-Za-z0-9+/=_-]{20,}"), 3.78),
]
#: Harmless strings: words without digits, dashed or underscored names, UUIDs, repeated placeholders.
ALLOWED = [
    re.compile(r"[A-Za-z]+"), re.compile(r"[A-Za-z]*(?:[-_/][A-Za-z]*|[-_/][0-9]{1,4})+"),
    re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"), re.compile(r"(?i).*(?:example|placeholder|x{6}).*"),
]

#: Part of a window's entropy that a character seen ``n`` times takes away.
COST = [n * log2(n) if n else 0.0 for n in range(WINDOW + 1)]


def dense_stretches(value: str, threshold: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``value`` whose Shannon entropy reaches ``threshold`` bits per character.

    Moving the window by one changes two counts, and the entropy by their parts alone.
    """
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(value):
        n = counts.get(c, 0)
        total += COST[n + 1] - COST[n] if n < WINDOW else 0.0
        counts[c] = n + 1
        if i + 1 < WINDOW:
            continue
        if log2(WINDOW) - total / WINDOW >= threshold:
            if i + 1 - WINDOW > end >= 0:
                yield start, end
                start = -1
            start, end = (i + 1 - WINDOW if start < 0 else start), i + 1
        gone = value[i + 1 - WINDOW]
        n = counts[gone]
        total -= COST[n] - COST[n - 1]
        counts[gone] = n - 1
    if end >= 0:
        yield start, end


def harmless(value: str) -> bool:
    """Whether a string is of an allowed form, padding aside."""
    return any(a.fullmatch(value.rstrip("=")) for a in ALLOWED)


def random_stretches(value: str) -> list[tuple[int, int]]:
    """Stretches of ``value`` that look random for the alphabet they are written in, joined where they overlap."""
    found = sorted((run.start() + s, run.start() + e) for runs, threshold in ALPHABETS for run in runs.finditer(value)
                   if not harmless(run[0]) for s, e in dense_stretches(run[0], threshold))
    joined: list[tuple[int, int]] = []
    for start, end in found:
        if joined and start <= joined[-1][1]:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    return joined


def find(text: str) -> list[tuple[int, int, int]]:
    """``(start, place of the kind in KINDS, end)`` of every secret in a text, in order.

    Each form's matches are the leftmost that do not overlap; those that are too short are
    dropped and their text isn't tried again. Entropy spans are added where no form has matched.
    """
    spans = []
    for place, (kind, (pattern, least)) in enumerate(FORMS.items()):
        if any(mark in text for mark in MARKS[kind]):
            spans += [(m.start(), place, m.end()) for m in pattern.finditer(text) if len(m[1]) >= least]
    known = sorted(spans)
    starts, ends = [s for s, _, _ in known], [0, *accumulate((e for _, _, e in known), max)]

    def met(start: int, end: int) -> bool:
        """Whether a known span overlaps; ``ends`` holds how far those before a place reach."""
        return ends[bisect_left(starts, end)] > start

    for m in (part for c in CANDIDATE.finditer(text) for part in PART.finditer(text, c.start(), c.end())):
        if len(m[0]) >= WINDOW and not harmless(m[0]) and not met(m.start(), m.end()):
            spans += [(m.start() + s, len(FORMS), m.start() + e) for s, e in random_stretches(m[0])]
    return sorted(spans)


def secrets(text: Column | str) -> Column:
    """``array<struct<kind, start, end>>`` of a text column, in order of place.

    Positions count characters, and ``end`` is the first one after the span. Null and empty
    texts have no secrets.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def run(texts: pa.Array) -> pa.Array:
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find(t.decode(errors="replace"))]
                         for t in utf8(texts)], shape)

    return run(text)
