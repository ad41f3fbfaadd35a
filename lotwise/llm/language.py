"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.texts import ngram_hashes, stretches, utf8

NGRAM = 4
#: Up to 64 languages share a row of 2 ** FILTER_BITS slots; each n-gram sets its language's bit in three of them.
FILTER_BITS = 20
SHIFTS = (44, 24, 4)
#: Texts that each language is learned from at most, and how many of them must hold an n-gram.
MAX_TEXTS = 400
LEAST_TEXTS = 3
UNKNOWN = "und"


def hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of the lower-case n-grams of a text, repeats included."""
    return (ngram_hashes(codes, NGRAM) for codes in stretches(text.decode(errors="replace").lower()))


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The three places of each n-gram in the filter table."""
    return [(grams >> np.uint64(s) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.intp) for s in SHIFTS]


@dataclass
class LanguageModel:
    """Bloom filters of all languages, sliced by bit: language ``i`` has bit ``i % 64`` of the slots in row ``i // 64``."""

    names: list[str]
    table: np.ndarray

    def __post_init__(self) -> None:
        #: Chance that an unseen n-gram passes a language's filter by accident.
        self.false_positive = (self.members(self.table) / (1 << FILTER_BITS)) ** len(SHIFTS)

    def members(self, masks: np.ndarray) -> np.ndarray:
        """How many masks hold each language's bit; ``masks`` has a row for each row of the table."""
        return np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(self.names))])

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language that holds most n-grams of the text, and its part of all languages' shares."""
        if not self.names or not any(map(str.isalpha, text.decode(errors="replace"))):
            return UNKNOWN, 0.0
        total, found = 0, np.zeros(len(self.names))
        for grams in hashes(text):
            first, second, third = (self.table[:, s] for s in slots(grams))
            total += grams.size
            found += self.members(first & second & third)
        share = np.maximum((found / max(total, 1) - self.false_positive) / (1 - self.false_positive), 0)
        best = int(share.argmax())
        return self.names[best], float(share[best] / share.sum()) if share.sum() > 0 else 0.0

    def classify(self, text: Column | str) -> Column:
        """``struct<lang, score>`` for a text column; ``und`` and 0 for texts without a letter."""
        model = self

        @F.arrow_udf("lang string, score double")
        def run(texts: pa.Array) -> pa.Array:
            found = [model.predict(t) for t in utf8(texts)]
            return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.string()),
                                               pa.array([s for _, s in found], pa.float64())], ["lang", "score"])

        return run(text)


def build(grams: dict[str, np.ndarray]) -> LanguageModel:
    """Filters from each language's n-gram hashes."""
    names = sorted(grams)
    table = np.zeros((-(-len(names) // 64), 1 << FILTER_BITS), np.uint64)
    for i, name in enumerate(names):
        for places in slots(grams[name]):
            table[i // 64, places] |= np.uint64(1 << i % 64)
    return LanguageModel(names, table)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn the n-grams of each language from rows that name one.

    Each language is learned from ``max_texts`` texts at most, drawn by a hash of their key.
    An n-gram counts once several texts hold it, which keeps stray foreign words out. Rows
    without a key, text or language are left out; a table without any gives a model that
    answers ``und``.
    """
    docs = docs.where(F.col(text).isNotNull())
    named = docs.select(F.col(key).alias("own"), F.col(lang).alias("name")).dropna().withColumn(
        "place", F.xxhash64("own"))
    # Twice as many rows as needed come from the low end of the hash range, however common a language is.
    edge = named.groupBy("name").agg((F.lit(-(2.0**63)) + 2.0**64 * (2 * max_texts + 50) / F.count("*")).alias("edge"))
    order = Window.partitionBy("name").orderBy("place", "own")
    # One row for each language.
    drawn = (named.join(F.broadcast(edge), "name").where(F.col("place") <= F.col("edge"))
             .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= max_texts).select("own", "name"))
    # Each language has max_texts narrow rows at most.
    texts = (docs.select(F.col(key).alias("own"), F.col(lang).alias("name"), F.col(text).alias("body"))
             .join(F.broadcast(drawn), ["own", "name"]).select("name", "body"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes(t)])) for t in utf8(batch["body"])]
            yield pa.RecordBatch.from_arrays(
                [batch["name"], pa.array([f.tobytes() for f in found], pa.binary())], ["name", "grams"])

    def common(texts: pa.Table) -> pa.Table:
        parts = [np.frombuffer(g.as_py(), np.uint64) for g in texts["grams"]]
        values, times = np.unique(np.concatenate(parts), return_counts=True)
        kept = values[times >= min(LEAST_TEXTS, len(parts))]
        return pa.table({"name": texts["name"][:1], "grams": pa.array([kept.tobytes()], pa.binary())})

    # Languages are counted on the executors, so that only the n-grams they keep reach the driver.
    shape = "name string, grams binary"
    kept = texts.mapInArrow(distinct, shape).groupBy("name").applyInArrow(common, shape)
    return build({row.name: np.frombuffer(row.grams, np.uint64) for row in kept.toLocalIterator()})
