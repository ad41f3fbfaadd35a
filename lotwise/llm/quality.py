"""Text quality classifier: averaged vectors of hashed words and character n-grams, and a softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.texts import MIX, ngram_hashes, stretches, utf8, word_hashes

#: Hash buckets of words, word pairs and character n-grams.
BUCKET_BITS = 17
NGRAMS = (3, 4)
#: Labelled texts that a model is fitted on at most.
MAX_ROWS = 2000
#: Buckets of one training text that are sent to the driver at most.
MAX_FEATURES = 1 << 14


def buckets(codes: np.ndarray) -> np.ndarray:
    """The hash bucket of every feature in a stretch of text, repeats included.

    A word that repeats the one before it gives bucket 0, whatever the word is, so that
    stuttering texts look alike.
    """
    words = word_hashes(codes)
    left, right = words[:-1], words[1:]
    pairs = np.where(left == right, 0, (left ^ right >> np.uint64(1)) * MIX)
    return (np.concatenate([words, pairs, *(ngram_hashes(codes, n) for n in NGRAMS)])
            >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text, and the share of its features that falls into each."""
    counts = np.zeros(1 << BUCKET_BITS)
    for codes in stretches(text.decode(errors="replace")):
        counts += np.bincount(buckets(codes), minlength=len(counts))
    found = np.nonzero(counts)[0]
    return found.astype(np.int32), (counts[found] / max(counts.sum(), 1)).astype(np.float32)


def strongest(text: bytes, most: int = MAX_FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """The ``features`` of a text; of a book only the ``most`` buckets with the largest shares."""
    found, shares = features(text)
    if found.size > most:
        kept = np.sort(np.argpartition(-shares, most)[:most])
        found, shares = found[kept], shares[kept]
    return found, shares


@dataclass
class QualityModel:
    """A trained classifier, reduced to one weight for each bucket.

    The softmax of two classes is linear in the mean of the learned vectors. So the mean of
    ``weights`` over a text's features, plus ``bias``, is the log-odds of good quality.
    """

    weights: np.ndarray
    bias: float

    def probability(self, text: bytes) -> float:
        total = number = 0
        for codes in stretches(text.decode(errors="replace")):
            found = buckets(codes)
            total, number = total + float(self.weights[found].sum()), number + found.size
        return float(1 / (1 + np.exp(np.clip(-self.bias - total / max(number, 1), -500, 500))))

    def score(self, text: Column | str) -> Column:
        """Probability of good quality of a text column; a null or empty text gets that of the bias alone."""
        model = self

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            return pa.array([model.probability(t) for t in utf8(texts)], pa.float64())

        return run(text)


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, epochs: int = 6, rate: float = 60.0,
        seed: int = 7) -> QualityModel:
    """Learn vectors and output weights from ``(buckets, shares, label)`` rows by stochastic gradient descent."""
    if not rows:
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (dimensions, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for i in random.permutation(len(rows)):
            found, shares, label = rows[i]
            hidden = shares @ vectors[found]
            logits = hidden @ output + bias
            odds = np.exp(logits - logits.max())
            error = (np.arange(2) == label) - odds / odds.sum()
            vectors[found] += pace * shares[:, None] * (output @ error)
            output += 0.01 * pace * np.outer(hidden, error)
            bias += 0.001 * pace * error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit a model on documents that ``labels`` marks 1 (good) or 0.

    At most ``max_rows`` labelled texts are used, drawn by a hash of their key; the executors
    turn them into bucket shares, so whole texts never reach the driver. Rows without a key
    or label are left out. Without any labelled text every score is 0.5.
    """
    drawn = (labels.select(F.col(key).alias("own"), F.col(label).cast("int").alias("mark")).dropna()
             .orderBy(F.xxhash64("own"), "own", "mark").limit(max_rows))
    # The drawn labels have max_rows narrow rows at most.
    marked = (docs.select(F.col(key).alias("own"), F.col(text).alias("body")).join(F.broadcast(drawn), "own")
              .select("body", "mark"))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [strongest(t) for t in utf8(batch["body"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f.tobytes() for f, _ in found], pa.binary()),
                 pa.array([s.tobytes() for _, s in found], pa.binary()), batch["mark"]], ["found", "shares", "mark"])

    rows = marked.mapInArrow(shares, "found binary, shares binary, mark int").limit(max_rows).collect()
    return fit([(np.frombuffer(r.found, np.int32), np.frombuffer(r.shares, np.float32), r.mark)
                for r in sorted(rows, key=lambda r: (r.mark, bytes(r.found)))])
