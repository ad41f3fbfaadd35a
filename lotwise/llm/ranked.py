"""Ranked lexical search: each item's documents are grouped by the terms they match, best groups first."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lotwise.llm.texts import utf8
from lotwise.session import run_folder

#: Documents of one shard and items of one block; a task compares one block with one shard.
SHARD, ITEMS = 8192, 256
#: Item terms that are sent to every executor at most, to leave other terms out early.
FEW_TERMS = 1_000_000
#: ASCII letters in lower case, digits and all bytes of other characters make up terms; the rest become blanks.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(256))
#: Scale of a term's saturation, how much of it depends on length (percent), and its steepness.
SCALE, BY_LENGTH, STEEPNESS = 1_000_000_000, 25, 12


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def _postings(docs: DataFrame, text: str, key: str, wanted: frozenset[bytes] | None) -> DataFrame:
    """``own, n, terms, times``: each document's number of terms, and how often it holds the wanted ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = [], []
            for body in utf8(batch["body"]):
                terms = terms_of(body)
                n.append(len(terms))
                found.append(Counter(terms if wanted is None else filter(wanted.__contains__, terms)))
            yield pa.RecordBatch.from_arrays(
                [batch["own"], pa.array(n, pa.int64()),
                 pa.array([list(f) for f in found], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["own", "n", "terms", "times"])

    schema = StructType([StructField("own", docs.schema[key].dataType)]).add("n", "long").add(
        "terms", ArrayType(StringType())).add("times", ArrayType(LongType()))
    return docs.select(F.col(key).alias("own"), F.col(text).alias("body")).mapInArrow(count, schema)


class Shard:
    """Documents of one shard: who holds a term as a bitmap, and what a term adds to a score."""

    def __init__(self, docs: pa.Table, terms: dict[str, int]) -> None:
        docs = docs.sort_by("own")
        self.ids, self.size = docs["own"].to_numpy(), docs.num_rows
        lists = docs["terms"].combine_chunks()
        number = pa.compute.index_in(lists.flatten(), pa.array(terms, pa.string()))
        known = number.is_valid().to_numpy(zero_copy_only=False)
        term = number.fill_null(0).to_numpy()[known].astype(np.int64)
        doc = np.repeat(np.arange(self.size), lists.value_lengths().to_numpy())[known]
        times = docs["times"].combine_chunks().flatten().to_numpy()[known]
        part = SCALE * times // (1000 * times + STEEPNESS * docs["m"].to_numpy()[doc])
        order = np.argsort(term * self.size + doc)
        #: One sorted number for each posting, and what it is worth for a weight of 1.
        self.places, self.parts = (term * self.size + doc)[order], part[order]
        held = np.zeros((len(terms), self.size), bool)
        held.reshape(-1)[self.places] = True
        self.bitmaps = np.packbits(held, axis=1)
        self.most = np.zeros(len(terms), np.int64)
        np.maximum.at(self.most, term, part)

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct sets of ``terms`` that documents match, as rows of bits, and each document's set."""
        held = np.unpackbits(self.bitmaps[terms], axis=1, count=self.size)
        packed = np.ascontiguousarray(np.packbits(held, axis=0).T)
        wide = np.zeros((self.size, -(-packed.shape[1] // 8) * 8), np.uint8)
        wide[:, :packed.shape[1]] = packed
        words = wide.view(np.uint64)
        _, first, own = np.unique(words[:, 0] if words.shape[1] == 1 else words, axis=0, return_index=True,
                                  return_inverse=True)
        return held[:, first].T.astype(np.int64), own.reshape(-1)

    def scores(self, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The exact scores of some documents."""
        wanted = terms[:, None] * self.size + docs
        at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        return weights @ np.where(self.places[at] == wanted, self.parts[at], 0)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for weighted terms, ties to the smaller id.

        Documents that match the same terms share a highest possible score. Groups are scored
        from the highest down, until no group left can reach the ``k``-th best.
        """
        present = self.most[terms] > 0
        terms, weights = terms[present], weights[present]
        if not terms.size:
            return self.ids[:0], np.zeros(0, np.int64)
        matched, own = self.masks(terms)
        limit = matched @ (weights * self.most[terms])
        order = np.argsort(-limit, kind="stable")
        by_group = np.argsort(own, kind="stable")
        ends = np.cumsum(np.bincount(own, minlength=len(limit)))
        docs, scores, at, wide = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
        while at < len(order) and limit[order[at]] > 0:
            if docs.size == k and limit[order[at]] < scores[-1]:
                break
            group = np.concatenate([by_group[ends[g - 1] if g else 0:ends[g]] for g in order[at:at + wide]])
            docs = np.concatenate([docs, group])
            scores = np.concatenate([scores, self.scores(group, terms, weights)])
            best = np.lexsort((docs, -scores))[:k]
            docs, scores, at, wide = docs[best], scores[best], at + wide, 2 * wide
        return self.ids[docs[scores > 0]], scores[scores > 0]


def search(items: DataFrame, docs: DataFrame, k: int = 20, item_key: str = "item_id", key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best.

    A term counts the more, the fewer documents hold it; repeats in a document count less and
    less, and more in short documents; repeats in the item count in full. All scores are
    integers. Equal scores are ranked by ``key``, and documents without a common term are left
    out. Null texts have no terms. Items or documents that repeat a key are separate ones: a
    repeated item's terms are joined, and each repeated document has a rank of its own.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "ranked_search")

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([terms_of(t) for t in utf8(texts)], pa.list_(pa.binary())).cast(pa.list_(pa.string()))

    (items.select(F.col(item_key).alias("item"), F.explode(split(F.col(text))).alias("term"))
     .groupBy("item", "term").agg(F.count("*").alias("repeats")).write.parquet(f"{folder}/asked"))
    asked = spark.read.parquet(f"{folder}/asked")
    # The list of terms is cut off beyond its bound, and then not used.
    few = [r.term.encode() for r in asked.select("term").distinct().limit(FEW_TERMS + 1).toLocalIterator()]
    _postings(docs, text, key, frozenset(few) if len(few) <= FEW_TERMS else None).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")

    size = postings.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(size.docs) + 2) / (2 * F.col("df") + 1)))
    (asked.join(held, "term").select("item", "term", (F.col("repeats") * weight).alias("weight")).where("weight > 0")
     .write.parquet(f"{folder}/weighted"))
    weighted = spark.read.parquet(f"{folder}/weighted")

    shards = -(-size.docs // SHARD) or 1
    blocks = -(-weighted.select("item").distinct().count() // ITEMS) or 1
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, shards)]
    left = weighted.select("*", F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), every[1].alias("shard"))
    length = F.expr(f"{BY_LENGTH} * n * {size.docs} div {max(size.terms, 1)}")
    right = (postings.where(F.size("terms") > 0)
             .select("own", "terms", "times", (100 - BY_LENGTH + length).alias("m"),
                     F.pmod(F.xxhash64("own", "n", "terms"), F.lit(shards)).alias("shard"), every[0].alias("block")))

    def best(some: pa.Table, others: pa.Table) -> pa.Table:
        parts = []
        if some.num_rows and others.num_rows:
            names = some["term"].unique()
            shard = Shard(others, names)
            some = some.append_column("number", pa.compute.index_in(some["term"], names)).sort_by("item")
            number, weights = some["number"].to_numpy().astype(np.int64), some["weight"].to_numpy()
            edges = np.append(np.unique(some["item"].to_numpy(), return_index=True)[1], some.num_rows)
            for start, end in zip(edges, edges[1:]):
                ids, scores = shard.best(number[start:end], weights[start:end], k)
                parts.append(pa.table({"item": some["item"].take(pa.array([start] * len(ids), pa.int64())), "own": ids,
                                       "score": scores}, found))
        return pa.concat_tables(parts) if parts else found.empty_table()

    found = pa.schema([("item", pa.int64()), ("own", pa.int64()), ("score", pa.int64())])
    tile = ["block", "shard"]
    top = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(best, "item long, own long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "own")
    return (top.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_key), "rank", F.col("own").alias(key), "score"))
