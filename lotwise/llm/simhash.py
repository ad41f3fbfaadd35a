"""SimHash near-duplicates: fingerprints of word shingles, linked by a bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotwise.llm.components import connected_components
from lotwise.llm.texts import utf8
from lotwise.session import work_root

SEED = 42
#: Fingerprints that are compared at once, and the most that one key may bring to a task.
BLOCK = 1 << 16
GROUP = 1 << 12
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, as an unsigned number.

    A bit is set when it is set in more than half of the shingle hashes. A text with fewer
    words than a shingle is hashed as a whole, and one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while (part := np.fromiter(islice(hashes, BLOCK), "<u8")).size:
        total += part.size
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """SimHash of a text column as a signed 64-bit column; null texts count as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_of(t, shingle_words) for t in utf8(texts)), "<u8", len(texts))
        return pa.array(prints.view("<i8"))

    return run(text)


class BitPlanes:
    """Fingerprints stored as 64 vertical bit planes.

    The rows are cut into 64 runs, and bit ``lane`` of word ``w`` belongs to row ``w`` of
    run ``lane``. Rows that lie ``lag`` apart then line up when a plane is moved by ``lag``
    words, and one operation on a word updates 64 distances.
    """

    def __init__(self, prints: np.ndarray, reach: int):
        self.n, self.span = len(prints), -(-len(prints) // 64)
        rows = np.arange(self.span + reach)[:, None] + self.span * np.arange(64)
        held = prints[np.minimum(rows, self.n - 1)]
        bits = np.unpackbits(held.view(np.uint8).reshape(*held.shape, 8), axis=2, bitorder="little")
        self.planes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little").view("<u8")[..., 0]

    def close(self, lag: int, radius: int) -> np.ndarray:
        """Rows ``i`` whose fingerprint differs from that of row ``i + lag`` in ``radius`` bits or fewer.

        The distances are kept as binary digits in separate words and updated by carry-save
        steps. They start so high that difference ``radius + 1`` carries out of the top digit.
        Words in which all 64 distances have done so are abandoned after each eight planes.
        """
        digits = max(1, radius.bit_length())
        start = 2**digits - 1 - radius
        live = np.arange(self.span)
        count = [np.full(self.span, ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        over = np.zeros(self.span, np.uint64)
        for first in range(0, 64, 8):
            for plane in self.planes[first:first + 8]:
                carry = plane[live] ^ plane[live + lag]
                for d in range(digits):
                    count[d], carry = count[d] ^ carry, count[d] & carry
                over |= carry
            keep = over != ALL
            live, over, count = live[keep], over[keep], [c[keep] for c in count]
            if not live.size:
                return live
        within = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, lane = np.nonzero(within)
        rows = live[word] + self.span * lane
        return rows[rows + lag < self.n]


def link_block(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that it is linked to, directly or through others.

    ``prints`` holds groups side by side and ``sizes`` the size of each row's group. All pairs
    inside a group are compared, one lag at a time; small groups drop out as the lag grows.
    """
    root, reach = np.arange(len(prints)), 1
    while (rows := np.nonzero(sizes > reach)[0]).size:
        planes = BitPlanes(prints[rows], 2 * reach)
        for lag in range(reach, 2 * reach):
            left = planes.close(lag, radius)
            a, b = rows[left], rows[left + lag]
            apart = root[a] != root[b]
            for i, j in zip(a[apart].tolist(), b[apart].tolist()):
                while root[i] != i:
                    i = root[i]
                while root[j] != j:
                    j = root[j]
                root[max(i, j)] = min(i, j)
            while apart.any() and not np.array_equal(root, up := root[root]):
                root = up
        reach *= 2
    return root


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in blocks that end with a group: fingerprints, and the size of each row's group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            whole = pa.Table.from_batches(held).combine_chunks()
            prints, starts = _groups(whole)
            if len(starts) > 1:
                yield _sized(prints[:starts[-1]], starts[:-1])
                held = whole.slice(starts[-1]).to_batches()
    if held and sum(b.num_rows for b in held):
        yield _sized(*_groups(pa.Table.from_batches(held)))


def _groups(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.stack([table[c].to_numpy() for c in table.column_names if c != "print"])
    changed = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return table["print"].to_numpy().astype("<i8").view("<u8"), np.concatenate([[0], np.nonzero(changed)[0] + 1])


def _sized(prints: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(np.append(starts, len(prints)))
    return prints, np.repeat(sizes, sizes)


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``print`` within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` fields. Two fingerprints within the radius agree
    in at least two whole fields, so each is filed under every pair of fields and compared
    only with those filed alike. A key with more than ``GROUP`` fingerprints is cut into
    tiles, and each pair of tiles is compared in a task of its own: no pair is left out.
    Each task returns a forest of links, at most one for each fingerprint and key.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    fields = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(fields, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                          .alias("fields", "key"))
    large = keyed.groupBy("fields", "key").count().where(F.col("count") > GROUP)
    tiles = F.coalesce(F.ceil(F.col("count") / GROUP), F.lit(1)).cast("int")
    tiled = (keyed.join(large, ["fields", "key"], "left")
             .withColumn("tile", F.pmod(F.xxhash64("print"), tiles).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .select("fields", "key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "print"))
    place = ["fields", "key", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, sizes in _blocks(batches):
            root = link_block(values, sizes, radius)
            moved = np.nonzero(root != np.arange(len(root)))[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[moved].view("<i8")), pa.array(values[root[moved]].view("<i8"))], ["a", "b"])

    return (tiled.repartition(*place).sortWithinPartitions(*place, "print").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3,
                    radius: int = 2) -> DataFrame:
    """``key, print, component, component_id`` for each document.

    ``print`` is its SimHash, ``component`` names its group by a fingerprint and
    ``component_id`` by the smallest key. Documents belong together when a chain of
    fingerprints, each at most ``radius`` bits from the next, connects them. Copies share a
    fingerprint and are compared once. Null and empty texts have fingerprint zero and are
    linked like others. Rows that repeat a key stay as they are; ``component_id`` is null
    only for a group without any key. An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    signed = docs.select(F.col(key).alias("own"), fingerprint(text, shingle_words).alias("print")).checkpoint()
    held = signed.groupBy("print").agg(F.min("own").alias("first"))
    stars = connected_components(linked_prints(held.select("print"), radius))
    classes = (held.join(stars, held["print"] == stars["node"], "left")
               .select("print", "first", F.coalesce("component", "print").alias("component")))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "component").select("print", "component", "component_id")
    return signed.join(named, "print").select(F.col("own").alias(key), "print", "component", "component_id")


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3,
                radius: int = 2) -> DataFrame:
    """The documents without near-duplicates: the row with the smallest key of each group stays.

    A null key counts as the largest. Rows that repeat both the key and the fingerprint are
    copies, and one of them stays.
    """
    own, value = F.col("own"), F.col("print")
    kept = (near_duplicates(docs.select(F.col(key).alias("own"), F.col(text).alias("body")), "body", "own",
                            shingle_words, radius)
            .groupBy("component").agg(F.min(F.struct(own.isNull(), own, value)).alias("least"))
            .select(_row_name(F.col("least.own"), F.col("least.print")).alias("__row_name")))
    named = docs.withColumn("__row_name", _row_name(F.col(key), fingerprint(text, shingle_words)))
    return named.join(kept, "__row_name", "left_semi").dropDuplicates(["__row_name"]).select(*docs.columns)


def _row_name(key: Column, value: Column) -> Column:
    return F.concat_ws(":", key.cast("string"), F.hex(value))
