"""Best-fit packing: partitions fill sequences by themselves, then their underfull ones are merged."""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from lotwise.llm.texts import utf8
from lotwise.session import run_folder

#: Kinds of characters by which the word-level BPE cuts a text.
BLANK, LETTER, NUMBER, OTHER = range(4)
WORD_END = "</w>"
#: Tokens that a task collects before it places them, longest pieces first.
WINDOW = 1 << 22
#: Sequences that one merging task receives, and the filled share from which a sequence is left as it is.
MERGED_AT_ONCE = 1 << 16
NEARLY_FULL = 0.99


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of every character, by its code point."""
    every, found = "".join(map(chr, range(sys.maxunicode + 1))), np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, name in (BLANK, "White_Space"), (LETTER, "L"), (NUMBER, "N"):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            found[run.start():run.end()] = kind
    return found


def marked(text: str) -> str:
    """The pieces of a lower-case text, each followed by a zero character, without white space.

    A piece is a run of letters, one digit, a run of other characters, or an English short form
    such as ``'s`` whose apostrophe follows no other such character.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.append(kinds()[codes], BLANK)
    ends = (kind[:-1] != BLANK) & ((kind[:-1] == NUMBER) | (kind[:-1] != kind[1:]))
    for i in np.nonzero(codes == ord("'"))[0].tolist():
        after = text[i + 1:i + 3]
        size = 1 if after[:1] in ("s", "t", "m", "d") else 2 if after in ("re", "ve", "ll") else 0
        if size and (i == 0 or kind[i - 1] != OTHER):
            ends[i:i + size] = False
            ends[i + size] = True
    kept = kind[:-1] != BLANK
    stop = np.cumsum(kept.astype(np.int64) + ends)
    out = np.zeros(stop[-1] if len(stop) else 0, np.uint32)
    out[(stop - ends - 1)[kept]] = codes[kept]
    return out.tobytes().decode("utf-32-le", "surrogatepass")


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by a ``tokenizer.json`` of lower-case words whose last symbol is marked as a word end.

    Merging starts from bytes. A zero byte after each piece stands for the mark: joining it to
    the last byte has the lowest ranks, so it happens first. Texts that hold a zero byte or
    the name of an added token are left to the tokenizers library.
    """
    parsed = json.loads(vocabulary)
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    added = [t["content"] for t in parsed["added_tokens"]]
    ranks = {bytes(byte[c] for c in token.removesuffix(WORD_END)) + b"\0" * token.endswith(WORD_END): i
             for token, i in parsed["model"]["vocab"].items() if token not in added}
    merge = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
    whole: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        if "\0" in text or any(name in text for name in added):
            if not whole:
                whole.append(Tokenizer.from_str(vocabulary))
            return np.array(whole[0].encode(text, add_special_tokens=False).ids, "<u4")
        # Letters are lowered one by one, so a sigma at the end of a word stays the usual one.
        return merge.encode_to_numpy(marked(normalize("NFC", text).replace("Σ", "σ").lower())).astype("<u4")

    return encode


class Bins:
    """Sequences that still have room, found by how much of it they have."""

    def __init__(self, longest: int) -> None:
        self.longest = longest
        self.by_room: dict[int, list[int]] = defaultdict(list)
        #: Bit ``r`` is set while a sequence with room for ``r`` tokens is open.
        self.rooms = 0

    def place(self, length: int, new: int) -> tuple[int, int]:
        """The sequence and offset for ``length`` tokens: the tightest fit, or sequence ``new`` if none fits."""
        fitting = self.rooms >> length
        room, sequence = self.longest, new
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
        if room > length:
            self.by_room[room - length].append(sequence)
            self.rooms |= 1 << room - length
        return sequence, self.longest - room


def _filled(docs: DataFrame, vocabulary: str, text: str, key: str, longest: int, end_id: int) -> DataFrame:
    """The pieces of all documents with their tokens, placed within each partition."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = word_encoder(vocabulary), Bins(longest)
        number = TaskContext.get().partitionId() << 33

        def flush() -> pa.RecordBatch:
            nonlocal number
            lengths = np.array([len(t) for _, _, _, t in held], np.int64)
            place = np.zeros((len(held), 2), np.int64)
            for i in np.argsort(-lengths, kind="stable"):
                place[i] = bins.place(int(lengths[i]), number)
                number += place[i, 0] == number
            doc, piece, total, tokens = zip(*held)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(owners).take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(lengths), pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(total, pa.int64()),
                 pa.array(place[:, 0]), pa.array(place[:, 1])],
                ["own", "piece", "length", "tokens", "doc_tokens", "bin", "place"])

        owners, held, docs_held, size = [], [], 0, 0
        for batch in batches:
            for i, body in enumerate(utf8(batch["body"])):
                ids = np.append(encode(body.decode(errors="replace")), np.array(end_id, "<u4"))
                held += [(docs_held, at // longest, len(ids), ids[at:at + longest]) for at in range(0, len(ids), longest)]
                owners.append(batch["own"].slice(i, 1))
                docs_held, size = docs_held + 1, size + len(ids)
                if size >= WINDOW:
                    yield flush()
                    owners, held, docs_held, size = [], [], 0, 0
        if held:
            yield flush()

    schema = StructType([StructField("own", docs.schema[key].dataType)]).add("piece", "integer").add(
        "length", "long").add("tokens", "binary").add("doc_tokens", "long").add("bin", "long").add("place", "long")
    return docs.select(F.col(key).alias("own"), F.col(text).alias("body")).mapInArrow(place, schema)


def merge_underfull(fills: DataFrame, longest: int, folder: str, at_once: int = MERGED_AT_ONCE) -> DataFrame:
    """``bin, sequence, base``: where the sequences of ``fills`` (``bin, fill``) go when they are merged.

    Each round deals the underfull sequences to tasks of about ``at_once``, which place them as
    if they were pieces. What is still underfull enters the next round, until one task has
    held all of them or a round joins less than a tenth. Rounds are written under ``folder``.
    """
    spark = fills.sparkSession

    def best_fit(items: pa.Table) -> pa.Table:
        items = items.sort_by([("fill", "descending"), ("bin", "ascending")])
        bins, ids = Bins(longest), items["bin"].to_pylist()
        places = [bins.place(fill, own) for fill, own in zip(items["fill"].to_pylist(), ids)]
        return pa.table({"bin": items["bin"], "fill": items["fill"], "sequence": pa.array([s for s, _ in places], pa.int64()),
                         "base": pa.array([b for _, b in places], pa.int64())})

    underfull = F.col("fill") < NEARLY_FULL * longest
    fills.where(underfull).write.parquet(f"{folder}/round-0")
    items, moves, turn = spark.read.parquet(f"{folder}/round-0"), None, 0
    count = items.count()
    while count:
        turn, tasks = turn + 1, -(-count // at_once)
        (items.groupBy(F.pmod(F.xxhash64("bin", F.lit(turn)), F.lit(tasks)))
         .applyInArrow(best_fit, "bin long, fill long, sequence long, base long").write.parquet(f"{folder}/moves-{turn}"))
        step = spark.read.parquet(f"{folder}/moves-{turn}")
        if moves is None:
            moves = step.drop("fill")
        else:
            later = step.select(F.col("bin").alias("sequence"), F.col("sequence").alias("next"), F.col("base").alias("more"))
            moves = moves.join(later, "sequence", "left").select(
                "bin", F.coalesce("next", "sequence").alias("sequence"), (F.col("base") + F.coalesce("more", F.lit(0))).alias("base"))
        step.groupBy(F.col("sequence").alias("bin")).agg(F.sum("fill").alias("fill")).where(underfull).write.parquet(
            f"{folder}/round-{turn}")
        items, before = spark.read.parquet(f"{folder}/round-{turn}"), count
        count = 0 if tasks == 1 else items.count()
        if count > 0.9 * before:
            break
    return moves if moves is not None else items.select("bin", F.col("bin").alias("sequence"), F.col("fill").alias("base"))


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", longest: int = 4096,
         end_id: int = 1) -> DataFrame:
    """Documents packed into as few sequences of at most ``longest`` tokens as best fit finds.

    Every document is tokenized with the word-level ``tokenizer.json`` at ``tokenizer`` and ended
    with ``end_id``. Only documents of more than ``longest`` tokens are cut, into pieces of that
    length and a rest. Each partition places its pieces where they fit most tightly; sequences
    that stay underfull are then merged across partitions. Tokens are written once to the shared
    work folder and do not move again while the list of merged sequences is short enough to be sent to all.

    Columns: ``key, piece, start, length, tokens`` (32-bit little-endian ids)``, doc_tokens,
    sequence_id, offset``. Offsets run from 0 without gaps. A null or empty text is the end id
    alone; rows that repeat a key are packed one by one; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "best_fit")
    filled = _filled(docs, Path(tokenizer).read_text(encoding="utf-8"), text, key, longest, end_id)
    # Token lists hardly ever repeat, so a dictionary of them would be built in vain.
    filled.write.option("parquet.enable.dictionary", "false").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    fills = pieces.groupBy("bin").agg(F.sum("length").alias("fill"))
    moves = merge_underfull(fills, longest, folder)
    return pieces.join(moves, "bin", "left").select(
        F.col("own").alias(key), "piece", (F.col("piece").cast("long") * longest).alias("start"), "length", "tokens",
        "doc_tokens", F.coalesce("sequence", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("base", F.lit(0))).alias("offset"))
