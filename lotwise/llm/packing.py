"""Sequence packing by power-of-two decomposition of tokenized documents."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

from lotwise.llm.texts import utf8

#: How byte-level BPE cuts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DOCS_AT_ONCE = 256


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE ``tokenizer.json``.

    The file writes each byte as a character: printable ones as themselves, the rest as
    the characters from 256 on, in order. In such files the id of a token is its merge rank.
    The file's added tokens are special ones here: each stands for one id wherever its name
    stands in a text, and is never merged with what surrounds it.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    parsed = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def whole_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> list[int]:
    """The ids of a text, whose names of added tokens count as such."""
    try:
        return encoder(vocabulary).encode(text, allowed_special="all", disallowed_special=())
    except ValueError:  # its pattern gives up on runs of about a million blanks
        return whole_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths that add up to ``tokens``: as many of ``longest`` as fit, then its binary digits, falling."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", longest: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Training sequences that are each one piece of one document, of a power-of-two length.

    Every document is tokenized with the ``tokenizer.json`` at ``tokenizer``, ended with
    ``end_id`` and cut into pieces by the binary digits of its length (``longest`` is a power
    of two). No sequence needs padding or crosses documents. ``bucket`` is the length's
    exponent: a trainer draws each batch from one bucket, for which
    ``packed.write.partitionBy("bucket")`` lays the sequences out.

    Columns: ``key, start, length, tokens`` (32-bit little-endian ids)``, doc_tokens, bucket,
    sequence_id, offset``. A null or empty text is the end id alone; rows that repeat a key
    are packed one by one.
    """
    vocabulary = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                part = whole.slice(at, DOCS_AT_ONCE)
                doc, start, length, tokens, total = [], [], [], [], []
                for i, body in enumerate(utf8(part["body"])):
                    ids = np.array([*token_ids(body.decode(errors="replace"), vocabulary), end_id], "<u4")
                    first = 0
                    for size in binary_lengths(len(ids), longest):
                        doc.append(i)
                        start.append(first)
                        length.append(size)
                        tokens.append(ids[first:first + size].tobytes())
                        total.append(len(ids))
                        first += size
                yield pa.RecordBatch.from_arrays(
                    [part["own"].take(pa.array(doc, pa.int64())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(tokens, pa.binary()), pa.array(total, pa.int64())],
                    ["own", "start", "length", "tokens", "doc_tokens"])

    schema = StructType([StructField("own", docs.schema[key].dataType)]).add("start", "long").add(
        "length", "long").add("tokens", "binary").add("doc_tokens", "long")
    pieces = docs.select(F.col(key).alias("own"), F.col(text).alias("body")).mapInArrow(cut, schema)
    return pieces.select(F.col("own").alias(key), "start", "length", "tokens", "doc_tokens",
                         F.log2("length").cast("int").alias("bucket"),
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
