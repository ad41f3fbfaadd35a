"""Best-fit packing: every token in its place, and few sequences."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from lotwise.llm import bestfit

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, longest):
    """Each document's ids come back from its pieces, and sequences are filled from 0 without gaps."""
    whole = Tokenizer.from_file(TOKENIZER)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in texts.items():
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(docs[key])
        assert [i for p in pieces for i in p[3]] == ids
        assert [p[:3] for p in pieces] == [(i, i * longest, min(longest, len(ids) - i * longest)) for i in range(len(pieces))]
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= longest
    return len(sequences), -(-sum(r.length for r in rows) // longest)


def test_documents_fill_few_sequences(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").repartition(7)
    used, least = check(bestfit.pack(docs, TOKENIZER, longest=1024).collect(), dict(docs.collect()), 1024)
    assert used <= 1.05 * least


def test_odd_texts(spark):
    # Made-up texts: nothing, marks, other scripts, names of added tokens, long runs.
    texts = dict(enumerate([None, "", " \n ", "it's 1234 ½ Ⅷ don't", "ΑΣ Σας ΟΔΟΣ", "a\0b", "x<|endoftext|>Y", "é İ ß",
                            "a\x1cb\x85c d", "y" * 3000, "x" + " " * 1_000_000 + "y", "word " * 5000, "word " * 5000]))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("doc_id", "text", "1 as bin", "2 as own")
    check(bestfit.pack(rows, TOKENIZER).collect(), texts, 4096)
    assert bestfit.pack(rows.limit(0), TOKENIZER).count() == 0


def test_merging_in_many_rounds(spark, tmp_path):
    fills = spark.range(3000).selectExpr("id as bin", "cast(1 + id % 97 as long) as fill")
    moves = bestfit.merge_underfull(fills, 100, str(tmp_path), at_once=100).join(fills, "bin").collect()
    placed = defaultdict(list)
    for r in moves:
        placed[r.sequence].append((r.base, r.fill))
    assert len(moves) == 3000 and len(placed) <= 1.05 * sum(r.fill for r in moves) / 100
    for own in placed.values():
        own.sort()
        assert all(b + f == c for (b, f), (c, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 100


def test_sequences_that_cannot_be_joined_stay(spark, tmp_path):
    fills = spark.range(500).selectExpr("id as bin", "cast(60 as long) as fill")
    moves = bestfit.merge_underfull(fills, 100, str(tmp_path), at_once=100)
    assert moves.where("bin = sequence and base = 0").count() == 500
