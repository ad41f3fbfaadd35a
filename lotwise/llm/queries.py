"""Corpus jobs over a data folder: each reads a whole table and returns one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import (bestfit, language, mixing, packing, periodic, pii, quality, ranked, repetition, secret_scan,
                         simhash, topk, warc)
from lotwise.session import work_root
from lotwise.sources.tables import read_table


def _remainder(key: str, parts: int) -> Column:
    """A part of the rows, from a checksum of their key; rows without a key are in part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts, F.lit(0))


def _digest(spans: Column) -> Column:
    return F.sha2(spans.cast("binary"), 256)


def _number(spans: str, kind: str | int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document id in its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality; a fifth of the documents is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), _remainder("doc_id", 5) == 0
    model = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a third of the documents is held out from training."""
    docs, held_out = read_table(spark, data_dir, "documents"), _remainder("doc_id", 3) == 1
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.classify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces that the documents are cut into for training, with a checksum of their token ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "bucket")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated so that small sources weigh more, in shuffled order."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.tempered_rates(docs))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The web pages written to archives in the shared work folder and read back from them."""
    folder = f"{work_root(spark)}/archives"
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(index, folder).drop("payload", "url")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials or other secrets."""
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(_number("found", k).alias(f"n_{k}") for k in secret_scan.FORMS),
        _digest(listed(F.filter("found", lambda s: s["kind"] != "entropy"))).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = pii.personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, pii.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(_number("spans", i).alias(f"n_{k}") for i, k in enumerate(pii.FORMS)),
        _digest(listed(F.filter("spans", lambda s: s["kind"] < len(pii.FORMS)))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", topk.scaled("embedding", 1024).alias("vector"))
    return topk.top_k(rows.where("vec_id % 100 = 0"), rows, 10)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size, symbols and repetition, and whether it stays in the corpus."""
    found = read_table(spark, data_dir, "documents").select("doc_id", repetition.repetition("text").alias("found"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (found.withColumn("passes", repetition.keeps(F.col("found"))).select("doc_id", "found.*", "passes")
            .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & F.col("passes"))
            .drop("passes"))


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of the documents packed into few long sequences, with a checksum of their token ids."""
    packed = bestfit.pack(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", periodic.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", (-F.col("top.length")).alias("length"), "top.period",
        F.floor(-1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        _digest(lines).alias("runs_sha256"), _digest(F.col("collapsed")).alias("collapsed_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return ranked.search(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
