"""Enrichment of listings from the decoded VIN dimension, and lookup batching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ENRICHED = ("make", "year", "body_type")


def needs_enrichment(listings: DataFrame, cols=ENRICHED) -> DataFrame:
    """Rows where any of make, year and body type is null (blank text is not null)."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return listings.filter(cond)


def vins_to_decode(listings: DataFrame) -> DataFrame:
    """Distinct non-null VINs of the rows needing enrichment, with their row counts."""
    return (needs_enrichment(listings).filter(F.col("vin").isNotNull())
            .groupBy("vin").agg(F.count(F.lit(1)).alias("rows_needing")))


def enrich_fill(listings: DataFrame, dim: DataFrame, cols=ENRICHED) -> DataFrame:
    """Fill null make, year and body type from the dimension; known values always win.

    Rows without a VIN skip the join, so a large null-VIN group never lands in
    one join partition. The dimension has one row per VIN, so the row count is
    unchanged. ``filled_columns`` counts the values filled on each row. Columns
    that the listings lack are added.
    """
    absent = {c: F.lit(None).cast(dim.schema[c].dataType) for c in cols if c not in listings.columns}
    listings = listings.withColumns(absent) if absent else listings
    d = dim.select("vin", *[F.col(c).alias(f"_d_{c}") for c in cols])
    keyed = listings.filter(F.col("vin").isNotNull()).join(d, "vin", "left")
    filled = sum((F.col(c).isNull() & F.col(f"_d_{c}").isNotNull()).cast("int") for c in cols)
    keyed = keyed.select(*[F.coalesce(F.col(c), F.col(f"_d_{c}")).alias(c) if c in cols else F.col(c)
                           for c in listings.columns], filled.alias("filled_columns"))
    bare = listings.filter(F.col("vin").isNull()).select(*listings.columns, F.lit(0).alias("filled_columns"))
    return keyed.unionByName(bare).select(*listings.columns, F.col("filled_columns").cast("int"))


def numbered_batches(keys: DataFrame, key: str = "vin", size: int = 50, shards: int = 1024, by: tuple = ()) -> DataFrame:
    """``by, key, batch_no``: distinct keys cut into batches of ``size``, all full except at most the last.

    Keys are numbered without a global sort: each hash shard numbers its own
    keys, and shard offsets come from a running sum over the (tiny) per-shard
    counts. Each value of the columns ``by``, of which there are few, has batches of its own.
    """
    sharded = keys.select(*by, key).withColumn("_shard", F.pmod(F.xxhash64(key), F.lit(shards)))
    numbered = sharded.withColumn("_rn", F.row_number().over(Window.partitionBy(*by, "_shard").orderBy(key)))
    sizes = sharded.groupBy(*by, "_shard").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*by).orderBy("_shard")) - F.col("_n")
    # One row per shard and group, so the broadcast is bounded by their numbers.
    return numbered.join(F.broadcast(sizes.select(*by, "_shard", before.alias("_off"))), [*by, "_shard"]).select(
        *by, key, (F.floor((F.col("_off") + F.col("_rn") - 1) / size) + 1).cast("int").alias("batch_no"))


def key_batches(keys: DataFrame, key: str = "vin", size: int = 50, shards: int = 1024) -> DataFrame:
    """``numbered_batches`` with ``batch_text``, the batch's keys in ascending order joined by ';'."""
    indexed = numbered_batches(keys, key, size, shards)
    texts = indexed.groupBy("batch_no").agg(
        F.array_join(F.sort_array(F.collect_list(key)), ";").alias("batch_text"))
    return indexed.join(texts, "batch_no").select(key, "batch_no", "batch_text")


VINS_TO_DECODE_SQL = """
SELECT vin, CAST(count(*) AS BIGINT) AS rows_needing FROM listings
WHERE (make IS NULL OR year IS NULL OR body_type IS NULL) AND vin IS NOT NULL GROUP BY vin"""
VIN_LOOKUP_BATCH_SIZE = 50
