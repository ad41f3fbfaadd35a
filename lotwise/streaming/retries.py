"""A lasting record of search requests: what failed, what answered it since, and what is still due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.schema import PAGE_TABLE
from lotwise.sources.pages import with_page_status


def record_outcomes(spark: SparkSession, source: str, record: str, progress: str, file_pattern: str | None = None) -> None:
    """Append the outcome of every page that is new in folder ``source`` to ``record``.

    A row holds the request, its page and the reason why that page cannot be used, null for an
    answer. The stream's own sink writes each page's row once, also after a stop and restart.
    """
    reader = spark.readStream.schema(PAGE_TABLE)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    outcomes = with_page_status(reader.parquet(source)).select("request", "page_id", "reason")
    (outcomes.writeStream.format("parquet").option("path", record).option("checkpointLocation", progress)
     .trigger(availableNow=True).start().awaitTermination())


def retry_record(outcomes: DataFrame) -> DataFrame:
    """One row per request with a failure: how often and why it failed, what answered it and whether it is due.

    An answer settles a request whenever it came. A page that was delivered twice counts once.
    """
    pages = outcomes.groupBy("request", "page_id").agg(F.max("reason").alias("reason"))
    failed = F.col("reason").isNotNull()
    found = pages.groupBy("request").agg(
        F.count_if(failed).alias("failures"), F.max(F.when(failed, F.struct("page_id", "reason"))).alias("last"),
        F.min(F.when(~failed, F.col("page_id"))).alias("answered_by"))
    return found.where("failures > 0").select(
        "request", "failures", F.col("last.page_id").alias("last_failure"), F.col("last.reason").alias("last_reason"),
        "answered_by", F.col("answered_by").isNull().alias("due"))
