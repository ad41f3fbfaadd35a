"""Fetching from the listing search, call by call, through an exchangeable transport."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.sources.pages import listing_columns, with_page_status

#: Adds ``http_status`` and ``body`` to calls, which have a ``page_id`` and the ``request`` to send.
Transport = Callable[[DataFrame], DataFrame]


def stored_replies(pages: DataFrame) -> Transport:
    """A transport that answers each call with the reply stored for it; a call without one has no status."""
    replies = pages.select("page_id", "http_status", "body")
    return lambda calls: calls.join(replies, "page_id", "left")


def one_by_one(send: Callable[[str], tuple[int, str | None]]) -> Transport:
    """A transport that passes each request to ``send`` on the executors.

    An exception of ``send`` counts as a failure of that call alone. A repeated task sends its
    requests again, so ``send`` must only read.
    """

    @F.arrow_udf("http_status int, body string")
    def answers(requests: pa.Array) -> pa.Array:
        def answer(request: str) -> dict:
            try:
                status, body = send(request)
            except Exception as error:
                status, body = None, str(error)
            return {"http_status": status, "body": body}

        return pa.array(map(answer, requests.to_pylist()), pa.struct([("http_status", pa.int32()), ("body", pa.string())]))

    return lambda calls: calls.withColumn("answer", answers("request")).select("*", "answer.*").drop("answer")


def fetch(calls: DataFrame, transport: Transport) -> DataFrame:
    """Every call's listings, or one row that tells why there are none.

    ``calls`` has ``page_id, from_str, start_offset, request``. ``status`` is ``listing``, ``empty`` for a
    usable reply without listings, or the reason why a reply cannot be used.
    """
    replies = with_page_status(transport(calls).withColumn("http_status", F.coalesce("http_status", F.lit(0))))
    found = F.when(F.col("reason").isNull(), F.col("parsed.listings"))
    rows = replies.select("page_id", "from_str", "start_offset", "reason", F.posexplode_outer(found).alias("position", "l"))
    status = F.when(F.col("position").isNotNull(), "listing").otherwise(F.coalesce("reason", F.lit("empty")))
    return rows.select("page_id", "position", "from_str", "start_offset", status.alias("status"), *listing_columns("l"))
