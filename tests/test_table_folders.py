"""Jobs that stream the search replies find them in a folder of part files as well as in one file."""

import json

import pytest
from lotwise.plans import refresh

N = 130
DAY = 86400


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables made up for the test: two good pages and a failed one, each in a part file of its own."""
    out = str(tmp_path_factory.mktemp("tables"))
    sold = [{"id": f"L{i}", "vin": f"VIN{i:04}", "year": 2016 + i % 5, "make": ("FORD", "KIA")[i % 2], "model": "M", "price": 9000 + 40 * i,
             "miles": 60000 - 150 * i, "last_seen_at": 1767225600 + i % 4 * DAY, "first_seen_at": 1767225600 - i % 9 * DAY,
             "dom_active": 5 + i % 30, "dos_active": 3 + i % 20, "body_type": ("Sedan", "SUV")[i % 3 % 2]} for i in range(N)]
    pages = [(1, 200, json.dumps({"num_found": N, "listings": sold[::2]}), "a"), (2, 500, "", "b"),
             (3, 200, json.dumps({"num_found": N, "listings": sold[1::2]}), "c")]
    for page, status, body, request in pages:
        spark.createDataFrame([(page, status, body, request)], "page_id long, http_status int, body string, request string").selectExpr(
            "page_id", "'2026-01-01' AS from_str", "'2026-01-02' AS to_str", "0 AS start_offset",
            "timestamp '2026-01-02 00:00:00' AS fetched_at", "http_status", "body", "request",
        ).coalesce(1).write.mode("append").parquet(f"{out}/listing_pages.parquet")
    return out


@pytest.fixture(scope="module")
def decoded(spark, folder, small_dir):
    spark.read.parquet(f"{small_dir}/vin_replies.parquet").limit(0).write.parquet(f"{folder}/vin_replies.parquet")
    return folder


def test_daily_refresh_reads_a_folder(spark, decoded):
    assert refresh.daily_refresh(spark, decoded).count() == N


def test_forecast_update_reads_a_folder(spark, decoded):
    assert refresh.daily_forecast_update(spark, decoded).count() == 90
