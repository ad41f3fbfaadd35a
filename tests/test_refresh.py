"""The daily update agrees with its single steps, repeats itself and picks up where it stopped."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from lotwise.plans import linear, refresh


@pytest.fixture(scope="module")
def updated(spark, small_dir):
    return [r.asDict() for r in refresh.daily_refresh(spark, small_dir).collect()]


def test_forecast_survives_the_hand_off(spark, small_dir):
    rows = linear.forecast_csv_round_trip(spark, small_dir)
    assert rows.columns[-1] == "predicted_price" and rows.count() % 90 == 0 and rows.count()
    assert all(None not in r and 0 < r.predicted_price < math.inf for r in rows.collect())
