"""Loads in several steps, runs beside other jobs, and what published tables promise."""

import datetime as dt
import os
import threading

import pytest

from readerpulse.operators import bands
from readerpulse.plans import jobs
from readerpulse.spec import RunSpec

from .conftest import data_dir

AS_OF = dt.date(2026, 3, 2)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_cohort_of_equal_values_is_high(spark):
    """The value is a percentage that floating point does not hold exactly."""
    ids = {c: "x" for c in bands.LONG_IDS}
    long = spark.createDataFrame([{**ids, "userid": str(u), "recency": 1, "metric_name": "Weekend_pct", "metric_value": 57.99999999999999} for u in range(3)])
    cuts = bands.cohort_percentiles(long, RunSpec(as_of=AS_OF))
    assert {r.metric_value_bin for r in bands.metric_bands(long, cuts).collect()} == {"3 - High"}
