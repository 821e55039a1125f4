"""Jobs over several run dates, churn models, segments, drift and approximate
reach. Subscribers built here are made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from readerpulse.plans import jobs, pipeline
from readerpulse.plans.run import EngagementRun
from readerpulse.spec import WIDE_ORDER

from .conftest import data_dir

AS_OF = dt.date(2026, 3, 2)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_monday_runs_share_one_scan_and_keep_their_rows(spark, root):
    dates = [AS_OF - dt.timedelta(days=28), AS_OF, AS_OF - dt.timedelta(days=5)]
    runs = EngagementRun.open_all(spark, root, dates)
    assert [bool(r.activity.inputFiles()) for r in runs[:2]] == [False, False]
    for d, r in zip(dates, runs):
        alone = EngagementRun.open(spark, root, d)
        assert r.activity.columns == alone.activity.columns
        assert counted(r.activity) == counted(alone.activity) and r.activity.count() > 0
        alone.release()
    for r in runs:
        r.release()


def test_band_transitions_count_each_user_once(spark, root):
    bands = []
    for d in (AS_OF - dt.timedelta(days=7), AS_OF):
        rows = EngagementRun.open(spark, root, d).rollup.where("Product = 'All'").collect()
        bands.append({(r.Product_usage_duration, m, r.userid): r[f"{m}_cat"] for r in rows for m in WIDE_ORDER})
    before, now = bands
    expected = Counter((h, m, before.get((h, m, u)) or "Absent", now.get((h, m, u)) or "Absent")
                       for h, m, u in before.keys() | now.keys())
    got = {tuple(r)[:4]: r.users for r in pipeline.band_transitions(spark, root).collect()}
    assert got == expected


def area_under_curve(rows) -> float:
    yes = [r.churn_score for r in rows if r.outcome_churn]
    no = [r.churn_score for r in rows if not r.outcome_churn]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_approximate_section_reach_is_close(spark, root):
    daily = EngagementRun.open(spark, root).daily_sections
    exact = {(r[0], r[1]): (r.readers, r.reads) for r in daily.groupBy("period_active", "final_Section").agg(
        F.count_distinct(F.when(F.col("art_cnt") > 0, F.col("userid"))).alias("readers"), F.sum("art_cnt").alias("reads")).collect()}
    got = {(r.period_active, r.final_Section): (r.readers_est, r.reads) for r in jobs.approx_section_reach(spark, root).collect()}
    assert got.keys() == exact.keys() and got
    for key, (readers, reads) in exact.items():
        assert got[key][1] == reads and abs(got[key][0] - readers) <= max(0.05 * readers, 0.5)


def test_approximate_bands_keep_the_order_of_values(spark, root):
    keys = ["period_current", "Product_usage_duration", "Device", "Device_Type", "Product", "metric_name"]
    ranges = jobs.approx_metric_bands(spark, root).groupBy(*keys, "metric_value_bin").agg(
        F.min("metric_value").alias("least"), F.max("metric_value").alias("most")).collect()
    cohorts = {}
    for r in ranges:
        cohorts.setdefault(tuple(r[k] for k in keys), []).append((r.metric_value_bin, r.least, r.most))
    assert any(len(c) == 3 for c in cohorts.values())
    for found in cohorts.values():
        found.sort()
        assert all(a[2] < b[1] for a, b in zip(found, found[1:]))
