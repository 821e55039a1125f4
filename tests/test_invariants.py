"""Laws that hold on any input, checked on the small copy of the tables with
nulls, repeated rows and repeated keys; and checks of the physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from readerpulse.operators import usage
from readerpulse.plans import jobs
from readerpulse.plans.run import EngagementRun

from .conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def run(spark, odd):
    return EngagementRun.open(spark, odd)


def unique(df, keys):
    return df.count() == df.select(*keys).distinct().count()


def test_weekly_grains_and_day_split(run):
    overall = usage.usage_overall(run.activity)
    assert unique(overall, ["userid", "period_active", "Product"])
    assert overall.where(F.col("weekend") + F.col("weekdays") != F.col("active_days")).count() == 0
    assert unique(usage.weekly_usage_all(run.activity), ["userid", "period_active"])


def test_all_row_totals(run):
    prod = usage.weekly_usage(run.activity).groupBy("userid", "period_active").agg(
        F.sum("events").alias("ev"), F.max("active_days").alias("mx"), F.sum("active_days").alias("sm"))
    allr = usage.weekly_usage_all(run.activity)
    j = allr.join(prod, ["userid", "period_active"], "full_outer")
    assert j.where(F.col("ev").isNull() | F.col("events").isNull()).count() == 0
    assert j.where(F.col("ev") != F.col("events")).count() == 0
    assert j.where((F.col("active_days") < F.col("mx")) | (F.col("active_days") > F.col("sm"))).count() == 0


def test_horizons_never_shrink(run):
    h = run.horizon
    order = {"Recent 1 week usage": 1, "Recent 2 week usage": 2, "Recent 4 week usage": 4, "Recent 12 week usage": 12}
    rows = {}
    for r in h.select("userid", "Product", "Product_usage_duration", "events", "active_days").collect():
        rows.setdefault((r.userid, r.Product), []).append((order[r.Product_usage_duration], r.events, r.active_days))
    for series in rows.values():
        series.sort()
        for (_, e1, a1), (_, e2, a2) in zip(series, series[1:]):
            assert e1 <= e2 and a1 <= a2
    assert unique(h, ["userid", "Product_usage_duration", "Product"])


def test_wide_has_a_row_per_horizon_row(run):
    assert run.wide.count() == run.horizon.count()
    assert unique(run.metric_bands, ["userid", "Product_usage_duration", "Product", "metric_name"])


def test_idle_users_are_no_usage_rows(spark, odd, run):
    idle = jobs.idle_subscribers(spark, odd).select("userid", "Product_usage_duration")
    nu = run.dashboard.where(F.col("metric_name") == "No usage").select("userid", "Product_usage_duration")
    assert sorted(map(tuple, idle.collect())) == sorted(map(tuple, nu.collect()))


def test_daily_wide_row_sums(run):
    cols = [c for c in run.daily_sections_wide.columns if c.endswith("_articles")]
    wide = run.daily_sections_wide.select("userid", "activity_date", sum(F.col(c) for c in cols).alias("s"))
    daily = run.daily_sections.groupBy("userid", "activity_date").agg(F.sum("art_cnt").alias("t"))
    assert wide.join(daily, ["userid", "activity_date"]).where(F.col("s") != F.col("t")).count() == 0
    assert wide.count() == daily.count()


def test_churners_at_most_subscribers(spark, odd):
    df = jobs.churn_by_pack_code(spark, odd)
    assert df.where(F.col("churners") > F.col("subscribers")).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> int:
    """Parquet relations in the optimized logical plan."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_window_filter_reaches_the_scan(run):
    plan = _plan(run.window_hits)
    assert "PushedFilters" in plan and "activity_date" in plan.split("PushedFilters")[1].split("]")[0]


def test_usage_reads_the_clickstream_once_without_python(run):
    plan = _plan(usage.usage_with_dwell(run.activity, run.spec))
    assert plan.count("FileScan parquet") + plan.count("InMemoryTableScan") >= 1
    cold = EngagementRun.open(run.spark, run.root)
    df = usage.usage_with_dwell(usage.weekly_activity(cold.window_hits, cold.spec), cold.spec)
    raw = _plan(df)
    assert _scans(df) == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "Join"):
        assert node not in raw


def test_pivots_have_no_joins(spark, run):
    from readerpulse.operators import sections
    daily = spark.createDataFrame(run.daily_sections.collect(), run.daily_sections.schema)
    assert "Join" not in _plan(sections.section_daily_wide(daily, run.spec))
    cold = EngagementRun.open(run.spark, run.root)
    from readerpulse.operators import bands
    wide = bands.metrics_wide(bands.metric_bands(cold.long_metrics, cold.cuts), cold.spec)
    plan = _plan(wide)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_outcomes_read_accounts_once(run):
    cold = EngagementRun.open(run.spark, run.root)
    from readerpulse.operators import churn
    assert _scans(churn.horizon_outcome(cold.accounts, cold.spec)) == 1


def test_wide_from_horizon_equals_pivot_of_long_rows(run):
    from readerpulse.operators import bands
    pivoted = bands.metrics_wide(run.metric_bands, run.spec)
    direct = bands.wide_bands(run.horizon, run.cuts, run.spec)
    assert pivoted.columns == direct.columns
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(map(tuple, pivoted.collect()), key=key) == sorted(map(tuple, direct.collect()), key=key)
