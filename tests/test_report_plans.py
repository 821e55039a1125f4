"""Reports read their input once and spread keys that hold many rows."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from readerpulse.operators import quality, reports, sections
from readerpulse.plans.run import EngagementRun
from readerpulse.plans.sizing import MAX_ROWS_CONF
from readerpulse.spec import RunSpec

from .conftest import data_dir

SPEC = RunSpec(as_of=dt.date(2026, 3, 2))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark):
    opened = EngagementRun.open(spark, os.path.join(data_dir(), "sf0.001"))
    yield opened
    opened.release()


def test_quality_report_scans_hits_once(run):
    assert plan(quality.hits_quality_report(run.hits, run.spec)).count("FileScan") == 1


def test_repeated_rows_differ_by_where_their_nulls_stand(spark):
    day, at = dt.date(2026, 2, 1), dt.datetime(2026, 2, 1, 12)
    rows = [("a", None, "0", 5), (None, "a", "0", 5), ("a", None, "0", 5), ("", None, "0", None), (None, None, "0", None), ("a", None, "0", 5)]
    hits = spark.createDataFrame([(day, at, at, True, *r) for r in rows],
                                 "activity_date date, hit_ts timestamp, loaded_ts timestamp, is_comment boolean, customer_id string, product string, event_type string, time_spent_secs int")
    report = quality.hits_quality_report(hits, SPEC).collect()
    counts = collections.Counter(rows)
    assert len(report) == 1 and report[0].hits == len(rows) and report[0].repeated == len(rows) - len(counts)
    assert (report[0].null_customer, report[0].null_product, report[0].unknown_product, report[0].bad_dwell) == (2, 5, 1, 2)


def test_reads_without_an_article_are_spread_and_kept(spark, run):
    expected = sections.section_reads(run.window_hits, run.dimension, run.spec)
    spark.conf.set(MAX_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sections.section_reads(run.window_hits, run.dimension, run.spec)
        assert "part" in plan(shuffled).split("SortMergeJoin")[1].splitlines()[0]
        assert shuffled.where("Key is null").count() > 0
        assert shuffled.exceptAll(expected).isEmpty() and expected.exceptAll(shuffled).isEmpty()
    finally:
        spark.conf.unset(MAX_ROWS_CONF)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pack_view_counts_a_reader_of_two_products_once(spark):
    """One reader on two products, one on a single product, and one idle subscriber."""
    rows = [("u", "Active Days", 2.0, "Web"), ("u", "Active Days", 4.0, "App"), ("v", "Active Days", 6.0, "Web"), ("w", "No usage", 0.0, "No usage")]
    dash = spark.createDataFrame(rows, "userid string, metric_name string, metric_value double, Product string").select(
        "*", *[F.lit("x").alias(c) for c in ("Product_usage_duration", "mpc_current", "mpc_type_current", "Device", "Device_Type", "metric_value_bin")])
    packs = {r.metric_name: r.value for r in reports.dashboard_pack_view(dash, SPEC).collect()}
    assert packs == {"Active Days": 4.0, "Users": 2.0, "No usage": 1.0}
    products = {(r.Product, r.metric_name): r.value for r in reports.dashboard_product_view(dash, SPEC).collect()}
    assert products == {("Web", "Active Days"): 4.0, ("Web", "Users"): 2.0, ("App", "Active Days"): 4.0, ("App", "Users"): 1.0, ("No usage", "No usage"): 1.0}
