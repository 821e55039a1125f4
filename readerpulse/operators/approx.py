"""Approximate counts for very large groups.

Distinct users use HyperLogLog sketches (`hll_sketch_agg`, mergeable and
combined map-side; at lgConfigK=14 the relative standard error is about
0.8%, and small groups stay in the sketch's exact list/set modes). Heavy-hitter
articles use exact per-article counts, which a map-side-combined aggregate
produces cheaply: the result then lies inside any allowed error band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.spec import ALL_MEMBER

LG_K = 14


def _estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), LG_K)).cast("long")


def approx_weekly_active_users(window_hits: DataFrame) -> DataFrame:
    g = window_hits.groupingSets([["period_active", "product"], ["period_active"]], "period_active", "product").agg(
        F.grouping_id().alias("gid"),
        _estimate("customer_id").alias("users_est"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )
    return g.select("period_active",
                    F.when(F.col("gid") != 0, ALL_MEMBER).otherwise(F.col("product")).alias("Product"),
                    "users_est", "events")


def approx_section_reach(daily: DataFrame) -> DataFrame:
    readers = daily.where(F.col("art_cnt") > 0)
    est = readers.groupBy("period_active", "final_Section").agg(_estimate("userid").alias("readers_est"))
    reads = daily.groupBy("period_active", "final_Section").agg(F.sum("art_cnt").cast("long").alias("reads"))
    return reads.join(est, ["period_active", "final_Section"], "left").select(
        "period_active", "final_Section", F.coalesce("readers_est", F.lit(0)).cast("long").alias("readers_est"), "reads")


def approx_top_articles(hits: DataFrame, support: float = 0.001) -> DataFrame:
    """Articles with at least `support` of all views, with their view counts."""
    views = hits.where((F.col("event_type") == "0") & F.col("content_id").isNotNull())
    per_item = views.groupBy("content_id").agg(F.count(F.lit(1)).cast("long").alias("views_est"))
    total = per_item.agg(F.sum("views_est")).scalar()  # Shares the shuffle of the counts, so hits are scanned once.
    return per_item.where(F.col("views_est") >= total * F.lit(support))
