"""Activity analytics over the clean window: product KPIs, daily active users,
section reach, top articles, article dwell, device mix, streaks, retention.

All are aggregates over tables the engagement run already builds. Where a
distinct count can be replaced by a dedupe on a wider key followed by plain
counts, it is (the weekly master already has one row per user, week and
product, so weekly users are a row count).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import device, known_product, lit_date
from readerpulse.spec import ALL_MEMBER, RunSpec


def product_weekly_kpis(master: DataFrame) -> DataFrame:
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    g = master.groupBy("period_active", "Product").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        total("events").alias("events"), total("views").alias("views"),
        total("views_from_search").alias("views_from_search"),
        total("video_starts").alias("video_starts"), total("video_completes").alias("video_completes"),
        F.coalesce(F.sum("dwell_mins"), F.lit(0.0)).alias("dwell_mins"),
    )

    def ratio(a, b):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b))

    return g.select("period_active", "Product", "users", "events", "views", "views_from_search",
                    ratio("views_from_search", "views").alias("search_share"), "video_starts", "video_completes",
                    ratio("video_completes", "video_starts").alias("completion_rate"), "dwell_mins")


def known_hits(hits: DataFrame, spec: RunSpec) -> DataFrame:
    return hits.where(F.col("customer_id").isNotNull() & known_product("product", spec.lower_products))


def daily_active_users(hits: DataFrame, spec: RunSpec) -> DataFrame:
    """Per day and device class, plus an 'All' row per day: users, hits, sessions."""
    # One row per session first: the grouping sets and distinct counts copy every row they get.
    rows = known_hits(hits, spec).groupBy("activity_date", device("product").alias("Device"),
                                          "customer_id", "session_id").agg(F.count(F.lit(1)).alias("hits"))
    g = rows.groupingSets([["activity_date", "Device"], ["activity_date"]], "activity_date", "Device").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("customer_id").cast("long").alias("users"),
        F.sum("hits").cast("long").alias("hits"),
        F.count_distinct("session_id").cast("long").alias("sessions"),
    )
    return g.select("activity_date", F.when(F.col("gid") != 0, ALL_MEMBER).otherwise(F.col("Device")).alias("Device"),
                    "users", "hits", "sessions")


def section_reach_weekly(daily: DataFrame, reads: DataFrame) -> DataFrame:
    reach = daily.groupBy("period_active", "final_Section").agg(
        F.count_distinct(F.when(F.col("art_cnt") > 0, F.col("userid"))).cast("long").alias("readers"),
        F.sum("art_cnt").cast("long").alias("reads"),
    )
    articles = reads.groupBy("period_active", "final_Section").agg(
        F.count_distinct("Key").cast("long").alias("articles"))
    return (reach.join(articles, ["period_active", "final_Section"], "left")
            .select("period_active", "final_Section", "readers",
                    F.coalesce("articles", F.lit(0)).cast("long").alias("articles"), "reads"))


def top_articles_by_section(reads: DataFrame, k: int = 10) -> DataFrame:
    """Top `k` articles per section by distinct readers, then read-days, then key.

    Readers and read-days come from a dedupe on (section, article, user, day)
    and plain counts. The rank filter is planned as a per-partition group
    limit ahead of the final sort, so only candidates reach it.
    """
    user_days = reads.where(F.col("Key").isNotNull()).select("final_Section", "Key", "userid", "activity_date").distinct()
    per_user = user_days.groupBy("final_Section", "Key", "userid").agg(F.count(F.lit(1)).alias("days"))
    per_key = per_user.groupBy("final_Section", "Key").agg(
        F.count(F.lit(1)).cast("long").alias("readers"), F.sum("days").cast("long").alias("reads"))
    w = Window.partitionBy("final_Section").orderBy(F.desc("readers"), F.desc("reads"), F.asc("Key"))
    ranked = per_key.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("final_Section", F.col("rank").cast("long"), "Key", "readers", "reads")


def article_dwell(window_hits: DataFrame, dimension: DataFrame) -> DataFrame:
    per_article = window_hits.where(F.col("content_id").isNotNull()).groupBy(F.col("content_id").alias("Key")).agg(
        F.count_distinct("customer_id").cast("long").alias("readers"),
        F.count(F.when(F.col("event_type") == "0", 1)).cast("long").alias("views"),
        F.sum(F.when(F.col("time_spent_secs") > 0, F.col("time_spent_secs"))).alias("secs"),
    )
    sections = dimension.groupBy("Key").agg(F.count(F.lit(1)).cast("long").alias("sections"))
    return per_article.join(sections, "Key", "inner").select(
        "Key", "readers", "views",
        F.coalesce(F.round(F.col("secs") / F.lit(60.0), 0), F.lit(0.0)).alias("dwell_mins"),
        "sections")


def device_mix_per_user(window_hits: DataFrame) -> DataFrame:
    d = device("product")
    g = window_hits.groupBy(F.col("customer_id").alias("userid")).agg(
        F.count(F.when(d == "Mobile", 1)).cast("long").alias("mobile_events"),
        F.count(F.when(d == "Tablet", 1)).cast("long").alias("tablet_events"),
        F.count(F.when(d == "Desktop", 1)).cast("long").alias("desktop_events"),
        F.count_distinct("product").cast("long").alias("n_products"),
    )
    m, t, k = F.col("mobile_events"), F.col("tablet_events"), F.col("desktop_events")
    primary = (F.when((m >= t) & (m >= k), "Mobile").when(t >= k, "Tablet").otherwise("Desktop"))
    n_dev = (m > 0).cast("long") + (t > 0).cast("long") + (k > 0).cast("long")
    return g.select("userid", "mobile_events", "tablet_events", "desktop_events",
                    n_dev.alias("n_devices"), primary.alias("primary_device"), "n_products")


def engagement_streaks(weekly_all: DataFrame, spec: RunSpec) -> DataFrame:
    """Longest and current run of consecutive active weeks (gaps and islands)."""
    w = Window.partitionBy("userid").orderBy("period_active")
    week_no = (F.datediff("period_active", lit_date(dt.date(1970, 1, 4))) / 7).cast("long")
    islands = weekly_all.select("userid", "period_active",
                                (week_no - F.row_number().over(w)).alias("island"))
    runs = islands.groupBy("userid", "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("period_active").alias("run_end"))
    last_week = spec.as_of - dt.timedelta(days=spec.window_end_days)
    per_user = runs.groupBy("userid").agg(
        F.sum("length").cast("long").alias("active_weeks"),
        F.max("length").cast("long").alias("longest_streak"),
        F.coalesce(F.max(F.when(F.col("run_end") == lit_date(last_week), F.col("length"))), F.lit(0))
        .cast("long").alias("current_streak"),
    )
    bounds = weekly_all.groupBy("userid").agg(F.min("period_active").alias("first_week"),
                                              F.max("period_active").alias("last_week"))
    return per_user.join(bounds, "userid").select("userid", "active_weeks", "longest_streak", "current_streak",
                                                  "first_week", "last_week")


def cohort_retention(weekly_all: DataFrame) -> DataFrame:
    weeks = weekly_all.select("userid", "period_active")
    first = weeks.groupBy("userid").agg(F.min("period_active").alias("cohort_week"))
    tagged = weeks.join(first, "userid")
    active = tagged.groupBy("cohort_week", "period_active").agg(F.count(F.lit(1)).cast("long").alias("users"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "period_active",
        (F.datediff("period_active", "cohort_week") / 7).cast("long").alias("weeks_since"),
        "cohort_size", "users", (F.col("users") / F.col("cohort_size")).alias("retention"))
