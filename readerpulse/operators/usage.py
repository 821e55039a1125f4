"""Usage and dwell per user, product and week, and their 1/2/4/12-week horizons.

Plan shape: the 84-day window is scanned once and its hits are summed per visit
(user, week, product and session). One grouping-sets aggregate over the visits, which
are far fewer than the hits, produces both the per-product rows and the all-products ('All') row of each
user and week, with dwell seconds summed in the same pass, so the weekly
usage, weekly dwell and the usage-with-dwell master are all slices of one
aggregate and no join is needed between them. Distinct days come from a 7-bit
weekday mask OR-ed per week (a plain, map-side-combinable aggregate); only
sessions need a distinct count. For the horizons each weekly row is tagged
with the (at most four) horizons it belongs to and summed in one more
aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from readerpulse.functions.columns import (
    WEEKDAY_MASK,
    WEEKEND_MASK,
    device,
    device_type,
    is_weekend,
    known_product,
    lit_date,
    week_end,
    week_offset,
    weekday_bit,
)
from readerpulse.sources.readers import between_dates
from readerpulse.spec import ALL_MEMBER, WEEKLY_LABEL, RunSpec

USAGE_MEASURES = (
    "Recency", "active_days", "weekend", "weekdays", "events", "sessions", "views",
    "views_from_search", "comments", "shares", "favourite_adds", "favourite_removes",
    "video_starts", "video_completes",
)
WEEKLY_KEYS = ("userid", "period_current", "period_active", "roll_cont_weeks",
               "Product_usage_duration", "Device", "Device_Type", "Product")
FLAG_SUMS = (
    ("is_comment", "comments"), ("is_share", "shares"), ("is_save_add", "favourite_adds"),
    ("is_save_remove", "favourite_removes"), ("is_video_play", "video_starts"),
    ("is_video_complete", "video_completes"),
)


def scan_event_window(hits: DataFrame, spec: RunSpec) -> DataFrame:
    """Hits of the 84-day window with a user and a known product, plus week fields."""
    lo, hi = spec.window
    kept = between_dates(hits, "activity_date", lo, hi).where(
        F.col("customer_id").isNotNull() & known_product("product", spec.lower_products)
    )
    return kept.select(
        *hits.columns,
        week_end("activity_date").alias("period_active"),
        week_offset("activity_date", spec.as_of).alias("roll_cont_weeks"),
        is_weekend("activity_date").alias("is_weekend"),
    )


def product_devices(hits: DataFrame, spec: RunSpec) -> DataFrame:
    """Every distinct product name with its known flag, device class and type."""
    products = hits.select(F.col("product").alias("Product")).where(F.col("Product").isNotNull()).distinct()
    return products.select(
        "Product",
        known_product("Product", spec.lower_products).alias("known"),
        device("Product").alias("Device"),
        device_type("Product").alias("Device_Type"),
    )


#: Measures of a visit that add up over visits.
VISIT_SUMS = ("events", "views", "views_from_search", *[dst for _, dst in FLAG_SUMS], "dwell_secs")


def visits(window_hits: DataFrame, *more: str) -> DataFrame:
    """Hits summed per user, week, product and session, and per value of the columns `more`."""
    keyed = window_hits.select(
        F.col("customer_id").alias("userid"),
        "period_active",
        "product",
        "activity_date",
        weekday_bit("activity_date").alias("day_bit"),
        "session_id",
        (F.col("event_type") == "0").alias("is_view"),
        (F.col("previous_hit_page_name") == "search results").alias("from_search"),
        *[F.col(src) for src, _ in FLAG_SUMS],
        F.when(F.col("time_spent_secs") > 0, F.col("time_spent_secs")).alias("pos_secs"),
        *more,
    )
    return keyed.groupBy("userid", "period_active", "product", "session_id", *more).agg(
        F.max("activity_date").alias("last_date"),
        F.bit_or("day_bit").alias("day_mask"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_view"), 1)).alias("views"),
        F.count(F.when(F.col("is_view") & F.col("from_search"), 1)).alias("views_from_search"),
        *[F.sum(src).alias(dst) for src, dst in FLAG_SUMS],
        F.sum("pos_secs").alias("dwell_secs"),
    )


def weekly_activity(window_hits: DataFrame, spec: RunSpec) -> DataFrame:
    """Per user and week: one row per product as stored and one 'All' row.

    Columns are those of the weekly usage table plus `dwell_secs` (sum of
    positive seconds, null without a timed hit) and `is_all`.
    """
    grouped = visits(window_hits).groupingSets(
        [["userid", "period_active", "product"], ["userid", "period_active"]],
        "userid", "period_active", "product",
    )
    return _weekly(grouped, spec, (F.grouping_id() != 0).alias("is_all"))


def activity_of_placed_visits(placed: DataFrame, spec: RunSpec) -> DataFrame:
    """Weekly activity from visits that are partitioned by user and week.

    Each visit is counted for its product and for 'All' where it lies; grouping sets would move it again.
    """
    counted = placed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("is_all"))
    counted = counted.withColumn("product", F.when(~F.col("is_all"), F.col("product")))
    return _weekly(counted.groupBy("userid", "period_active", "product", "is_all"), spec)


def _weekly(grouped: GroupedData, spec: RunSpec, *more: F.Column) -> DataFrame:
    as_of = lit_date(spec.as_of)
    agg = grouped.agg(
        *more,
        F.max("last_date").alias("last_date"),
        F.bit_or("day_mask").alias("day_mask"),
        F.count_distinct("session_id").alias("sessions"),
        *[F.sum(c).alias(c) for c in VISIT_SUMS],
    )
    is_all = F.col("is_all")
    return agg.select(
        "userid",
        as_of.alias("period_current"),
        "period_active",
        week_offset("period_active", spec.as_of).alias("roll_cont_weeks"),
        F.lit(WEEKLY_LABEL).alias("Product_usage_duration"),
        F.when(is_all, ALL_MEMBER).otherwise(device("product")).alias("Device"),
        F.when(is_all, ALL_MEMBER).otherwise(device_type("product")).alias("Device_Type"),
        F.when(is_all, ALL_MEMBER).otherwise(F.col("product")).alias("Product"),
        F.datediff(as_of, "last_date").cast("long").alias("Recency"),
        F.bit_count("day_mask").cast("long").alias("active_days"),
        F.bit_count(F.col("day_mask").bitwiseAND(WEEKEND_MASK)).cast("long").alias("weekend"),
        F.bit_count(F.col("day_mask").bitwiseAND(WEEKDAY_MASK)).cast("long").alias("weekdays"),
        "events", "sessions", "views", "views_from_search",
        *[dst for _, dst in FLAG_SUMS],
        "dwell_secs",
        "is_all",
    )


def seen_from(activity: DataFrame, computed_for: dt.date, spec: RunSpec) -> DataFrame:
    """Weekly activity computed for a later date, as the run of `spec` has it.

    Only for windows of whole weeks: a week cut by the window has other sums.
    """
    lo, hi = spec.window
    days = (computed_for - spec.as_of).days
    return between_dates(activity, "period_active", lo + dt.timedelta(days=6), hi).withColumns({
        "period_current": lit_date(spec.as_of),
        "roll_cont_weeks": F.col("roll_cont_weeks") - F.lit(days).cast("long"),
        "Recency": F.col("Recency") - F.lit(days).cast("long"),
    })


def _minutes(secs) -> F.Column:
    return F.round(F.col(secs) / F.lit(60.0), 0)


def weekly_usage(activity: DataFrame) -> DataFrame:
    return activity.where(~F.col("is_all")).select(*WEEKLY_KEYS, *USAGE_MEASURES)


def weekly_usage_all(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("is_all")).select(*WEEKLY_KEYS, *USAGE_MEASURES)


def usage_overall(activity: DataFrame) -> DataFrame:
    return activity.select(*WEEKLY_KEYS, *USAGE_MEASURES)


def weekly_dwell(activity: DataFrame) -> DataFrame:
    return (activity.where(~F.col("is_all") & F.col("dwell_secs").isNotNull())
            .select(*WEEKLY_KEYS, _minutes("dwell_secs").alias("DWELL_MINS")))


def weekly_dwell_all(activity: DataFrame) -> DataFrame:
    return (activity.where(F.col("is_all") & F.col("dwell_secs").isNotNull())
            .select(*WEEKLY_KEYS, _minutes("dwell_secs").alias("DWELL_MINS")))


def dwell_overall(activity: DataFrame) -> DataFrame:
    return (activity.where(F.col("dwell_secs").isNotNull())
            .select(*WEEKLY_KEYS, _minutes("dwell_secs").alias("DWELL_MINS")))


def usage_with_dwell(activity: DataFrame, spec: RunSpec) -> DataFrame:
    """Every weekly usage row with its dwell minutes (null without a timed hit).

    With `spec.all_dwell=False` the 'All' rows get no dwell, as when the
    all-products dwell table was stacked by position.
    """
    minutes = _minutes("dwell_secs")
    if not spec.all_dwell:
        minutes = F.when(~F.col("is_all"), minutes)
    return activity.select(*WEEKLY_KEYS, *USAGE_MEASURES, minutes.alias("dwell_mins"))


HORIZON_SUMS = (
    ("active_days", "active_days"), ("weekend", "weekend"), ("weekday", "weekdays"),
    ("events", "events"), ("sessions", "sessions"), ("views", "views"),
    ("views_from_search", "views_from_search"), ("comments", "comments"), ("shares", "shares"),
    ("favourite_adds", "favourite_adds"), ("favourite_removes", "favourite_removes"),
    ("video_starts", "video_starts"), ("video_completes", "video_completes"),
    ("dwell_mins", "dwell_mins"),
)
HORIZON_COLUMNS = (
    "userid", "period_current", "Product_usage_duration", "Device", "Device_Type", "Product",
    "recency", "active_days", "weekend", "weekend_pct", "weekday", "weekday_pct", "events",
    "sessions", "views", "views_from_search", "comments", "shares", "favourite_adds",
    "favourite_removes", "video_starts", "video_completes", "dwell_mins",
)


def horizon_membership(spec: RunSpec) -> F.Column:
    """The horizons (in weeks) a weekly row belongs to: offset <= 7(n+1)."""
    weeks = ", ".join(str(h.weeks) for h in spec.horizons)
    return F.expr(f"filter(array({weeks}), n -> roll_cont_weeks BETWEEN 14 AND 7 * (n + 1))")


def horizon_literal(spec: RunSpec, field: str) -> str:
    """SQL map literal from horizon weeks to one of its fields."""
    pairs = ", ".join(f"{h.weeks}, {float(getattr(h, field))}D" for h in spec.horizons)
    return f"map({pairs})"


def horizon_usage(master: DataFrame, spec: RunSpec) -> DataFrame:
    """Usage per user, device, product and horizon from the weekly master.

    Each weekly row is replicated into the horizons it belongs to (at most
    four, before the map-side partial aggregate) and one aggregate sums them;
    sums of all-null weeks stay null.
    """
    keys = ["userid", "period_current", "Device", "Device_Type", "Product", "weeks"]
    tagged = master.select("*", F.explode(horizon_membership(spec)).alias("weeks"))
    named = tagged.groupBy(*keys).agg(F.min("Recency").alias("recency"),
                                      *[F.sum(src).alias(out) for out, src in HORIZON_SUMS])
    return named.selectExpr(
        "userid", "period_current",
        "concat('Recent ', weeks, ' week usage') AS Product_usage_duration",
        "Device", "Device_Type", "Product", "recency", "active_days", "weekend",
        f"round(weekend / element_at({horizon_literal(spec, 'weekend_days')}, weeks), 2) * 100 AS weekend_pct",
        "weekday",
        f"round(weekday / element_at({horizon_literal(spec, 'weekday_days')}, weeks), 2) * 100 AS weekday_pct",
        "events", "sessions", "views", "views_from_search", "comments", "shares", "favourite_adds",
        "favourite_removes", "video_starts", "video_completes", "dwell_mins",
    )
