"""Raw-data checks: exact repeats, daily quality counts, late arrivals,
subscription status changes and active subscriber counts.

Repeated-row counts come from one aggregate over all columns (nulls group
together), which Spark combines map-side; the daily reports are then small
aggregates over that, so the clickstream is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import eligible_pack, eligible_type, known_product, leading_date
from readerpulse.spec import ACTIVE_STATUS, KNOWN_STATUSES, RunSpec


def exact_dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, with its copy count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def hits_quality_report(hits: DataFrame, spec: RunSpec) -> DataFrame:
    """Daily counts from one scan. Equal rows are first counted as one, known by its day, faults and a 128-bit digest."""
    faults = {
        "null_customer": F.col("customer_id").isNull(),
        "null_product": F.col("product").isNull(),
        "unknown_product": F.col("product").isNotNull() & ~known_product("product", spec.lower_products),
        "null_event_type": F.col("event_type").isNull(),
        "null_flags": F.col("is_comment").isNull(),
        "bad_dwell": F.col("time_spent_secs").isNull() | (F.col("time_spent_secs") <= 0),
        "late": F.col("loaded_ts") > F.col("hit_ts") + F.expr("INTERVAL 24 HOURS"),
    }
    # The hash skips nulls, so where they stand is hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in hits.columns])
    digest = [F.xxhash64(F.lit(seed), nulls, *hits.columns).alias(f"digest{seed}") for seed in (1, 2)]
    flags = [F.coalesce(fault, F.lit(False)).alias(name) for name, fault in faults.items()]
    rows = hits.select("activity_date", *digest, *flags)
    copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))

    def total(value):
        return F.sum(value).cast("long")

    return copies.groupBy("activity_date").agg(
        total("n").alias("hits"),
        *[total(F.when(F.col(name), F.col("n")).otherwise(0)).alias(name) for name in faults],
        total(F.col("n") - 1).alias("repeated"),
    )


def accounts_quality_report(accounts: DataFrame) -> DataFrame:
    copies = exact_dedupe(accounts)
    n = F.col("copies")

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("long")

    status = F.col("subscriptionStatusCode")
    start = F.col("contractStartDate")
    no_start = start.isNull() | (start == "")
    return copies.groupBy("snapshot_date").agg(
        F.sum(n).cast("long").alias("rows"),
        F.count_distinct("subscriptionId").cast("long").alias("subscriptions"),
        F.sum(n - 1).cast("long").alias("repeated"),
        rows_where(status.isNull() | ~status.isin(list(KNOWN_STATUSES))).alias("odd_status"),
        rows_where(F.col("mpc").isNull() | ~eligible_pack("mpc")).alias("bad_pack"),
        rows_where(F.col("printOrDigiFlag").isNull() | ~eligible_type("printOrDigiFlag")).alias("bad_type"),
        rows_where(no_start).alias("no_start"),
        rows_where(~no_start & leading_date(start).isNull()).alias("bad_start"),
    )


def late_hits_report(hits: DataFrame) -> DataFrame:
    """Hits loaded on a later UTC day than their activity day."""
    rows = hits.select("activity_date", F.to_date("loaded_ts").alias("load_date"), "customer_id")
    late = rows.where(F.col("load_date") > F.col("activity_date"))
    return late.groupBy("activity_date", "load_date").agg(
        F.count(F.lit(1)).cast("long").alias("hits"),
        F.count_distinct("customer_id").cast("long").alias("users"),
    ).select("activity_date", "load_date",
             F.datediff("load_date", "activity_date").cast("long").alias("days_late"), "hits", "users")


def subscription_status_changes(accounts: DataFrame) -> DataFrame:
    """Status changes between consecutive available snapshots of a subscription."""
    days = accounts.groupBy("subscriptionId", "snapshot_date").agg(
        F.max("subscriptionStatusCode").alias("status"), F.max("cpn").alias("cpn"))
    w = Window.partitionBy("subscriptionId").orderBy("snapshot_date")
    seq = days.select("*", F.lag("snapshot_date").over(w).alias("prev_date"),
                      F.lag("status").over(w).alias("prev_status"))
    return seq.where(F.col("prev_date").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))).select(
        "subscriptionId", "snapshot_date", "cpn", "prev_date", "prev_status", "status")


def subscriber_daily_counts(accounts: DataFrame) -> DataFrame:
    active = accounts.where(F.col("subscriptionStatusCode") == ACTIVE_STATUS)
    start = F.col("contractStartDate")
    eligible = eligible_pack("mpc") & start.isNotNull() & (start != "")
    return active.groupBy("snapshot_date", "printOrDigiFlag").agg(
        F.count_distinct("subscriptionId").cast("long").alias("active_subscriptions"),
        F.count_distinct("cpn").cast("long").alias("active_customers"),
        F.count_distinct(F.when(eligible, F.col("cpn"))).cast("long").alias("eligible_customers"),
    )

