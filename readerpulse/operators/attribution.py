"""Whose usage it is: usage per subscription pack, logins shared by several people,
and where hits drop out on their way into the published history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import eligible_pack, eligible_type, half_away_round, is_active, known_product, leading_date, lit_date
from readerpulse.spec import KNOWN_PRODUCTS, RunSpec

NO_PACK = "None"


def pack_periods(accounts: DataFrame) -> DataFrame:
    """Spans of days in which a subscription has the same pack: `cpn`, `mpc`, `since` and `until` (exclusive; null while it lasts).

    A snapshot counts until the next one of its subscription, so gaps between
    snapshots don't matter. Only Active snapshots of eligible packs carry a pack.
    """
    usable = eligible_pack("mpc") & eligible_type("printOrDigiFlag") & leading_date("contractStartDate").isNotNull() & is_active("subscriptionStatusCode")
    daily = accounts.groupBy("cpn", "subscriptionId", "snapshot_date").agg(F.max(F.when(usable, F.col("mpc"))).alias("mpc"))
    in_order = Window.partitionBy("cpn", "subscriptionId").orderBy("snapshot_date")
    # A first snapshot without a pack starts no span, as nothing came before it either.
    changes = daily.withColumn("_before", F.lag("mpc").over(in_order)).where(~F.col("mpc").eqNullSafe(F.col("_before")))
    spans = changes.select("cpn", "mpc", F.col("snapshot_date").alias("since"), F.lead("snapshot_date").over(in_order).alias("until"))
    return spans.where(F.col("mpc").isNotNull())


def usage_by_pack(window_hits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Weekly usage per pack, each hit credited to the pack that its customer held on that day.

    With several subscriptions the greatest pack code counts; days without any go
    to 'None'. Hits are reduced to one row per customer and day before they meet the
    accounts, so a login with very many hits weighs no more than another.
    """
    seconds = F.coalesce(F.sum(F.when(F.col("time_spent_secs") > 0, F.col("time_spent_secs"))), F.lit(0))
    days = window_hits.groupBy("customer_id", "activity_date", "period_active").agg(F.count("*").alias("events"), seconds.alias("seconds"))
    packs = pack_periods(accounts)
    held = (days.customer_id == packs.cpn) & (days.activity_date >= packs.since) & (packs.until.isNull() | (days.activity_date < packs.until))
    credited = days.join(packs, held, "left").groupBy("customer_id", "activity_date", "period_active").agg(
        F.coalesce(F.max("mpc"), F.lit(NO_PACK)).alias("mpc"), F.first("events").alias("events"), F.first("seconds").alias("seconds"))
    per_customer = credited.groupBy("customer_id", "period_active", "mpc").agg(
        F.count("*").alias("days"), F.sum("events").alias("events"), F.sum("seconds").alias("seconds"))
    return per_customer.groupBy("period_active", "mpc").agg(
        F.count("*").alias("customers"), F.sum("days").alias("active_days"), F.sum("events").alias("events"),
        half_away_round(F.sum("seconds") / 60).alias("dwell_mins"))


VISIT_GAP_SECONDS = 1800


def visits(hits: DataFrame) -> DataFrame:
    """Visits as `userid`, `session_id`, `start` and `end`; a longer gap than half an hour starts a new one.

    Hits in the same half hour belong to one visit whatever lies between them, so
    they are first reduced to their earliest and latest time. What is then put in
    order grows with the time a session lasts, not with its hits.
    """
    keys = ["userid", "session_id"]
    named = hits.select(F.col("customer_id").alias("userid"), "session_id", F.col("hit_ts")).where("userid is not null and session_id is not null and hit_ts is not null")
    slot = F.floor(F.unix_micros("hit_ts") / F.lit(VISIT_GAP_SECONDS * 1_000_000))
    slots = named.groupBy(*keys, slot.alias("slot")).agg(F.min("hit_ts").alias("start"), F.max("hit_ts").alias("end"))
    in_order = Window.partitionBy(*keys).orderBy("slot")
    gap = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    numbered = slots.withColumn("_new", (gap > VISIT_GAP_SECONDS * 1_000_000).cast("int")).withColumn("_visit", F.coalesce(F.sum("_new").over(in_order), F.lit(0)))
    return numbered.groupBy(*keys, "_visit").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_visit")


def shared_logins(hits: DataFrame) -> DataFrame:
    """Customers with two or more visits open at one instant, and how many at most.

    Each hour is swept on its own, with every visit that is open in it, so that a
    login used all over the country is spread over many tasks. A visit has a hit at
    least every half hour, hence there are never more such rows than hits.
    """
    hour = F.explode(F.sequence(F.date_trunc("hour", "start"), F.date_trunc("hour", "end"), F.expr("INTERVAL 1 HOUR")))
    open_in = visits(hits).withColumn("hour", hour)
    cell = Window.partitionBy("userid", "hour")
    by_start = cell.orderBy("start", "end", "session_id")
    ended_last = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    meets = F.coalesce(ended_last >= F.col("start"), F.lit(False)) | F.coalesce(F.lead("start").over(by_start) <= F.col("end"), F.lit(False))
    # At one instant, visits that begin come before those that end: both are open then.
    moves = open_in.withColumn("meets", meets).select("userid", "hour", "session_id", "start", "meets", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(0).alias("ends"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(1).alias("ends"), F.lit(-1).alias("step")))))
    now_open = F.sum("step").over(cell.orderBy("at", "ends").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The smallest of these has the most open visits, and is the earliest of its kind.
    peak = F.min(F.struct((-F.col("open")).alias("fewer"), F.col("at"))).alias("peak")
    each = moves.withColumn("open", now_open).groupBy("userid", "session_id", "start").agg(F.max("meets").alias("meets"), peak)
    users = each.groupBy("userid").agg(F.count("*").alias("visits"), F.count_if("meets").alias("overlapping_visits"), F.min("peak").alias("peak"))
    return users.where("overlapping_visits > 0").select("userid", "visits", "overlapping_visits", (-F.col("peak.fewer")).cast("long").alias("peak_visits"), F.col("peak.at").alias("peak_ts"))


PUBLISHED = "published"


def usage_reconciliation(hits: DataFrame, accounts: DataFrame, outcome: DataFrame, spec: RunSpec) -> DataFrame:
    """Hits and customers per day by what becomes of them: `published`, or the first reason why not.

    `outcome` is the run's outcome table: who is missing there for the longest
    horizon was not an active subscriber.
    """
    lo, hi = map(lit_date, spec.window)
    unusable = (F.when(~F.col("activity_date").between(lo, hi), "outside window").when(F.col("customer_id").isNull(), "no customer")
                .when(~F.coalesce(known_product("product", spec.lower_products), F.lit(False)), "unknown product"))
    days = hits.groupBy("activity_date", F.col("customer_id").alias("userid"), unusable.alias("unusable")).agg(F.count("*").alias("hits"))
    longest = max(spec.horizons, key=lambda h: h.weeks).label
    active = outcome.where(F.col("Product_usage_duration") == longest).select("userid", F.lit(True).alias("active"))
    customers = accounts.select(F.col("cpn").alias("userid"), F.lit(False).alias("active")).unionByName(active).groupBy("userid").agg(F.max("active").alias("active"))
    result = F.coalesce("unusable", F.when(F.col("active").isNull(), "no account").when(~F.col("active"), "not active").otherwise(PUBLISHED))
    return days.join(customers, "userid", "left").groupBy("activity_date", result.alias("outcome")).agg(
        F.sum("hits").alias("hits"), F.count("userid").alias("customers"))


_KNOWN = ", ".join(f"'{p.lower()}'" for p in KNOWN_PRODUCTS)

USAGE_BY_PACK_SQL = f"""WITH h AS (
  SELECT customer_id, activity_date, count(*) AS events, sum(CASE WHEN time_spent_secs > 0 THEN time_spent_secs ELSE 0 END) AS seconds
  FROM hits WHERE customer_id IS NOT NULL AND lower(product) IN ({_KNOWN}) AND activity_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-22' GROUP BY ALL),
l AS (SELECT customer_id, activity_date, subscriptionId, max(snapshot_date) AS latest
  FROM h JOIN account_days ON cpn = customer_id AND snapshot_date <= activity_date GROUP BY ALL),
p AS (SELECT customer_id, activity_date, max(mpc) AS mpc FROM l JOIN account_days a ON a.cpn = customer_id AND a.subscriptionId = l.subscriptionId AND snapshot_date = latest
  WHERE subscriptionStatusCode = 'Active' AND substr(mpc, 1, 2) IN ('MP', 'TI') AND printOrDigiFlag IN ('Digital', 'Digi-Print', 'Print')
    AND regexp_matches(substr(contractStartDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(substr(contractStartDate, 1, 10) AS DATE) IS NOT NULL GROUP BY ALL)
SELECT CAST(date_trunc('week', activity_date) AS DATE) + 6 AS period_active, coalesce(mpc, 'None') AS mpc, count(DISTINCT customer_id) AS customers,
  count(*) AS active_days, CAST(sum(events) AS BIGINT) AS events, round(sum(seconds) / 60.0) AS dwell_mins
FROM h LEFT JOIN p USING (customer_id, activity_date) GROUP BY ALL"""

SHARED_LOGINS_SQL = """WITH g AS (
  SELECT DISTINCT customer_id AS userid, session_id, hit_ts FROM hits WHERE customer_id IS NOT NULL AND session_id IS NOT NULL),
n AS (SELECT *, CASE WHEN hit_ts - lag(hit_ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh FROM g WINDOW w AS (PARTITION BY userid, session_id ORDER BY hit_ts)),
m AS (SELECT *, sum(fresh) OVER (PARTITION BY userid, session_id ORDER BY hit_ts) AS visit FROM n),
v AS (SELECT userid, session_id, visit, min(hit_ts) AS s, max(hit_ts) AS e FROM m GROUP BY ALL),
o AS (SELECT a.userid, a.session_id, a.visit, a.s, count(*) AS met, count(*) FILTER (WHERE b.s <= a.s) AS at_start
  FROM v a JOIN v b ON a.userid = b.userid AND b.s <= a.e AND b.e >= a.s GROUP BY ALL)
SELECT userid, count(*) AS visits, count(*) FILTER (WHERE met > 1) AS overlapping_visits, max(at_start) AS peak_visits,
  arg_min(s, (-at_start, s)) AS peak_ts
FROM o GROUP BY userid HAVING max(met) > 1"""

USAGE_RECONCILIATION_SQL = f"""WITH a AS (
  SELECT DISTINCT cpn FROM account_days WHERE snapshot_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-22' AND subscriptionStatusCode = 'Active'
    AND substr(mpc, 1, 2) IN ('MP', 'TI') AND printOrDigiFlag IN ('Digital', 'Digi-Print', 'Print')
    AND regexp_matches(substr(contractStartDate, 1, 10), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST(substr(contractStartDate, 1, 10) AS DATE) IS NOT NULL)
SELECT activity_date, CASE WHEN activity_date NOT BETWEEN DATE '2025-12-01' AND DATE '2026-02-22' THEN 'outside window' WHEN customer_id IS NULL THEN 'no customer'
    WHEN product IS NULL OR lower(product) NOT IN ({_KNOWN}) THEN 'unknown product' WHEN customer_id NOT IN (SELECT cpn FROM account_days) THEN 'no account'
    WHEN customer_id NOT IN (SELECT cpn FROM a) THEN 'not active' ELSE 'published' END AS outcome,
  count(*) AS hits, count(DISTINCT customer_id) AS customers
FROM hits GROUP BY ALL"""
