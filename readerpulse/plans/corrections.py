"""Correcting what has been published: restate it, withdraw it, or erase customers from it.

All of these publish new versions of the tables they touch. Results that were opened
before stay readable, and partitions without a change keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import lit_date
from readerpulse.plans.pipeline import NAMES, TableNames, default_backfill_dates
from readerpulse.plans.run import DEFAULT_AS_OF, EngagementRun, as_of_date
from readerpulse.sources.sinks import RunFolder, TableStore
from readerpulse.spec import WIDE_ORDER

ROW_KEY = ["userid", "period_current", "Product_usage_duration", "Product"]
#: Columns that hold a customer's key, in the tables of a store.
CUSTOMER_COLUMNS = ("customer_id", "cpn", "userid")
ERASED = "table_name string, partition string, rows_erased long, rows_left long, customers_erased long"
#: Days without a snapshot after which a customer has departed.
DEPARTED_AFTER = 28


# ---- restate -----------------------------------------------------------------

def changed_rows(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Engagement rows that differ: 'added', 'changed' or (when inputs were withdrawn) 'removed'."""
    old = published.select(*ROW_KEY, F.struct(*published.columns).alias("old"))
    new = restated.select(*ROW_KEY, F.struct(*restated.columns).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    bands = sum((~F.col(f"old.{p}_cat").eqNullSafe(F.col(f"new.{p}_cat"))).cast("long") for p in WIDE_ORDER)
    both = old.join(new, ROW_KEY, "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change)
    return both.select(*ROW_KEY, "change", F.col("old.Events_value").alias("first_events"), F.col("new.Events_value").alias("restated_events"),
                       F.when(F.col("change") == "changed", bands).alias("bands_changed"))


def engagement_restatement(spark: SparkSession, root: str, dates=None, names: TableNames = NAMES,
                           report: str = "engagement_restatement", **options) -> DataFrame:
    """Compute the engagement history of past run dates again and replace the dates that changed.

    Hits go on arriving for two weeks. They change the rows of their own users, and
    through the cut points those of others. Returns the rows that differ from what
    was published, which are also stored as the table `report`.
    """
    dates = [as_of_date(d) for d in (dates or default_backfill_dates())]
    store = TableStore(spark)
    folder, runs = RunFolder(store), EngagementRun.open_all(spark, root, dates, **options)
    try:
        rows = runs[0].rollup
        for run in runs[1:]:
            rows = rows.unionByName(run.rollup)
        restated = folder.overwrite(rows, "restated", partition_by="period_current")
        changes = store.overwrite(changed_rows(store.read(names.engagement_history, dates), restated), report)
        touched = [r.period_current for r in changes.select("period_current").distinct().collect()]
        if touched:
            store.replace_partitions(folder.read("restated", touched), names.engagement_history, "period_current", touched)
        return changes
    finally:
        for run in runs:
            run.release()
        folder.drop()


# ---- withdraw ----------------------------------------------------------------

def withdraw_run(spark: SparkSession, as_of=DEFAULT_AS_OF, names: TableNames = NAMES) -> DataFrame:
    """Put the tables of a run date back to what was published before its last run.

    Returns, for both histories and the dashboard, the rows left and how they differ
    from the withdrawn ones. No data is moved: earlier versions are published again,
    of the histories only this date. If one table fails, those before it are put back.
    """
    store, day = TableStore(spark), [as_of_date(as_of)]
    reported = {names.engagement_history: ("engagement_history", day), names.section_history: ("section_history", day), names.dashboard: ("dashboard", None)}
    tables = {name: days for name, (_, days) in reported.items()} | {names.engagement_current: None, names.section_current: None}
    before = {name: (store.log(name).latest()[0], store.published_before(name, days)) for name, days in tables.items()}
    done = []
    try:
        for name, (_, earlier) in before.items():
            store.restore(name, earlier, tables[name])
            done.append(name)
    except Exception:
        for name in done:
            store.restore(name, before[name][0], tables[name])
        raise
    counts = []
    for name, (label, days) in reported.items():
        withdrawn, left = store.read(name, days, before[name][0]), store.read(name, days)
        sides = left.withColumn("side", F.lit(1)).unionByName(withdrawn.withColumn("side", F.lit(-1)))
        # Equal rows, counted on both sides at once.
        surplus = sides.groupBy(*left.columns).agg(F.sum("side").alias("surplus"), F.count_if(F.col("side") == 1).alias("left"))
        counts.append(surplus.agg(F.coalesce(F.sum("left"), F.lit(0)).alias("rows_left"),
                                  *[F.coalesce(F.sum(F.greatest(F.lit(sign) * F.col("surplus"), F.lit(0))), F.lit(0)).alias(c)
                                    for sign, c in ((-1, "rows_removed"), (1, "rows_returned"))])
                      .select(F.lit(label).alias("table_name"), "*"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# ---- erase -------------------------------------------------------------------

def departed_customers(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Keys of customers whose last snapshot is more than four weeks old."""
    last = accounts.groupBy("cpn").agg(F.max("snapshot_date").alias("last"))
    return last.where(F.col("last") < lit_date(as_of - dt.timedelta(days=DEPARTED_AFTER))).select("cpn")


def erase_customers(store: TableStore, customers: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Remove all rows of the given customers (one column of keys) from every table of a store.

    Tables are found by their customer column. Only partitions that hold one of the
    customers are written again; other rows stay as published, so bands and cut points
    are not computed anew. Returns what was removed from each partition of the dated
    tables, under the names in `labels` where given.

    Earlier versions still hold the customers until `TableStore.expire` clears them
    away. CSV exports and the output of streams are not tables of the store.
    """
    keys = customers.toDF("_customer").where(F.col("_customer").isNotNull()).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    keys.count()  # Once counted, Spark knows the size and broadcasts the keys only if they are few.
    report = []
    try:
        for name in store.tables():
            version = store.version(name)
            column = next((c for c in CUSTOMER_COLUMNS if c in version.columns().fieldNames()), None)
            if column is None:
                continue
            by, theirs = version.partition_by, F.col(column) == F.col("_customer")
            part = (F.col(by) if by else F.lit(None)).cast("string").alias("part")
            found = store.read(name).join(keys, theirs, "left_semi").groupBy(part).agg(F.count("*").alias("rows"), F.count_distinct(column).alias("customers")).collect()
            if not found:
                continue
            if not by:
                store.overwrite(store.read(name).join(keys, theirs, "left_anti"), name)
                continue
            held = [r.part for r in found]
            rest = store.replace_partitions(store.read(name, held).join(keys, theirs, "left_anti"), name, by, held)
            left = {r.part: r["count"] for r in rest.groupBy(part).count().collect()}
            report += [((labels or {}).get(name, name), r.part, r.rows, left.get(r.part, 0), r.customers) for r in found]
    finally:
        keys.unpersist()
    return store.spark.createDataFrame(report, ERASED)
