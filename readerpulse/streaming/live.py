"""Structured Streaming jobs over arriving hits.

Arrivals are Parquet files in a landing folder, read in arrival order
(`maxFilesPerTrigger` files per micro-batch). Progress lives in a checkpoint
under the session's `spark.checkpoint.dir` (or the table store when unset);
a restarted query resumes from it, and a micro-batch that is replayed after a
failure rewrites exactly the same output, so nothing is counted twice.

* Ingest uses two Parquet file sinks (accepted rows partitioned by day,
  rejected rows with their reason); the file sink's commit log makes each
  exactly-once.
* Live aggregates with exact distinct counts (users, sessions, readers) keep
  no unbounded per-key sets in streaming state. Each micro-batch writes
  mergeable partials, counts per key and the distinct key tuples it saw, to
  tables by day, whose partials are merged every few batches; the current result
  is a batch merge of all partials. Late hits simply add partials to old days.
* The late-hits monitor aggregates by hour of loaded_ts in streaming state, which
  is one row per hour.
"""

from __future__ import annotations

from collections.abc import Callable

import xxhash

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import device, known_product, week_end
from readerpulse.sources.ingest import split_hits
from readerpulse.sources.schemas import HITS
from readerpulse.sources.sinks import TableStore, tables_root
from readerpulse.spec import ALL_MEMBER, KNOWN_PRODUCTS

LOWER_KNOWN = tuple(p.lower() for p in KNOWN_PRODUCTS)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else a folder in the table store."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{tables_root(spark)}/_checkpoints").rstrip("/")


def stream_checkpoint(spark: SparkSession, name: str, source: str, output: str) -> str:
    """Checkpoint folder of one stream: specific to its source and its output,
    so two stores or two landing folders never share progress."""
    tag = xxhash.xxh64_hexdigest(f"{source.rstrip('/')}|{output.rstrip('/')}")[:16]
    return f"{checkpoint_root(spark)}/{name}-{tag}"


def hits_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(HITS).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False).parquet(landing))


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---- ingest -------------------------------------------------------------------

def stream_hits_ingest(spark: SparkSession, landing: str, name: str = "stream_hits", files_per_trigger: int = 1,
                       store: TableStore | None = None) -> DataFrame:
    """Load every arrived file into `{name}_clean` (by day) and `{name}_quarantine`."""
    store = store or TableStore(spark)
    ck = stream_checkpoint(spark, name, landing, store.path(name))
    accepted, rejected = split_hits(hits_stream(spark, landing, files_per_trigger))
    q1 = (accepted.writeStream.format("parquet").partitionBy("activity_date")
          .option("path", store.path(f"{name}_clean")).option("checkpointLocation", f"{ck}/clean")
          .trigger(availableNow=True).start())
    q2 = (rejected.writeStream.format("parquet")
          .option("path", store.path(f"{name}_quarantine")).option("checkpointLocation", f"{ck}/quarantine")
          .trigger(availableNow=True).start())
    _run_available(q1)
    _run_available(q2)
    return spark.read.schema(HITS).parquet(store.path(f"{name}_clean")).select(*HITS.fieldNames())


# ---- partial-aggregate streams ------------------------------------------------------

#: How columns of partials combine. All other columns are keys.
COMBINED = {
    "events": F.sum, "views": F.sum, "hits": F.sum, "known_hits": F.sum, "dwell_secs": F.sum, "day_mask": F.bit_or,
    "last_activity": F.max, "first_ts": F.min, "last_ts": F.max,
}
#: Writes to a day after which they are merged into one.
MERGE_AFTER = 16


def merged(partials: DataFrame) -> DataFrame:
    """Partials with one row per key."""
    measures = [c for c in partials.columns if c in COMBINED]
    if not measures:
        return partials.distinct()
    keys = [c for c in partials.columns if c not in COMBINED]
    return partials.groupBy(*keys).agg(*[COMBINED[c](c).alias(c) for c in measures]).select(*partials.columns)


class PartialsSink:
    """foreachBatch target that adds each batch's partials to their tables, by day.

    A table notes the last batch that it holds, so a replayed one is not added again.
    Days with many writes are merged, so results read a bounded number of files however
    many batches there were.
    """

    def __init__(self, store: TableStore, name: str, day: str, partials: Callable[[DataFrame], dict[str, DataFrame]]):
        self.store, self.name, self.day, self.partials = store, name, day, partials

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        for part, df in self.partials(batch).items():
            table = f"{self.name}_{part}"
            if self.store.exists(table) and self.store.version(table).note["batch"] >= batch_id:
                continue
            now = self.store.add(df.hint("rebalance", self.day), table, self.day, note={"batch": batch_id})
            crowded = [p.split("=", 1)[1] for p, writes in now.parts.items() if len(writes) >= MERGE_AFTER]
            if crowded:
                self.store.replace_partitions(merged(self.store.read(table, crowded)).hint("rebalance", self.day), table, self.day, crowded)
        batch.unpersist()


def run_partials(spark: SparkSession, landing: str, stream: DataFrame, name: str, day: str,
                 partials: Callable[[DataFrame], dict[str, DataFrame]], store: TableStore | None = None) -> Callable[[str], DataFrame]:
    """Take up all that has arrived; return a function that reads a table of partials.

    Every column of `stream` is read and kept for the time of a batch, so it should have
    only those that `partials` counts.
    """
    store = store or TableStore(spark)
    tables = f"{name}_partials"
    q = (stream.writeStream.foreachBatch(PartialsSink(store, tables, day, partials))
         .option("checkpointLocation", stream_checkpoint(spark, name, landing, f"{store.path(tables)}_{day}"))
         .trigger(availableNow=True).start())
    _run_available(q)
    return lambda part: store.read(f"{tables}_{part}")


def _known(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("customer_id").isNotNull() & known_product("product", LOWER_KNOWN))


def weekly_usage_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.select(F.col("customer_id").alias("userid"), week_end("activity_date").alias("period_active"),
                        "activity_date", "session_id", "event_type", "time_spent_secs")
    counts = rows.groupBy("userid", "period_active").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "0", 1)).alias("views"),
        F.sum(F.when(F.col("time_spent_secs") > 0, F.col("time_spent_secs"))).alias("dwell_secs"),
        F.max("activity_date").alias("last_activity"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday("activity_date"))).alias("day_mask"),
    )
    sessions = rows.where(F.col("session_id").isNotNull()).select("userid", "period_active", "session_id").distinct()
    return {"counts": counts, "sessions": sessions}


def merge_weekly_usage(read: Callable[[str], DataFrame]) -> DataFrame:
    counts = read("counts").groupBy("userid", "period_active").agg(
        F.sum("events").cast("long").alias("events"), F.sum("views").cast("long").alias("views"),
        F.bit_count(F.bit_or("day_mask")).cast("long").alias("active_days"),
        F.coalesce(F.sum("dwell_secs"), F.lit(0)).cast("long").alias("dwell_secs"),
        F.max("last_activity").alias("last_activity"))
    sessions = (read("sessions").distinct()
                .groupBy("userid", "period_active").agg(F.count(F.lit(1)).cast("long").alias("sessions")))
    return counts.join(sessions, ["userid", "period_active"], "left").select(
        "userid", "period_active", "events", "views", "active_days",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"), "dwell_secs", "last_activity")


def stream_weekly_usage(spark: SparkSession, landing: str, name: str = "stream_weekly_usage",
                        files_per_trigger: int = 1) -> DataFrame:
    hits = _known(hits_stream(spark, landing, files_per_trigger)).select("customer_id", "activity_date", "session_id", "event_type", "time_spent_secs")
    read = run_partials(spark, landing, hits, name, "period_active", weekly_usage_partials)
    return merge_weekly_usage(read)


def daily_users_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.select("activity_date", device("product").alias("Device"), "customer_id", "session_id")
    return {
        "hits": rows.groupBy("activity_date", "Device").agg(F.count(F.lit(1)).alias("hits")),
        "users": rows.select("activity_date", "Device", "customer_id").distinct(),
        "sessions": rows.where(F.col("session_id").isNotNull()).select("activity_date", "Device", "session_id").distinct(),
    }


def _with_all(df: DataFrame, agg, keys=("activity_date", "Device")) -> DataFrame:
    g = df.groupingSets([list(keys), [keys[0]]], *keys).agg(F.grouping_id().alias("gid"), agg)
    return g.select(keys[0], F.when(F.col("gid") != 0, ALL_MEMBER).otherwise(F.col(keys[1])).alias(keys[1]),
                    *[c for c in g.columns if c not in (*keys, "gid")])


def merge_daily_users(read: Callable[[str], DataFrame]) -> DataFrame:
    hits = _with_all(read("hits"), F.sum("hits").cast("long").alias("hits"))
    users = _with_all(read("users"), F.count_distinct("customer_id").cast("long").alias("users"))
    sessions = _with_all(read("sessions"),
                         F.count_distinct("session_id").cast("long").alias("sessions"))
    keys = ["activity_date", "Device"]
    return (hits.join(users, keys, "left").join(sessions, keys, "left")
            .select(*keys, F.coalesce("users", F.lit(0)).cast("long").alias("users"), "hits",
                    F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions")))


def stream_daily_active_users(spark: SparkSession, landing: str, name: str = "stream_daily_users",
                              files_per_trigger: int = 1) -> DataFrame:
    hits = _known(hits_stream(spark, landing, files_per_trigger)).select("activity_date", "product", "customer_id", "session_id")
    read = run_partials(spark, landing, hits, name, "activity_date", daily_users_partials)
    return merge_daily_users(read)


def article_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.where(F.col("content_id").isNotNull())
    return {
        "counts": rows.groupBy("activity_date", "content_id").agg(
            F.count(F.when(F.col("event_type") == "0", 1)).alias("views"), F.count(F.lit(1)).alias("hits")),
        "readers": rows.select("activity_date", "content_id", "customer_id").distinct(),
    }


def merge_articles(read: Callable[[str], DataFrame]) -> DataFrame:
    keys = ["activity_date", "content_id"]
    counts = read("counts").groupBy(*keys).agg(
        F.sum("views").cast("long").alias("views"), F.sum("hits").cast("long").alias("hits"))
    readers = read("readers").groupBy(*keys).agg(
        F.count_distinct("customer_id").cast("long").alias("readers"))
    return counts.join(readers, keys, "left").select(*keys, "readers", "views", "hits")


def stream_article_reads(spark: SparkSession, landing: str, name: str = "stream_article_reads",
                         files_per_trigger: int = 1) -> DataFrame:
    hits = _known(hits_stream(spark, landing, files_per_trigger)).select("activity_date", "content_id", "customer_id", "event_type")
    read = run_partials(spark, landing, hits, name, "activity_date", article_partials)
    return merge_articles(read)


def session_partials(batch: DataFrame) -> dict[str, DataFrame]:
    rows = batch.where(F.col("customer_id").isNotNull() & F.col("session_id").isNotNull())
    keys = ["customer_id", "session_id", "activity_date"]
    return {
        "counts": rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("hits"), F.min("hit_ts").alias("first_ts"), F.max("hit_ts").alias("last_ts"),
            F.count(F.when(known_product("product", LOWER_KNOWN), 1)).alias("known_hits")),
        "products": rows.where(F.col("product").isNotNull()).select(*keys, "product").distinct(),
    }


def merge_sessions(read: Callable[[str], DataFrame]) -> DataFrame:
    keys = ["customer_id", "session_id"]
    counts = read("counts").groupBy(*keys).agg(
        F.sum("hits").cast("long").alias("hits"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.sum("known_hits").cast("long").alias("known_hits"),
        F.count_distinct("activity_date").cast("long").alias("days"))
    products = read("products").groupBy(*keys).agg(
        F.count_distinct("product").cast("long").alias("products"))
    span = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000)).cast("long")
    return (counts.join(products, keys, "left")
            .select(F.col("customer_id").alias("userid"), "session_id", "hits", "first_ts", "last_ts",
                    span.alias("duration_secs"), "days",
                    F.coalesce("products", F.lit(0)).cast("long").alias("products"), "known_hits"))


def stream_session_summary(spark: SparkSession, landing: str, name: str = "stream_sessions",
                           files_per_trigger: int = 1) -> DataFrame:
    hits = hits_stream(spark, landing, files_per_trigger).select("customer_id", "session_id", "activity_date", "product", "hit_ts")
    read = run_partials(spark, landing, hits, name, "activity_date", session_partials)
    return merge_sessions(read)


# ---- event-time monitor ----------------------------------------------------------

def late_hours(stream: DataFrame) -> DataFrame:
    """Hourly counts of hits loaded more than a day after they happened.

    There is no watermark: files may be read in any order, and the state is one
    row per hour, so no hour has to be closed.
    """
    late = stream.where(F.col("loaded_ts") > F.col("hit_ts") + F.expr("INTERVAL 24 HOURS"))
    return (late.groupBy(F.window("loaded_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("late_hits"), F.min("activity_date").alias("oldest_activity"),
                 F.collect_set("activity_date").alias("days")))


def stream_late_hits_monitor(spark: SparkSession, landing: str, name: str = "stream_late_hits",
                             files_per_trigger: int = 1, store: TableStore | None = None) -> DataFrame:
    """Late hits per arrival hour. While files are being read, counts are kept apart; the
    hours are published when all that arrived has been read."""
    store = store or TableStore(spark)
    counting, published = f"{name}_counting", f"{name}_hours"

    def write(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(batch.select(F.col("w.start").alias("load_hour"), F.col("late_hits").cast("long").alias("late_hits"), "oldest_activity",
                                     F.size("days").cast("long").alias("partitions")), counting)

    q = (late_hours(hits_stream(spark, landing, files_per_trigger)).writeStream.outputMode("complete")
         .foreachBatch(write).option("checkpointLocation", stream_checkpoint(spark, name, landing, store.path(published)))
         .trigger(availableNow=True).start())
    _run_available(q)
    return store.overwrite(store.read(counting), published)
