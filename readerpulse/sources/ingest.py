"""Loading raw inputs into clean, date-partitioned tables.

Rows no engagement job can use go to a quarantine table with a reason; all
other rows pass unchanged (no trimming, case folding or deduplication).
Clean tables are partitioned by their day column so every later window read
prunes partitions.

Incremental loads add rows by arrival time, also to older day partitions. A
load's rows and its cutoff are published together, so repeating a load or
restarting one that stopped midway adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import leading_date
from readerpulse.sources.readers import between_dates
from readerpulse.sources.sinks import TARGET_BYTES, TableStore


def hits_rejection_reason() -> F.Column:
    return (F.when(F.col("customer_id").isNull(), "no_customer")
            .when(F.col("product").isNull(), "no_product"))


def split_hits(hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with a `reason` column)."""
    reason = hits_rejection_reason()
    accepted = hits.where(reason.isNull())
    rejected = hits.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())
    return accepted, rejected


def ingest_hits(store: TableStore, hits: DataFrame, clean: str = "hits_clean",
                quarantine: str = "hits_quarantine") -> DataFrame:
    """Write accepted hits by day (replacing the days written) and the rest to quarantine."""
    accepted, rejected = split_hits(hits)
    store.overwrite(rejected, quarantine)
    return store.replace_partitions(accepted, clean, partition_by="activity_date")


def accounts_with_start(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    ranged = between_dates(accounts, "snapshot_date", lo, hi)
    cstart = leading_date("contractStartDate")
    return ranged.select("*", cstart.alias("cstart"), cstart.isNotNull().alias("start_valid"))


def ingest_accounts(store: TableStore, accounts: DataFrame, lo: dt.date, hi: dt.date,
                    clean: str = "accounts_clean", quarantine: str = "accounts_quarantine") -> DataFrame:
    rows = accounts_with_start(accounts, lo, hi)
    start = F.col("contractStartDate")
    bad = rows.where(start.isNotNull() & (start != "") & ~F.col("start_valid"))
    store.overwrite(bad, quarantine)
    return store.replace_partitions(rows, clean, partition_by="snapshot_date")


LOADS = "load_id long, cutoff timestamp, activity_date date"


class IncrementalHitsLoader:
    """Load hits in arrival-time batches into a clean day-partitioned table."""

    def __init__(self, store: TableStore, clean: str = "hits_incremental"):
        self.store = store
        self.clean = clean

    def completed(self) -> tuple[int, dt.datetime | None]:
        """Number of loads already committed and the last one's cutoff."""
        if not self.store.exists(self.clean):
            return 0, None
        note = self.store.version(self.clean).note
        return note["load_id"] + 1, dt.datetime.fromisoformat(note["cutoff"])

    def load(self, hits: DataFrame, after: dt.datetime | None, cutoff: dt.datetime, load_id: int) -> None:
        """Load rows with loaded_ts after `after` and at or before `cutoff`."""
        window = F.col("loaded_ts") <= F.lit(cutoff)
        if after is not None:
            window = window & (F.col("loaded_ts") > F.lit(after))
        accepted, _ = split_hits(hits.where(window))
        self.store.add(accepted, self.clean, partition_by="activity_date", note={"load_id": load_id, "cutoff": cutoff.isoformat()})

    def loads(self) -> DataFrame:
        """Every load with its cutoff and each day partition it changed (null if none)."""
        log, rows = self.store.log(self.clean), {}
        for version in map(log.get, log.numbers()):
            days = [dt.date.fromisoformat(p.split("=")[1]) for p in version.changed] or [None]
            rows.setdefault(version.note["load_id"], [(version.note["load_id"], dt.datetime.fromisoformat(version.note["cutoff"]), day) for day in days])
        return self.store.spark.createDataFrame([r for load in rows.values() for r in load], LOADS)

    def run(self, hits: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
        """Load what arrived since the last completed cutoff, in steps that end at the later ones of `cutoffs`."""
        load_id, after = self.completed()
        for cutoff in sorted(c for c in cutoffs if after is None or c > after):
            self.load(hits, after, cutoff, load_id)
            load_id, after = load_id + 1, cutoff
        return self.table(hits.columns)

    def table(self, columns: list[str]) -> DataFrame:
        return self.store.read(self.clean).select(*columns)


def compact_days(store: TableStore, clean: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files that repeated loads leave in the days of a clean table; report rows and files per day."""
    before = store.file_sizes(clean)
    store.compact(clean, target_bytes)
    after = store.file_sizes(clean)
    files = [(dt.date.fromisoformat(day.split("=")[1]), before.get(day, (0, 0))[0], n) for day, (n, _) in after.items()]
    counted = store.read(clean).groupBy("activity_date").agg(F.count("*").alias("rows"))
    return counted.join(store.spark.createDataFrame(files, "activity_date date, files_before long, files_after long"), "activity_date")


def daily_cutoffs(spark: SparkSession, hits: DataFrame, days: int = 7) -> list[dt.datetime]:
    """Cutoffs every `days` days from the first arrival on; the last is the newest arrival, so that later ones stay ahead of it."""
    lo, hi = hits.agg(F.min("loaded_ts"), F.max("loaded_ts")).first()
    if lo is None:
        return []
    start, step = dt.datetime.combine(lo.date(), dt.time()), dt.timedelta(days=days)
    return [start + k * step for k in range(1, (hi - start) // step + 1) if start + k * step < hi] + [hi]
