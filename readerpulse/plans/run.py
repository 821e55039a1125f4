"""One engagement run: the inputs, the spec and every intermediate table.

`EngagementRun` builds each table lazily from the four raw inputs. With
`materialize=True` (the whole-run job) each reused intermediate is written to a
folder of the run's own once and read back, which both shares it between
consumers and cuts lineage, so a lost executor recomputes from the stored table,
not from the clickstream. Jobs that run at the same time never see that folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.operators import bands, churn, reports, sections, usage
from readerpulse.sources import readers
from readerpulse.sources.sinks import RunFolder, TableStore
from readerpulse.spec import RunSpec, as_date

DEFAULT_AS_OF = dt.date(2026, 3, 2)


class EngagementRun:
    def __init__(self, spark: SparkSession, root: str, spec: RunSpec, store: TableStore | None = None,
                 materialize: bool = False):
        self.spark = spark
        self.root = root
        self.spec = spec
        self.store = store or TableStore(spark)
        self.materialize = materialize
        self.folder = RunFolder(self.store)
        self._cached: list[DataFrame] = []

    @classmethod
    def open(cls, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **kw) -> "EngagementRun":
        spec_kw = {k: kw.pop(k) for k in list(kw) if k in RunSpec.__dataclass_fields__}
        return cls(spark, root, RunSpec(as_of=as_of_date(as_of), **spec_kw), **kw)

    @classmethod
    def open_all(cls, spark: SparkSession, root: str, dates: list[dt.date], **kw) -> list["EngagementRun"]:
        """Runs of several dates. Those with windows of whole weeks (Monday runs)
        share one scan of the clickstream; `release` all of them together."""
        runs = [cls.open(spark, root, d, **kw) for d in dates]
        sharing = sorted((r for r in runs if r.spec.whole_weeks), key=lambda r: r.spec.as_of)
        if len(sharing) > 1:
            last = sharing[-1]
            span = (last.spec.as_of - sharing[0].spec.as_of).days
            wide = replace(last.spec, window_start_days=last.spec.window_start_days + span)
            hits = usage.scan_event_window(last.hits, wide)
            weekly = last._keep(usage.weekly_activity(hits, wide), "weekly_activity", store=False)
            reads = last._keep(sections.daily_reads(hits), "daily_reads", store=False)
            for r in sharing:
                r.activity = usage.seen_from(weekly, last.spec.as_of, r.spec)
                r.daily_reads = readers.between_dates(reads, "activity_date", *r.spec.window)
        return runs

    def by_arrival(self, cutoffs: list[dt.date | None]) -> list["EngagementRun"]:
        """Runs of this date from the hits that had arrived before each cutoff (None: all).

        They share one scan of the clickstream and one of the snapshots, which this
        run keeps: release it, and drop its folder, after all of them.
        """
        dated = sorted({as_date(c) for c in cutoffs if c is not None})
        # How many cutoffs a hit was too late for.
        missed = sum((F.when(arrived_before(c), 0).otherwise(1) for c in dated), F.lit(0))
        hits = usage.scan_event_window(self.hits.withColumn("missed", missed), self.spec)
        visits = self.shared(usage.visits(hits, "missed").repartition("userid", "period_active"))
        reads = sections.with_final_section(sections.daily_reads(hits, "missed"), self.dimension, self.spec, "missed")
        daily = self.shared(sections.section_daily_arrivals(reads, self.spec, "missed"))
        runs = []
        for cutoff in cutoffs:
            run = EngagementRun(self.spark, self.root, replace(self.spec, loaded_before=cutoff), self.store, self.materialize)
            arrived = F.lit(True) if cutoff is None else F.col("missed") <= dated.index(as_date(cutoff))
            run.activity = usage.activity_of_placed_visits(visits.where(arrived), run.spec)
            run.daily_sections = daily.where(arrived).drop("missed")
            run.outcome = self.outcome
            runs.append(run)
        return runs

    # ---- helpers -------------------------------------------------------
    def _keep(self, df: DataFrame, name: str, store: bool = True) -> DataFrame:
        """Share an intermediate read by several later steps.

        In a whole run it is written to the run's folder and read back; in a
        single job it is cached (memory, spilling to disk), and a lost block
        is recomputed from its lineage.
        """
        if self.materialize and store:
            return self.folder.overwrite(df, name)
        return self.shared(df)

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache rows that several later steps read, until the run is released."""
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(kept)
        return kept

    def release(self) -> None:
        """Drop this run's cached intermediates."""
        for df in self._cached:
            df.unpersist()
        self._cached.clear()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result table (replacing it) and return it as stored; the
        run's caches are no longer needed once the table is written."""
        out = self.store.overwrite(df, name)
        self.release()
        return out

    # ---- inputs --------------------------------------------------------
    @cached_property
    def hits(self) -> DataFrame:
        hits = readers.read_hits(self.spark, self.root)
        if self.spec.loaded_before is None:
            return hits
        return hits.where(arrived_before(self.spec.loaded_before))

    @cached_property
    def accounts(self) -> DataFrame:
        return readers.read_accounts(self.spark, self.root)

    @cached_property
    def web_articles(self) -> DataFrame:
        return readers.read_web_articles(self.spark, self.root)

    @cached_property
    def tablet_articles(self) -> DataFrame:
        return readers.read_tablet_articles(self.spark, self.root)

    # ---- usage ---------------------------------------------------------
    @cached_property
    def window_hits(self) -> DataFrame:
        return usage.scan_event_window(self.hits, self.spec)

    @cached_property
    def activity(self) -> DataFrame:
        return usage.weekly_activity(self.window_hits, self.spec)

    @cached_property
    def master(self) -> DataFrame:
        return usage.usage_with_dwell(self.activity, self.spec)

    @cached_property
    def horizon(self) -> DataFrame:
        return self._keep(usage.horizon_usage(self.master, self.spec), "horizon_usage")

    # ---- bands ---------------------------------------------------------
    @cached_property
    def long_metrics(self) -> DataFrame:
        return bands.unpivot_metrics(self.horizon, self.spec)

    @cached_property
    def cuts(self) -> DataFrame:
        return self._keep(bands.cohort_percentiles(self.long_metrics, self.spec), "cohort_percentiles", store=False)

    @cached_property
    def approx_cuts(self) -> DataFrame:
        return self._keep(bands.approx_cohort_percentiles(self.long_metrics, self.spec), "approx_cohort_percentiles", store=False)

    @cached_property
    def metric_bands(self) -> DataFrame:
        return self._keep(bands.metric_bands(self.long_metrics, self.cuts), "metric_bands")

    @cached_property
    def wide(self) -> DataFrame:
        return bands.wide_bands(self.horizon, self.cuts, self.spec)

    # ---- churn ---------------------------------------------------------
    @cached_property
    def outcome(self) -> DataFrame:
        return self._keep(churn.horizon_outcome(self.accounts, self.spec), "outcome")

    # ---- sections ------------------------------------------------------
    @cached_property
    def web_sections(self) -> DataFrame:
        return sections.classify_web_section(self.web_articles, self.spec)

    @cached_property
    def tablet_sections(self) -> DataFrame:
        return sections.classify_tablet_section(self.tablet_articles, self.spec)

    @cached_property
    def dimension(self) -> DataFrame:
        return self._keep(sections.section_dimension(self.web_sections, self.tablet_sections),
                          "section_dimension", store=False)

    @cached_property
    def daily_reads(self) -> DataFrame:
        return sections.daily_reads(self.window_hits)

    @cached_property
    def reads(self) -> DataFrame:
        return sections.with_final_section(self.daily_reads, self.dimension, self.spec)

    @cached_property
    def daily_sections(self) -> DataFrame:
        return self._keep(sections.section_daily_counts(self.reads, self.spec), "section_daily_counts", store=False)

    @cached_property
    def daily_sections_wide(self) -> DataFrame:
        return sections.section_daily_wide(self.daily_sections, self.spec)

    @cached_property
    def horizon_sections(self) -> DataFrame:
        return sections.horizon_sections(self.daily_sections_wide, self.spec)

    # ---- reports -------------------------------------------------------
    @cached_property
    def rollup(self) -> DataFrame:
        return reports.engagement_rollup(self.wide, self.outcome)

    @cached_property
    def dashboard(self) -> DataFrame:
        """Not kept: it has a row per user, horizon, product and metric, and each report reads it once."""
        return reports.dashboard_metrics(self.outcome, self.horizon, self.cuts, self.spec)


def arrived_before(day: dt.date) -> F.Column:
    """Whether a hit was loaded before a day began (UTC)."""
    return F.col("loaded_ts") < F.lit(f"{day}T00:00:00Z").cast("timestamp")


def as_of_date(value) -> dt.date:
    return as_date(value)
