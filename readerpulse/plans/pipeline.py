"""The whole engagement run and the jobs that publish into dated histories.

Histories are Parquet tables partitioned by `period_current` (the run date as
yyyy-MM-dd text). A run replaces only its own partition, also when it has no
rows, so rerunning a date, or restarting a run that stopped
part-way, leaves the history as after one clean run and never touches other
dates. `**options` of the jobs are fields of `RunSpec`. Plain append is available as an option. No step reads the clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.operators import attribution, reports, retention, sections
from readerpulse.plans.run import DEFAULT_AS_OF, EngagementRun, as_of_date
from readerpulse.sources.sinks import TableStore, export_csv
from readerpulse.spec import ALL_MEMBER, HORIZONS, WIDE_ORDER


@dataclass(frozen=True)
class TableNames:
    """Names of the published tables, so that environments can share a store."""

    engagement_history: str = "engagement_history"
    engagement_current: str = "engagement_current"
    section_history: str = "section_history"
    section_current: str = "section_current"
    dashboard: str = "dashboard_metrics"


NAMES = TableNames()


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def publish_history(store: TableStore, df: DataFrame, name: str, as_of: dt.date, append: bool = False) -> DataFrame:
    """Write a run's rows into its date partition and return that partition."""
    if append:
        return store.append(df, name, partition_by="period_current")
    return store.replace_partitions(df, name, partition_by="period_current", values=[as_of])


def current_slice(store: TableStore, name: str, as_of: dt.date) -> DataFrame:
    return store.read(name, [as_of])


def engagement_rollup_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, append: bool = False,
                              names: TableNames = NAMES, **options) -> DataFrame:
    run = EngagementRun.open(spark, root, as_of, **options)
    published = publish_history(run.store, run.rollup, names.engagement_history, run.spec.as_of, append)
    run.release()
    return published


def engagement_current(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, names: TableNames = NAMES,
                       **options) -> DataFrame:
    run = EngagementRun.open(spark, root, as_of, **options)
    today = publish_history(run.store, run.rollup, names.engagement_history, run.spec.as_of)
    return run.store.overwrite(today, names.engagement_current)


def export_folder(store: TableStore, template: str | None, as_of: dt.date) -> str:
    template = template or store.path("exports/engagement_current_%s")
    return template % as_of.strftime("%Y%m%d")


def engagement_current_export(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                              destination: str | None = None) -> DataFrame:
    """Write the current engagement table as headed CSV under a dated folder,
    replacing that folder, and return the rows read back as text."""
    current = engagement_current(spark, root, as_of)
    store = TableStore(spark)
    folder = export_folder(store, destination, as_of_date(as_of))
    export_csv(current, folder)
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("nullValue", "").option("escape", '"').csv(folder))


def section_history_table(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, append: bool = False,
                          names: TableNames = NAMES, **options) -> DataFrame:
    """This run's all-products engagement rows with their 28 section counts,
    published into the section history; returns the run's partition."""
    run = EngagementRun.open(spark, root, as_of, **options)
    rows = reports.section_rollup(run.rollup, run.horizon_sections, run.spec.as_of)
    return publish_history(run.store, rows, names.section_history, run.spec.as_of, append)


def churn_by_section(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return retention.churn_by_section(section_history_table(spark, root, as_of, **options))


class Unreconciled(RuntimeError):
    """The published history holds other totals than the clickstream."""


def usage_reconciliation(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, names: TableNames = NAMES, **options) -> DataFrame:
    """Publish a run's engagement history and account for every hit: published, or why not.

    Raises `Unreconciled` if the events in the stored history are not as many as
    the hits that should have reached it.
    """
    run = EngagementRun.open(spark, root, as_of, **options)
    publish_history(run.store, run.rollup, names.engagement_history, run.spec.as_of)
    report = run.publish("usage_reconciliation", attribution.usage_reconciliation(run.hits, run.accounts, run.outcome, run.spec))
    check_history(report, current_slice(run.store, names.engagement_history, run.spec.as_of))
    return report


def check_history(report: DataFrame, history: DataFrame) -> None:
    """Compare the published hits of a reconciliation with the events in the history."""
    longest = max(HORIZONS, key=lambda h: h.weeks).label
    whole = history.where((F.col("Product") == ALL_MEMBER) & (F.col("Product_usage_duration") == longest))
    expected = report.where(F.col("outcome") == attribution.PUBLISHED).agg(F.sum("hits")).first()[0] or 0
    stored = whole.agg(F.sum("Events_value")).first()[0] or 0
    if stored != expected:
        raise Unreconciled(f"{expected} hits should be published, but the history holds {stored}")


#: The definitions that the first version of these jobs had.
ORIGINAL = {"all_dwell": False, "all_label": "Recent 1 week usage", "section_offset": "day", "drop_unanchored": True}


def legacy_parallel_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals of the section history by the present and by the original definitions, side by side.

    Both are computed from the same weekly usage, daily section counts and outcomes,
    so the clickstream and the snapshots are read as often as for one run.
    """
    new = EngagementRun.open(spark, root, as_of)
    old = EngagementRun.open(spark, root, as_of, **ORIGINAL)
    old.activity = new.activity = new.shared(new.activity)
    old.daily_sections = sections.aged(new.daily_sections, old.spec)
    label = F.when(F.col("Product_usage_duration") == new.spec.all_label, old.spec.all_label).otherwise(F.col("Product_usage_duration"))
    old.outcome = new.outcome.withColumn("Product_usage_duration", label)
    measures = {"rows": F.lit(1), "churners": F.col("outcome_churn")} | {c: F.col(c) for c in ("Dwell_time_value", *retention.published_section_columns())}

    def totals(run: EngagementRun, name: str) -> DataFrame:
        rows = reports.section_rollup(run.rollup, run.horizon_sections, run.spec.as_of)
        summed = rows.groupBy("Product_usage_duration").agg(*[F.sum(c).cast("long").alias(m) for m, c in measures.items()])
        return summed.unpivot("Product_usage_duration", list(measures), "measure", name)

    every = spark.createDataFrame([(h.label, m) for h in new.spec.horizons for m in measures], "Product_usage_duration string, measure string")
    keys = ["Product_usage_duration", "measure"]
    joined = every.join(totals(new, "corrected"), keys, "left").join(totals(old, "original"), keys, "left").na.fill(0)
    published = new.store.overwrite(joined, "legacy_parallel_run")
    new.release()
    old.release()
    return published


STEPS = ("usage", "bands", "outcome", "sections", "engagement_history", "engagement_current",
         "section_history", "section_current", "dashboard", "exports")


def engagement_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, export_template: str | None = None,
                   section_export_template: str | None = None, stop_after: str | None = None,
                   append: bool = False, names: TableNames = NAMES, run: EngagementRun | None = None, **options) -> DataFrame:
    """Run every step for one date and return the current engagement table.

    Reused intermediates lie in a folder of the run's own, which goes when it ends,
    so other jobs may write the published tables meanwhile. `stop_after` ends the
    run after the named step, as a failure would; running again with the same date
    restarts from the beginning and ends exactly as one clean run. `run` is a run
    opened before, such as one that shares its inputs with others.
    """
    run = run or EngagementRun.open(spark, root, as_of, materialize=True, **options)
    store, own, d = run.store, run.folder, run.spec.as_of

    def step(name: str):
        if stop_after == name:
            raise RunStopped(name)

    def into_history(rows: DataFrame, name: str) -> DataFrame:
        """Publish rows into a history and return them as stored. What is appended lies beside earlier rows, so it is stored apart too."""
        if not append:
            return publish_history(store, rows, name, d)
        rows = own.overwrite(rows, name)
        publish_history(store, rows, name, d, append)
        return rows

    try:
        run.master
        run.horizon
        step("usage")
        run.cuts
        step("bands")
        run.outcome
        step("outcome")
        sections_by_horizon = own.overwrite(run.horizon_sections, "horizon_sections")
        step("sections")
        current = into_history(run.rollup, names.engagement_history)
        step("engagement_history")
        published = store.overwrite(current, names.engagement_current)
        step("engagement_current")
        with_sections = into_history(reports.section_rollup(current, sections_by_horizon, d), names.section_history)
        step("section_history")
        store.overwrite(with_sections, names.section_current)
        step("section_current")
        store.overwrite(reports.dashboard_metrics(run.outcome, run.horizon, run.cuts, run.spec), names.dashboard)
        step("dashboard")
        export_csv(current, export_folder(store, export_template, d))
        export_csv(with_sections, export_folder(store, section_export_template or store.path("exports/section_current_%s"), d))
        step("exports")
        return published
    finally:
        run.release()
        own.drop()


def engagement_restart(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, stop_after: str = "engagement_history") -> DataFrame:
    """Stop a run after `stop_after`, run the date again, return its history rows."""
    try:
        engagement_run(spark, root, as_of, stop_after=stop_after)
    except RunStopped:
        pass
    engagement_run(spark, root, as_of)
    return current_slice(TableStore(spark), NAMES.engagement_history, as_of_date(as_of))


def default_backfill_dates(as_of=DEFAULT_AS_OF, weeks: int = 4) -> list[dt.date]:
    last = as_of_date(as_of)
    return [last - dt.timedelta(days=7 * k) for k in range(weeks - 1, -1, -1)]


def engagement_backfill(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """Build the history partitions of several past run dates in one write.

    Each date uses its own windows, cut from weekly rows that are computed once; the
    per-date plans are unioned and written together, and replace only those partitions.
    """
    dates = [as_of_date(x) for x in (dates or default_backfill_dates())]
    runs = EngagementRun.open_all(spark, root, dates)
    rows = runs[0].rollup
    for r in runs[1:]:
        rows = rows.unionByName(r.rollup)
    filled = runs[0].store.replace_partitions(rows, NAMES.engagement_history, "period_current", dates)
    for r in runs:
        r.release()
    return filled


def band_transitions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Band moves between the previous weekly run and this one, on 'All' rows."""
    d2 = as_of_date(as_of)
    d1 = d2 - dt.timedelta(days=7)
    cols = [f"{p}_cat" for p in WIDE_ORDER]

    def runs_rows(run: EngagementRun, tag: str) -> DataFrame:
        r = run.rollup.where(F.col("Product") == ALL_MEMBER)
        return r.select("userid", "Product_usage_duration", *[F.col(c).alias(f"{tag}_{c}") for c in cols])

    before, now = EngagementRun.open_all(spark, root, [d1, d2])
    both = runs_rows(before, "a").join(runs_rows(now, "b"), ["userid", "Product_usage_duration"], "full_outer")
    pairs = both.select("userid", "Product_usage_duration", F.inline(F.array(*[
        F.struct(F.lit(c[:-4]).alias("metric"),
                 F.coalesce(F.col(f"a_{c}"), F.lit("Absent")).alias("from_band"),
                 F.coalesce(F.col(f"b_{c}"), F.lit("Absent")).alias("to_band"))
        for c in cols
    ])))
    return (pairs.groupBy("Product_usage_duration", "metric", "from_band", "to_band")
            .agg(F.count("*").alias("users")))


def sampled_subscriber_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, fraction: float = 0.01,
                               seed: int = 42) -> DataFrame:
    """Every engagement row of a reproducible uniform sample of users.

    A user is chosen when a 64-bit hash of (seed, userid), reduced to 53 bits and scaled to [0, 1),
    falls below `fraction`: independent per user, the same on every run, and
    computed row by row with no shuffle.
    """
    rows = EngagementRun.open(spark, root, as_of).rollup
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("userid")), F.lit(2 ** 53)) / F.lit(float(2 ** 53))
    return rows.where(u < fraction)


def churn_model_train(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Out-of-fold churn scores for every labelled four-week subscriber row."""
    from readerpulse.operators import models
    rows = models.training_rows(EngagementRun.open(spark, root, as_of).rollup)
    return models.churn_out_of_fold(rows)


def churn_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, lead_days: int = 28) -> DataFrame:
    """Train on the run `lead_days` earlier, save the model under its training
    date, and score this run's subscribers."""
    from readerpulse.operators import models
    d = as_of_date(as_of)
    trained_on = d - dt.timedelta(days=lead_days)
    past, now = EngagementRun.open_all(spark, root, [trained_on, d])
    model = models.train_churn_model(models.training_rows(past.rollup))
    model.write().overwrite().save(past.store.path(f"models/churn_{trained_on.strftime('%Y%m%d')}"))
    return models.score_churn(model, models.training_rows(now.rollup))


def engagement_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    from readerpulse.operators import models
    rows = models.training_rows(EngagementRun.open(spark, root, as_of).rollup)
    return models.engagement_segments(rows, k=k)


def engagement_band_drift(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, weeks: int = 4) -> DataFrame:
    """Cut points and band shares of the last `weeks` weekly runs, with drift flags."""
    from readerpulse.operators import models
    runs = EngagementRun.open_all(spark, root, default_backfill_dates(as_of, weeks))
    cuts, bands_ = runs[0].cuts, runs[0].metric_bands
    for r in runs[1:]:
        cuts = cuts.unionByName(r.cuts)
        bands_ = bands_.unionByName(r.metric_bands)
    return models.band_drift(cuts, bands_)
