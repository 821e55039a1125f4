"""Named jobs: each takes a session and the folder holding the input tables,
runs one step for a run date and returns its result, written to the table
store (replacing it) and read back where the step publishes a table.
`**options` are fields of `RunSpec`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from readerpulse.operators import attribution, bands, churn, reports, retention, sections, usage
from readerpulse.plans.run import DEFAULT_AS_OF, EngagementRun, as_of_date


def _run(spark: SparkSession, root: str, as_of, **kw) -> EngagementRun:
    return EngagementRun.open(spark, root, as_of, **kw)


# ---- usage -------------------------------------------------------------------

def scan_event_window(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return _run(spark, root, as_of, **options).window_hits


def product_devices(spark: SparkSession, root: str) -> DataFrame:
    r = _run(spark, root, DEFAULT_AS_OF)
    return usage.product_devices(r.hits, r.spec)


def weekly_usage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("weekly_usage", usage.weekly_usage(r.activity))


def weekly_usage_all(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("weekly_usage_all", usage.weekly_usage_all(r.activity))


def weekly_dwell(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("weekly_dwell", usage.weekly_dwell(r.activity))


def weekly_dwell_all(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("weekly_dwell_all", usage.weekly_dwell_all(r.activity))


def usage_overall(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("usage_overall", usage.usage_overall(r.activity))


def dwell_overall(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("dwell_overall", usage.dwell_overall(r.activity))


def usage_with_dwell(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("usage_master", r.master)


def horizon_usage(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("horizon_usage", r.horizon)


# ---- bands -------------------------------------------------------------------

def unpivot_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return _run(spark, root, as_of, **options).long_metrics


def cohort_percentiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return _run(spark, root, as_of, **options).cuts


def metric_bands(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("metric_bands", r.metric_bands)


def metrics_wide(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("metrics_wide", r.wide)


def approx_cohort_percentiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return bands.approx_cohort_percentiles(r.long_metrics, r.spec)


def approx_metric_bands(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("approx_metric_bands", bands.metric_bands(r.long_metrics, r.approx_cuts))


# ---- churn -------------------------------------------------------------------

def eligible_accounts(spark: SparkSession, root: str, lo=None, hi=None) -> DataFrame:
    r = _run(spark, root, DEFAULT_AS_OF)
    lo = as_of_date(lo) if lo else r.spec.as_of - dt.timedelta(days=91)
    hi = as_of_date(hi) if hi else r.spec.as_of - dt.timedelta(days=1)
    return churn.eligible_accounts(r.accounts, lo, hi)


def horizon_outcome(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("outcome_status", r.outcome)


def churn_by_pack_code(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return churn.churn_by_pack_code(_run(spark, root, as_of, **options).outcome)


def idle_subscribers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return reports.idle_subscribers(r.outcome, r.horizon, r.spec)


def subscription_survival(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return retention.subscription_survival(r.accounts, r.spec)


def usage_before_cancel(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return retention.usage_before_cancel(r.hits, r.accounts, r.spec)


def usage_by_pack(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return attribution.usage_by_pack(r.window_hits, r.accounts)


def shared_logins(spark: SparkSession, root: str) -> DataFrame:
    return attribution.shared_logins(_run(spark, root, DEFAULT_AS_OF).hits)


# ---- sections ----------------------------------------------------------------

def classify_web_section(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return _run(spark, root, as_of, **options).web_sections


def classify_tablet_section(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, DEFAULT_AS_OF).tablet_sections


def section_dimension(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("section_dimension", r.dimension)


def catalogue_conflicts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return sections.catalogue_conflicts(r.dimension, r.web_sections, r.tablet_sections)


def section_reads(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return _run(spark, root, as_of, **options).reads


def section_daily_counts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("section_daily_counts", r.daily_sections)


def section_daily_wide(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("section_daily_wide", r.daily_sections_wide)


def horizon_sections(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("horizon_sections", r.horizon_sections)


# ---- reports -----------------------------------------------------------------

def dashboard_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("dashboard_metrics", r.dashboard)


def _sorted(view: DataFrame) -> DataFrame:
    """Rows by all columns but the value: reading several files back keeps no order."""
    return view.orderBy(*[c for c in view.columns if c != "value"])


def dashboard_product_view(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return _sorted(r.publish("dash_product_view", reports.dashboard_product_view(r.dashboard, r.spec)))


def dashboard_pack_view(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return _sorted(r.publish("dash_pack_view", reports.dashboard_pack_view(r.dashboard, r.spec)))


def churn_rate_by_pack(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("dash_pack_churn", reports.churn_rate_by_pack(r.dashboard, r.spec))


def churn_rate_by_product(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return r.publish("dash_product_churn", reports.churn_rate_by_product(r.dashboard, r.spec))


def churn_rate_by_band(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    r = _run(spark, root, as_of, **options)
    return reports.churn_rate_by_band(r.dashboard, r.spec)


# ---- ingest and data quality -------------------------------------------------

def hits_ingest(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.sources import ingest
    r = _run(spark, root, DEFAULT_AS_OF)
    return ingest.ingest_hits(r.store, r.hits)


def accounts_ingest(spark: SparkSession, root: str, lo=None, hi=None) -> DataFrame:
    from readerpulse.sources import ingest
    r = _run(spark, root, DEFAULT_AS_OF)
    lo = as_of_date(lo) if lo else r.spec.as_of - dt.timedelta(days=98)
    hi = as_of_date(hi) if hi else r.spec.as_of - dt.timedelta(days=1)
    return ingest.ingest_accounts(r.store, r.accounts, lo, hi)


def hits_incremental_load(spark: SparkSession, root: str, cutoffs=None, state: str | None = None) -> DataFrame:
    """Load hits in arrival-time batches; progress is kept per input folder."""
    import xxhash

    from readerpulse.sources import ingest
    r = _run(spark, root, DEFAULT_AS_OF)
    tag = state or xxhash.xxh64_hexdigest(root.rstrip("/"))
    loader = ingest.IncrementalHitsLoader(r.store, f"hits_incremental_{tag}")
    cuts = cutoffs or ingest.daily_cutoffs(spark, r.hits)
    return loader.run(r.hits, cuts)


def hits_exact_dedupe(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import quality
    return quality.exact_dedupe(_run(spark, root, DEFAULT_AS_OF).hits)


def hits_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import quality
    r = _run(spark, root, DEFAULT_AS_OF)
    return quality.hits_quality_report(r.hits, r.spec)


def accounts_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import quality
    return quality.accounts_quality_report(_run(spark, root, DEFAULT_AS_OF).accounts)


def late_hits_report(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import quality
    return quality.late_hits_report(_run(spark, root, DEFAULT_AS_OF).hits)


def subscription_status_changes(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import quality
    return quality.subscription_status_changes(_run(spark, root, DEFAULT_AS_OF).accounts)


def subscriber_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import quality
    return quality.subscriber_daily_counts(_run(spark, root, DEFAULT_AS_OF).accounts)


# ---- activity analytics ------------------------------------------------------

def product_weekly_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    return activity.product_weekly_kpis(_run(spark, root, as_of, **options).master)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import activity
    r = _run(spark, root, DEFAULT_AS_OF)
    return activity.daily_active_users(r.hits, r.spec)


def section_reach_weekly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    r = _run(spark, root, as_of, **options)
    return activity.section_reach_weekly(r.daily_sections, r.reads)


def top_articles_by_section(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    return activity.top_articles_by_section(_run(spark, root, as_of, **options).reads)


def article_dwell(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    r = _run(spark, root, as_of, **options)
    return activity.article_dwell(r.window_hits, r.dimension)


def device_mix_per_user(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    return activity.device_mix_per_user(_run(spark, root, as_of, **options).window_hits)


def engagement_streaks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    r = _run(spark, root, as_of, **options)
    return activity.engagement_streaks(usage.weekly_usage_all(r.activity), r.spec)


def cohort_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import activity
    r = _run(spark, root, as_of, **options)
    return activity.cohort_retention(usage.weekly_usage_all(r.activity))


# ---- approximate -------------------------------------------------------------

def approx_weekly_active_users(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import approx
    return approx.approx_weekly_active_users(_run(spark, root, as_of, **options).window_hits)


def approx_section_reach(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    from readerpulse.operators import approx
    return approx.approx_section_reach(_run(spark, root, as_of, **options).daily_sections)


def approx_top_articles(spark: SparkSession, root: str) -> DataFrame:
    from readerpulse.operators import approx
    return approx.approx_top_articles(_run(spark, root, DEFAULT_AS_OF).hits)


def account_snapshots(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    """Account snapshots of the 91 days before the run, read by date range."""
    from readerpulse.sources.readers import between_dates
    r = _run(spark, root, as_of, **options)
    return between_dates(r.accounts, "snapshot_date", r.spec.as_of - dt.timedelta(days=91),
                         r.spec.as_of - dt.timedelta(days=1))
