"""Long metrics, cohort percentiles, Low/Medium/High bands and the wide pivot.

Exact percentiles at scale: an 'All' cohort holds every user, so a window or
a `percentile` aggregate per cohort would put a third of all rows in one task.
Instead the long rows are first reduced to (cohort, value, count) with a
map-side-combined aggregate; the metrics are whole numbers or two-place
percentages, so this table is tiny whatever the user count. Running counts
over it locate the two order statistics each cut point interpolates between.
The resulting cut table has one row per cohort; it is broadcast back only
after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.plans.sizing import broadcast_if_small
from readerpulse.spec import BAND_HIGH, BAND_LOW, BAND_MEDIUM, WIDE_ORDER, RunSpec

LONG_IDS = ("userid", "period_current", "Device", "Device_Type", "Product_usage_duration",
            "Product", "recency")
COHORT = ("period_current", "Product_usage_duration", "Device", "Device_Type", "Product",
          "metric_name")
CUT_PLACES = 9


def unpivot_metrics(horizon: DataFrame, spec: RunSpec, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per horizon row and metric with a value greater than zero; `more` names further columns to keep."""
    ids = [*LONG_IDS, *more]
    values = horizon.selectExpr(*ids, *[f"CAST({m.source} AS DOUBLE) AS `{m.name}`" for m in spec.metrics])
    long = values.unpivot(ids, [m.name for m in spec.metrics], "metric_name", "metric_value")
    return long.where(F.col("metric_value") > 0)


def _interpolate(sorted_counts: DataFrame, q: float, prefix: str) -> list:
    """Aggregates giving v(floor h) + frac(h) * (v(floor h + 1) - v(floor h)), h = q(n-1)."""
    h = F.lit(q) * (F.col("n") - 1)
    idx = F.floor(h)
    lower = F.min(F.when(F.col("cum") > idx, F.col("metric_value")))
    upper = F.min(F.when(F.col("cum") > idx + 1, F.col("metric_value")))
    frac = F.max(h - idx)
    return [lower.alias(f"{prefix}_a"), upper.alias(f"{prefix}_b"), frac.alias(f"{prefix}_f")]


def cohort_percentiles(long: DataFrame, spec: RunSpec) -> DataFrame:
    """Exact continuous percentiles at `spec.low_cut` and `spec.high_cut` per cohort."""
    counts = long.groupBy(*COHORT, "metric_value").agg(F.count(F.lit(1)).alias("cnt"))
    by_cohort = Window.partitionBy(*COHORT)
    running = by_cohort.orderBy("metric_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *COHORT, "metric_value",
        F.sum("cnt").over(running).alias("cum"),
        F.sum("cnt").over(by_cohort).alias("n"),
    )
    cuts = ranked.groupBy(*COHORT).agg(
        F.max("n").alias("n_values"),
        *_interpolate(ranked, spec.low_cut, "lo"),
        *_interpolate(ranked, spec.high_cut, "hi"),
    )

    def value(prefix: str):
        a, b, f = F.col(f"{prefix}_a"), F.col(f"{prefix}_b"), F.col(f"{prefix}_f")
        return F.when(f == 0, a).otherwise(a + f * (F.coalesce(b, a) - a))

    return cuts.select(
        *COHORT,
        F.col("n_values").cast("long").alias("n_values"),
        value("lo").alias("metric_value_low_pct"),
        value("hi").alias("metric_value_high_pct"),
    )


def approx_cohort_percentiles(long: DataFrame, spec: RunSpec, accuracy: int = 10000) -> DataFrame:
    """Cut points from mergeable quantile sketches: rank error at most 1/accuracy.

    The sketch is combined map-side, so a cohort holding a third of all rows
    costs one small sketch per task, never a sort of the cohort.
    """
    cuts = long.groupBy(*COHORT).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("metric_value", [spec.low_cut, spec.high_cut], accuracy).alias("q"),
    )
    return cuts.select(
        *COHORT,
        F.col("n_values").cast("long"),
        F.col("q")[0].alias("metric_value_low_pct"),
        F.col("q")[1].alias("metric_value_high_pct"),
    )


def band(value, low, high) -> F.Column:
    """High if value >= high cut, else Medium if value > low cut, else Low.

    Values and cuts are rounded to 9 places first, so floating-point noise in
    either cannot flip a band at a tie.
    """
    value = F.round(value, CUT_PLACES)
    lo = F.round(low, CUT_PLACES)
    hi = F.round(high, CUT_PLACES)
    return (F.when(value >= hi, BAND_HIGH)
            .when(value > lo, BAND_MEDIUM)
            .otherwise(BAND_LOW))


def metric_bands(long: DataFrame, cuts: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Attach each row's cohort cut points and band."""
    cut_cols = cuts.select(*COHORT, "metric_value_low_pct", "metric_value_high_pct")
    joined = long.join(broadcast_if_small(cut_cols), list(COHORT), "inner")
    return joined.select(
        *LONG_IDS, *more, "metric_name", "metric_value", "metric_value_low_pct", "metric_value_high_pct",
        band(F.col("metric_value"), F.col("metric_value_low_pct"), F.col("metric_value_high_pct"))
        .alias("metric_value_bin"),
    )


WIDE_IDS = ("userid", "period_current", "Product_usage_duration", "Device", "Device_type",
            "Product", "recency")


def metrics_wide(bands: DataFrame, spec: RunSpec) -> DataFrame:
    """One row per user, horizon and product that has an Active Days row.

    A pivot over the fixed metric list (no self-joins, no extra job to
    discover pivot values). A missing metric is 0 and Low.
    """
    by_prefix = {m.prefix: m for m in spec.metrics}
    keys = ["userid", "period_current", "Product_usage_duration", "Device", "Device_Type", "Product", "recency"]
    wide = (bands.groupBy(*keys).pivot("metric_name", [m.name for m in spec.metrics])
            .agg(F.first("metric_value").alias("v"), F.first("metric_value_bin").alias("c")))
    anchor = spec.metrics[0].name
    out = ["userid", "period_current", "Product_usage_duration", "Device", "Device_Type AS Device_type", "Product",
           "recency"]
    for prefix in WIDE_ORDER:
        name = by_prefix[prefix].name
        out.append(f"coalesce(`{name}_v`, 0D) AS {prefix}_value")
        out.append(f"coalesce(`{name}_c`, '{BAND_LOW}') AS {prefix}_cat")
    return wide.where(F.col(f"`{anchor}_v`").isNotNull()).selectExpr(*out)


def wide_bands(horizon: DataFrame, cuts: DataFrame, spec: RunSpec) -> DataFrame:
    """The wide metrics table straight from the horizon rows.

    Equivalent to pivoting the banded long rows, without shuffling them: the
    cut points are pivoted per cohort (a table bounded by horizons, products
    and devices; one value per metric, so a max is exact and hash-aggregated),
    broadcast after a size check, and each metric's band is an
    expression on the horizon row. A value that is not positive has no long
    row, so it shows as 0 and Low.
    """
    keys = [c for c in COHORT if c != "metric_name"]
    names = [m.name for m in spec.metrics]
    cut_wide = (cuts.groupBy(*keys).pivot("metric_name", names)
                .agg(F.max("metric_value_low_pct").alias("lo"), F.max("metric_value_high_pct").alias("hi")))
    joined = horizon.join(broadcast_if_small(cut_wide), keys, "left")
    by_prefix = {m.prefix: m for m in spec.metrics}
    out = [F.col(c) for c in ("userid", "period_current", "Product_usage_duration", "Device")]
    out += [F.col("Device_Type").alias("Device_type"), F.col("Product"), F.col("recency")]
    for prefix in WIDE_ORDER:
        m = by_prefix[prefix]
        v = F.col(m.source).cast("double")
        positive = v > 0
        out.append(F.when(positive, v).otherwise(F.lit(0.0)).alias(f"{prefix}_value"))
        cat = band(v, F.col(f"`{m.name}_lo`"), F.col(f"`{m.name}_hi`"))
        out.append(F.when(positive, cat).otherwise(F.lit(BAND_LOW)).alias(f"{prefix}_cat"))
    anchor = by_prefix[WIDE_ORDER[0]].source
    return joined.where(F.col(anchor) > 0).select(*out)
