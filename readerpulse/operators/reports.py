"""Published tables: engagement history rows, section history rows, the
dashboard table, its summaries and churn rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import lit_date, to_long
from readerpulse.operators.bands import metric_bands, unpivot_metrics
from readerpulse.operators.sections import section_columns
from readerpulse.spec import ALL_MEMBER, DIGITAL_PACK_TYPES, METRICS, NO_USAGE, PUBLISHED_SECTION_COLUMNS, RunSpec

# Order of the value/band pairs in the published engagement table.
ROLLUP_ORDER = tuple(m.prefix for m in METRICS)
DATE_TEXT = "yyyy-MM-dd"


def rollup_columns(wide_cols: dict) -> list:
    out = [wide_cols[c] for c in ("userid", "period_current", "Product_usage_duration", "Device",
                                  "Device_type", "Product", "recency")]
    for p in ROLLUP_ORDER:
        out += [wide_cols[f"{p}_value"], wide_cols[f"{p}_cat"]]
    return out


def engagement_rollup(wide: DataFrame, outcome: DataFrame) -> DataFrame:
    """Wide metrics of users active in the horizon's Current period, with churn,
    tenure and pack; values as whole numbers, dates as text, nulls as sentinels."""
    o = outcome.select(
        "userid", "Product_usage_duration",
        F.coalesce(F.date_format("contract_start_date", DATE_TEXT), F.lit("9999-12-31")).alias("C_contract_start_date"),
        F.coalesce(F.col("Tenure_days"), F.lit(0)).cast("long").alias("C_Tenure_days"),
        F.coalesce(F.col("Tenure_months"), F.lit(0.0)).alias("C_Tenure_months"),
        F.coalesce(F.col("Tenure_years"), F.lit(0.0)).alias("C_Tenure_years"),
        F.coalesce(F.col("mpc_current"), F.lit("Unknown")).alias("mpc_current"),
        F.coalesce(F.col("mpc_type_current"), F.lit("Unknown")).alias("mpc_type_current"),
        "outcome_churn",
    )
    joined = wide.join(o, ["userid", "Product_usage_duration"], "inner")
    cols = {c: F.col(c) for c in wide.columns}
    cols["period_current"] = F.date_format("period_current", DATE_TEXT).alias("period_current")
    cols["recency"] = to_long("recency").alias("recency")
    for p in ROLLUP_ORDER:
        cols[f"{p}_value"] = to_long(f"{p}_value").alias(f"{p}_value")
    return joined.select(
        *rollup_columns(cols),
        "C_contract_start_date", "C_Tenure_days", "C_Tenure_months", "C_Tenure_years",
        "mpc_current", "mpc_type_current", "outcome_churn",
    )


def section_rollup(rollup: DataFrame, sections: DataFrame, as_of) -> DataFrame:
    """This run's all-products engagement rows with their section counts (0 when none)."""
    today = rollup.where((F.col("Product") == ALL_MEMBER) & (F.col("period_current") == as_of.isoformat()))
    counts = sections.select("userid", "Product_usage_duration", *section_columns())
    joined = today.join(counts, ["userid", "Product_usage_duration"], "left")
    base = [c for c in rollup.columns]
    renamed = [F.col(c).alias(c[2:]) if c.startswith("C_") else F.col(c) for c in base]
    return joined.select(*renamed, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(PUBLISHED_SECTION_COLUMNS.get(c, c))
                                     for c in section_columns()])


DASH_COLUMNS = ("userid", "period_current", "Product_usage_duration", "mpc_current", "mpc_type_current",
                "outcome_churn", "Device", "Device_Type", "Product", "metric_name", "metric_value",
                "metric_value_bin")


def dashboard_metrics(outcome: DataFrame, horizon: DataFrame, cuts: DataFrame, spec: RunSpec) -> DataFrame:
    """Every subscriber's banded metrics; idle subscribers get one 'No usage' row.

    Subscribers meet their usage while it is one row per horizon and product;
    the rows per metric are made after that join.
    """
    about = ("mpc_current", "mpc_type_current", "outcome_churn")
    subs = outcome.where(F.col("Product_usage_duration") != spec.all_label).select(
        "userid", "period_current", "Product_usage_duration", *about)
    joined = subs.join(horizon.drop("period_current"), ["userid", "Product_usage_duration"], "left")
    used = metric_bands(unpivot_metrics(joined, spec, about), cuts, about).select(*DASH_COLUMNS)
    nothing = {c: F.lit(NO_USAGE) for c in ("Device", "Device_Type", "Product", "metric_name", "metric_value_bin")}
    idle = joined.where(F.col("Product").isNull()).withColumns({**nothing, "metric_value": F.lit(0.0)})
    return used.unionByName(idle.select(*DASH_COLUMNS))


def idle_subscribers(outcome: DataFrame, horizon: DataFrame, spec: RunSpec) -> DataFrame:
    subs = outcome.where(F.col("Product_usage_duration") != spec.all_label)
    used = horizon.select("userid", "Product_usage_duration").distinct()
    return subs.join(used, ["userid", "Product_usage_duration"], "left_anti").select(
        "userid", "period_current", "Product_usage_duration", "mpc_current", "mpc_type_current", "outcome_churn")


def _summary(groups: DataFrame, keys: list[str], spec: RunSpec) -> DataFrame:
    """Rows of a view from one row per group with its `mean` and `users`: the mean of each
    metric, the users behind the Active Days rows, and the idle users."""
    name = F.col("metric_name")

    def entry(label, value):
        return F.struct(label.alias("metric_name"), value.alias("value"))

    mean, users = entry(name, F.col("mean")), F.col("users").cast("double")
    entries = (F.when(name == NO_USAGE, F.array(entry(name, users)))
               .when(name == spec.metrics[0].name, F.array(mean, entry(F.lit("Users"), users)))
               .when(name.isin([m.name for m in spec.metrics]), F.array(mean)))
    shown = groups.select("Product_usage_duration", *keys, "metric_value_bin", F.inline(entries))
    return shown.select(lit_date(spec.as_of).alias("period_current"), "Product_usage_duration", *keys,
                        "metric_name", "metric_value_bin", "value")


def dashboard_product_view(dash: DataFrame, spec: RunSpec) -> DataFrame:
    """Means and users per product. A user has one row per horizon, product and metric, so rows are users."""
    keys = ["Device", "Device_Type", "Product"]
    groups = dash.groupBy("Product_usage_duration", *keys, "metric_name", "metric_value_bin").agg(
        F.avg("metric_value").alias("mean"), F.count("userid").alias("users"))
    return _summary(groups, keys, spec)


def dashboard_pack_view(dash: DataFrame, spec: RunSpec) -> DataFrame:
    """Means and users per pack. A user has a row for each product, so rows are added up per user first."""
    keys = ["mpc_current", "mpc_type_current"]
    group = ["Product_usage_duration", *keys, "metric_name", "metric_value_bin"]
    per_user = dash.groupBy(*group, "userid").agg(F.sum("metric_value").alias("total"), F.count("metric_value").alias("n"))
    groups = per_user.groupBy(*group).agg((F.sum("total") / F.sum("n")).alias("mean"), F.count("userid").alias("users"))
    return _summary(groups, keys, spec)


def _churn_rates(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct churners / distinct users per group, groups with a churner only.

    Each user's label is constant within a group, so users are deduplicated
    per group first and then counted: two plain aggregates instead of two
    distinct counts.
    """
    per_user = rows.groupBy(*keys, "userid").agg(F.max("outcome_churn").alias("churn"))
    g = per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churners"),
    )
    return g.where(F.col("churners") > 0).select(
        *keys, F.col("users").cast("long"), F.col("churners").cast("long"),
        F.round(F.col("churners") / F.col("users"), 3).alias("outcome_churn_rate"))


def churn_rate_by_pack(dash: DataFrame, spec: RunSpec) -> DataFrame:
    digital = dash.where(F.col("mpc_type_current").isin(list(DIGITAL_PACK_TYPES)))
    r = _churn_rates(digital, ["Product_usage_duration", "mpc_type_current", "metric_name", "metric_value_bin"])
    return r.select(lit_date(spec.as_of).alias("period"), "Product_usage_duration",
                    F.col("mpc_type_current").alias("mpc_type"), "metric_name", "metric_value_bin",
                    "outcome_churn_rate")


def churn_rate_by_product(dash: DataFrame, spec: RunSpec) -> DataFrame:
    digital = dash.where(F.col("mpc_type_current").isin(list(DIGITAL_PACK_TYPES)))
    r = _churn_rates(digital, ["Product_usage_duration", "Product", "metric_name", "metric_value_bin"])
    return r.select(lit_date(spec.as_of).alias("period"), "Product_usage_duration", "Product",
                    "metric_name", "metric_value_bin", "outcome_churn_rate")


def churn_rate_by_band(dash: DataFrame, spec: RunSpec) -> DataFrame:
    r = _churn_rates(dash, ["Product_usage_duration", "metric_name", "metric_value_bin"])
    return r.select(lit_date(spec.as_of).alias("period_current"), "Product_usage_duration", "metric_name",
                    "metric_value_bin", "users", "churners", "outcome_churn_rate")
