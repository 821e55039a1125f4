"""Eligible accounts, churn labels, tenure and current pack per horizon.

All five outcome tables come from one scan of the snapshots: every horizon's
Current period ends at as_of-8, so one aggregate per contract finds the periods it
was active in, and one per customer computes each horizon's activity and pack with conditional maxima, together with the Next
(as_of-7 .. as_of-1) and Temp (as_of-7 .. as_of-2) periods. The per-customer
rows are then stacked into one row per customer and horizon.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import eligible_pack, eligible_type, is_active, leading_date, lit_date
from readerpulse.sources.readers import between_dates
from readerpulse.spec import RunSpec

OUTCOME_COLUMNS = (
    "userid", "period_current", "Product_usage_duration", "contract_start_date", "Tenure_days",
    "Tenure_months", "Tenure_years", "mpc_current", "mpc_type_current", "active_current",
    "active_next", "outcome_churn",
)


def eligible_accounts(accounts: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Snapshots in [lo, hi] of eligible packs and types with a readable start date."""
    ranged = between_dates(accounts, "snapshot_date", lo, hi)
    with_start = ranged.withColumn("cstart", leading_date("contractStartDate"))
    return with_start.where(
        eligible_pack("mpc") & eligible_type("printOrDigiFlag") & F.col("cstart").isNotNull()
    )


def horizon_outcome(accounts: DataFrame, spec: RunSpec) -> DataFrame:
    """One row per customer and horizon with an Active snapshot in its Current period."""
    as_of = spec.as_of
    longest = max(h.weeks for h in spec.horizons)
    lo = as_of - dt.timedelta(days=7 * longest + 7)
    rows = eligible_accounts(accounts, lo, as_of - dt.timedelta(days=1))

    day = F.col("snapshot_date")

    def within(a: int, b: int):
        return (day >= lit_date(as_of - dt.timedelta(days=a))) & (day <= lit_date(as_of - dt.timedelta(days=b)))

    periods = {"next": within(7, 1), "temp": within(7, 2)} | {f"h{h.weeks}": within(7 * h.weeks + 7, 8) for h in spec.horizons}
    # One row per contract instead of one per day, before texts are compared, for which rows must be sorted.
    contracts = rows.where(is_active("subscriptionStatusCode")).groupBy("cpn", "mpc", "printOrDigiFlag", "cstart").agg(
        *[F.max(inside).alias(name) for name, inside in periods.items()])

    tenure_days = F.datediff(lit_date(as_of), F.col("cstart")).cast("long")
    aggs = [
        F.max(F.when(F.col("next"), 1)).alias("next"),
        F.max(F.when(F.col("temp"), F.col("cstart"))).alias("contract_start_date"),
        F.max(F.when(F.col("temp"), tenure_days)).alias("Tenure_days"),
        F.max(F.when(F.col("temp"), F.round(tenure_days / F.lit(30.5), 0))).alias("Tenure_months"),
        F.max(F.when(F.col("temp"), F.round(tenure_days / F.lit(365.25), 1))).alias("Tenure_years"),
    ]
    for h in spec.horizons:
        current = F.col(f"h{h.weeks}")
        aggs += [
            F.max(F.when(current, 1)).alias(f"h{h.weeks}_active"),
            F.max(F.when(current, F.col("mpc"))).alias(f"h{h.weeks}_mpc"),
            F.max(F.when(current, F.col("printOrDigiFlag"))).alias(f"h{h.weeks}_type"),
        ]
    per_user = contracts.groupBy(F.col("cpn").alias("userid")).agg(*aggs)

    labelled = [(h.label, h.weeks) for h in spec.horizons] + [(spec.all_label, longest)]
    stacked = per_user.select(
        "userid", "next", "contract_start_date", "Tenure_days", "Tenure_months", "Tenure_years",
        F.inline(F.array(*[
            F.struct(
                F.lit(label).alias("Product_usage_duration"),
                F.col(f"h{weeks}_active").alias("active_current"),
                F.col(f"h{weeks}_mpc").alias("mpc_current"),
                F.col(f"h{weeks}_type").alias("mpc_type_current"),
            )
            for label, weeks in labelled
        ])),
    )
    active_next = F.coalesce(F.col("next"), F.lit(0)).cast("long")
    return stacked.where(F.col("active_current") == 1).select(
        "userid",
        lit_date(as_of).alias("period_current"),
        "Product_usage_duration", "contract_start_date", "Tenure_days", "Tenure_months",
        "Tenure_years", "mpc_current", "mpc_type_current",
        F.col("active_current").cast("long").alias("active_current"),
        active_next.alias("active_next"),
        (F.lit(1) - active_next).cast("long").alias("outcome_churn"),
    )


def churn_by_pack_code(outcome: DataFrame) -> DataFrame:
    """Subscribers, churners and churn rate per horizon and current pack."""
    g = outcome.groupBy("Product_usage_duration", "mpc_current", "mpc_type_current").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(F.col("outcome_churn") == 1, 1)).alias("churners"),
    )
    return g.select(
        "Product_usage_duration", "mpc_current", "mpc_type_current",
        F.col("subscribers").cast("long"), F.col("churners").cast("long"),
        (F.col("churners") / F.col("subscribers")).alias("churn_rate"),
    )
