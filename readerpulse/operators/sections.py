"""Editorial sections: article classification, reads per section, horizons.

The article dimension is small next to the clickstream and is broadcast to
the read join after a size check (the hot article then costs nothing extra);
past the limit the join shuffles and adaptive execution splits the hot key.
Daily counts use a single distinct count, which Spark plans as a dedupe on
(user, day, section, article) before the final count, so a heavy user's
articles spread over many tasks. The 28-section pivot runs over a fixed
label list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import classify_section, final_section, lit_date, week_end, week_offset
from readerpulse.operators.usage import horizon_membership
from readerpulse.plans.sizing import broadcast_if_small
from readerpulse.sources.readers import between_dates
from readerpulse.spec import RunSpec, section_column, section_labels


def classify_web_section(web: DataFrame, spec: RunSpec) -> DataFrame:
    lo = spec.as_of - dt.timedelta(days=spec.web_catalogue_start_days)
    hi = spec.as_of - dt.timedelta(days=spec.window_end_days)
    listed = between_dates(web, "snapshot_date", lo, hi).where(F.col("Key").isNotNull())
    return listed.select(
        "Key", classify_section("SectionLevel2", spec.section_patterns, web=True).alias("Section")
    ).distinct()


def classify_tablet_section(tablet: DataFrame, spec: RunSpec) -> DataFrame:
    return tablet.select(
        F.col("articleId").alias("Key"),
        classify_section("sectionName", spec.section_patterns, web=False).alias("Section"),
    ).distinct()


def section_dimension(web_sections: DataFrame, tablet_sections: DataFrame) -> DataFrame:
    return web_sections.unionByName(tablet_sections).distinct()


def catalogue_conflicts(dimension: DataFrame, web_sections: DataFrame, tablet_sections: DataFrame) -> DataFrame:
    """Articles with two or more sections, and which catalogues list them."""
    multi = dimension.groupBy("Key").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.array_sort(F.collect_set("Section")).alias("sections"),
    ).where(F.col("n_sections") >= 2)
    web_keys = web_sections.select("Key").distinct().withColumn("in_web", F.lit(True))
    tablet_keys = tablet_sections.select("Key").distinct().withColumn("in_tablet", F.lit(True))
    return (multi.join(web_keys, "Key", "left").join(tablet_keys, "Key", "left")
            .select("Key", F.col("n_sections").cast("long"), "sections",
                    F.coalesce("in_web", F.lit(False)).alias("in_web"),
                    F.coalesce("in_tablet", F.lit(False)).alias("in_tablet")))


def _row_offset(spec: RunSpec) -> F.Column:
    if spec.section_offset == "day":
        return F.datediff(lit_date(spec.as_of), F.col("activity_date")).cast("long")
    return week_offset("activity_date", spec.as_of)


#: Parts over which reads without an article key are spread when reads meet the dimension.
NULL_KEY_PARTS = 10_000


def daily_reads(window_hits: DataFrame, *more: str) -> DataFrame:
    """Distinct daily reads: user, day, article and product, and the columns `more`."""
    return window_hits.select(
        F.col("customer_id").alias("userid"), "activity_date", F.col("content_id").alias("Key"),
        F.col("product").alias("Product"), *more,
    ).distinct()


def section_reads(window_hits: DataFrame, dimension: DataFrame, spec: RunSpec) -> DataFrame:
    """Distinct daily reads (user, day, article, product) with their final section."""
    return with_final_section(daily_reads(window_hits), dimension, spec)


def with_final_section(reads: DataFrame, dimension: DataFrame, spec: RunSpec, *more: str) -> DataFrame:
    """Daily reads with the section that each counts for; `more` names further columns to keep."""
    dim = broadcast_if_small(dimension.select("Key", "Section", F.lit(0).alias("part")))
    # Reads without an article match nothing. The second key spreads them, so that a shuffle join has no crowded task.
    part = F.when(F.col("Key").isNull(), F.pmod(F.xxhash64("userid", "activity_date"), F.lit(NULL_KEY_PARTS))).otherwise(0)
    matched = reads.withColumn("part", part.cast("int")).join(dim, ["Key", "part"], "left")
    return matched.select(
        "userid", "activity_date",
        week_end("activity_date").alias("period_active"),
        week_offset("activity_date", spec.as_of).alias("roll_cont_weeks"),
        "Key", "Product",
        final_section("Product", "Section", spec.section_overrides).alias("final_Section"), *more,
    )


def section_daily_counts(reads: DataFrame, spec: RunSpec) -> DataFrame:
    # With a user's day in one place, neither this count nor the pivot of its sections moves rows again.
    days = reads.repartition("userid", "activity_date")
    counts = days.groupBy("userid", "activity_date", "final_Section").agg(
        F.count_distinct("Key").alias("art_cnt")
    )
    return _dated(counts, spec)


def section_daily_arrivals(reads: DataFrame, spec: RunSpec, arrival: str) -> DataFrame:
    """Daily counts with each article counted where its column `arrival` is least.

    The counts up to any arrival add up to the daily counts of the reads up to it.
    """
    keys = ["userid", "activity_date", "final_Section"]
    first = reads.repartition("userid", "activity_date").groupBy(*keys, "Key").agg(F.min(arrival).alias(arrival))
    return _dated(first.groupBy(*keys, arrival).agg(F.count("Key").alias("art_cnt")), spec, arrival)


def _dated(counts: DataFrame, spec: RunSpec, *more: str) -> DataFrame:
    return counts.select(
        "userid", lit_date(spec.as_of).alias("period_current"), "activity_date",
        week_end("activity_date").alias("period_active"),
        _row_offset(spec).alias("roll_cont_weeks"),
        "final_Section", F.col("art_cnt").cast("long"), *more,
    )


def aged(daily: DataFrame, spec: RunSpec) -> DataFrame:
    """Daily counts with their age as the spec defines it."""
    return daily.withColumn("roll_cont_weeks", _row_offset(spec))


SECTION_IDS = ("userid", "period_current", "activity_date", "period_active", "roll_cont_weeks")


def section_columns() -> list[str]:
    return [section_column(label) for label in section_labels()]


def section_daily_wide(daily: DataFrame, spec: RunSpec) -> DataFrame:
    """One row per user and day with a count column per section (0 when absent).

    One sum per label of the fixed list: one aggregate, with no job to discover
    values and no join per section.
    """
    counts = [F.sum(F.when(F.col("final_Section") == label, F.col("art_cnt"))).alias(section_column(label)) for label in section_labels()]
    wide = daily.groupBy(*SECTION_IDS).agg(*counts).na.fill(0, section_columns())
    if spec.drop_unanchored:
        news = section_column("News")
        for label in ("Weekend", "World"):
            c = section_column(label)
            wide = wide.withColumn(c, F.when(F.col(news) > 0, F.col(c)).otherwise(F.lit(0).cast("long")))
    return wide


def horizon_sections(daily_wide: DataFrame, spec: RunSpec) -> DataFrame:
    """Section counts per user and horizon: each day is tagged with the
    horizons its week belongs to and the counts are summed once."""
    cols = section_columns()
    tagged = daily_wide.select("userid", "period_current", *cols,
                               F.explode(horizon_membership(spec)).alias("weeks"))
    named = tagged.groupBy("userid", "period_current", "weeks").agg(*[F.sum(c).alias(c) for c in cols])
    return named.selectExpr("userid", "period_current",
                            "concat('Recent ', weeks, ' week usage') AS Product_usage_duration",
                            *[f"`{c}`" for c in cols])
