"""Hand-worked cases for bands, churn labels, sections and churn rates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from readerpulse.operators import bands, churn, reports, sections, usage
from readerpulse.spec import RunSpec

from .builders import AS_OF, account, accounts_df, day, hit, hits_df, tablet_df, web_df

SPEC = RunSpec(as_of=AS_OF)


def long_rows(spark, values, metric="Events"):
    rows = [(f"U{i}", AS_OF, "Desktop", "Website", "Recent 1 week usage", "Brackwater Web", 8, metric, float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "userid string, period_current date, Device string, Device_Type string, "
              "Product_usage_duration string, Product string, recency long, metric_name string, metric_value double")


def test_percentiles_interpolate(spark):
    cuts = bands.cohort_percentiles(long_rows(spark, [1, 2, 3, 4]), SPEC).first()
    assert cuts.n_values == 4
    assert cuts.metric_value_low_pct == pytest.approx(1.99)
    assert cuts.metric_value_high_pct == pytest.approx(2.98)


def test_percentiles_with_repeats_and_single_value(spark):
    c = bands.cohort_percentiles(long_rows(spark, [5]), SPEC).first()
    assert (c.metric_value_low_pct, c.metric_value_high_pct) == (5.0, 5.0)
    values = [1, 1, 1, 2, 7, 7, 9, 10, 10, 10, 12]
    c = bands.cohort_percentiles(long_rows(spark, values), SPEC).first()
    s = sorted(values)

    def cont(q):
        h = q * (len(s) - 1)
        lo = int(h)
        return s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])

    assert c.metric_value_low_pct == pytest.approx(cont(0.33))
    assert c.metric_value_high_pct == pytest.approx(cont(0.66))


def test_bands_low_medium_high(spark):
    long = long_rows(spark, [1, 2, 3, 4])
    out = bands.metric_bands(long, bands.cohort_percentiles(long, SPEC))
    got = {r.metric_value: r.metric_value_bin for r in out.collect()}
    assert got == {1.0: "1 - Low", 2.0: "2 - Medium", 3.0: "3 - High", 4.0: "3 - High"}


def test_constant_cohort_is_all_high(spark):
    long = long_rows(spark, [5, 5, 5])
    out = bands.metric_bands(long, bands.cohort_percentiles(long, SPEC))
    assert {r.metric_value_bin for r in out.collect()} == {"3 - High"}


def test_unpivot_drops_non_positive_and_pivot_round_trips(spark):
    rows = [hit(flags=(1, 0, None, 0, 2, 1)), hit(flags=(None,) * 6, secs=0)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), SPEC), SPEC)
    h = usage.horizon_usage(usage.usage_with_dwell(act, SPEC), SPEC)
    long = bands.unpivot_metrics(h, SPEC)
    names = {r.metric_name for r in long.collect()}
    assert "Shares" not in names and "Favourite Adds" not in names and "Comments" in names
    b = bands.metric_bands(long, bands.cohort_percentiles(long, SPEC))
    wide = bands.metrics_wide(b, SPEC)
    assert wide.count() == h.count()
    back = {(r.userid, r.Product_usage_duration, r.Product, r.metric_name): (r.metric_value, r.metric_value_bin)
            for r in b.collect()}
    by_prefix = {m.name: m.prefix for m in SPEC.metrics}
    for r in wide.collect():
        for (u, d, p, name), (v, cat) in back.items():
            if (u, d, p) == (r.userid, r.Product_usage_duration, r.Product):
                assert r[f"{by_prefix[name]}_value"] == v and r[f"{by_prefix[name]}_cat"] == cat
        assert r.Shares_value == 0 and r.Shares_cat == "1 - Low"


def outcome_for(spark, rows):
    return {(r.userid, r.Product_usage_duration): r for r in churn.horizon_outcome(accounts_df(spark, rows), SPEC).collect()}


def test_retained_subscriber(spark):
    rows = [account(date=day(o), start="2025-02-28T00:00:00") for o in range(1, 92)]
    out = outcome_for(spark, rows)
    assert len(out) == 5
    r = out[("U1", "Recent 1 week usage")]
    days = (AS_OF - dt.date(2025, 2, 28)).days
    assert r.outcome_churn == 0 and r.Tenure_days == days
    assert r.Tenure_months == round(days / 30.5) and r.Tenure_years == pytest.approx(round(days / 365.25, 1))


def test_churned_last_active_on_day_8(spark):
    rows = [account(date=day(o)) for o in range(8, 30)] + [account(date=day(o), status="Cancelled") for o in range(1, 8)]
    out = outcome_for(spark, rows)
    r = out[("U1", "Recent 1 week usage")]
    assert r.outcome_churn == 1 and r.Tenure_days is None and r.contract_start_date is None


def test_left_earlier_is_not_in_short_horizons(spark):
    rows = [account(date=day(o)) for o in range(30, 60)]
    out = outcome_for(spark, rows)
    assert set(d for _, d in out) == {"Recent 4 week usage", "Recent 12 week usage", "All"}
    assert all(r.outcome_churn == 1 for r in out.values())


def test_late_return_is_retained_without_tenure(spark):
    rows = [account(date=day(8)), account(date=day(1))]
    r = outcome_for(spark, rows)[("U1", "Recent 1 week usage")]
    assert r.outcome_churn == 0 and r.Tenure_days is None


def test_eligibility_rules(spark):
    rows = [account(cpn="A", mpc="mp04"), account(cpn="B", flag="Bundle"), account(cpn="C", start=""),
            account(cpn="D", start="2023-02-30T00:00:00"), account(cpn="E", start="13/07/2021"),
            account(cpn="F", start=None), account(cpn="G", mpc="TI02", flag="Print", start="2020-01-01")]
    kept = churn.eligible_accounts(accounts_df(spark, rows), day(91), day(1)).collect()
    assert [(r.cpn, r.cstart) for r in kept] == [("G", dt.date(2020, 1, 1))]


def test_section_rules(spark):
    web = web_df(spark, [(day(20), "k1", "News Review"), (day(20), "k2", "Transport"), (day(20), "k3", "Front Page"),
                         (day(20), "k4", None), (day(20), "k5", "  SPORT  "), (day(200), "k6", "Sport")])
    got = {r.Key: r.Section for r in sections.classify_web_section(web, SPEC).collect()}
    assert got == {"k1": "News", "k2": "Sport", "k3": "News", "k4": "Other", "k5": "Sport"}
    tab = tablet_df(spark, [("k3", "front page"), ("k7", "the game"), ("k8", "member+ extra")])
    got = {r.Key: r.Section for r in sections.classify_tablet_section(tab, SPEC).collect()}
    assert got == {"k3": "Other", "k7": "The_game", "k8": "Member+"}


def _daily_wide(spark, hit_rows, web_rows, spec=SPEC):
    w = usage.scan_event_window(hits_df(spark, hit_rows), spec)
    dim = sections.section_dimension(sections.classify_web_section(web_df(spark, web_rows), spec),
                                     sections.classify_tablet_section(tablet_df(spark, []), spec))
    reads = sections.section_reads(w, dim, spec)
    daily = sections.section_daily_counts(reads, spec)
    return daily, sections.section_daily_wide(daily, spec)


def test_article_in_two_sections_counts_in_both(spark):
    daily, wide = _daily_wide(spark, [hit(content="k1")], [(day(20), "k1", "Sport"), (day(21), "k1", "Money")])
    r = wide.first()
    assert r.Sport_articles == 1 and r.Money_articles == 1


def test_day_without_news_keeps_weekend_and_world(spark):
    _, wide = _daily_wide(spark, [hit(content="k1")], [(day(20), "k1", "World")])
    assert wide.first().World_articles == 1
    _, wide = _daily_wide(spark, [hit(content="k1")], [(day(20), "k1", "World")], RunSpec(as_of=AS_OF, drop_unanchored=True))
    assert wide.first().World_articles == 0


def test_section_offsets_by_week_or_day(spark):
    rows = [hit(date=day(14), content="k1"), hit(date=day(13), content="k2")]
    web = [(day(20), "k1", "News"), (day(20), "k2", "News")]
    for spec, expected in ((SPEC, 2), (RunSpec(as_of=AS_OF, section_offset="day"), 1)):
        _, wide = _daily_wide(spark, rows, web, spec)
        h = sections.horizon_sections(wide, spec).where("Product_usage_duration = 'Recent 1 week usage'").first()
        assert h.News_articles == expected


def test_product_overrides_force_sections(spark):
    rows = [hit(product="Brackwater Puzzles", content="k1"), hit(product="Brackwater Member+", content="k1"),
            hit(content="zz")]
    w = usage.scan_event_window(hits_df(spark, rows), SPEC)
    dim = sections.classify_web_section(web_df(spark, [(day(20), "k1", "Sport")]), SPEC)
    got = sorted(r.final_Section for r in sections.section_reads(w, dim, SPEC).collect())
    assert got == ["Member+", "Other", "Puzzles"]


def test_churn_rate_rounding_and_empty_groups(spark):
    rows = [("U1", 1, "Events", "1 - Low"), ("U2", 0, "Events", "1 - Low"), ("U3", 0, "Events", "1 - Low"),
            ("U4", 0, "Views", "1 - Low")]
    dash = spark.createDataFrame(rows, "userid string, outcome_churn long, metric_name string, metric_value_bin string")
    dash = dash.withColumn("Product_usage_duration", F.lit("Recent 1 week usage"))
    out = reports.churn_rate_by_band(dash, SPEC).collect()
    assert [(r.metric_name, r.users, r.churners, r.outcome_churn_rate) for r in out] == [("Events", 3, 1, 0.333)]
