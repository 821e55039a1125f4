"""Hand-worked usage cases: window edges, all-products rows, devices, dwell
rounding, coverage percentages."""

from readerpulse.operators import usage
from readerpulse.spec import RunSpec

from .builders import AS_OF, day, hit, hits_df


def spec(**kw):
    return RunSpec(as_of=AS_OF, **kw)


def test_window_edges_and_offsets(spark):
    rows = [hit(date=day(92)), hit(date=day(91)), hit(date=day(8)), hit(date=day(7))]
    w = usage.scan_event_window(hits_df(spark, rows), spec()).collect()
    assert sorted(r.activity_date for r in w) == [day(91), day(8)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    got = {(r.roll_cont_weeks, r.Recency) for r in usage.weekly_usage(act).collect()}
    assert got == {(91, 91), (14, 8)}


def test_unknown_and_padded_products_are_dropped(spark):
    rows = [hit(product="Brackwater Web "), hit(product="BRACKWATER WEB"), hit(product="Partner Feed"),
            hit(product=None), hit(user=None)]
    w = usage.scan_event_window(hits_df(spark, rows), spec()).collect()
    assert [r.product for r in w] == ["BRACKWATER WEB"]


def test_all_products_row_recomputes_distinct_days(spark):
    rows = [hit(product="Brackwater Web", session="s1"), hit(product="Brackwater iPad App", session="s1")]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    out = {r.Product: r for r in usage.usage_overall(act).collect()}
    assert set(out) == {"Brackwater Web", "Brackwater iPad App", "All"}
    assert all(r.active_days == 1 for r in out.values())
    assert out["All"].sessions == 1 and out["All"].events == 2
    assert out["All"].Device == "All" and out["All"].Device_Type == "All"


def test_device_rules(spark):
    rows = [hit(product="Brackwater Android Tablet App"), hit(product="Brackwater Sport iOS App"),
            hit(product="Brackwater Web"), hit(product="")]
    got = {r.Product: (r.Device, r.Device_Type) for r in usage.product_devices(hits_df(spark, rows), spec()).collect()}
    assert got["Brackwater Android Tablet App"] == ("Tablet", "Android")
    assert got["Brackwater Sport iOS App"] == ("Mobile", "IPhone")
    assert got["Brackwater Web"] == ("Desktop", "Website")
    assert got[""] == ("Unknown", "Unknown")


def test_dwell_counts_positive_seconds_only(spark):
    rows = [hit(secs=45), hit(secs=45), hit(secs=0), hit(secs=-5), hit(secs=None)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    assert [r.DWELL_MINS for r in usage.weekly_dwell(act).collect()] == [2.0]
    assert [r.DWELL_MINS for r in usage.weekly_dwell_all(act).collect()] == [2.0]


def test_no_timed_hit_gives_null_dwell(spark):
    rows = [hit(secs=0)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    assert usage.weekly_dwell(act).count() == 0
    assert {r.dwell_mins for r in usage.usage_with_dwell(act, spec()).collect()} == {None}


def test_horizon_dwell_sums_weekly_rounded_minutes(spark):
    rows = [hit(date=day(10), secs=40), hit(date=day(17), secs=40)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    h = usage.horizon_usage(usage.usage_with_dwell(act, spec()), spec())
    got = {r.Product_usage_duration: r.dwell_mins for r in h.where("Product = 'All'").collect()}
    assert got["Recent 1 week usage"] == 1.0
    assert got["Recent 2 week usage"] == 2.0


def test_all_dwell_option_reproduces_positional_stacking(spark):
    rows = [hit(secs=600)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    fixed = {r.Product: r.dwell_mins for r in usage.usage_with_dwell(act, spec()).collect()}
    old = {r.Product: r.dwell_mins for r in usage.usage_with_dwell(act, spec(all_dwell=False)).collect()}
    assert fixed == {"Brackwater Web": 10.0, "All": 10.0}
    assert old == {"Brackwater Web": 10.0, "All": None}


def _weekend_days(n):
    """n distinct Saturday/Sunday dates inside the 12-week window."""
    out = []
    d = day(91)
    while len(out) < n:
        if d.weekday() >= 5:
            out.append(d)
        d = d.fromordinal(d.toordinal() + 1)
    return out


def test_coverage_percentages(spark):
    rows = [hit(date=d, session=str(d)) for d in _weekend_days(15)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    h = usage.horizon_usage(usage.usage_with_dwell(act, spec()), spec())
    r = h.where("Product = 'All' AND Product_usage_duration = 'Recent 12 week usage'").first()
    assert r.weekend == 15 and round(r.weekend_pct) == 58
    rows = [hit(date=d, session=str(d)) for d in _weekend_days(24)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    h = usage.horizon_usage(usage.usage_with_dwell(act, spec()), spec())
    r = h.where("Product = 'All' AND Product_usage_duration = 'Recent 12 week usage'").first()
    assert round(r.weekend_pct) == 92


def test_additive_measures_grow_with_horizon(spark):
    rows = [hit(date=day(o), session=f"s{o}") for o in (8, 9, 16, 30, 60, 90)]
    act = usage.weekly_activity(usage.scan_event_window(hits_df(spark, rows), spec()), spec())
    h = {r.Product_usage_duration: r for r in usage.horizon_usage(usage.usage_with_dwell(act, spec()), spec())
         .where("Product = 'All'").collect()}
    order = ["Recent 1 week usage", "Recent 2 week usage", "Recent 4 week usage", "Recent 12 week usage"]
    events = [h[k].events for k in order]
    assert events == sorted(events) and events[-1] == 6
