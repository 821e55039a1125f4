"""Usage by pack, shared logins and the account of all hits: small cases by hand, and SQL on the small tables."""

import datetime as dt
import os

import pytest

from readerpulse.operators import attribution, churn, usage
from readerpulse.plans import jobs, pipeline
from readerpulse.spec import RunSpec

from .builders import AS_OF, account, accounts_df, day, hit, hits_df
from .compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from .conftest import data_dir

SPEC = RunSpec(as_of=AS_OF)


@pytest.mark.parametrize(("job", "sql"), [
    (jobs.usage_by_pack, attribution.USAGE_BY_PACK_SQL), (jobs.shared_logins, attribution.SHARED_LOGINS_SQL),
    (pipeline.usage_reconciliation, attribution.USAGE_RECONCILIATION_SQL)])
def test_jobs_match_sql(spark, job, sql):
    root = os.path.join(data_dir(), "sf0.01")
    found = job(spark, root)
    rows = rows_of_spark(found, found.columns)
    assert rows
    assert_same_rows(rows, rows_of_duck(duck(root), sql, found.columns), job.__name__)


def test_hits_go_to_the_pack_held_on_the_day(spark):
    accounts = accounts_df(spark, [
        account(date=day(20), mpc="MP01"), account(date=day(17), mpc="MP02"), account(date=day(17), mpc="MP02"), account(date=day(15), status="Cancelled", mpc="MP02"),
        account(date=day(18), mpc="XX99", sub="S2"), account(date=day(16), mpc="MP03", sub="S2"), account(date=day(15), mpc="TI01", start="N/A", sub="S2")])
    hits = hits_df(spark, [hit(date=day(n), secs=s) for n, s in ((21, 30), (20, 45), (18, 45), (17, -5), (16, None), (15, 30), (15, 30))] + [hit("U2", day(20))])
    found = {r.mpc: tuple(r)[2:] for r in attribution.usage_by_pack(usage.scan_event_window(hits, SPEC), accounts).where("period_active = '2026-02-15'").collect()}
    # Days 21 to 15 before the run are one week. No snapshot is held over from a later day, and 90 seconds round up.
    assert found == {"MP01": (1, 2, 2, 2.0), "MP02": (1, 1, 1, 0.0), "MP03": (1, 1, 1, 0.0), "None": (2, 3, 4, 2.0)}


def test_visits_open_at_once(spark):
    at = dt.datetime(2026, 2, 2, 9)

    def visit(user, session, *minutes):
        return [hit(user, at.date(), session=session, hit_ts=at + dt.timedelta(minutes=m)) for m in minutes]

    rows = visit("a", "1", 0, 20, 20) + visit("a", "2", 10, 30) + visit("a", "3", 20, 40) + visit("a", "4", 120, 125)
    # One visit after the other, a session resumed later, and hits exactly half an hour apart.
    rows += visit("b", "1", 0, 10) + visit("b", "2", 11, 20) + visit("b", "1", 60, 70)
    rows += visit("c", "1", 0, 30, 60, 90, 120, 150) + visit("c", "2", 70) + visit("c", "3", 140) + visit("c", None, 5) + visit(None, "1", 0, 10) + visit(None, "2", 0, 10)
    found = {r.userid: tuple(r)[1:] for r in attribution.shared_logins(hits_df(spark, rows)).collect()}
    assert found == {"a": (4, 3, 3, at + dt.timedelta(minutes=20)), "c": (3, 3, 2, at + dt.timedelta(minutes=70))}
    assert attribution.shared_logins(hits_df(spark, [])).count() == 0


def test_every_hit_has_one_outcome(spark):
    accounts = accounts_df(spark, [account("in"), account("out", status="Lapsed")])
    hits = hits_df(spark, [hit("in"), hit("in"), hit("in", product="Other"), hit("in", product=None), hit("out"), hit("nobody"), hit(None), hit(None, day(3)), hit("in", day(3)), hit("in", day(3), product="Other")])
    report = attribution.usage_reconciliation(hits, accounts, churn.horizon_outcome(accounts, SPEC), SPEC)
    found = {r.outcome: (r.hits, r.customers) for r in report.collect()}
    assert found == {"published": (2, 1), "unknown product": (2, 1), "not active": (1, 1), "no account": (1, 1), "no customer": (1, 0), "outside window": (3, 1)}
    history = spark.createDataFrame([("All", "Recent 12 week usage", 2), ("All", "Recent 1 week usage", 9)], "Product string, Product_usage_duration string, Events_value long")
    pipeline.check_history(report, history)
    with pytest.raises(pipeline.Unreconciled):
        pipeline.check_history(report, history.limit(0))
