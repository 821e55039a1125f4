"""How often rows are read, copied and moved, and what runs of several dates share."""

import datetime as dt

from readerpulse.operators import churn, sections, usage
from readerpulse.plans import pipeline
from readerpulse.plans.run import EngagementRun
from readerpulse.spec import RunSpec

from .builders import AS_OF, account, accounts_df, day, hit, hits_df
from .conftest import data_dir


def test_counting_and_pivoting_sections_moves_reads_once(spark):
    spec = RunSpec(as_of=AS_OF)
    reads = hits_df(spark, [hit(date=day(10)), hit(date=day(11))]).selectExpr("customer_id AS userid", "activity_date", "content_id AS Key", "'News' AS final_Section")
    wide = sections.section_daily_wide(sections.section_daily_counts(reads, spec), spec)
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert wide.count() == 2


def test_runs_of_several_weeks_share_their_daily_reads(spark):
    dates = [AS_OF - dt.timedelta(days=7), AS_OF]
    root = f"{data_dir()}/sf0.001"
    shared = EngagementRun.open_all(spark, root, dates)
    assert all("InMemoryTableScan" in r.daily_reads._jdf.queryExecution().executedPlan().toString() for r in shared)
    for run, date in zip(shared, dates, strict=True):
        alone = EngagementRun.open(spark, root, date).daily_reads
        assert run.daily_reads.exceptAll(alone).isEmpty() and alone.exceptAll(run.daily_reads).isEmpty()
    for run in shared:
        run.release()


def test_runs_of_several_arrival_times_share_one_scan(spark):
    """Late hits here add to a visit, repeat a read of the same article, and bring a new user, article and a read without one."""
    late = dt.datetime(2026, 3, 2, 0, 0)
    rows = [hit(), hit(loaded_ts=late), hit(content="a2", loaded_ts=late), hit(content=None), hit(content=None, product="Brackwater iPhone App", loaded_ts=late),
            hit(user="U2", date=day(30), loaded_ts=late), hit(user="U2", date=day(40), loaded_ts=dt.datetime(2026, 2, 20))]
    root = f"{data_dir()}/sf0.001"
    cutoffs = [AS_OF, None, dt.date(2026, 2, 21)]
    inputs = EngagementRun.open(spark, root)
    inputs.hits = hits_df(spark, rows)
    inputs.dimension = spark.createDataFrame([("a1", "News"), ("a1", "World"), ("a2", "News")], "Key string, Section string")
    for cutoff, run in zip(cutoffs, inputs.by_arrival(cutoffs), strict=True):
        alone = EngagementRun.open(spark, root, loaded_before=cutoff)
        alone.hits = inputs.hits if cutoff is None else inputs.hits.where(f"loaded_ts < '{cutoff} 00:00:00'")
        alone.dimension = inputs.dimension
        for name in ("activity", "horizon", "daily_sections_wide", "horizon_sections"):
            ours, theirs = getattr(run, name), getattr(alone, name)
            assert sorted(map(str, ours.collect())) == sorted(map(str, theirs.collect())) != [], (cutoff, name)
        for shared in (run.activity, run.daily_sections):
            plan = shared._jdf.queryExecution().optimizedPlan().toString()
            assert "InMemoryRelation" in plan
        above = run.activity._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
        assert "Exchange" not in above
        run.release()
        alone.release()
    inputs.release()


def test_visits_are_summed_before_they_are_copied_for_all_products(spark):
    spec = RunSpec(as_of=AS_OF)
    hits = hits_df(spark, [hit(session="s1"), hit(session="s1", product="Brackwater iPhone App"), hit(session="s2", secs=None), hit(session=None)])
    weekly = usage.weekly_activity(usage.scan_event_window(hits, spec), spec)
    plan = weekly._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Expand")[1]
    assert {r.Product: (r.events, r.sessions, r.views, r.dwell_secs) for r in weekly.collect()} == {
        "Brackwater Web": (3, 2, 3, 60), "Brackwater iPhone App": (1, 1, 1, 30), "All": (4, 2, 4, 90)}


def test_outcomes_sort_contracts_not_daily_snapshots(spark):
    accounts = accounts_df(spark, [account(date=day(n)) for n in (3, 10, 11)] + [account(date=day(12), mpc="MP02", start="2024-01-01")])
    outcome = churn.horizon_outcome(accounts, RunSpec(as_of=AS_OF))
    plan = outcome._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan.split("Exchange")[-1]
    assert {(r.mpc_current, str(r.contract_start_date), r.outcome_churn) for r in outcome.collect()} == {("MP02", "2025-03-02", 0)}


def test_publishing_a_history_leaves_nothing_cached(spark):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached())
    pipeline.engagement_rollup_history(spark, f"{data_dir()}/sf0.001", names=pipeline.TableNames(engagement_history="history_of_one_run"))
    assert set(cached()) <= before
