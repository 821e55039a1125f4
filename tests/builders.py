"""Small hand-built inputs with the declared schemas. All keys and rows here
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from readerpulse.sources.schemas import ACCOUNT_DAYS, HITS, TABLET_ARTICLES, WEB_ARTICLES

AS_OF = dt.date(2026, 3, 2)


def day(offset: int) -> dt.date:
    """The date `offset` days before the run date."""
    return AS_OF - dt.timedelta(days=offset)


def hit(user="U1", date=None, product="Brackwater Web", session="s1", event_type="0", prev="home",
        flags=(0, 0, 0, 0, 0, 0), secs=30, content="a1", hit_ts=None, loaded_ts=None) -> dict:
    date = date or day(10)
    ts = hit_ts or dt.datetime.combine(date, dt.time(12, 0))
    row = dict(customer_id=user, activity_date=date, product=product, session_id=session, event_type=event_type,
               previous_hit_page_name=prev, time_spent_secs=secs, content_id=content, hit_ts=ts,
               loaded_ts=loaded_ts or ts)
    for name, v in zip(("is_comment", "is_share", "is_save_add", "is_save_remove", "is_video_play",
                        "is_video_complete"), flags):
        row[name] = v
    return row


def hits_df(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in HITS.fieldNames()) for r in rows], HITS)


def account(cpn="U1", date=None, status="Active", mpc="MP01", flag="Digital", start="2025-03-02T00:00:00",
            sub=None) -> tuple:
    return (date or day(10), cpn, sub or f"S-{cpn}", status, mpc, flag, start)


def accounts_df(spark, rows):
    return spark.createDataFrame(rows, ACCOUNT_DAYS)


def web_df(spark, rows):
    return spark.createDataFrame(rows, WEB_ARTICLES)


def tablet_df(spark, rows):
    return spark.createDataFrame(rows, TABLET_ARTICLES)
