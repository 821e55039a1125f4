"""Tables of partials stay small and count nothing twice."""

import pytest
from readerpulse.streaming import live

from .builders import day, hit, hits_df


def test_days_of_a_resumed_visit_come_from_its_counts(spark):
    batch = hits_df(spark, [hit(user="U1", date=day(10)), hit(user="U1", date=day(10)), hit(user="U1", date=day(12))])
    parts = live.session_partials(batch)
    assert set(parts) == {"counts", "products"}
    assert [(r.hits, r.days, r.products) for r in live.merge_sessions(parts.get).collect()] == [(3, 2, 1)]


@pytest.mark.parametrize(("stream", "found", "columns"), [
    (live.stream_daily_active_users, 4, {"activity_date", "product", "customer_id", "session_id"}),
    (live.stream_weekly_usage, 2, {"customer_id", "activity_date", "session_id", "event_type", "time_spent_secs"}),
    (live.stream_article_reads, 2, {"activity_date", "content_id", "customer_id", "event_type"}),
    (live.stream_session_summary, 2, {"customer_id", "session_id", "activity_date", "product", "hit_ts"}),
])
def test_batches_hold_only_the_columns_that_are_counted(spark, scratch_dir, monkeypatch, stream, found, columns):
    taken = []

    class Watched(live.PartialsSink):
        def __call__(self, batch, batch_id):
            taken.append(set(batch.columns))
            super().__call__(batch, batch_id)

    monkeypatch.setattr(live, "PartialsSink", Watched)
    hits_df(spark, [hit(user="U1", date=day(10)), hit(user="U2", date=day(11))]).coalesce(1).write.parquet(f"{scratch_dir}/arrived")
    assert stream(spark, f"{scratch_dir}/arrived", name=f"columns_{stream.__name__}").count() == found
    assert taken == [columns]
