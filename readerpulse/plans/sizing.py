"""Size checks before broadcasting.

A side is broadcast only after counting it: small lookup tables (cohort cut
points, the article dimension) go to every executor, anything larger than the
limit is left to a shuffle join, where adaptive execution can still split
skewed partitions. The limit is the session setting
`readerpulse.broadcast.maxRows` (default one million rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS_CONF = "readerpulse.broadcast.maxRows"
DEFAULT_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count `df` and mark it for broadcast if it has at most `max_rows` rows.

    Pass a table that is stored or cached: counting any other computes it once more.
    Nothing is cached here, so callers have nothing to release.
    """
    if max_rows is None:
        max_rows = int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))
    return F.broadcast(df) if df.count() <= max_rows else df
