"""Comparing rows within buckets without gathering a bucket in one task.

Rows of a bucket that holds more than `tile_rows` rows are dealt into tiles, and
each pair of tiles becomes a cell of its own, so the largest task holds two
tiles however large the bucket is. `comparison_cells` lays the rows out;
`whole_cells` reads them back inside a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("bucket", "tile_a", "tile_b")


def comparison_cells(rows: DataFrame, row_id: str, tile_rows: int) -> DataFrame:
    """Lay out `rows` (which have a column `bucket`) for pairwise comparison.

    Adds `tile` and the cell keys. In a cell with `tile_a == tile_b` every pair of
    rows is due; in any other, only pairs of rows from different tiles.
    """
    crowded = rows.groupBy("bucket").agg(F.count("*").alias("in_bucket")).where(F.col("in_bucket") > tile_rows)
    tiles = F.coalesce(F.ceil(F.col("in_bucket") / tile_rows), F.lit(1)).cast("int")
    return (
        attach(rows, crowded, "bucket")
        .withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64(row_id), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile_a", F.least("tile", "other"))
        .withColumn("tile_b", F.greatest("tile", "other"))
        .drop("in_bucket", "tiles", "other")
        .repartition(*KEYS)
        .sortWithinPartitions(*KEYS)
    )


def whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of sorted rows that hold whole cells only, each with the offsets where its cells start and end."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        starts = _starts(table)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1]) if len(starts) else table
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def _starts(table: pa.Table) -> np.ndarray:
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in KEYS:
        values = table[key].to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1]) if table.num_rows else np.array([], dtype=int)


def local_components(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0 to `rows` - 1, linked by the pairs (left, right), the smallest row number each can reach."""
    labels = np.arange(rows)
    while True:
        smaller = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, smaller)
        np.minimum.at(new, right, smaller)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def attach(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join with a lookup table that has one row per key.

    The lookup is dealt out by a hash of the key first, so that the join has to
    shuffle both sides by the key itself: only then can adaptive execution split
    a key that holds a large share of the rows.
    """
    return rows.join(lookup.repartition(F.xxhash64(key)), key, "left")
