"""Sharding along a Hilbert curve over metadata columns.

Each column is cut at its own quantiles, which gives every row a cell in a grid.
The Hilbert curve visits neighbouring cells one after another, so runs along it
hold rows that are alike in all columns at once, and a reader who filters on any
of them can skip most shards by their value ranges (`shard_ranges`). Rows of
equal text stand next to each other.

Shards are runs of equal row counts: they differ by one row at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Cuts of a column into 2^BITS parts.
BITS = 3
#: A partition's rows are numbered from its index shifted by this many bits.
PARTITION_SHIFT = 33


@lru_cache
def curve_positions(dimensions: int, bits: int = BITS) -> tuple[int, ...]:
    """For each cell of the grid, numbered with the first dimension as the highest digits, its place on the curve.

    A cube holds 2^dimensions cubes of half its side. The curve visits them in
    the order of a Gray code, and enters each at the corner next to where it left
    the one before.
    """
    place = [0] * (1 << dimensions * bits)
    corners = 1 << dimensions

    def rotate(value: int, by: int) -> int:
        by %= dimensions
        return (value << by | value >> dimensions - by) & corners - 1

    for at in range(len(place)):
        entry, axis, cell = 0, 0, [0] * dimensions
        for level in reversed(range(bits)):
            step = at >> level * dimensions & corners - 1
            corner = rotate(step ^ step >> 1, axis + 1) ^ entry
            for d in range(dimensions):
                cell[d] |= (corner >> d & 1) << level
            even = max(step - 1, 0) // 2 * 2
            entry ^= rotate(even ^ even >> 1, axis + 1)
            odd = step if step % 2 else step - 1
            axis += (odd + 1 & -(odd + 1)).bit_length() if step else 1
        index = 0
        for digit in cell:
            index = index << bits | digit
        place[index] = at
    return tuple(place)


def string_cuts(rows: DataFrame, column: str) -> list[str]:
    """The strings that cut a column into 2^BITS parts of about equal row counts; one that fills several parts leaves out cuts.

    Distinct values are counted and lined up over all tasks, so neither a common
    start nor a value that many rows share moves the cuts.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    lined_up = counts.repartitionByRange("value").withColumn("task", F.spark_partition_id()).checkpoint()
    tasks = lined_up.groupBy("task").agg(F.sum("n").alias("in_task"))
    ahead = (F.sum("in_task").over(W.orderBy("task")) - F.col("in_task")).alias("ahead")
    ahead = F.broadcast(tasks.select("task", ahead, F.sum("in_task").over(W.partitionBy()).alias("total")))
    before = F.col("ahead") + F.sum("n").over(W.partitionBy("task").orderBy("value")) - F.col("n")
    part = F.floor(before * (1 << BITS) / F.col("total")).alias("part")
    firsts = lined_up.join(ahead, "task").select("value", part).groupBy("part").agg(F.min("value").alias("value")).orderBy("part").collect()
    later = [[first.value for first in firsts if first.part >= k] for k in range(1, 1 << BITS)]
    return [values[0] for values in later if values]


def assign_shards(documents: DataFrame, dimensions: Sequence[str], shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, the dimensions, `size` (UTF-8 bytes of the text plus 16), `text_crc32`,
    `shard` (from 0) and `slot` (its place in the shard, without gaps).

    Null metadata counts as the lowest value, a null text as empty. Rows that
    are equal in all of this may swap places from run to run. With fewer rows
    than shards, some shards stay empty. Texts are read once and never shuffled.
    """
    whole = F.coalesce(F.encode(text, "utf-8"), F.lit(b""))
    keep = [F.col(id_column), *(F.col(d) for d in dimensions if d != id_column)]
    slim = documents.select(*keep, (F.octet_length(whole) + 16).cast("long").alias("size"), F.crc32(whole).alias("text_crc32")).checkpoint()

    kinds = dict(documents.dtypes)
    numbers = {d: F.col(d).cast("timestamp" if kinds[d] == "date" else kinds[d]).cast("double") for d in dimensions if kinds[d] != "string"}
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = slim.agg(F.count("*"), *(F.percentile_approx(number, steps).alias(d) for d, number in numbers.items())).first()
    cell = F.lit(0)
    for d in dimensions:
        above = [numbers[d] > cut for cut in cuts[d] or []] if d in numbers else [F.col(d) >= cut for cut in string_cuts(slim, d)]
        cell = F.shiftleft(cell, BITS) + sum((F.coalesce(is_above, F.lit(False)).cast("int") for is_above in above), F.lit(0))
    # The positions are a constant: one string, split when the query is planned.
    positions = F.split(F.lit(",".join(map(str, curve_positions(len(dimensions))))), ",").cast("array<int>")
    order = ["curve", "text_crc32", id_column]
    lined_up = slim.withColumn("curve", F.get(positions, cell)).repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = lined_up.withColumn("_at", F.monotonically_increasing_id()).checkpoint()

    partition = F.shiftright("_at", PARTITION_SHIFT)
    sizes = numbered.groupBy(partition.alias("_partition")).agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(W.orderBy("_partition").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    # One row per partition, so this is small whatever the table holds.
    starts = F.broadcast(sizes.select("_partition", before.alias("_before"), F.sum("_rows").over(W.partitionBy()).alias("_total")))
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << PARTITION_SHIFT) - 1))
    shard = F.expr(f"({shards} * _rank) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        numbered.withColumn("_partition", partition)
        .join(starts, "_partition")
        .withColumn("_rank", rank)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_rank") - first)
        .select(id_column, *[d for d in dimensions if d != id_column], "size", "text_crc32", "shard", "slot")
    )


def shard_ranges(assigned: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per shard, the lowest and highest value of each dimension: what a reader needs to skip shards."""
    bounds = [f(d).alias(f"{name}_{d}") for d in dimensions for name, f in (("min", F.min), ("max", F.max))]
    return assigned.groupBy("shard").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), *bounds)
