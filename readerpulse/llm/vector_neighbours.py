"""Near-duplicate vectors by hashing for Euclidean distance.

Unit vectors are projected on random directions and each projection is cut into
steps of `STEP`; vectors that agree in all projections of a table share a bucket
there. Keys grow longer with the largest label, so that a bucket holds about
`STRANGERS` unrelated vectors at most, and there are as many tables as it takes
to miss a pair at a cosine of 0.93 with a chance of 0.6 %.

Buckets are first compared by short sketches: the signs of other projections,
of which close vectors differ in few. Only rows that have a close sketch in
their bucket are sent there as whole vectors, and every pair of these is checked
by its exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.cells import KEYS, attach, comparison_cells, local_components, whole_cells
from readerpulse.llm.components import connected_components

STEP, SEED = 2.0, 7
STRANGERS, LEAST_PROJECTIONS = 32, 8
#: Chances that one projection puts a pair into the same step: at a cosine of 0.93, and of 0.
SAME_STEP_NEAR, SAME_STEP_FAR = 0.851, 0.486
MISSED = 0.006
#: Signs in a sketch. At a cosine of 0.93, 15 of them differ on average and more than 40 in one pair of 10^9; at 0, 64 do.
SKETCH_BITS, SKETCH_DISTANCE = 128, 40
TILE_ROWS = 1024
#: Pairs of sketches that a task compares at once.
PAIRS_AT_ONCE = 1 << 20


def table_sizes(rows: int) -> tuple[int, int]:
    """How many tables to use for a label of this many rows, and how many projections make a key."""
    projections = max(LEAST_PROJECTIONS, math.ceil(math.log(max(rows, 1) / STRANGERS) / -math.log(SAME_STEP_FAR)))
    return math.ceil(math.log(MISSED) / math.log(1 - SAME_STEP_NEAR**projections)), projections


def bucket_keys(units: np.ndarray, tables: int, projections: int) -> np.ndarray:
    """For each unit vector (row), its bucket in every table, as a 64-bit number."""
    random = np.random.default_rng([SEED, units.shape[1]])
    directions = random.standard_normal((units.shape[1], tables * projections))
    offsets = random.uniform(0, STEP, tables * projections)
    steps = np.floor((units @ directions + offsets) / STEP).astype(np.int64).reshape(-1, tables, projections)
    mix = random.integers(1, 1 << 62, projections) | 1
    return (steps * mix).sum(axis=2)


def sketches(units: np.ndarray) -> np.ndarray:
    """For each unit vector, the signs of its projections on `SKETCH_BITS` directions, as 64-bit numbers."""
    directions = np.random.default_rng([SEED + 1, units.shape[1]]).standard_normal((units.shape[1], SKETCH_BITS))
    return np.packbits(units @ directions > 0, axis=1).view(np.int64)


def link_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: id, `n_links` (other vectors of its label with at least this cosine),
    `component_id` (the smallest id reachable by links, itself included) and `kept` (whether that is its own).

    Vectors without a label, null, zero, empty or with a component that is null
    or not finite link with nothing, and vectors of different lengths never link.
    Of repeated ids, each row counts as a vector of its own. A row without an id
    counts as a link of others; its own component may be null.
    """
    values = F.col(vector)
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(label).isNotNull() & ~broken & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id_column), F.when(usable, F.struct(F.col(label).alias("label"), values.alias("values"))).alias("point"))
    # Equal vectors are compared once, as a point with a count.
    points = rows.where("point is not null").groupBy("point").agg(F.count("*").alias("copies"), F.min(id_column).alias("first_id"))
    largest = vectors.groupBy(label).count().agg(F.max("count")).first()[0] or 0
    points = hashed(points.withColumn("point_id", F.monotonically_increasing_id()), *table_sizes(largest)).checkpoint()
    found = compared(points, least_cosine).checkpoint()
    links = found.where("linked_to is null").groupBy("point_id").agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("linked_to is not null").select(F.col("point_id").alias("a"), F.col("linked_to").alias("b")))

    grouped = attach(attach(points, links, "point_id"), groups.withColumnRenamed("node", "point_id"), "point_id")
    grouped = grouped.withColumn("component", F.coalesce("component", "point_id"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = grouped.select("component", "point", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    results = attach(counted, smallest, "component").select("n_links", "component_id", "point")
    linked = attach(rows.where("point is not null"), results, "point").select(id_column, "n_links", "component_id")
    alone = rows.where("point is null").select(id_column, F.lit(0).cast("long").alias("n_links"), F.col(id_column).alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False)))


def hashed(points: DataFrame, tables: int, projections: int) -> DataFrame:
    """Add `keys`, the bucket of each point in every table, and its `sketch`."""
    words = SKETCH_BITS // 64

    @F.arrow_udf("array<long>")
    def hashes(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        out = np.zeros((len(vectors), words + tables), dtype=np.int64)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            rows = units(vectors.take(pa.array(same)), length)
            out[same] = np.hstack([sketches(rows), bucket_keys(rows, tables, projections)])
        return pa.FixedSizeListArray.from_arrays(out.ravel(), words + tables).cast(pa.list_(pa.int64()))

    both = points.withColumn("hashes", hashes("point.values"))
    return both.select(*points.columns, F.slice("hashes", 1, words).alias("sketch"), F.slice("hashes", words + 1, tables).alias("keys"))


def compared(points: DataFrame, least_cosine: float) -> DataFrame:
    """Rows (`point_id`, `n`, null): vectors linked to a point, to be summed up; and rows (`point_id`, null, `linked_to`): enough links to connect each group."""
    spread = points.select("point_id", "sketch", F.col("point.label").alias("label"), F.size("point.values").alias("length"), F.posexplode("keys").alias("table", "key"))
    rows = spread.select("point_id", "table", F.xxhash64("table", "key", "label", "length").alias("bucket"), *(F.col("sketch")[i].alias(f"sketch{i}") for i in range(SKETCH_BITS // 64)))

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_cells(batches):
            yield from table.filter(pa.array(_has_close_sketch(table, starts))).select(["point_id", "table", *KEYS, "tile"]).to_batches()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_cells(batches):
            for at in np.flatnonzero(np.diff(starts) > 1):
                yield from _compare_cell(table.slice(starts[at], starts[at + 1] - starts[at]).combine_chunks(), least_cosine)

    cells = comparison_cells(rows, "point_id", TILE_ROWS)
    near = cells.mapInArrow(likely, "point_id long, table int, bucket long, tile_a int, tile_b int, tile int")
    whole = near.join(points.select("point_id", "copies", F.col("point.values").alias("values"), "keys"), "point_id")
    return whole.repartition(*KEYS).sortWithinPartitions(*KEYS).mapInArrow(compare, "point_id long, n long, linked_to long")


def _has_close_sketch(table: pa.Table, starts: np.ndarray) -> np.ndarray:
    """Which rows have another in their cell whose sketch differs in few bits. Pairs are compared in blocks, across cells."""
    rows = table.num_rows
    words = [table[f"sketch{i}"].to_numpy().view(np.uint64) for i in range(SKETCH_BITS // 64)]
    later = np.repeat(starts[1:], np.diff(starts)) - np.arange(rows) - 1
    pairs_before = np.concatenate([[0], np.cumsum(later)])
    close = np.zeros(rows, dtype=bool)
    first = 0
    while first < rows:
        last = max(first + 1, np.searchsorted(pairs_before, pairs_before[first] + PAIRS_AT_ONCE, side="right") - 1)
        left = np.repeat(np.arange(first, last), later[first:last])
        right = left + 1 + np.arange(len(left)) - (pairs_before[left] - pairs_before[first])
        near = sum(np.bitwise_count(word[left] ^ word[right]) for word in words) <= SKETCH_DISTANCE
        close[left[near]] = close[right[near]] = True
        first = last
    return close


def units(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare_cell(cell: pa.Table, least_cosine: float) -> Iterator[pa.RecordBatch]:
    column = {name: cell[name].combine_chunks() for name in cell.column_names}
    ids, copies, tile = (column[name].to_numpy() for name in ("point_id", "copies", "tile"))
    vectors = units(column["values"], len(column["values"][0]))
    near = np.triu(vectors @ vectors.T >= least_cosine, 1)
    if column["tile_a"][0] != column["tile_b"][0]:
        near &= tile[:, None] != tile[None, :]
    left, right = np.nonzero(near)
    # A pair that also meets in an earlier table is counted there.
    keys = column["keys"].flatten().to_numpy().reshape(len(ids), -1)[:, : column["table"][0].as_py()]
    new = ~(keys[left] == keys[right]).any(axis=1)
    left, right = left[new], right[new]
    if not len(left):
        return
    n = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    labels = local_components(len(ids), left, right)
    linked, moved = np.flatnonzero(n), np.flatnonzero(labels != np.arange(len(ids)))
    none = pa.nulls(len(linked), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(n[linked].astype(np.int64)), none], names=["point_id", "n", "linked_to"])
    none = pa.nulls(len(moved), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), none, pa.array(ids[labels[moved]])], names=["point_id", "n", "linked_to"])
