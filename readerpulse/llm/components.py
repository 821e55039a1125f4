"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.cells import attach, local_components


#: Links that one task settles, once the rounds have left no more than these.
LAST_LINKS = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component` (its smallest reachable node) for every node of `links` (`a`, `b`: longs).

    Each round, every node joins the first among itself and its neighbours, and
    the links are redrawn between the nodes joined, until few enough are left for
    one task. Every other round takes the smallest node first, which settles
    stars at once; the rounds between take a shuffled order, which shortens a
    chain of any length by a constant factor. Each round is checkpointed, so a
    lost executor costs one round at most.
    """
    links = _distinct(links)
    members = None
    for turn in count():
        if links.count() <= LAST_LINKS:
            break
        heads = _first_neighbours(links, random.Random(turn).getrandbits(62) if turn % 2 else 0).checkpoint()
        members = heads.withColumnRenamed("joined", "head") if members is None else _follow(members, heads, "head").checkpoint()
        links = _distinct(_follow(_follow(links, heads, "a"), heads, "b"))
    settled = links.coalesce(1).mapInArrow(_settle, "node long, joined long")
    if members is None:
        return settled.withColumnRenamed("joined", "component")
    members = _follow(members, settled, "head").checkpoint()
    smallest = members.groupBy("head").agg(F.min("node").alias("component"))
    return attach(members, smallest, "head").select("node", "component")


def _distinct(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()


def _settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links of the task, each named by its smallest node."""
    links = [np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches]
    if links:
        nodes, numbers = np.unique(np.concatenate(links, axis=1), return_inverse=True)
        labels = local_components(len(nodes), *numbers.reshape(2, -1))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels])], names=["node", "joined"])


def _first_neighbours(links: DataFrame, order: int) -> DataFrame:
    """Columns `node` and `joined`; xor with `order` shuffles whole numbers and is its own inverse."""
    def place(column: str) -> Column:
        return F.col(column).bitwiseXOR(F.lit(order))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = both.groupBy("a").agg(F.min(place("b")).alias("first"))
    return first.select(F.col("a").alias("node"), F.least("first", place("a")).bitwiseXOR(F.lit(order)).alias("joined"))


def _follow(rows: DataFrame, heads: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in `column` by the nodes they joined, where they joined one."""
    moves = heads.select(F.col("node").alias(column), "joined")
    return attach(rows, moves, column).withColumn(column, F.coalesce("joined", column)).drop("joined").select(*rows.columns)
