"""Runs: stretches of a text in which the same words come round again and again.

A run with period q repeats its first q words at least once in full. Templates,
loops of a faulty generator and pasted blocks show up as runs of any period, up
to half the text.

Periods are searched by octave (1, 2-3, 4-7, ...). For each octave the words are
cut into overlapping tiles a few periods long, and each tile is solved alone:
wherever a block of words at one of the tile's evenly spaced boundaries comes
back one period later, the agreement is followed to both sides. A longer run
leaves one fragment in each tile it crosses, and the fragments of a document and
period are joined after a shuffle. So no step needs more of a text than a tile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.cells import attach

#: Words of a run at least, and words a tile advances.
LEAST_WORDS, TILE_WORDS = 12, 1 << 17
#: Odd multipliers that spread bits.
SPREAD, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
RUNS = "array<struct<start:long,length:long,period:long>>"


def with_runs(documents: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add `runs`: start, length (in words) and smallest period of every run, by start and period.

    Words are split at ASCII white space. A run has at least 12 words and two
    periods, and no neighbouring word continues it. Null and empty texts have an
    empty array, and repeated rows their own each. A column named `runs` is replaced.
    """
    key = F.md5(F.concat_ws(":", F.coalesce(F.col(row_id).cast("string"), F.lit("-")), F.col(text)))
    rows = documents.drop("runs").withColumn("_text_key", key)
    found = rows.select("_text_key", F.col(text).alias("text")).mapInArrow(_fragments, "_text_key string, period long, start long, stop long")
    joined = attach(rows, _stitched(found), "_text_key")
    return joined.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS))).drop("_text_key")


def _stitched(fragments: DataFrame) -> DataFrame:
    """Join the fragments of each document and period where they touch, and list each document's runs."""
    in_order = Window.partitionBy("_text_key", "period").orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = fragments.distinct().withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("part", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("_text_key", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = whole.withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
    long_enough = runs.where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= 2 * F.col("period")))
    listed = long_enough.groupBy("_text_key").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    # A stretch with period q also has the periods 2q, 3q, ...: the first of equal stretches has the smallest.
    smallest = F.expr("filter(runs, (r, i) -> i = 0 or r.start != runs[i - 1].start or r.length != runs[i - 1].length)")
    by_period = F.array_sort(F.transform(smallest, lambda r: F.struct(r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return listed.select("_text_key", F.transform(by_period, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs"))


def _fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        texts = (t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in batch["text"])
        documents = [np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)) for words in texts]
        found = [f for f in agreements(documents) if len(f[0])]
        if found:
            row, period, start, stop = map(np.concatenate, zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch["_text_key"].take(pa.array(row)), *map(pa.array, (period, start, stop))], names=["_text_key", "period", "start", "stop"])


def agreements(documents: list[np.ndarray], tile_words: int = TILE_WORDS) -> Iterator[tuple[np.ndarray, ...]]:
    """Where documents agree with themselves one period later, as arrays: document, period, start, stop.

    Takes the documents as word numbers. An agreement that crosses tiles comes in parts which overlap.
    """
    lengths = np.array([len(d) for d in documents], dtype=np.int64)
    longest = np.argsort(-lengths, kind="stable")
    # All documents in one sequence, the longest first, each followed by a number found nowhere else.
    words = np.concatenate([part for i in longest for part in (documents[i], [-1 - i])] or [np.array([], dtype=np.int64)])
    starts = np.cumsum(lengths[longest] + 1) - lengths[longest] - 1
    base = 1
    while len(due := np.flatnonzero(lengths[longest] >= max(2 * base, LEAST_WORDS))):
        end = starts[due[-1]] + lengths[longest[due[-1]]]
        step = max(tile_words, base)
        for at in range(0, end, step):
            stop_at = min(at + step + 3 * base, end)
            period, start, stop = tile_agreements(words[at:stop_at], base)
            cut = ((start == 0) & (at > 0)) | ((stop + period == stop_at - at) & (stop_at < end))
            kept = cut | (stop - start >= np.maximum(period, LEAST_WORDS - period))
            document = np.searchsorted(starts, start[kept] + at, side="right") - 1
            shift = at - starts[document]
            yield longest[document], period[kept], start[kept] + shift, stop[kept] + shift
        base *= 2


def tile_agreements(words: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches [start, stop) whose words equal those one period later, for periods from `base` to 2 * `base` - 1.

    Finds all that are at least `base` words long: each of them holds a whole block
    between two boundaries, which lie half of `base` apart.
    """
    block = max(base // 2, 1)
    prints = [_mixed(words.astype(np.uint64))]  # prints[k][i] stands for the 2**k words from i on.
    while 1 << len(prints) <= block:
        size = 1 << len(prints) - 1
        prints.append(_mixed(prints[-1][:-size] * SPREAD + prints[-1][size:]))
    blocks = prints.pop() if block > 1 else prints[0]
    at_boundary = np.repeat(blocks[::block], block)
    periods, starts = [], []
    for least in range(base, 2 * base, block):
        again = np.flatnonzero(blocks[least:] == at_boundary[: max(len(blocks) - least, 0)])
        periods.append(least + again % block)
        starts.append(again - again % block)
    period, start = np.concatenate(periods), np.concatenate(starts)
    order = np.lexsort((start, period))
    period, start = period[order], start[order]
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (period[1:] != period[:-1]) | (start[1:] != start[:-1] + block)
    closes = np.append(opens[1:], True)[: len(opens)]
    period, start, stop = period[opens], start[opens], start[closes] + block
    # How far the words go on agreeing on either side of the blocks, by halves.
    for k in reversed(range(len(prints) if block > 1 else 0)):
        size, last = 1 << k, len(prints[k]) - 1
        right = (stop + period <= last) & (prints[k][np.minimum(stop, last)] == prints[k][np.minimum(stop + period, last)])
        stop = stop + size * right
        left = (start >= size) & (prints[k][np.maximum(start - size, 0)] == prints[k][np.clip(start - size + period, 0, last)])
        start = start - size * left
    return period, start, stop


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(29)


def collapsed(text: Column | str, runs: Column | str) -> Column:
    """The text with each run cut to its first period, its words joined by one space; empty for null."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        edges, parts = found.offsets.to_numpy(), found.values
        start, length, period = (parts.field(name).to_numpy() for name in ("start", "length", "period"))
        out = []
        for i, t in enumerate(texts):
            words = t.as_buffer().to_pybytes().split() if t.is_valid else []
            if edges[i] < edges[i + 1]:
                kept = np.ones(len(words), dtype=bool)
                for r in range(edges[i], edges[i + 1]):
                    kept[start[r] + period[r] : start[r] + length[r]] = False
                words = compress(words, kept.tolist())
            out.append(b" ".join(words))
        return pa.array(out, pa.binary()).cast(pa.string())

    return collapse(text, runs)
