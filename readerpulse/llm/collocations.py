"""Collocations: phrases whose words stand together far more often than chance would have it.

Counting works on sorted streams. Every word of a text opens a window of the words
that follow it, up to the longest phrase. With all windows in prefix order, the
count of any phrase is the sum over the neighbouring windows that begin with it, so
one sorted pass counts the phrases of all lengths, and only frequent ones leave it.

The counts are then read beside themselves: merge joins in the order of their first
and of their last words give the counts of both parts of each cut, and those of the
phrases that are one word longer on either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of a phrase at most.
LONGEST = 5
#: No phrase goes beyond one of these.
STOPS = b".,;:!?\n\x0b\x0c\r"
#: Stands between the words of a window. It sorts before all that words hold, so that
#: windows with the same first words lie together: the other bytes below it become
#: capitals, which lower-cased texts are free of, for as long as windows are sorted.
BETWEEN = b"\x01"
LOW, CAPITALS = bytes(range(9)), b"ABCDEFGHI"
CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + STOPS + b"\t" + LOW, b"abcdefghijklmnopqrstuvwxyz" + b"\n" * len(STOPS) + b" " + CAPITALS)
#: Words handled at once. Three of their numbers fit into 63 bits.
CHUNK_WORDS, NUMBER_BITS = 1 << 20, 21
#: Windows handled at once, and the parts that each group's best phrases are first looked for in.
CHUNK_WINDOWS, PARTS = 200_000, 64
UNKNOWN = "und"
#: Groups whose totals every task may hold.
FEW_GROUPS = 100_000


def phrase_counts(documents: DataFrame, least: int, group: str = "lang", text: str = "text") -> DataFrame:
    """Columns `grp`, `phrase` and `f`: how often each phrase of 1 to 5 words occurs, where that is at least `least`.

    A-Z are lower-cased, and words are split at spaces and tabs. The row with a null
    phrase counts all words of the group. Rows without a group count for 'und'.
    """
    rows = documents.select(F.coalesce(F.col(group).cast("string"), F.lit(UNKNOWN)).alias("grp"), F.col(text).alias("text"))
    windows = rows.mapInArrow(_windows, "grp string, window string, n long")
    in_order = windows.repartitionByRange("grp", "window").sortWithinPartitions("grp", "window")
    # Phrases at the ends of a chunk may go on in the next one, so they come in parts.
    parts = in_order.mapInArrow(lambda batches: _frequent(batches, least), "grp string, phrase string, f long")
    return parts.groupBy("grp", "phrase").agg(F.sum("f").alias("f")).where(F.col("phrase").isNull() | (F.col("f") >= least))


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each batch, sorted and counted."""
    for batch in batches:
        for grp in pc.unique(batch["grp"]):
            texts = batch["text"].filter(pc.equal(batch["grp"], grp)).drop_null()
            joined = b"\n".join(t.as_buffer().to_pybytes() for t in texts).translate(CLEANED).replace(b"\n", b" \n ")
            words = pc.split_pattern(pa.array([joined], pa.large_binary()), b" ").flatten()
            words = words.filter(pc.greater(pc.binary_length(words), 0))
            for at in range(0, len(words), CHUNK_WORDS):
                windows, counts = _counted(words.slice(at, CHUNK_WORDS + LONGEST - 1), min(CHUNK_WORDS, len(words) - at))
                if len(windows):
                    yield pa.RecordBatch.from_arrays([pa.array([grp.as_py()] * len(windows)), windows.cast(pa.string()), counts], names=["grp", "window", "n"])


def _counted(words: pa.Array, opening: int) -> tuple[pa.Array, pa.Array]:
    """Distinct windows that open at the first `opening` words, in order, and their counts."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    known = encoded.dictionary.take(order)
    numbers = np.empty(len(known), dtype=np.int64)
    numbers[order.to_numpy()] = np.arange(1, len(known) + 1)
    numbers[np.flatnonzero(pc.equal(encoded.dictionary, b"\n").to_numpy(zero_copy_only=False))] = 0
    of_word = np.append(numbers[encoded.indices.to_numpy()], np.zeros(LONGEST, dtype=np.int64))
    columns = [of_word[:opening]]
    for k in range(1, LONGEST):  # A window ends before the first stop.
        columns.append(np.where(columns[-1] > 0, of_word[k : k + opening], 0))
    first = columns[0] << 2 * NUMBER_BITS | columns[1] << NUMBER_BITS | columns[2]
    rest = columns[3] << NUMBER_BITS | columns[4]
    opens = columns[0] > 0
    first, rest = first[opens], rest[opens]
    in_order = np.lexsort((rest, first))
    first, rest = first[in_order], rest[in_order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1]))[: len(first)])
    counts = np.diff(np.append(starts, len(first)))
    first, rest, low = first[starts], rest[starts], (1 << NUMBER_BITS) - 1
    places = (first >> 2 * NUMBER_BITS, first >> NUMBER_BITS & low, first & low, rest >> NUMBER_BITS, rest & low)
    return _joined([known.take(pa.array(p - 1, mask=p == 0)) for p in places], BETWEEN), pa.array(counts)


def _joined(words: list[pa.Array], between: bytes) -> pa.Array:
    """Phrases from their first, second, ... words; null words are left out."""
    return pc.binary_join_element_wise(*words, pa.scalar(between, words[0].type), null_handling="skip")


def _frequent(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that windows in prefix order begin with, a chunk at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_WINDOWS:
            yield _summed(pa.Table.from_batches(held).combine_chunks(), least)
            held, rows = [], 0
    if rows:
        yield _summed(pa.Table.from_batches(held).combine_chunks(), least)


def _summed(windows: pa.Table, least: int) -> pa.RecordBatch:
    """Counts of all phrases with at least `least` occurrences in the chunk, and of those at its ends."""
    grp, counts = windows["grp"].combine_chunks(), windows["n"].to_numpy()
    lists = pc.split_pattern(windows["window"].combine_chunks().cast(pa.binary()), BETWEEN)
    offsets, lengths = lists.offsets.to_numpy(), pc.list_value_length(lists).to_numpy()
    encoded = lists.values.dictionary_encode()
    numbers = encoded.indices.to_numpy()
    groups = grp.dictionary_encode().indices.to_numpy()
    changes = np.append(True, groups[1:] != groups[:-1])
    out = [(grp.take(pa.array(at := np.flatnonzero(changes))), pa.nulls(len(at), pa.binary()), np.add.reduceat(counts, at))]
    words: list[np.ndarray] = []
    for k in range(LONGEST):
        words.append(np.where(k < lengths, numbers[np.minimum(offsets[:-1] + k, len(numbers) - 1)], -1))
        changes[1:] |= words[k][1:] != words[k][:-1]
        starts = np.flatnonzero(changes)
        totals = np.add.reduceat(counts, starts)
        due = totals >= least
        due[[0, -1]] = True
        due &= k < lengths[starts]
        at = starts[due]
        phrases = _joined([encoded.dictionary.take(pa.array(w[at])) for w in words], b" ")
        out.append((grp.take(pa.array(at)), phrases, totals[due]))
    names, phrases, totals = zip(*out, strict=True)
    restored = pa.concat_arrays(phrases)
    for low, capital in zip(LOW, CAPITALS, strict=True):
        restored = pc.replace_substring(restored, bytes([capital]), bytes([low]))
    return pa.RecordBatch.from_arrays([pa.concat_arrays(names), restored.cast(pa.string()), pa.array(np.concatenate(totals))], names=["grp", "phrase", "f"])


def collocations(counts: DataFrame, top: int, absorbed_percent: int = 100) -> DataFrame:
    """The `top` best phrases of two or more words in each group of `phrase_counts`, which should be stored.

    Cutting a phrase after its first k words gives the score 1000 * f * words / (f of
    the first part * f of the rest), rounded down: a thousand times how much oftener
    the parts meet than by chance. The cut with the lowest score counts, of equal
    ones the first. A phrase goes if one with a further word is found at least
    `absorbed_percent` % as often, for then it is no more than a part of that.

    Columns: `grp`, `rank`, `phrase`, `a` (its count), `l` and `r` (those of its
    parts), `n` (all words of the group), `score`.
    """
    phrases = counts.where(F.col("phrase").isNotNull())
    words = F.split("phrase", " ", -1)
    candidates = phrases.where(F.size(words) > 1).select("grp", "phrase", F.col("f").alias("a"), words.alias("words"))

    def part(first: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("grp", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    by_first = phrases.select("grp", F.col("phrase").alias("left"), F.col("f").alias("l"))
    by_last = phrases.select("grp", F.col("phrase").alias("right"), F.col("f").alias("r"))
    total = counts.where(F.col("phrase").isNull()).select("grp", F.col("f").alias("n"))
    if total.count() <= FEW_GROUPS:  # Then no task has to take all phrases of a group.
        total = F.broadcast(total)
    counted = cuts.join(by_first.hint("merge"), ["grp", "left"]).join(by_last.hint("merge"), ["grp", "right"]).join(total, "grp")
    # The product may pass 64 bits; decimals hold 38 digits.
    a, n, left, right = (F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r"))
    scored = counted.withColumn("score", F.call_function("div", a * n * F.lit(1000).cast("decimal(4,0)"), left * right).cast("long"))
    lowest = scored.groupBy("grp", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = candidates.where(F.size("words") > 2).select(
        "grp", "a", F.explode(F.array(part(1, F.size("words") - 1), part(2, F.size("words")))).alias("phrase"))
    extended = longer.groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    apart = lowest.join(extended.hint("merge"), ["grp", "phrase"], "left").where(F.col("longer").isNull() | (F.lit(100) * F.col("longer") < absorbed_percent * F.col("a")))
    rows = apart.select("grp", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of each group, so that no task sorts a whole group.
    in_part = Window.partitionBy("grp", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    ahead = rows.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top).drop("rank")
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("grp", "rank", "phrase", "a", "l", "r", "n", "score")
