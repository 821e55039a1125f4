"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, what most shingle hashes of the text
have there, so similar texts differ in few bits. Fingerprints are compared
exactly: a task holds tiles of them sorted by the number of set bits, skips
pairs of tiles whose counts differ by more than the allowed distance, and
compares the rest with exclusive-or and a bit count.

To spare comparisons that cannot succeed, fingerprints meet only where they
agree in one of `distance + 1` parts. Two fingerprints within the distance
always do, because that many bits cannot touch every part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.cells import attach, comparison_cells, local_components, whole_cells
from readerpulse.llm.components import connected_components

BITS = 64
#: Rows of a tile in a crowded bucket, and of the smaller tiles that are compared at once.
TILE_ROWS, BLOCK_ROWS = 2048, 512


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased text over shingles of `words` words; 0 without words. A-Z only are lower-cased."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    spans = max(len(tokens) - words + 1, 1)
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, spans, 1 << 16):
        stop = min(start + (1 << 16), spans)
        shingles = map(b" ".join, (tokens[i : i + words] for i in range(start, stop)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8", count=stop - start)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > spans, bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, text: str = "text", words: int = 3, seed: int = 42) -> DataFrame:
    """Add the column `simhash` (long). A null text has no words, so it gets 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words, seed) for t in texts], pa.int64())

    return documents.withColumn("simhash", simhash(F.col(text)))


def fingerprint_hex(simhash: Column | str) -> Column:
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(simhash)), 16, "0")


def near_duplicate_groups(documents: DataFrame, distance: int = 3, words: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, `simhash`, and `component_id`, the smallest id reachable
    through fingerprints that differ in at most `distance` bits (its own group included).

    Repeated ids give repeated rows. A row without an id belongs to the group of
    its fingerprint, and gets no `component_id` if no row there has an id.
    """
    marked = with_fingerprints(documents.select(id_column, text), text, words).select(id_column, "simhash").checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min(id_column).alias("first_id")).checkpoint()
    groups = connected_components(linked_fingerprints(distinct.where("first_id is not null"), distance))
    grouped = attach(distinct, groups.withColumnRenamed("node", "first_id"), "first_id")
    labels = grouped.select("simhash", F.coalesce("component", "first_id").alias("component_id"))
    return attach(marked, labels, "simhash").select(id_column, "simhash", "component_id")


def linked_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (`a`, `b`) between the `first_id` of fingerprints within `distance` bits: enough to connect each group, not every pair."""
    edges = np.linspace(0, BITS, distance + 2).astype(int)
    parts = [
        F.struct(F.lit(i).alias("part"), F.shiftrightunsigned("simhash", int(low)).bitwiseAND(F.lit((1 << int(high - low)) - 1)).alias("bits"))
        for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))
    ]
    spread = fingerprints.select("simhash", "first_id", F.explode(F.array(*parts)).alias("key"))
    rows = spread.select("simhash", "first_id", F.xxhash64("key.part", "key.bits").alias("bucket"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_cells(batches):
            prints, ids = table["simhash"].to_numpy().view(np.uint64), table["first_id"].to_numpy()
            cells = [slice(starts[at], starts[at + 1]) for at in np.flatnonzero(np.diff(starts) > 1)]
            if found := [connect(prints[cell], ids[cell], distance) for cell in cells]:
                linked, to = map(np.concatenate, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(linked), pa.array(to)], names=["a", "b"])

    return comparison_cells(rows, "simhash", TILE_ROWS).mapInArrow(compare, "a long, b long")


def connect(prints: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each row to the first row of its group, for rows whose fingerprints differ in at most `distance` bits."""
    set_bits = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(set_bits, kind="stable")
    prints, set_bits, ids = prints[order], set_bits[order], ids[order]
    found = []
    for i in range(0, len(prints), BLOCK_ROWS):
        most = set_bits[min(i + BLOCK_ROWS, len(prints)) - 1] + distance
        for j in range(i, len(prints), BLOCK_ROWS):
            if set_bits[j] > most:
                break
            near = np.bitwise_count(prints[i : i + BLOCK_ROWS, None] ^ prints[None, j : j + BLOCK_ROWS]) <= distance
            left, right = np.nonzero(near)
            found.append(np.stack([left + i, right + j])[:, left + i < right + j])
    left, right = np.concatenate(found, axis=1)
    if not len(left):
        return ids[:0], ids[:0]
    labels = local_components(len(prints), left, right)
    moved = np.flatnonzero(labels != np.arange(len(prints)))
    return ids[moved], ids[labels[moved]]
