"""Runs against a search of all periods, on small made-up texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readerpulse.llm import periodic_runs
from readerpulse.llm.session import prepare


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(12, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def agreed(words, tile_words):
    """Runs of one text from the fragments of its tiles."""
    parts, found = {}, {}
    for _, *fragments in periodic_runs.agreements([np.array(words, dtype=np.int64)], tile_words):
        for q, a, b in np.transpose(fragments).tolist():
            parts.setdefault(q, set()).update(range(a, b))
    for q in sorted(parts):
        for a in sorted(parts[q]):
            if a - 1 not in parts[q]:
                b = a
                while b in parts[q]:
                    b += 1
                if b - a + q >= max(12, 2 * q):
                    found.setdefault((a, b - a + q), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up(seed):
    pick = random.Random(seed)
    words = [pick.randrange(3) for _ in range(pick.randrange(40))]
    for _ in range(pick.randrange(5)):
        part = [pick.randrange(pick.choice([2, 50])) for _ in range(pick.randrange(1, 40))]
        words += (part * pick.randrange(1, 9))[: pick.randrange(1, 200)]
    return words


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**9), st.sampled_from([1, 5, 16, 1000]))
def test_tiles_find_every_run(seed, tile_words):
    words = made_up(seed)
    assert agreed(words, tile_words) == plain_runs(words)


@pytest.fixture(scope="module")
def rows():
    loop = "one two three " * 9
    texts = [None, "", " \n", "a " * 12, "a " * 11, loop, loop, f"x y {loop}\x1cz {loop}", "a b " * 10 + "a c " * 10]
    return list(enumerate(texts)) + [(5, loop), (None, loop), (None, loop), (None, None), (3, "other words, same id")]


def test_runs_and_collapsed_texts(spark, rows):
    prepare(spark)
    given_rows = spark.createDataFrame([(i, t, -1, "mine") for i, t in rows], "doc_id long, text string, runs int, period string")
    out = periodic_runs.with_runs(given_rows).withColumn("short", periodic_runs.collapsed("text", "runs")).collect()
    assert len(out) == len(rows) and {r.period for r in out} == {"mine"}
    assert sorted((str(r.doc_id), str(r.text)) for r in out) == sorted((str(i), str(t)) for i, t in rows)
    for r in out:
        words = (r.text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == sorted(runs, key=lambda x: (x[0], x[2]))
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.short.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_text_and_empty_table(spark):
    prepare(spark)
    long = " ".join(f"w{i % 70_000}" for i in range(300_000))
    documents = spark.createDataFrame([(1, long)], "doc_id long, text string")
    assert [tuple(x) for x in periodic_runs.with_runs(documents).first().runs] == [(0, 300_000, 70_000)]
    assert periodic_runs.with_runs(documents.limit(0)).count() == 0
