"""Collocations against a plain count, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from readerpulse.llm import collocations as c
from readerpulse.llm.session import prepare


def plain(rows, least, top, absorbed=100):
    f, n, out = Counter(), Counter(), []
    for grp, text in rows:
        grp = "und" if grp is None else grp
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[grp] += len(words)
            f.update((grp, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {p for p in f if len(p) > 2 and f[p] >= least}
    for grp, *words in candidates:
        a = f[grp, *words]
        if any(q[0] == grp and len(q) > len(words) + 1 and 100 * f[q] >= absorbed * a and any(list(q[i : i + len(words)]) == words for i in range(1, len(q))) for q in candidates):
            continue
        score, k = min((1000 * a * n[grp] // (f[grp, *words[:k]] * f[grp, *words[k:]]), k) for k in range(1, len(words)))
        out.append((grp, -score, -a, " ".join(words).encode(), f[grp, *words[:k]], f[grp, *words[k:]], n[grp]))
    out.sort()
    ranked = []
    for grp in sorted({o[0] for o in out}):
        own = [o for o in out if o[0] == grp][:top]
        ranked += [(grp, i, o[3].decode(), -o[2], o[4], o[5], o[6], -o[1]) for i, o in enumerate(own, 1)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["New", "york", "new", "a", "b", "é中", "x\x00y", "a\x02", "a\x1c", "c d", "\x08", "A\x07"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(pick.randrange(80))) for _ in range(150)]
    texts += ["the old stone bridge over there"] * 9 + [None, "", " \n ", "?"]
    return [(pick.choice(["en", "de", None, "und", ""]), t) for t in texts]


@pytest.mark.parametrize(("chunk_words", "chunk_windows", "top", "absorbed"), [(1 << 20, 200_000, 2000, 100), (7, 3, 10, 100), (64, 50, 2000, 60)])
def test_equal_a_plain_count(spark, rows, monkeypatch, chunk_words, chunk_windows, top, absorbed):
    prepare(spark)
    given = spark.createDataFrame([(g, t, "x") for g, t in rows], "lang string, text string, phrase string").repartition(3)

    def small(function):
        """Small chunks in the workers too."""
        def run(batches, *rest):
            c.CHUNK_WORDS, c.CHUNK_WINDOWS = chunk_words, chunk_windows
            return function(batches, *rest)
        return run

    monkeypatch.setattr(c, "_windows", small(c._windows))
    monkeypatch.setattr(c, "_frequent", small(c._frequent))
    counts = c.phrase_counts(given, least=5).cache()
    found = [tuple(r) for r in c.collocations(counts, top, absorbed).orderBy("grp", "rank").collect()]
    assert found == plain(rows, 5, top, absorbed) and len(found) > 20


def test_products_beyond_64_bits(spark):
    million, many = 10**6, 9 * 10**15
    counts = spark.createDataFrame([("g", None, many), ("g", "a", 7 * million), ("g", "b", 3 * million), ("g", "a b", million)], "grp string, phrase string, f long")
    assert c.collocations(counts, 5).first().score == 1000 * million * many // (21 * million**2)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert c.collocations(c.phrase_counts(empty, 1), 5).count() == 0
