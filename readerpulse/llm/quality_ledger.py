"""Quality rules as a ledger of failure bits.

`measure` counts what the rules need, once per document. `ledger` evaluates
every rule on the counts and stores one failure bit per rule beside them. A
policy is a versioned set of rules, held as a bit mask, so that a new policy, or
the question what a rule costs, needs the stored bits only and never the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations")


@dataclass(frozen=True)
class Rule:
    """A rule fails a document where `fails`, an SQL condition on the measures, is true. `bit` never changes."""

    bit: int
    name: str
    fails: str


#: Conditions multiply instead of dividing, so a text without words needs no special case.
RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "capitals", "2 * n_capitals > word_chars"),
    Rule(5, "exclamations", "2 * n_exclamations > n_words"),
)
#: Rules in force, by policy version. Versions are added, never edited.
POLICIES = {
    "length-and-repetition": ("few_words", "repeated_passages"),
    "general-text": ("few_words", "repeated_passages", "symbols", "repeated_lines", "capitals", "exclamations"),
}


def count_text(text: bytes, n_chars: int) -> tuple[int, ...]:
    """The measures of one UTF-8 text of `n_chars` characters. Words are split at ASCII white space only."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        n_chars - _count(text, SPACES),
        _count(text, SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        _count(text, CAPITALS),
        text.count(b"!"),
    )


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: Sequence[bytes], window: int = 3) -> int:
    """Words that lie in a run of `window` words which the text holds more than once."""
    n = len(words)
    spans = n - window + 1
    if spans < 2:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, range(n)), dtype=np.int64, count=n)
    runs, values = ids[:spans], n
    for k in range(1, window):
        if values > (1 << 62) // n:
            runs, values = np.unique(runs, return_inverse=True)[1], spans
        runs, values = runs * n + ids[k : k + spans], values * n
    ordered = np.sort(runs)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    covered = np.zeros(n, dtype=bool)
    starts = np.flatnonzero(np.isin(runs, again))
    for k in range(window):
        covered[starts + k] = True
    return int(covered.sum())


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add one long column per measure; a null text counts as empty. Columns of the same names are replaced."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def counts(texts: pa.Array, chars: pa.Array) -> pa.Array:
        rows = [count_text(t.as_buffer().to_pybytes() if t.is_valid else b"", n) for t, n in zip(texts, chars.to_pylist(), strict=True)]
        columns = np.array(rows, dtype=np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    counted = documents.drop(*MEASURES).withColumn("_measures", counts(F.col(text), F.coalesce(F.length(text), F.lit(0))))
    return counted.select(*[c for c in counted.columns if c != "_measures"], "_measures.*")


def ledger(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add the measures and `failed_rules`, whose bit b is set where the rule with bit b fails the document."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(documents, text).withColumn("failed_rules", failed)


def mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bit mask of the named rules."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in names)


def passes(policy: str, failed_rules: Column | str = "failed_rules") -> Column:
    """Whether a ledger row breaks no rule of the policy."""
    failed = F.col(failed_rules) if isinstance(failed_rules, str) else failed_rules
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(entries: DataFrame, policy: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents it fails, and documents that would be kept without it.

    Ledger rows are first counted by their bits, of which there are few
    combinations, so the size of the ledger matters to that one aggregate only.
    """
    within = mask(POLICIES[policy], rules)
    counted = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(within)).alias("bits")).agg(F.count("*").alias("documents"))
    named = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in rules if r.name in POLICIES[policy]]
    failing = counted.withColumn("r", F.explode(F.array(*named))).where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    only = F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)
    return failing.groupBy("r.rule").agg(F.sum("documents").alias("failed"), F.sum(only).alias("failed_alone"))
