"""Secrets in text: known shapes, and strings that look random.

Known shapes are patterns (`SHAPES`). Beside them, any long run of token
characters is a candidate: a window slides over it, the count of each character
is kept up to date as one enters and one leaves, and the run is reported where
the Shannon entropy of a window reaches the limit of its character class.
Windows that touch an allow-listed string, such as a plain alphabet, or an ordinary
word or number between separators do not count.

All steps are column expressions on single rows: nothing is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.arrays import bind, in_blocks, running


@dataclass(frozen=True)
class Shape:
    """Matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


SHAPES = (
    Shape("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Shape("access", r"AKIA[A-Z0-9]{14,}"),
    Shape("hex", r"[0-9a-f]{16,}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """A candidate belongs to the first class that holds all its characters; `limit` is in bits per character."""

    characters: str
    limit: float


DIGITS, SMALL, CAPITAL = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass(DIGITS + "abcdefABCDEF", 3.0),
    CharacterClass(DIGITS + SMALL + CAPITAL + "+/_=-", 3.8),
)
WINDOW = 20
#: Candidates hold a digit and a letter, so long words of a language are none.
RANDOM = Shape(
    "random",
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{" + str(WINDOW) + ",}",
)
#: These, in either case, are no part of a secret. What stands beside them may be one.
ALLOWED = ("0123456789", "abcdefghij", "example", "placeholder", "xxxxxxxx")
#: Words, names and numbers between separators, as in paths and model names: `python3`, `MyParser`, `2024`, `72B`.
ORDINARY = r"(?<![A-Za-z0-9+])(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]{0,4}|[A-Za-z][0-9]{0,4}|[0-9]{1,8}|[0-9]{1,4}[A-Za-z]{1,3})(?![A-Za-z0-9+])"
KINDS = tuple(s.kind for s in (*SHAPES, RANDOM))
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"
MASK = "[secret]"


def spans_of(text: Column, shape: Shape) -> Column:
    """The non-overlapping matches of a shape, as structs of `SPANS`: code points, end exclusive.

    Splitting by the same pattern gives the text between matches, so a match
    ends at the summed length of all pieces up to it.
    """
    pattern = F.lit(shape.pattern)
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, shape.pattern, -1)
    pieces = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda match, gap: F.struct(match.alias("found"), (F.length(gap) + F.length(match)).alias("length")))

    def spans(known: Column) -> Column:
        return F.zip_with(known, running(F.transform(known, lambda p: p["length"]), lambda a, b: a + b), lambda p, end: F.struct(
            (end - F.length(p["found"])).alias("start"), F.lit(KINDS.index(shape.kind)).alias("rank"), end.alias("end"), F.lit(shape.kind).alias("kind"), p["found"].alias("found")))

    matches = bind(pieces, spans)
    if shape.group:
        matches = F.filter(matches, lambda s: F.length(F.regexp_extract(s["found"], shape.pattern, shape.group)) >= shape.least)
    return F.when(F.regexp_like(text, pattern), matches).otherwise(F.array().cast(SPANS))


def highest_entropy(candidate: Column, characters: str) -> Column:
    """The highest Shannon entropy of any window of `WINDOW` characters, all of them in `characters`.

    With n(c) the count of a character, a window's entropy is
    log2(WINDOW) - sum(n(c) * log2(n(c))) / WINDOW. Only the terms of the
    entering and the leaving character change from one window to the next.
    """
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)))
    places = F.transform(F.split(candidate, ""), lambda c: F.position(c, F.lit(characters)))
    # What leaves the window: nothing at first, and -1 marks the first full window.
    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW - 1), F.array(F.lit(-1)), places)
    steps = F.zip_with(places, F.slice(leaving, 1, F.size(places)), lambda i, o: F.struct(i.alias("enters"), o.alias("leaves")))
    empty = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))

    def slide(window: Column, step: Column) -> Column:
        same = (step["enters"] == step["leaves"]).cast("int")
        gone, had = F.get(window["counts"], step["leaves"] - 1), F.get(window["counts"], step["enters"] - 1) - same
        less = F.when(step["leaves"] > 0, F.get(terms, gone - 1) - F.get(terms, gone)).otherwise(0.0)
        total = window["sum"] + less + F.get(terms, had + 1) - F.get(terms, had)
        counts = F.transform(window["counts"], lambda n, i: n + (i + 1 == step["enters"]).cast("int") - (i + 1 == step["leaves"]).cast("int"))
        entropy = F.when(step["leaves"] != 0, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(window["best"], entropy).alias("best"))

    return F.aggregate(steps, empty, slide, lambda window: window["best"])


def looks_random(candidate: Column) -> Column:
    """Whether a candidate reaches the entropy limit of its class in a window free of allow-listed strings."""

    def verdict(part: Column) -> Column:
        reached = F.lit(False)
        for cls in reversed(CLASSES):
            within = F.translate(candidate, cls.characters, "") == ""
            reached = F.when(within, highest_entropy(part, cls.characters) >= cls.limit).otherwise(reached)
        return F.regexp_like(part, F.lit(RANDOM.pattern)) & reached

    # What stands between allow-listed strings is judged like a candidate of its own.
    return F.exists(F.split(candidate, f"(?i:{'|'.join(ALLOWED)})|{ORDINARY}", -1), verdict)


def scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `secrets`: all spans found in the text, by start and then in the order of `KINDS`.

    A null text has none, and repeated rows have the same. Spans of different kinds
    may overlap. A column named `secrets` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    known = [spans_of(whole, shape) for shape in SHAPES]
    candidates = F.filter(spans_of(whole, RANDOM), lambda s: looks_random(s["found"]))
    return documents.withColumn("secrets", F.array_sort(F.concat(*known, candidates)))


def masked(text: Column, secrets: Column) -> Column:
    """The text with each stretch of secrets replaced by `MASK`."""

    def cut(reach: Column) -> Column:
        """`reach` holds how far each span and those before it go. A span that begins within that belongs to the same stretch."""
        before = F.concat(F.array(F.lit(0)), reach)
        gaps = F.zip_with(secrets, F.slice(before, 1, F.size(secrets)), lambda s, at: F.struct(at.alias("from"), s["start"].alias("to")))
        parts = F.transform(in_blocks(F.filter(gaps, lambda g: g["from"] <= g["to"])), masked_block)
        return F.concat(F.array_join(parts, ""), F.substring(text, F.element_at(reach, -1) + 1, F.length(text)))

    def masked_block(gaps: Column) -> Column:
        # Finding a place in a long text takes time, so a block's part of it is cut out first.
        first = gaps[0]["from"]
        return bind(F.substring(text, first + 1, F.element_at(gaps, -1)["to"] - first), lambda part: F.array_join(
            F.transform(gaps, lambda g: F.concat(F.substring(part, g["from"] - first + 1, g["to"] - g["from"]), F.lit(MASK))), ""))

    return F.when(F.size(secrets) > 0, bind(running(F.transform(secrets, lambda s: s["end"]), F.greatest), cut)).otherwise(text)
