"""Running totals over the elements of an array column, in time that hardly outgrows its length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def bind(value: Column, function: Callable[[Column], Column]) -> Column:
    """`function(value)` with the value computed once, however often the function uses it."""
    return F.transform(F.array(value), function)[0]


def in_blocks(values: Column) -> Column:
    """The array as an array of arrays of up to `BLOCK` elements; an empty one has no blocks."""

    def cut(known: Column) -> Column:
        count = F.ceil(F.size(known) / BLOCK).cast("int")
        return F.transform(F.array_repeat(F.lit(0), count), lambda _, number: F.slice(known, number * BLOCK + 1, BLOCK))

    return bind(values, cut)


def _fold(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every step copies the results so far, so this is for short arrays."""
    return F.aggregate(values, F.array().cast("array<int>"), lambda done, v: F.concat(done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), v), v))))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, such as running sums.

    `combine` must be associative, and null or its second argument where the first is
    null. Blocks are totalled on their own, then their totals, and then both are put together.
    """

    def joined(blocks: Column) -> Column:
        totals = F.concat(F.array(F.lit(None).cast("int")), _fold(F.transform(blocks, lambda b: F.element_at(b, -1)), combine))
        # One total too many: the last one stands for all blocks, and meets none.
        return F.flatten(F.zip_with(blocks, totals, lambda block, before: F.transform(F.coalesce(block, F.array().cast("array<int>")), lambda v: F.coalesce(combine(before, v), v))))

    return bind(F.transform(in_blocks(values), lambda block: _fold(block, combine)), joined)
