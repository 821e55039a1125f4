"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the shares, 0 makes all sources equal. No source is repeated
more often than allowed: its weight ends there, whatever the others do. The
exponent is found by bisection, so that these weights reach a target entropy.

The weights are then realised in blocks. Each source's documents are dealt into
blocks, every pass over the source takes them in an order of its own, and the
last pass ends where the source's token budget does. A document learns how often
it appears from its block's row in a small table, so texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Blocks over all sources together, dealt out by token share; each source has one at least.
BLOCKS = 4096
#: Tables of blocks up to this many rows are broadcast.
BROADCAST_ROWS = 200_000
BISECTIONS = 50


def bisected(low: float, high: float, too_low) -> Column:
    """The point between `low` and `high` where `too_low`, given a column, turns from true to false."""
    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        return F.when(too_low(middle), F.struct(middle.alias("low"), range_["high"].alias("high"))).otherwise(F.struct(range_["low"].alias("low"), middle.alias("high")))

    start = F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, halve, lambda range_: range_["high"])


def entropy(amounts: Column) -> Column:
    """Entropy, in nats, of amounts once they are normalised."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("logs"))
    return F.aggregate(
        amounts,
        start,
        lambda done, x: F.struct((done["sum"] + x).alias("sum"), (done["logs"] + F.when(x > 0, x * F.log(x)).otherwise(0.0)).alias("logs")),
        lambda done: F.log(done["sum"]) - done["logs"] / done["sum"],
    )


def level(shares: Column, exponent: Column, max_passes: float, wanted: float | Column) -> Column:
    """The factor on shares raised to `exponent` at which they add up to `wanted`, none growing beyond `max_passes` times.

    `shares` ascend, so those that reach the limit come first: each takes its part
    out of what the others have to fill.
    """
    start = F.struct(F.lit(wanted).cast("double").alias("left"), F.aggregate(shares, F.lit(0.0), lambda done, p: done + F.pow(p, exponent)).alias("raised"))

    def take_out(rest: Column, p: Column) -> Column:
        full = (rest["left"] * F.pow(p, exponent - 1) > max_passes * rest["raised"]) & (rest["raised"] > F.pow(p, exponent))
        return F.when(full, F.struct((rest["left"] - max_passes * p).alias("left"), (rest["raised"] - F.pow(p, exponent)).alias("raised"))).otherwise(rest)

    return F.aggregate(shares, start, take_out, lambda rest: rest["left"] / rest["raised"])


def source_weights(tokens: DataFrame, evenness: float, max_passes: float, budget: int | None = None) -> DataFrame:
    """Add `exponent`, `weight` and `budget` (tokens to take) to a table of `source` and `tokens`, one row per source.

    `evenness` is the least entropy wanted, as a part of the highest possible, which
    is that of equal sources; shares that are even enough stay. `max_passes` limits how often a source is read, and wins
    over the target: a source that reaches it stays there, while the others go on. Without a total `budget`, it is the
    smallest that takes every document at least once. With one that cannot be met within `max_passes`,
    shares are kept as they are. Sources without tokens get no weight.
    """
    everything = W.partitionBy()
    known = tokens.where(F.col("tokens") > 0).withColumn("share", F.col("tokens") / F.sum("tokens").over(everything))
    totals = known.agg(F.array_sort(F.collect_list("share")).alias("shares"), F.max("share").alias("most"), F.sum("tokens").alias("total"))
    most_passes = max(max_passes, 1.0) if budget is None else max_passes

    def factor(exponent: Column) -> Column:
        """Without a budget, the largest source is read once."""
        return F.pow("most", 1 - exponent) if budget is None else level(F.col("shares"), exponent, most_passes, budget / F.col("total"))

    def taken(share: Column, exponent: Column, by: Column) -> Column:
        """Tokens to take from a source, as a part of all there are."""
        return F.least(by * F.pow(share, exponent), most_passes * share)

    def mixed(exponent: Column) -> Column:
        """Entropy of the mix. The factor is computed once, as the single element of an array."""
        return F.transform(F.array(factor(exponent)), lambda by: entropy(F.transform("shares", lambda p: taken(p, exponent, by))))[0]

    target = F.log(F.size("shares").cast("double")) * evenness
    keep = entropy(F.col("shares")) >= target
    if budget is not None:
        keep |= F.lit(budget) > most_passes * F.col("total")
    exponent = F.when(keep, F.lit(1.0)).otherwise(bisected(0.0, 1.0, lambda a: mixed(a) > target))
    found = totals.where("total > 0").select("*", exponent.alias("exponent")).select("exponent", factor(F.col("exponent")).alias("factor")).first()
    if found is None:
        return known.selectExpr("source", "tokens", "1D exponent", "1D weight", "tokens budget")
    part = taken(F.col("share"), F.lit(found.exponent), F.lit(found.factor)) if found.exponent < 1 else F.col("share")
    weighted = known.withColumn("exponent", F.lit(found.exponent)).withColumn("part", part).withColumn("weight", F.col("part") / F.sum("part").over(everything))
    if budget is None:
        due = F.greatest("tokens", F.round(F.col("part") / F.col("share") * F.col("tokens")).cast("long"))
    else:
        due = F.round(F.col("weight") * budget).cast("long")
    return weighted.select("source", "tokens", "exponent", "weight", due.alias("budget"))


def mix(documents: DataFrame, evenness: float, max_passes: float, budget: int | None = None, seed: int = 0, id_column: str = "doc_id", source: str = "source", text: str = "text", tokens: Column | None = None) -> DataFrame:
    """The documents of the mix, once per pass in which they appear, with `pass` (from 0), `block_order` and `order`.

    Sorted by these three columns the mix reads in blocks of all sources in turn.
    `tokens` is the number of tokens of a document. Without it, UTF-8 bytes of the text stand in
    for tokens, in all amounts: unlike words, they also measure languages written without spaces.

    See `source_weights` for the weights. Null and empty sources are one source; a
    source without tokens is taken once. The document at which a budget ends is taken
    whole, with any other row of the same id. Columns of these names are replaced.
    """
    documents = documents.drop("pass", "block_order", "order")
    origin, dealt = F.coalesce(F.col(source), F.lit("")).alias("_source"), F.xxhash64(id_column, F.lit(seed)).alias("_dealt")
    amount = F.octet_length(text) if tokens is None else tokens
    slim = documents.select(origin, dealt, F.coalesce(amount, F.lit(0)).cast("long").alias("_tokens")).checkpoint()
    amounts = slim.groupBy(F.col("_source").alias("source")).agg(F.sum("_tokens").alias("tokens"))
    weights = source_weights(amounts, evenness, max_passes, budget)
    share = F.col("tokens") / F.sum("tokens").over(W.partitionBy())
    sources = weights.select(
        F.col("source").alias("_source"),
        F.greatest(F.lit(1), F.ceil(share * BLOCKS)).cast("int").alias("_blocks"),
        F.expr("budget div tokens").alias("_whole"),
        (F.col("budget") % F.col("tokens")).alias("_rest"),
    ).checkpoint()
    # There are at least as many blocks as sources, so one check covers both tables.
    rows = sources.agg(F.sum("_blocks")).first()[0] or 0
    lookup = F.broadcast if rows <= BROADCAST_ROWS else (lambda table: table)
    block = F.pmod("_dealt", "_blocks").cast("int").alias("_block")
    blocks = _block_passes(slim.join(lookup(sources), "_source").select("*", block)).checkpoint()

    placed = documents.select("*", origin, dealt).join(lookup(sources.select("_source", "_blocks")), "_source", "left").select("*", block)
    known = placed.join(lookup(blocks), ["_source", "_block"], "left")
    in_last = (_order(F.col("_whole")) <= F.col("_until")).cast("int")
    times = F.coalesce(F.col("_whole") + F.coalesce(in_last, F.lit(0)), F.lit(1))
    passes = F.when(times > 0, F.sequence(F.lit(0).cast("long"), times - 1))
    taken = known.withColumn("pass", F.explode(passes))
    ordered = taken.withColumns({"block_order": F.xxhash64("_source", "_block", "pass"), "order": _order(F.col("pass"))})
    return ordered.select(*documents.columns, F.col("pass").cast("int").alias("pass"), "block_order", "order")


def _order(number: Column) -> Column:
    """Where a document stands within its block in the given pass."""
    return F.xxhash64("_dealt", number)


def _block_passes(rows: DataFrame) -> DataFrame:
    """Per block, `_whole`: the full passes over its source, and `_until`: the last place its documents take in the pass after those (null: none)."""
    key = ["_source", "_block"]
    sums = rows.groupBy(*key, "_whole", "_rest").agg(F.sum("_tokens").alias("_in_block"))
    line = W.partitionBy("_source").orderBy(F.xxhash64("_source", "_block", "_whole"), "_block").rowsBetween(W.unboundedPreceding, W.currentRow)
    left = (F.col("_rest") - F.sum("_in_block").over(line) + F.col("_in_block")).alias("_left")
    sums = sums.select(*key, "_whole", "_in_block", left).checkpoint()
    whole = F.when(F.col("_left") >= F.col("_in_block"), F.lit((1 << 63) - 1))

    # At most one block of each source is cut, at the place where its share of the budget is used up.
    cut = sums.where("_left > 0 and _left < _in_block").select(*key, "_left")
    within = W.partitionBy(*key).orderBy("_place").rangeBetween(W.unboundedPreceding, W.currentRow)
    places = rows.join(cut, key).withColumn("_place", _order(F.col("_whole")))
    before = F.sum("_tokens").over(within) - F.col("_tokens")
    ends = places.withColumn("_before", before).where("_before < _left").groupBy(*key).agg(F.max("_place").alias("_end"))
    return sums.join(ends, key, "left").select(*key, "_whole", F.coalesce(whole, "_end").alias("_until"))
