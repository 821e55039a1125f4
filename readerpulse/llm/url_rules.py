"""Allow and block rules for urls, matched by sorted sweeps.

A rule names a host and a path and fits all subdomains. With its labels reversed
(`com.example.www.`), a host stands right after every host that it belongs to, so
the hosts that a rule fits form an interval, and so do the paths that start with
the rule's. Intervals are nested or apart. A sweep over sorted rules and rows
carries the stack of rules opened last, and each row keeps those still open.

The first sweep finds, for each host once, the rule hosts it lies in; the second
finds the innermost rule for the path of each url under these. The longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from readerpulse.llm.cells import attach

#: Rows that one sweep takes under one key, or as many as the key has rules; more are dealt out over several sweeps.
SWEEP_ROWS = 500
RULE_SCHEMA = "verdict string, host string, path string"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table of (verdict, host, path)."""
    return spark.createDataFrame(list(rules), RULE_SCHEMA)


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty for null or without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty for null or without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host, last one first, each with a dot behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def nested(rules: DataFrame) -> DataFrame:
    """Rules (`key`, `at`, `rule`; one for each key and place) with the `stack` open at their place: those they lie within, outermost first, and themselves."""
    starts = F.transform(F.sequence(F.lit(0), F.length("at")), lambda n: F.substring("at", F.lit(1), n))
    within = rules.select("key", "at", F.explode(starts).alias("outer"))
    outer = rules.select("key", F.col("at").alias("outer"), "rule")
    entry = F.struct(F.length("outer").alias("length"), F.col("outer").alias("at"), "rule")
    return within.join(outer, ["key", "outer"]).groupBy("key", "at").agg(F.array_sort(F.collect_list(entry)).alias("stack"))


def swept(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """For `rows` (`key`, `at`, `target`), the rules of the same key `open` at their place, outermost first. Rows under keys without rules are left out."""
    opened = nested(rules).checkpoint()
    lookups = opened.groupBy("key").agg(F.count("*").alias("rules")).join(rows.groupBy("key").agg(F.count("*").alias("rows")), "key")
    sweeps = lookups.select("key", F.ceil(F.col("rows") / F.greatest("rules", F.lit(SWEEP_ROWS))).cast("int").alias("sweeps")).checkpoint()
    dealt = attach(rows, sweeps, "key").where("sweeps is not null")
    dealt = dealt.select("key", F.pmod(F.xxhash64("target"), "sweeps").cast("int").alias("sweep"), "at", "target")
    openings = opened.join(sweeps, "key").select("key", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)).alias("sweep"), "at", "stack")

    # Null targets, which are the rules, sort before the rows at the same place.
    line = W.partitionBy("key", "sweep").orderBy("at", "target").rowsBetween(W.unboundedPreceding, W.currentRow)
    # Without this, the sweeps of a key would all stay in the task that holds it.
    together = dealt.unionByName(openings, allowMissingColumns=True).repartition("key", "sweep")
    passed = together.withColumn("stack", F.last("stack", ignorenulls=True).over(line)).where("target is not null")
    return passed.select("target", F.filter("stack", lambda r: F.startswith("at", r["at"])).alias("open")).where(F.size("open") > 0)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` (host and path of the longest rule that fits, else null) and `verdict`.

    Of equally long rules the one with the longer host decides, and of two rules
    for the same host and path, `block`. Urls that no rule fits get the `default`
    verdict. Columns of these names are replaced. Select the columns to keep
    beforehand: all of them are shuffled.
    """
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict", "target")
    pages = pages.withColumn("target", F.struct("host", "path"))
    lower = F.translate("host", ascii_uppercase, ascii_lowercase)
    own = rules.where("host is not null and path is not null").groupBy(lower.alias("host"), "path").agg(F.max("verdict").alias("verdict"))

    def by_last_label(hosts: DataFrame, *more: Column) -> DataFrame:
        return hosts.select(F.substring_index(host_key(F.col("host")), ".", 1).alias("key"), host_key(F.col("host")).alias("at"), *more)

    targets = pages.select("target").distinct().checkpoint()
    hosts = by_last_label(targets.select("target.host").distinct(), F.col("host").alias("target"))
    within = swept(hosts, by_last_label(own.select("host").distinct(), F.col("host").alias("rule"))).withColumnRenamed("target", "host")
    urls = attach(targets.withColumn("host", F.col("target.host")), within, "host").select(F.explode("open.rule").alias("key"), F.col("target.path").alias("at"), "target")

    found = swept(urls, own.select(F.col("host").alias("key"), F.col("path").alias("at"), F.struct("host", "path", "verdict").alias("rule")))
    found = found.select("target", F.element_at("open", -1)["rule"].alias("r")).select("target", "r.*")
    longest = F.struct((F.length("host") + F.length("path")).alias("n"), F.length("host").alias("m"), F.concat("host", "path").alias("rule"), "verdict")
    best = found.groupBy("target").agg(F.max(longest).alias("best"))
    judged = attach(pages, best, "target").withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
    return judged.drop("best", "target")
