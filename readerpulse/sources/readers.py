"""Readers for the raw input tables.

Each table lives at `{root}/{name}.parquet` (a file or a folder of files,
optionally partitioned by its date column). Readers check the stored schema
against the declared one and then read with the declared schema, so column
pruning and date predicates reach the Parquet scan (partition pruning when
the folder is partitioned, row-group statistics otherwise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerpulse.functions.columns import lit_date
from readerpulse.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType, name: str = "") -> DataFrame:
    """Read Parquet at `path` with `schema`, failing on a mismatch.

    Only the footer is consulted for the check; no data is scanned.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, name or path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_declared(spark, table_path(root, name), SCHEMAS[name], name)


def between_dates(df: DataFrame, column: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Keep rows with `column` in [lo, hi]; literal bounds so the scan prunes."""
    c = F.col(column)
    return df.where((c >= lit_date(lo)) & (c <= lit_date(hi)))


def read_hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hits")


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_days")


def read_web_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_articles")


def read_tablet_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tablet_articles")
