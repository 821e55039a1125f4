"""From raw documents to token ids: filter, deduplicate, mask secrets, mix sources, encode.

`STAGES` lists the steps in order. Each takes the session, the documents that
the step before it left, and the folder of the input tables; all but the last
return documents with unchanged columns. `run` applies them and writes each
result to shared storage. Given the same store again, a run that was stopped
goes on after its last finished step.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm import byte_bpe, mixing, quality_ledger, secret_scan, simhash
from readerpulse.llm.cells import attach
from readerpulse.llm.jobs import EVENNESS, MAX_PASSES, POLICY, rank_file
from readerpulse.llm.session import prepare
from readerpulse.sources.versions import Files


#: The columns that stages read and change. All others pass through as they are.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def leaves_other_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Pack all other columns into one while the stage runs, so that none is taken for a column of its own."""

    @wraps(stage)
    def apply(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
        others = [c for c in documents.columns if c not in COLUMNS]
        if not others:
            return stage(spark, documents, folder)
        packed = documents.select(*COLUMNS, F.struct(*[F.col(f"`{c}`") for c in others]).alias("_others"))
        return stage(spark, packed, folder).select(*[F.col("_others")[c].alias(c) if c in others else c for c in documents.columns])

    return apply


@leaves_other_columns
def keep_good_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a rule of the quality policy; those without text do."""
    prepare(spark)
    return quality_ledger.ledger(documents).where(quality_ledger.passes(POLICY)).select(*documents.columns)


@leaves_other_columns
def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once. Documents without an id stay."""
    prepare(spark)
    groups = simhash.near_duplicate_groups(documents, distance=3, words=3)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_rows")).checkpoint()
    kept = attach(documents, first, "doc_id").where("_rows is not null or doc_id is null")
    if first.where("_rows > 1").isEmpty():
        return kept.select(*documents.columns)
    repeated = kept.where("_rows > 1").dropDuplicates(["doc_id"])
    return kept.where("_rows = 1 or doc_id is null").unionByName(repeated).select(*documents.columns)


@leaves_other_columns
def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts. All documents stay."""
    masked = secret_scan.scan(documents).withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


@leaves_other_columns
def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Even out the sources: every document stays, and those of small sources may appear again."""
    prepare(spark)
    return mixing.mix(documents, EVENNESS, MAX_PASSES).select(*documents.columns)


def encode_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids per document, and whether decoding them gives back the text."""
    prepare(spark)
    model = byte_bpe.build_model(byte_bpe.read_ranks(rank_file()))
    encoded = documents.withColumn("token_ids", byte_bpe.encoded("text", model))
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    restored = (byte_bpe.decoded("token_ids", model) == text).alias("restored")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), restored, "token_ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Apply all stages to `documents` in the folder.

    Results of the steps are left in `store`, a folder for this input alone, and
    those found there are used again. Without one, they go to a new folder below
    the checkpoint folder. Delete the store when the tokens are no longer needed.
    """
    store = store or f"{prepare(spark).sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    files = Files(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        # A step that was stopped has no such file. Its folder is left alone, and the step gets a new one.
        done = [name for name in files.names(f"{store}/{number}") if "_SUCCESS" in files.names(f"{store}/{number}/{name}")]
        result = f"{store}/{number}/{done[0] if done else uuid4().hex}"
        if not done:
            stage(spark, documents, folder).write.parquet(result)
        documents = spark.read.parquet(result)
    return documents
