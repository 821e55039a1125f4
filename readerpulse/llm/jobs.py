"""Named jobs over whole tables: `documents`, `pages` and `embeddings` below a folder.

Each job runs one operator of this package and adds digests of its output, by
which runs can be compared without keeping texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.llm import byte_bpe, collocations, hilbert_shards, licence_scan, main_text, mixing, packing, page_layouts, quality_ledger, secret_scan, simhash, url_rules, vector_neighbours
from readerpulse.llm.session import prepare

SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
#: (verdict, host, path)
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: Sources shall reach this part of the highest entropy, none being read more often than this.
EVENNESS, MAX_PASSES = 0.98, 1.5
POLICY = "general-text"
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Documents are packed as ids of this tokenizer, each with the end id behind it.
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: Occurrences of a collocation at least, and how many are listed per language.
PHRASE_COUNT, TOP_PHRASES = 100, 2000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, by the model trained on the example layouts."""
    pages = _table(spark, folder, "pages")
    model = main_text.train(page_layouts.labelled_pages(spark))
    return main_text.extract(pages, model).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of equal row counts along a Hilbert curve over language, source and length."""
    assigned = hilbert_shards.assign_shards(_table(spark, folder, "documents"), SHARD_DIMENSIONS, SHARDS)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), *SHARD_DIMENSIONS)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of known shapes, a digest of where they stand, and all spans."""
    scanned = secret_scan.scan(_table(spark, folder, "documents")).select("doc_id", "secrets")
    kinds = [shape.kind for shape in secret_scan.SHAPES]
    known = F.filter("secrets", lambda s: s["kind"].isin(kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, kinds), F.sha2(_span_list(known), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors within each label, at a cosine of 0.93 or more."""
    return vector_neighbours.link_vectors(_table(spark, folder, "embeddings"), least_cosine=0.93)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures, failure bits and the verdict of the current policy per document."""
    entries = quality_ledger.ledger(_table(spark, folder, "documents"))
    basic = ~quality_ledger.passes("length-and-repetition")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return entries.select("doc_id", *measures, basic.alias("base_failed"), quality_ledger.passes(POLICY).alias("kept"), "failed_rules")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = url_rules.rule_table(prepare(spark), URL_RULES)
    return url_rules.judge(_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of an evened-out mix of sources, once per pass, in reading order when sorted by the last three columns."""
    documents = _table(spark, folder, "documents")
    mixed = mixing.mix(documents, EVENNESS, MAX_PASSES)
    return mixed.select("doc_id", "source", "pass", "block_order", "order")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in documents."""
    documents = _table(spark, folder, "documents")
    return licence_scan.find_licences(documents, licence_scan.known_licences(spark))


def rank_file(folder: str | None = None) -> str:
    """Path of the vocabulary, in the given folder or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the text decoded from them."""
    model = byte_bpe.build_model(byte_bpe.read_ranks(vocabulary or rank_file()))
    ids = _table(spark, folder, "documents").select("doc_id", byte_bpe.encoded("text", model).alias("ids"))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(byte_bpe.decoded("ids", model), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), distance=3, words=3)
    return groups.select("doc_id", simhash.fingerprint_hex("simhash").alias("fingerprint"), "component_id")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    counts = collocations.phrase_counts(_table(spark, folder, "documents"), PHRASE_COUNT).checkpoint()
    return collocations.collocations(counts, TOP_PHRASES).withColumnRenamed("grp", "lang")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Documents packed into training windows of up to 2,048 tokens: where each piece lies, with a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = packing.pack(_table(spark, folder, "documents"), packing.read_tokenizer(path), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group")
