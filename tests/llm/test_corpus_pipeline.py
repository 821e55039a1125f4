"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

WORDS = [f"word{i}" for i in range(80)]


def test_stages_keep_clean_documents_and_other_columns(spark):
    # Made up for the test: not a real secret.
    secret = "password=k9Jq2LmN8pR4sT7vW1xY3z"
    texts = [" ".join(WORDS), " ".join(WORDS), " ".join(reversed(WORDS)) + f" {secret}", "too short", None]
    extra = {"n_words": F.lit(-1), "secrets": F.lit("own"), "order": F.col("doc_id") * 2, "failed_rules": F.lit("own"), "pass": F.lit(7)}
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").withColumns(extra)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = documents.dtypes
        documents = stage(spark, documents, "").checkpoint()
        assert documents.dtypes == columns
        rows = documents.collect()
        assert all((r.n_words, r.secrets, r.order, r.failed_rules, r["pass"]) == (-1, "own", 2 * r.doc_id, "own", 7) for r in rows)
        kept.append({r.doc_id for r in rows})
    assert kept == [{0, 1, 2}, {0, 2}, {0, 2}, {0, 2}]
    assert next(r.text for r in rows if r.doc_id == 2).endswith("word0 [secret]")


def test_a_stopped_run_goes_on_after_its_last_finished_step(spark, scratch_dir, monkeypatch):
    spark.createDataFrame([(1,)], "doc_id long").write.parquet(f"{scratch_dir}/documents.parquet")
    calls = []

    def step(name, broken=False):
        def apply(spark, documents, folder):
            calls.append(name)
            # Fails while the step writes.
            return documents.withColumn(name, F.raise_error(F.lit("stopped")).cast("int") if broken else F.lit(1))
        return name, apply

    store = f"{scratch_dir}/store"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("a"), step("b", broken=True), step("c")])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, scratch_dir, store)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [step("a"), step("b"), step("c")])
    assert corpus_pipeline.run(spark, scratch_dir, store).columns == ["doc_id", "a", "b", "c"]
    assert calls == ["a", "b", "b", "c"]
    assert corpus_pipeline.run(spark, scratch_dir, store).count() == 1 and len(calls) == 4
