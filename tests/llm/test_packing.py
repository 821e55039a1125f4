"""Packed windows: every token once, in order, without padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from readerpulse.llm import packing
from readerpulse.llm.session import prepare

END = 1


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


ODD = st.text(st.sampled_from("aB's 1é́Σς\n\t\x0b\x1c\x85  中🙂<|endoftext>.,-가"), max_size=60)


@pytest.fixture(scope="module")
def own(tokenizer):
    return Tokenizer.from_str(tokenizer)


@settings(max_examples=500, deadline=None)
@given(st.one_of(ODD, st.text(max_size=60), st.just("a<|endoftext|>b <|startoftext|> it's")))
def test_ids_equal_the_tokenizers(tokenizer, own, text):
    assert packing.encoder(tokenizer)([text])[0].tolist() == own.encode(text, add_special_tokens=False).ids


def test_ids_stay_right_when_known_words_are_dropped(tokenizer, own, monkeypatch):
    monkeypatch.setattr(packing, "KEPT_BYTES", 100)
    encode = packing.encoder(tokenizer)
    for k in range(3):
        texts = ["", *[f"Word{'abcdefgh'[i % 8] * (i % 50)} again, {i * k}." for i in range(1500)], "one two"]
        assert [ids.tolist() for ids in encode(texts)] == [own.encode(t, add_special_tokens=False).ids for t in texts]


def checked(rows, documents):
    """Put documents together from their pieces, and check the windows. `rows` are dicts."""
    windows, texts, groups = defaultdict(list), defaultdict(dict), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0 and len(documents[r["doc_id"]]) == r["doc_tokens"]
        windows[r["sequence_id"]].append((r["offset"], r["length"], r["window"]))
        texts[r["doc_id"]][r["start"]] = ids
        groups[r["step_group"]][r["sequence_id"]] = r["window"]
    assert {i: [t for start in sorted(p) for t in p[start]] for i, p in texts.items()} == documents
    for parts in windows.values():
        filled = 0
        for offset, length, _ in sorted(parts):
            assert offset == filled
            filled += length
        assert {size for *_, size in parts} == {filled} and filled <= 2048 and filled.bit_count() == 1
    for windows_of_group in groups.values():
        assert len(set(windows_of_group.values())) == 1 and sum(windows_of_group.values()) <= packing.STEP_TOKENS
    return windows


@pytest.mark.parametrize("seed", range(30))
def test_packer_keeps_every_token_and_cuts_few_documents(seed):
    pick = random.Random(seed)
    lengths = [pick.choice([1, pick.randrange(1, 300), pick.randrange(1, 2049), pick.randrange(1, 9000)]) for _ in range(pick.randrange(1, 400))]
    documents = {i: [i * 10_000 + k for k in range(n)] for i, n in enumerate(lengths)}
    packer, names = packing.Packer(0), [*packing.PLACES]
    for i, ids in documents.items():
        packer.add(i, np.array(ids, dtype="<u4"))
        if i % 50 == 49:
            packer.fill()
    packer.fill()
    packer.finish()
    rows = [dict(zip(names, places, strict=True)) | {"doc_id": owner, "ids": ids} for owner, places, ids in packer.take()]
    windows = checked(rows, documents)
    assert sum(max(parts)[2] < 256 for parts in windows.values()) <= 8


def test_documents_of_all_kinds(spark, tokenizer, own):
    prepare(spark)
    texts = [None, "", " \n", "Hello hello", "word " * 30_000, "a" * 50_000, *[f"some words number {i} " * (i % 90) for i in range(300)]]
    rows = [(i, t, -i, b"x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start long, ids binary").repartition(3)
    out = [r.asDict() for r in packing.pack(documents, tokenizer, END).collect()]
    checked(out, {i: [*own.encode(t or "", add_special_tokens=False).ids, END] for i, t in enumerate(texts)})


def test_repeated_rows_null_ids_and_empty_table(spark, tokenizer):
    prepare(spark)
    documents = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b")], "doc_id long, text string")
    out = packing.pack(documents, tokenizer, END).groupBy("doc_id").sum("length").collect()
    assert {r.doc_id: r["sum(length)"] for r in out} == {None: 3, 7: 6}
    assert packing.pack(documents.limit(0), tokenizer, END).count() == 0
