"""Stored token ids against encoding each text by itself, and access by key."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wardline.llm import token_store
from wardline.llm.perfect_hash import PerfectHash, from_bytes, to_bytes
from wardline.llm.word_bpe import tokenizer_file, word_encoder

TEXTS = [
    None, "", " ", "Plain words, and a FULL stop. Then more.", "it's o'clock.\nDon't,", "a.b. c., d.. e.",
    "tab\tand no-break line\x1cfield", "<|endoftext|> <|startoftext|>.", "Ångström Ångström İstanbul ΣΑΣ.", "日本語のテキスト。 емейл 12345 1.5,",
    "\x00\x01 end.", "🙂🙂 .x", "word " * 3000, "q" * 20000,
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_every_document_reads_back(spark, tmp_path, plain):
    docs = [(i * 7, text, i) for i, text in enumerate(TEXTS * 3)]
    folder = f"file://{tmp_path}/store"
    table = spark.createDataFrame(docs, "doc_id bigint, text string, `id` int").repartition(5)
    token_store.write_tokens(table, folder)
    got = sorted(token_store.read_tokens(table, folder).collect())
    ids = [plain(text) for _, text, _ in docs]
    starts = np.cumsum([0, *map(len, ids)])
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == [
        (doc, start, own) for (doc, _, _), start, own in zip(docs, starts, ids, strict=False)
    ]
    # The raw files hold nothing but the ids, in the order of the keys.
    names = [r.name for r in spark.read.parquet(f"{folder}/shards").orderBy("shard").collect()]
    raw = b"".join((tmp_path / "store" / f"{name}.ids").read_bytes() for name in names)
    assert np.frombuffer(raw, "<u2").tolist() == [i for own in ids for i in own]
    few = spark.createDataFrame([(14,), (14,), (15,), (-1,), (None,), (10**12,)], "doc_id bigint")
    assert [r.doc_id for r in token_store.read_tokens(few, folder).collect()] == [14]


def test_slices_of_long_batches(plain):
    texts = pa.array([f"Ünë {'é' * (i % 7)} tëxt, {i}." for i in range(5000)])
    for first in (0, 13, 2500):
        ids, lengths = word_encoder(tokenizer_file()).encode(texts.slice(first, 1000))
        own = [plain(text)[:-1] for text in texts.slice(first, 1000).to_pylist()]
        assert lengths.tolist() == [len(i) for i in own] and ids.tolist() == [i for o in own for i in o]


def test_text_keys_repeated_and_null_keys(spark, tmp_path, plain):
    docs = [("b", "two"), ("b", "one"), (None, "none"), ("é", "last"), ("", "first"), ("b", "one"), (None, None)]
    table = spark.createDataFrame(docs, "key string, body string")
    token_store.write_tokens(table, str(tmp_path / "s"), end_id=1, id_col="key", text_col="body")
    got = token_store.read_tokens(table.select("key"), str(tmp_path / "s"), id_col="key").collect()
    order = [(None, None), (None, "none"), ("", "first"), ("b", "one"), ("b", "one"), ("b", "two"), ("é", "last")]
    assert [(r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in sorted(got, key=lambda r: r.start)] == [(k, plain(t)) for k, t in order]


def test_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    token_store.write_tokens(table, str(tmp_path / "s"))
    assert token_store.read_tokens(spark.createDataFrame([(1,)], "doc_id bigint"), str(tmp_path / "s")).collect() == []
    assert os.listdir(tmp_path / "s") == ["shards"]


@pytest.mark.parametrize("count", [0, 1, 2, 63, 5000])
def test_perfect_hash_numbers_every_key_once(count):
    keys = np.unique(np.random.default_rng(count).integers(0, 2**64, count, dtype=np.uint64))
    index = PerfectHash(*from_bytes(to_bytes(PerfectHash.of(keys).arrays())))
    assert sorted(index.numbers(keys).tolist()) == list(range(len(keys)))
    assert (index.numbers(keys ^ np.uint64(1)) < len(keys)).all()


def test_perfect_hash_refuses_repeated_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([5, 5], dtype=np.uint64))
