"""The pipeline as a whole on made-up documents, and going on after a stop."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def write_tables(spark, folder) -> None:
    rng = random.Random(9)
    words = "river mill town people walk evening old stone bridge light garden winter summer road house the and of to in".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(80, 200))).capitalize() + "." for _ in range(40)]
    texts += [texts[0], texts[1] + " More.", None, "", "short"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i == 7)) for i in range(20)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_a_stopped_run_goes_on_with_the_next_stage(spark, tmp_path, monkeypatch):
    write_tables(spark, tmp_path)
    begun, stop = [], ["c"]

    def stage(name):
        def apply(spark, docs, sf_dir):
            begun.append(name)
            if name in stop:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id != {ord(name) - ord('a')}")
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(name) for name in "abcd"])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    stop.clear()
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run")).count() == 41
    assert begun == ["a", "b", "c", "c", "d"]


def test_every_kept_document_is_packed(spark, tmp_path):
    write_tables(spark, tmp_path)
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "run"))
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    # Copies, near copies and texts without enough words are gone.
    assert ids and ids <= set(range(40))
    assert packed.where("length <= 0 or offset + length > 1024").count() == 0
