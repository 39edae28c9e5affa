"""The corpus pipeline's stages on a small made-up corpus: each stage's decision takes effect."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder with vocabulary files")


def test_each_stage_takes_effect(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(30))
    # Made-up documents: a copy, a passage in two texts, a made-up address, no text at all.
    texts = [" ".join(f"own{i}w{j}" for j in range(60)) for i in range(6)]
    texts[3] = texts[2]
    texts[4] += f" {passage} tail"
    texts[5] += f" {passage} write to someone@mail.example.org today"
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(6, None, "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tmp_path}/{name}"
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert len(seen["toxicity"]) == 7
    assert sorted(r.doc_id for r in seen["near_copies"]) == [0, 1, 2, 4, 5, 6]
    cut = {r.doc_id: r.text for r in seen["repeated_passages"]}
    assert passage in cut[4] and "shared" not in cut[5] and cut[5].startswith(texts[5][:100])
    masked = {r.doc_id: r.text for r in seen["personal_data"]}
    assert "someone@mail.example.org" not in masked[5] and masked[0] == texts[0]
    assert {r.doc_id for r in seen["packing"]} == {0, 1, 2, 4, 5, 6}
