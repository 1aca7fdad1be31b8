"""The whole corpus pipeline over small made-up tables."""

import numpy as np

import corpus_pipeline
from tests.llm.test_text_operators import sentence


def test_each_stage_drops_or_changes_only_its_own_documents(spark, tmp_path):
    random = np.random.default_rng(23)
    passage = f"{sentence(random, 40)}. {sentence(random, 8)}."
    clean = [sentence(random, 120) for _ in range(60)]
    toxic = [f"{sentence(random, 60)} you idiot {sentence(random, 60)}" for _ in range(40)]
    # The credential is made up for this test.
    texts = clean + toxic + [clean[0], f"{sentence(random, 60)} {passage} {sentence(random, 60)}", f"{sentence(random, 80)} password=a1b2c3d4e5", None, ""]
    rows = [(k, t, "en", "web", len(t or ""), "own", "own") for k, t in enumerate(texts)] + [(None, sentence(random, 90), None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, is_toxic string, component_id string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k >= 60)) for k in range(20, 90)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, passage), (1, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "is_toxic", "component_id"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    everything = {*range(len(texts)), None}
    assert set(kept["toxicity"]) == everything - set(range(60, 100))
    once = set(kept["near-duplicates"])
    assert set(kept["toxicity"]) - once in [{a, b} for a in (0, 100) for b in (103, 104)]
    assert once - set(kept["decontamination"]) == {101} and set(kept["secrets"]) == once - {101}
    masked = kept["secrets"][102]
    assert masked.text.endswith(" [SECRET]") and masked.n_chars == len(masked.text) and kept["secrets"][5].text == clean[5]
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()
    assert {r.doc_id for r in packed} == once - {101}
