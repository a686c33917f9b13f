"""The whole pipeline over a small stored table; all texts and secrets are made up for the test."""

import numpy as np

import corpus_pipeline
from stridekit.llm import bpe


def test_every_decision_takes_effect(spark, tmp_path):
    def text(i):
        return " ".join(f"w{(i * 37 + j * j) % 997}x" for j in range(40))
    rows = [(i, text(i) + (" blockhead" if i % 4 == 0 else ""), "en", f"s{i % 3}", 0) for i in range(400)]
    rows += [(1000 + i, text(i), "en", "s0", 0) for i in range(1, 100, 4)]  # copies
    rows += [(2000, "password = hunter2hunter2 is what they use over here", None, None, 0), (2001, None, None, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names, name
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        ids = {r.doc_id for r in kept.collect()}
        if name == "toxicity":
            assert ids == {r[0] for r in rows if "blockhead" not in (r[1] or "")}
        if name == "near duplicates":
            assert ids == {i for i in range(400) if i % 4} | {2000, 2001}
        if name == "secrets":
            assert [r.text for r in kept.collect() if r.doc_id == 2000] == ["<assign> is what they use over here"]
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in out) == sorted(r.doc_id for r in kept.collect())
    enc, texts = bpe.encoder(bpe.read_tokenizer()), {r.doc_id: r.text for r in kept.collect()}
    assert all(np.array_equal(np.frombuffer(bytes(r.token_ids), "<u4"), enc.encode(texts[r.doc_id] or "")) for r in out)
