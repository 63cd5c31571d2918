"""The pipeline on odd rows: every document is accounted for at each stage."""

import corpus_pipeline
import numpy as np


def test_every_stage_accounts_for_its_documents(spark, prose, tmp_path):
    good = [(i, prose(i, 60) + " token=abcdefgh12345" * (i % 6 == 0), "en", "web", 1) for i in range(60)]
    bad = [(100 + i, "buy cheap click here now " * 20 + str(i), "en", "web", 1) for i in range(60)]
    # One id for two texts, two texts without an id, a copy under another id, and a made-up credential.
    odd = [(7, prose(900, 60), "en", "web", 1), (None, prose(901, 60), "en", None, 1), (None, prose(902, 60), None, "web", 1),
           (300, prose(3, 60), "en", "web", 1), (301, prose(903, 60) + " token=abcdefgh12345", "en", "web", 1), (302, None, None, None, None)]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*range(60), *range(100, 160)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)

    kept = stages["quality"](spark, docs, str(tmp_path)).cache()
    texts = {r.text for r in kept.collect()}
    assert {r[1] for r in good} <= texts and not {r[1] for r in bad} & texts and {r[1] for r in odd[:5]} <= texts
    single = stages["near_duplicates"](spark, kept, str(tmp_path)).cache()
    assert sorted(r.text or "" for r in single.collect()) == sorted(t or "" for t in texts)  # the copy went, nothing else
    clean = stages["secrets"](spark, single, str(tmp_path)).cache()
    assert clean.count() == single.count() and not clean.where("text LIKE '%abcdefgh12345%'").count()
    assert clean.columns == docs.columns
    assert {r.doc_id for r in stages["mixing"](spark, clean, str(tmp_path)).collect()} <= {r.doc_id for r in clean.collect()}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(r.length == len(np.frombuffer(r.ids, "<u4")) for r in packed)
    empty = docs.limit(0)
    for stage in stages.values():
        empty_result = stage(spark, empty, str(tmp_path))
        assert empty_result.count() == 0
