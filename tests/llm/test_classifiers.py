"""Held-out accuracy of the document classifiers on the test tables, and odd rows."""

import pytest
from pyspark.sql import functions as F

from postbook.llm.language import predicted_language, train_language
from postbook.llm.quality import quality_score, train_quality
from postbook.llm.queries import document_languages, document_quality, document_toxicity
from postbook.llm.toxicity import toxicity_score, train_toxicity
from tests.conftest import data_dir


@pytest.mark.parametrize("query, label, least", [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.97)])
def test_held_out_labels(spark, query, label, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    right = query(spark, folder).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] > least


def test_held_out_languages(spark):
    folder = data_dir("sf0.1")
    found = document_languages(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_rows(odd_docs):
    labels = odd_docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality", "1 AS toxic", "lang")
    for known in (labels, labels.limit(0)):
        quality, toxicity = train_quality(odd_docs, known), train_toxicity(odd_docs, known)
        language = train_language(odd_docs, known)
        rows = odd_docs.select(
            "text", quality_score("text", quality).alias("q"), toxicity_score("text", toxicity).alias("t"),
            predicted_language("text", language).alias("l")).collect()
        assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 and 0 <= r.l.score <= 1 for r in rows)
        assert all(r.l.lang_pred == "und" for r in rows if not (r.text or "").strip())


def test_a_rare_language_is_learned_from_a_small_sample(spark, prose):
    """Three of 2,003 documents are in another script; a sample of 60 still holds them."""
    rows = [(i, prose(i, 20), "en") for i in range(2000)] + [(5000 + i, "река дом камень свет " * 5, "ru") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language(docs, docs.select("doc_id", "lang"), sample=60)
    assert model.predict(["дом и река", prose(9999, 20)])[0] == ["ru", "en"]
