"""Jobs over a folder of document tables: one function of (session, folder) for each operator.

The folder holds Parquet tables: documents (doc_id, text, lang, source), embeddings (vec_id,
embedding) and labels (doc_id, quality, toxic).  Models learn from the stated folds of the
documents, so their predictions on the other folds show how well they carry over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postbook.llm.centroids import centroid_clusters
from postbook.llm.components import connected_components
from postbook.llm.fingerprints import edited_fingerprints, matching_documents
from postbook.llm.folds import fold
from postbook.llm.language import predicted_language, train_language
from postbook.llm.license_scan import licenses
from postbook.llm.lm_score import cross_entropy_difference
from postbook.llm.mixing import mix_sources, tempered_weights
from postbook.llm.near_dedup import near_duplicates
from postbook.llm.near_vectors import near_vectors
from postbook.llm.packing import pack_documents
from postbook.llm.quality import quality_score, train_quality
from postbook.llm.secret_scan import RULES, with_secrets
from postbook.llm.toxicity import toxicity_score, train_toxicity
from postbook.llm.whitening import whitened_vectors
from postbook.session import Scratch, checkpoint_root, materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
MOST_BROADCAST = 2_000_000  # ids, of 8 bytes each


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, components and kept vectors among all embeddings at cosine 0.9 or more."""
    return near_vectors(_table(spark, folder, "embeddings"), 0.9)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, and all spans as kind:start:end."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    with Scratch(spark, "secrets") as scratch:
        found = with_secrets(documents, f"{scratch.path}/ledger").select("doc_id", "secrets")
        spans = F.concat_ws(",", F.transform("secrets", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])))

        def number(rule: str) -> Column:
            return F.size(F.filter("secrets", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")

        counts = [number(rule.name) for rule in RULES]
        return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")).checkpoint()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; fold 1 of 3 is held out."""
    documents = _table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = train_language(documents, documents.where(~held_out).select("doc_id", "lang"))
    scored = documents.select("doc_id", held_out.alias("held_out"), predicted_language("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 percent alike."""
    return near_duplicates(_table(spark, folder, "documents"), width=4, similarity=0.8)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one; fold 0 of 5 is held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    model = train_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def fingerprints_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents before and after a known edit, and how alike they are.

    `matches` holds smaller ids of documents that the fingerprints led to and whose shingles
    are at least 80 percent alike; `component_id` is the smallest id that matches connect with.
    """
    documents = _table(spark, folder, "documents")
    checkpoint_root(spark)
    found = materialize(edited_fingerprints(documents), "fingerprints")
    with Scratch(spark, "matches") as scratch:
        pairs = matching_documents(documents, scratch, prints=found.select("doc_id", "fingerprint"))
        matches = pairs.groupBy(F.col("a").alias("doc_id")).agg(F.sort_array(F.collect_list("b")).alias("matches"))
        components = connected_components(pairs, scratch).withColumnRenamed("id", "doc_id")
        linked = components.join(matches, "doc_id", "left").checkpoint()
    return found.join(linked, "doc_id", "left").select(
        *found.columns, F.coalesce("matches", F.array().cast("array<long>")).alias("matches"),
        F.coalesce("component", "doc_id").alias("component_id"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document resembles the documents labelled good than all documents.

    The lower `difference` is, the closer a document is to the good ones.
    """
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    good = labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    if good.count() <= MOST_BROADCAST:  # then the texts stay where they are
        good = F.broadcast(good)
    return cross_entropy_difference(documents.select("doc_id", "text").join(good, "doc_id", "left"), "good").drop("good")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order; `copy` numbers the repeats."""
    documents = _table(spark, folder, "documents")
    return mix_sources(documents, tempered_weights(documents), into="copy")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; fold 1 of 3 is held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = fold("doc_id", 3) == 1
    model = train_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of each embedding after whitening, one row each."""
    found = whitened_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"), components=4)
    parts = F.posexplode(F.arrays_zip(F.col("whitening.whitened").alias("whitened"), F.col("whitening.explained").alias("explained")))
    return found.select("vec_id", "whitening", parts.alias("place", "part")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "whitening.n", "whitening.deviation",
        "part.whitened", "part.explained", "whitening.identity_error",
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, with distances and a checksum of the final centroids."""
    found = centroid_clusters(_table(spark, folder, "embeddings"), size=64, clusters=40, rounds=5)
    centroid = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", centroid).drop("centroid")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a licence, and the licences that it names or whose notices it holds."""
    found = _table(spark, folder, "documents").select("doc_id", licenses("text").alias("found"))
    starts = F.transform("found.places", lambda p: p["start"])

    def joined(*labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(*labels))))

    return found.select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(F.col("found.places.label")).alias("base_labels"),
        joined(F.col("found.places.label"), F.col("found.spans.label")).alias("labels"), "found.score",
    )
