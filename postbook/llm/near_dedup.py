"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

Documents are compared as sets of word shingles.  The work runs in steps that each stay
linear in the number of documents, however large a group of copies is:

1. one pass hashes every text to its set's identity, the band keys of its MinHash
   signature and an odd sketch: the signature's samples folded into a parity bitmap, so
   that the XOR of two bitmaps has few bits set when the sets are very similar;
2. documents with equal sets form one class and go on as one member;
3. within each band bucket, members are compared with the bucket's most central member,
   first by sketch, then exactly on the full sets, and the links give components;
4. members that stay outside their bucket's central component are held against every other
   member of the bucket, so chains are not lost: by sketch, then by how both differ from the
   centre, which is little for members of a large group, so only true links come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.columns import unused_name
from postbook.llm.components import connected_components
from postbook.llm.minhash import MinHasher
from postbook.llm.words import WordHasher, mixed, shingle_sets
from postbook.session import Scratch, checkpoint_root

SAMPLES = 256
SKETCH_BITS = 512
BANDS, BAND_ROWS = 20, 5  # a pair at similarity 0.8 shares no band in 4 of 10,000 cases
SKETCH_SLACK = 0.14  # four standard deviations of the sketch's estimate
_MOST_BROADCAST = 2_000_000  # ids, 8 bytes each

_SIGNATURE = "n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def _signatures(width: int):
    @F.pandas_udf(_SIGNATURE)
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher, minhasher = WordHasher(), MinHasher(SAMPLES)
        for texts in batches:
            sizes, identities, samples = [], [], []
            for found in shingle_sets(hasher, texts, width):
                sizes.append(len(found))
                identities.append((mixed(found).sum(), mixed(~found).sum()))
                samples.append(minhasher.signature(found))
            filled = np.array(sizes, np.int64) > 0
            samples = np.array(samples, np.uint64).reshape(-1, SAMPLES)
            identities = np.array(identities, np.uint64).reshape(-1, 2).view(np.int64)
            bands = _band_keys(samples).view(np.int64)
            yield pd.DataFrame({
                "n_shingles": np.array(sizes, np.int64),
                "set_a": identities[:, 0],
                "set_b": identities[:, 1],
                "bands": [row if full else row[:0] for row, full in zip(bands, filled)],
                "sketch": list(_odd_sketches(samples)),
            })

    return signatures


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(samples), 1))
    for row in range(BAND_ROWS):
        keys = mixed(keys + samples[:, row * BANDS : (row + 1) * BANDS] + np.uint64(1))
    return keys


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each (function, sample) pair flips one bit of its document's bitmap."""
    places = mixed(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    places = places.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(places.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def _alike(one: str, other: str, similarity: float) -> Column:
    """Whether two sketches leave a similarity of `similarity` possible."""
    differing = 2 * SAMPLES * (1 - max(similarity - SKETCH_SLACK, 0.0))
    most = SKETCH_BITS / 2 * (1 - np.exp(-2 * differing / SKETCH_BITS))
    bits = sum(F.bit_count(F.col(one)[i].bitwiseXOR(F.col(other)[i])) for i in range(SKETCH_BITS // 64))
    return bits <= int(most) + 1


def shingle_bytes(width: int):
    """A function of a text column: its sorted distinct shingle hashes, 8 bytes each."""

    @F.pandas_udf("binary")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = WordHasher()
        for texts in batches:
            yield pd.Series([found.tobytes() for found in shingle_sets(hasher, texts, width)], dtype=object)

    return sets


def _overlap(one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """How many shingles two sets share, what the first lacks of the other, and what it adds."""
    rows = []
    for a, b in zip(one, other):
        a, b = np.frombuffer(a, np.int64), np.frombuffer(b, np.int64)
        shared = np.intersect1d(a, b, assume_unique=True)
        rows.append((len(shared), np.setdiff1d(b, shared, assume_unique=True), np.setdiff1d(a, shared, assume_unique=True)))
    return pd.DataFrame(rows, columns=["shared", "lacks", "adds"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of their full sets, the number of shingles they share,
    and the shingles that a lacks and adds."""
    left = sets.select(F.col("member").alias("a"), F.col("shingles").alias("set_of_a"))
    right = sets.select(F.col("member").alias("b"), F.col("shingles").alias("set_of_b"))
    overlap = F.pandas_udf(_overlap, "shared long, lacks array<long>, adds array<long>")
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", (F.length("set_of_a") / 8).cast("long").alias("size_a"),
        (F.length("set_of_b") / 8).cast("long").alias("size_b"), overlap("set_of_a", "set_of_b").alias("o"),
    ).select("a", "b", "size_a", "size_b", "o.*")


def similar(shared: Column, size_a: Column, size_b: Column, similarity: float) -> Column:
    return 100 * shared >= round(similarity * 100) * (size_a + size_b - shared)


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets (member, shingles) reach the similarity."""
    found = similar(F.col("shared"), F.col("size_a"), F.col("size_b"), similarity)
    return _compared(pairs, sets).where(found).select("a", "b")


def similar_by_centre(one: Column, other: Column, similarity: float) -> Column:
    """Whether two sets are similar, from how each differs from a common third; null if unknown."""
    lacks = F.size(one["lacks"]) + F.size(other["lacks"]) - F.size(F.array_intersect(one["lacks"], other["lacks"]))
    centre = one["shared"] + F.size(one["lacks"])
    shared = centre - lacks + F.size(F.array_intersect(one["adds"], other["adds"]))
    known = one.isNotNull() & other.isNotNull()
    return F.when(known, similar(shared, one["size_a"], other["size_a"], similarity))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of
    at least `similarity` (given in whole percent).

    `docs` has doc_id (long) and text; other columns are ignored.  Returns one row per row of
    `docs`: doc_id, n_shingles, component_id (smallest doc_id reachable over links, itself
    included) and kept (doc_id = component_id).  Words are runs of bytes between ASCII white
    space, A-Z lowered.  A text with fewer than `width` words has its whole sequence as one
    shingle; null, empty and blank texts have none and link with nothing.  Rows that repeat
    a doc_id are treated as separate copies, so several may be kept.  Rows without a doc_id
    link with nothing and are not kept.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with Scratch(spark, "near-duplicates") as scratch:
        documents = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        signed = scratch.save(documents.select("doc_id", _signatures(width)("text").alias("s")).select("doc_id", "s.*"))
        linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        classes = scratch.save(
            linkable.groupBy("set_a", "set_b").agg(
                F.min("doc_id").alias("member"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
            )
        )
        placed = classes.select(F.explode("bands").alias("bucket"), "member")
        shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        members = scratch.save(placed.join(shared, "bucket"))

        weights = members.groupBy("member").agg(F.sum("size").alias("weight"))
        sketches = scratch.save(classes.select("member", "sketch").join(weights, "member"))
        members = scratch.save(members.join(sketches, "member"))
        wanted = sketches.select("member")
        if wanted.count() <= _MOST_BROADCAST:
            wanted = F.broadcast(wanted)
        sets = scratch.save(
            documents.withColumnRenamed("doc_id", "member").join(wanted, "member")
            .dropDuplicates(["member"]).select("member", shingle_bytes(width)("text").alias("shingles"))
        )

        centres = scratch.save(
            members.groupBy("bucket").agg(
                F.max_by(F.struct("member", "sketch"), F.struct("weight", -F.col("member"))).alias("centre")
            ).select("bucket", F.col("centre.member").alias("b"), F.col("centre.sketch").alias("centre_sketch"))
        )
        near = members.join(centres, "bucket").where(F.col("member") != F.col("b"))
        tried = scratch.save(
            near.where(_alike("sketch", "centre_sketch", similarity)).select(F.col("member").alias("a"), "b").distinct()
        )
        compared = scratch.save(_compared(tried, sets))
        found = similar(F.col("shared"), F.col("size_a"), F.col("size_b"), similarity)
        links = compared.where(found).select("a", "b")

        component = connected_components(links, scratch).withColumnRenamed("id", "member")
        # Members that were compared with their bucket's centre are known by what they lack and
        # add, so two of them are compared exactly without their full sets.
        own = F.struct("size_a", "shared", "lacks", "adds").alias("versus")
        to_centre = compared.select(F.col("a").alias("member"), "b", own)
        labelled = scratch.save(
            members.select("bucket", "member", "sketch").join(centres.select("bucket", "b"), "bucket")
            .join(to_centre, ["member", "b"], "left").join(component, "member", "left")
            .select("bucket", "member", "b", "sketch", "versus", F.coalesce("component", "member").alias("component"))
        )
        central = scratch.save(labelled.where("member = b").select("bucket", F.col("component").alias("central")))
        outside = scratch.save(
            labelled.join(central, "bucket").where("component != central")
            .select("bucket", F.col("member").alias("a"), F.col("sketch").alias("a_sketch"),
                    F.col("versus").alias("a_versus"), F.col("component").alias("a_component"))
        )
        rest = outside.join(labelled.where("member != b"), "bucket").where(
            (F.col("component") != F.col("a_component")) & _alike("a_sketch", "sketch", similarity)
            & F.coalesce(similar_by_centre(F.col("versus"), F.col("a_versus"), similarity), F.lit(True))
        )
        rest = rest.select("a", F.col("member").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
        more = scratch.save(confirmed_pairs(rest, sets, similarity))
        if not more.isEmpty():
            component = connected_components(links.union(more), scratch).withColumnRenamed("id", "member")
        groups = scratch.save(
            classes.select("set_a", "set_b", "member").join(component, "member", "left")
            .select("set_a", "set_b", F.coalesce("component", "member").alias("component"))
        )
        # A text without shingles stands for itself: its key is its own id, which no set has.
        own = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        result = (
            signed.select("doc_id", "n_shingles", F.coalesce(own, "set_a").alias("set_a"), "set_b")
            .join(groups, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
        )
        return result.withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(False))).checkpoint()


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    All columns are kept, and so are texts without words.  Where doc_ids are missing or repeat, each pair of id and
    text is a document of its own: equal pairs leave one row, and any member of a group may be the one that stays.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.join(near_duplicates(docs, width, similarity).where("kept").select("doc_id"), "doc_id", "left_semi")
    key = unused_name(docs, "document")
    own = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    keyed = docs.withColumn(key, own).dropDuplicates([key])
    kept = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), width, similarity).where("kept")
    return keyed.join(kept.select(F.col("doc_id").alias(key)), key, "left_semi").select(*docs.columns)
