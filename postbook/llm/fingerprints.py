"""MinHash fingerprints of documents, and how alike two fingerprints are.

A fingerprint holds, for each of 128 universal hash functions, 16 bits of the smallest value
over the text's word shingles.  The share of equal places estimates the Jaccard similarity
of two texts, whatever their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.components import connected_components
from postbook.llm.minhash import MinHasher
from postbook.llm.near_dedup import similar, similar_by_centre
from postbook.llm.words import WordHasher, shingle_sets
from postbook.session import Scratch

PLACES = 128
BANDS, BAND_PLACES = 16, 5  # of texts with a similarity of 0.8, 998 in 1000 share a band
MOST_BROADCAST = 2_000_000  # ids, of 8 bytes each


class Fingerprinter:
    """Fingerprints of whole texts over `width`-word shingles, as rows of 16-bit numbers."""

    def __init__(self, width: int = 5) -> None:
        self.width, self.words, self.hashes = width, WordHasher(), MinHasher(PLACES)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        rows = [self.hashes.signature(found) for found in shingle_sets(self.words, texts, self.width)]
        return (np.array(rows, np.uint32).reshape(-1, PLACES) & np.uint32(0xFFFF)).astype(">u2")


def fingerprint(text: str, width: int = 5) -> Column:
    """The fingerprint of a text column in hex, four digits for each place.

    Equal texts have equal fingerprints; texts without words (null, empty, blank) share one.
    """

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finger = Fingerprinter(width)
        for texts in batches:
            yield pd.Series([row.tobytes().hex() for row in finger(list(texts))], dtype=object)

    prints.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(prints, "string")(text)


def _compressed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor().compress
    return pa.array([pack((text or "").encode()) for text in texts.to_pylist()], pa.binary())


def _differences(width: int):
    """A function of two compressed texts: the sizes of their shingle sets, how many shingles they
    share, and what the first lacks and adds."""

    @F.pandas_udf("size_a long, size_b long, shared long, lacks array<long>, adds array<long>")
    def differences(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        words, unpack = WordHasher(), zstandard.ZstdDecompressor().decompress
        last, last_set = None, None
        for ones, others in batches:
            rows = []
            for one, other in zip(ones, others):
                if other != last:  # pairs arrive sorted by their second text
                    last, last_set = other, next(shingle_sets(words, [unpack(other).decode()], width))
                own = next(shingle_sets(words, [unpack(one).decode()], width))
                shared = np.intersect1d(own, last_set, assume_unique=True)
                apart = [np.setdiff1d(found, shared, assume_unique=True).view(np.int64) for found in (last_set, own)]
                rows.append((len(own), len(last_set), len(shared), *apart))
            yield pd.DataFrame(rows, columns=["size_a", "size_b", "shared", "lacks", "adds"])

    return differences


def _low_bits(prints: pd.Series) -> pd.Series:
    """The lowest bit of each place of a fingerprint, as a bitmap of two numbers."""
    places = np.frombuffer(bytes.fromhex("".join(prints)), ">u2").reshape(-1, PLACES)
    return pd.Series(list(np.packbits((places & 1).astype(np.uint8), axis=1).view(np.int64)))


def matching_documents(
    docs: DataFrame, scratch: Scratch, width: int = 5, similarity: float = 0.8, prints: DataFrame | None = None
) -> DataFrame:
    """Pairs (a, b) of each document `a` with smaller ids `b` that it matches.

    Documents that agree in a whole band of their fingerprints meet in a bucket; each is
    compared with the bucket's smallest id, so a large group of copies gives as many pairs as
    it has members.  Those that do not match it are held against the bucket's members that no
    matches connect them with yet: by one bit of each place of both fingerprints, then by how
    both differ from the bucket's smallest id, so that only true matches come out.
    Matches therefore connect every group of similar documents, without listing all its pairs.
    Pairs are confirmed by the Jaccard similarity of the full shingle sets.  Only texts of
    documents that share a bucket are read again; they are shuffled compressed, which takes
    about a third of the room of their sets.  `prints` (doc_id, fingerprint) saves computing them.
    """
    if prints is None:
        prints = scratch.save(docs.where("doc_id IS NOT NULL").select("doc_id", fingerprint("text", width).alias("fingerprint")))
    blank = Fingerprinter(width)([""])[0].tobytes().hex()
    step = 4 * BAND_PLACES
    bands = F.array(*[F.concat(F.lit(f"{i}:"), F.substring("fingerprint", 1 + i * step, step)) for i in range(BANDS)])
    single = prints.where(F.col("fingerprint") != blank).groupBy(F.col("doc_id").alias("member")).agg(F.min("fingerprint").alias("fingerprint"))
    placed = scratch.save(single.select("member", F.explode(F.transform(bands, lambda band: F.xxhash64(band))).alias("bucket")))
    firsts = scratch.save(placed.groupBy("bucket").agg(F.min("member").alias("b"), F.max("member").alias("last")).where("b < last").drop("last"))
    others = scratch.save(placed.join(firsts, "bucket").where("member != b").select("bucket", F.col("member").alias("a"), "b"))
    pairs = scratch.save(others.select("a", "b").distinct())
    wanted = scratch.save(pairs.select(F.col("a").alias("member")).union(pairs.select("b")).distinct())
    if wanted.count() <= MOST_BROADCAST:  # then other texts are passed over before any shuffle
        wanted = F.broadcast(wanted)
    texts = docs.withColumnRenamed("doc_id", "member").join(wanted, "member", "left_semi")
    texts = scratch.save(texts.select("member", F.arrow_udf(_compressed, "binary")("text").alias("packed")))
    if not texts.groupBy("member").count().where("count > 1").isEmpty():
        texts = scratch.save(texts.groupBy("member").agg(F.min("packed").alias("packed")))

    def compared(pairs: DataFrame) -> DataFrame:
        ones = texts.select(F.col("member").alias("a"), F.col("packed").alias("one"))
        twos = texts.select(F.col("member").alias("b"), F.col("packed").alias("two"))
        found = pairs.join(ones, "a").join(twos, "b").select("a", "b", _differences(width)("one", "two").alias("d")).select("a", "b", "d.*")
        return scratch.save(found.withColumn("alike", similar(F.col("shared"), F.col("size_a"), F.col("size_b"), similarity)))

    to_first = compared(pairs)
    matched = to_first.where("alike").select("a", "b")
    unlike = others.join(to_first.where("NOT alike").select("a", "b"), ["a", "b"], "left_semi").select("bucket").distinct()
    component = connected_components(matched, scratch).withColumnRenamed("id", "member")
    bits = F.pandas_udf(_low_bits, "array<long>")("fingerprint").alias("bits")
    known = scratch.save(
        single.join(wanted, "member", "left_semi").select("member", bits).join(component, "member", "left")
        .select("member", "bits", F.coalesce("component", "member").alias("component"))
    )
    versus = F.struct("size_a", "shared", "lacks", "adds").alias("versus")
    members = scratch.save(
        others.join(unlike, "bucket", "left_semi").join(to_first.select("a", "b", versus), ["a", "b"])
        .join(known.withColumnRenamed("member", "a"), "a")
        .join(known.select(F.col("member").alias("b"), F.col("component").alias("central")), "b")
        .select("bucket", F.struct("a", "bits", "component", "versus").alias("two"), (F.col("component") != F.col("central")).alias("outside"))
    )
    share = (1 - similarity) / 2  # of bits that differ between texts of just this similarity
    most = PLACES * share + 4 * (PLACES * share * (1 - share)) ** 0.5
    differing = sum(F.bit_count(F.col("one.bits")[i].bitwiseXOR(F.col("two.bits")[i])) for i in range(PLACES // 64))
    by_first = similar_by_centre(F.col("two.versus"), F.col("one.versus"), similarity)
    rest = members.where("outside").select("bucket", F.col("two").alias("one")).join(members.drop("outside"), "bucket").where(
        (F.col("one.component") != F.col("two.component")) & (differing <= most) & by_first
    )
    rest = rest.select(F.greatest("one.a", "two.a").alias("a"), F.least("one.a", "two.a").alias("b")).distinct()
    more = compared(rest.join(pairs, ["a", "b"], "left_anti"))
    return matched.union(more.where("alike").select("a", "b"))


_EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edited_fingerprints(docs: DataFrame, width: int = 5) -> DataFrame:
    """Fingerprints before and after an edit, to see how well they follow a known change.

    In the edited text the last quarter (rounded down) of the code points gives way to as many
    from the start of the next document by ascending doc_id; the first follows the last.
    Returns one row per document with n_chars, edited_sha256, both fingerprints, and how alike
    (0 to 1) the text's fingerprint is to that of the edited text (near_edited) and of the next
    document (near_next).  Null texts count as empty.  Rows without a doc_id have no place in
    the order and are left out; rows that repeat one follow each other by a hash of their text.

    Documents are dealt out by ranges of doc_id, and the first of each range is also given to
    the range before it, so texts are shuffled once, compressed, and no task sees all of them.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 0.2 / ranges)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) < 3:
        splits.insert(1, 0.0)
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(
        rows.withColumn("place", F.col("doc_id").cast("double"))
    ).drop("place")
    firsts = dealt.groupBy("part").agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()
    before = [(first.doc_id, firsts[i - 1].part) for i, first in enumerate(firsts)]  # one row per range
    lent = F.broadcast(spark.createDataFrame(before, "doc_id long, earlier double"))
    own = F.struct(F.col("part"), F.lit(False).alias("lent"))
    places = F.array_compact(F.array(own, F.when(F.col("earlier").isNotNull(), F.struct(F.col("earlier").alias("part"), F.lit(True).alias("lent")))))
    ordered = (
        dealt.join(lent, "doc_id", "left").select("doc_id", "text", F.explode(places).alias("at"))
        .select("at.part", "at.lent", "doc_id", F.xxhash64("text").alias("order"), F.arrow_udf(_compressed, "binary")("text").alias("text"))
        .repartition(ranges, "part").sortWithinPartitions("part", "lent", "doc_id", "order")
    )
    names = [field.split()[0] for field in _EDITED.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finger, unpack = Fingerprinter(width), zstandard.ZstdDecompressor().decompress
        ids, texts, lent, prints = [], [], [], np.zeros((0, PLACES), ">u2")
        for batch in batches:
            new = [unpack(text).decode() for text in batch.column(4).to_pylist()]
            ids, texts, lent = ids + batch.column(2).to_pylist(), texts + new, lent + batch.column(1).to_pylist()
            prints = np.concatenate((prints, finger(new)))
            here = [i for i in range(len(ids) - 1) if not lent[i]]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in here]
            after = finger(edited)
            here_prints, next_prints = prints[here], prints[[i + 1 for i in here]]
            columns = [
                [ids[i] for i in here], [len(texts[i]) for i in here],
                [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                [row.tobytes().hex() for row in here_prints], [row.tobytes().hex() for row in after],
                (here_prints == after).mean(axis=1), (here_prints == next_prints).mean(axis=1),
            ]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            ids, texts, lent, prints = ids[-1:], texts[-1:], lent[-1:], prints[-1:]

    return ordered.mapInArrow(compare, _EDITED)
