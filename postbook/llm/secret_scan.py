"""Incremental secret scans over every version of every text, in DataFrame operations only.

Texts are content-addressed: a blob is the SHA-256 of a text, whatever document or version
holds it.  A ledger of Parquet files records which rule, in which version, has seen which
blob and what it found.  A scan reads each unseen pair of blob and rule version once, adds
it to the ledger, and joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postbook.llm.columns import unused_name
from postbook.session import checkpoint_root

LEDGER = "blob binary, rule string, version int, spans array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, leftmost first and not overlapping, whose `group` has `least` characters or more."""

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    # A run of hex digits is matched whole, so asking for its length in the pattern loses none.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def rule_spans(text: str, rule: Rule) -> Column:
    """Spans (start, end: code points, end exclusive) of a rule's matches in a text column.

    Splitting the text at the matches gives the gaps before them; gaps and matches together
    give the positions.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(F.col(text), pattern, F.lit(0))
    parts = F.arrays_zip(F.split(F.col(text), rule.pattern, -1).alias("gap"), matches.alias("match"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(found: Column, part: Column) -> Column:
        start = found["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        value = part["match"] if rule.group == 0 else F.regexp_extract(part["match"], rule.pattern, rule.group)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(F.char_length(value) >= rule.least, F.concat(found["spans"], span)).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    return F.when(F.col(text).rlike(rule.pattern), F.aggregate(parts, start, step)["spans"]).otherwise(none)


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_new_blobs(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Run each rule over the distinct texts that it has not seen, and add the findings to `ledger`."""
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), _blob("text").alias("blob"))
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"))
    seen = _ledger(docs.sparkSession, ledger)
    names = {rule: f"{rule.name}@{rule.version}" for rule in rules}
    due = F.array(*[F.lit(name) for name in names.values()])
    if seen is not None:
        done = seen.groupBy("blob").agg(F.collect_set(F.concat_ws("@", "rule", "version")).alias("done"))
        blobs = blobs.join(done, "blob", "left")
        due = F.array_except(due, F.coalesce("done", F.array().cast("array<string>")))
    blobs = blobs.select("blob", "text", due.alias("due")).where("size(due) > 0")
    found = F.array(*[
        F.when(F.array_contains("due", name), F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"), rule_spans("text", rule).alias("spans")
        )) for rule, name in names.items()
    ])
    findings = blobs.select("blob", F.explode(found).alias("f")).where("f IS NOT NULL").select("blob", "f.*")
    findings.write.mode("append").parquet(ledger)


def with_secrets(
    docs: DataFrame, ledger: str, into: str = "secrets", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """`docs` with the spans that the rules find in each text, as array<struct<start, end, rule>> `into`.

    The array is ordered by start, then by the order of the rules.  Texts that the ledger knows
    are not scanned again, and the result does not read it any more.  Null texts count as empty and have no spans; all rows and columns stay.
    """
    checkpoint_root(docs.sparkSession)
    scan_new_blobs(docs, ledger, rules)
    order = F.array(*[F.lit(rule.name) for rule in rules])
    current = " OR ".join(f"(rule = '{rule.name}' AND version = {rule.version})" for rule in rules)
    span = F.explode("spans").alias("span")
    hits = (
        docs.sparkSession.read.schema(LEDGER).parquet(ledger).where(current).where("size(spans) > 0")
        .select("blob", "rule", span).distinct()
    )
    ordered = F.array_sort(F.collect_list(F.struct("span.start", F.array_position(order, F.col("rule")).alias("place"),
                                                   "span.end", "rule")))
    kept = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rule"].alias("rule")))
    key = unused_name(docs, "blob")
    hits = hits.groupBy(F.col("blob").alias(key)).agg(kept.alias(into)).checkpoint()
    none = F.array().cast("array<struct<start:bigint,end:bigint,rule:string>>")
    return (
        docs.withColumn(key, _blob("text")).join(hits, key, "left").drop(key)
        .withColumn(into, F.coalesce(into, none))
    )


def redacted(text: str, spans: str, mask: str = "[REDACTED]") -> Column:
    """The text with each stretch that ordered `spans` cover replaced by `mask`; null stays null."""
    source = F.col(text)

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(source, done["at"] + 1, span["start"] - done["at"])
        fresh = F.struct(F.concat(done["text"], gap, F.lit(mask)).alias("text"), span["end"].cast("int").alias("at"))
        joined = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"].cast("int")).alias("at"))
        return F.when(span["start"] >= done["at"], fresh).otherwise(joined)

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    ranges = F.transform(F.col(spans), lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].alias("end")))
    return F.when(F.size(spans) == 0, source).otherwise(
        F.aggregate(ranges, start, step, lambda done: F.concat(done["text"], F.substring(source, done["at"] + 1, F.length(source))))
    )
