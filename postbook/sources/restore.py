"""Writing journals again from the history, for when the original files are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postbook.functions.text import one_line

_TRANSACTION = ["ledger_label", "ledger_line", "ledger_date", "ledger_payee", "ledger_code"]
_ORDER = [*_TRANSACTION, "ledger_entry", "version_from", "part"]


def journal_lines(postings: DataFrame) -> DataFrame:
    """The lines of every label's journal, with the columns that order them and their `text`.

    `postings` are those of one moment, with ledger_label and version_from.  A transaction is its date, code and payee, then one
    line for each posting: ``*`` if cleared, the account, in parentheses if virtual, and the amount; its
    cost and its note follow as comments where it has them.  Line breaks inside a field become
    backslash and n.  Transactions without a date are written as comments, as a journal cannot hold them.
    Transactions stand in their old order, not at their old lines.

    Every line is a row of its own, so a journal or transaction of any length is never held in one place.
    """

    def text(name: str) -> F.Column:
        return one_line(F.coalesce(F.col(name), F.lit("")))

    def if_set(name: str, *parts: F.Column) -> F.Column:
        return F.when(F.col(name).isNull() | (F.col(name).cast("string") == ""), F.lit("")).otherwise(F.concat(*parts))

    kept_out = F.when(F.col("ledger_date").isNull(), "; ").otherwise("")
    day = F.coalesce(F.date_format("ledger_date", "yyyy/MM/dd"), F.lit("undated"))
    head = F.concat(kept_out, day, if_set("ledger_code", F.lit(" ("), text("ledger_code"), F.lit(")")), F.lit(" "), text("ledger_payee"))
    account = F.when(F.col("ledger_virtual"), F.concat(F.lit("("), text("ledger_account"), F.lit(")"))).otherwise(text("ledger_account"))
    amount = F.col("ledger_amount").cast("string")
    money = F.when(F.col("ledger_commodity") == "$", F.concat(F.lit("$"), amount)).otherwise(
        F.concat(amount, if_set("ledger_commodity", F.lit(" "), text("ledger_commodity"))))
    posting = F.concat(
        kept_out, F.lit("    "), F.when(F.col("ledger_cleared"), "* ").otherwise(""), account, if_set("ledger_amount", F.lit("  "), money))
    comments = {"cost": F.col("ledger_cost").cast("string"), "note": text("ledger_note")}
    lines = [posting, *[if_set(f"ledger_{name}", kept_out, F.lit(f"    ; {name}: "), value) for name, value in comments.items()]]

    heads = postings.select(*_TRANSACTION).distinct().select(
        *_TRANSACTION, *[F.lit(None).cast("bigint").alias(c) for c in ("ledger_entry", "version_from")], F.lit(0).alias("part"), head.alias("text"))
    return heads.unionByName(
        postings.select(*_TRANSACTION, "ledger_entry", "version_from", F.posexplode(F.array(*lines)).alias("part", "text")).where("text <> ''"))


def write_journals(lines: DataFrame, path: str) -> None:
    """Write every label's lines as text files in its own folder of `path`, in the order of their names.

    Large journals are split over several tasks and files.
    """
    ordered = lines.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    ordered.select("ledger_label", "text").write.partitionBy("ledger_label").mode("errorifexists").text(path)
