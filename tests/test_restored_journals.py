"""Journals written from the history hold every posting of it, in order."""

import datetime as dt
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

from postbook.operators.timetravel import postings_as_of_version
from postbook.sources.restore import journal_lines, write_journals
from postbook.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.test_tracing import DAY, posting
from tests.test_transfers import LATEST_SCHEMA


def test_one_journal_line_by_line(spark, tmp_path):
    rows = [posting("hub", 7, 2, DAY, "Bank", "-5.00"), posting("hub", 7, 1, DAY, "Rent", "5.00", "EUR", note="two\nlines"),
            posting("hub", 3, 1, DAY + dt.timedelta(1), "Cash", None), posting("hub", 9, 1, None, "Lost", "1.00"),
            posting("hub", 3, 1, DAY + dt.timedelta(1), "Later", "1.00", note="of another load", version=2)]
    rows[2] = (*rows[2][:12], "first", *rows[2][13:])
    rows[0] = (*rows[0][:10], False, True, None, Decimal("-6.00"), "77", *rows[0][15:])  # virtual, with a cost and a code
    rows[1] = (*rows[1][:14], "77", *rows[1][15:])
    write_journals(journal_lines(spark.createDataFrame(rows, LATEST_SCHEMA)), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "ledger_label=hub").glob("part-*"))
    assert "".join(f.read_text() for f in files).splitlines() == [
        "2020/01/02 p", "    * Cash", "    ; note: first", "    * Later  $1.00", "    ; note: of another load",
        "2020/01/01 (77) p", "    * Rent  5.00 EUR", "    ; note: two\\nlines", "    (Bank)  $-5.00", "    ; cost: -6.00",
        "; undated p", ";     * Lost  $1.00"]


def test_journals_of_the_tables_read_back(spark, tmp_path):
    w = Warehouse(spark, data_dir("sf0.001"))
    middle = w.ledger_versions.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ledger_version)").first()[0]
    postings = postings_as_of_version(w.ledger_content, w.ledger_sources, middle).where("ledger_amount IS NOT NULL AND ledger_date IS NOT NULL")
    write_journals(journal_lines(postings), str(tmp_path / "out"))
    found = Counter()
    for folder in Path(tmp_path / "out").glob("ledger_label=*"):
        for line in "".join(f.read_text() for f in sorted(folder.glob("part-*"))).split("\n"):
            if re.match(r"\d{4}/", line):
                day = dt.datetime.strptime(line[:10], "%Y/%m/%d").date()
            elif line.startswith("    ") and not line.startswith("    ;"):
                amount = re.search(r"  \$?(-?[\d.]+)( \w+)?$", line)
                found[folder.name.split("=")[1], day, line.startswith("    * "), Decimal(amount[1])] += 1
    expected = Counter((r.ledger_label, r.ledger_date, bool(r.ledger_cleared), r.ledger_amount) for r in postings.collect())
    assert found == expected and len(found) > 100
