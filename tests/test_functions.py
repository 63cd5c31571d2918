"""Parsing, note flattening, CSV fields and calendar attributes on hand-made values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from postbook.functions import calendar, parsing, text
from postbook.sources.register import snapshot_folder


def _one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_money_rounds_half_away_from_zero(spark):
    assert _one(spark, parsing.money, "$-12.505") == Decimal("-12.51")
    assert _one(spark, parsing.money, "0.125") == Decimal("0.13")
    assert _one(spark, parsing.money, "250.5") == Decimal("250.50")
    assert _one(spark, parsing.money, "$1000.00") == Decimal("1000.00")
    assert _one(spark, parsing.money, "1e3") == Decimal("1000.00")
    assert _one(spark, parsing.money, " 7 ") == Decimal("7.00")


def test_money_rejects_formatted_text(spark):
    for bad in ["$1,234.00", "-$12.00", "10 EUR", "", "(40.25)", "1.234,56", None, "9999999999999.00", "NaN"]:
        assert _one(spark, parsing.money, bad) is None, bad


def test_dates(spark):
    assert _one(spark, parsing.posting_date, "2016/01/05") == dt.date(2016, 1, 5)
    assert _one(spark, parsing.posting_date, "2016-01-05") == dt.date(2016, 1, 5)
    for bad in ["2016-02-30", "2016", "31/12/2019", "2016/01-05", "2016-1-05", None]:
        assert _one(spark, parsing.posting_date, bad) is None, bad


def test_flags(spark):
    for word in ["true", "t", "yes", "on", "Y", " TRUE ", "1"]:
        assert _one(spark, parsing.flag, word) is True, word
    for word in ["false", "0", "off", "No", "f"]:
        assert _one(spark, parsing.flag, word) is False, word
    for bad in ["", "maybe", None, "2"]:
        assert _one(spark, parsing.flag, bad) is None, bad


def test_line_numbers(spark):
    assert _one(spark, parsing.line_number, " 12 ") == 12
    assert _one(spark, parsing.line_number, "+3") == 3
    for bad in ["1.0", "x", "", None, "99999999999999999999"]:
        assert _one(spark, parsing.line_number, bad) is None, bad


def test_one_line_notes(spark):
    assert _one(spark, text.one_line, "a\r\nb\nc\rd") == "a\\nb\\nc\\nd"
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("p", "x"), (None, None)], "p string, t string")
    got = [r[0] for r in df.select(text.posting_note(F.col("p"), F.col("t"))).collect()]
    assert got == ["x", "x", "p", ""]


def test_csv_fields_keep_empty_and_null_apart(spark):
    df = spark.createDataFrame([("a", None, "", 'q "x"', "l1\nl2")], "a string, b string, c string, d string, e string")
    line = df.select(text.csv_record([F.col(c) for c in df.columns])).first()[0]
    assert line == '"a",,"","q ""x""","l1\nl2"'


def test_row_hash_separates_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    h = [r[0] for r in df.select(text.row_hash(["x", "y"])).collect()]
    assert h[0] != h[1]


def _calendar(spark, day):
    df = spark.createDataFrame([(day,)], "d date")
    return df.select(*calendar.calendar_columns(F.col("d"))).first().asDict()


def test_calendar_cases(spark):
    cases = [
        # date, weekday, ISO year/week, week start, month end, holidays (us, at, ca), period
        (dt.date(2016, 1, 3), "Sunday", "2015/53", dt.date(2015, 12, 28), dt.date(2016, 1, 31), (0, 0, 0), "Winter break"),
        (dt.date(2016, 1, 6), "Wednesday", "2016/01", dt.date(2016, 1, 4), dt.date(2016, 1, 31), (0, 1, 0), "Winter break"),
        (dt.date(2016, 1, 7), "Thursday", "2016/01", dt.date(2016, 1, 4), dt.date(2016, 1, 31), (0, 0, 0), "Normal"),
        (dt.date(2016, 2, 29), "Monday", "2016/09", dt.date(2016, 2, 29), dt.date(2016, 2, 29), (0, 0, 0), "Normal"),
        (dt.date(2016, 7, 1), "Friday", "2016/26", dt.date(2016, 6, 27), dt.date(2016, 7, 31), (0, 0, 1), "Summer break"),
        (dt.date(2016, 7, 4), "Monday", "2016/27", dt.date(2016, 7, 4), dt.date(2016, 7, 31), (1, 0, 0), "Summer break"),
        (dt.date(2016, 11, 15), "Tuesday", "2016/46", dt.date(2016, 11, 14), dt.date(2016, 11, 30), (0, 0, 0),
         "Christmas season"),
        (dt.date(2016, 12, 25), "Sunday", "2016/51", dt.date(2016, 12, 19), dt.date(2016, 12, 31), (1, 1, 1),
         "Christmas season"),
        (dt.date(2016, 12, 26), "Monday", "2016/52", dt.date(2016, 12, 26), dt.date(2016, 12, 31), (1, 1, 1),
         "Winter break"),
        (dt.date(2018, 12, 31), "Monday", "2019/01", dt.date(2018, 12, 31), dt.date(2018, 12, 31), (0, 0, 0),
         "Winter break"),
    ]
    for day, weekday, isoweek, start, end, hol, period in cases:
        r = _calendar(spark, day)
        assert r["weekdayname"] == weekday
        assert r["yearcalendarweek"] == isoweek
        assert r["cwstart"] == start and r["cwend"] == start + dt.timedelta(days=6)
        assert r["monthend"] == end
        flags = tuple(int(r[k] == "Holiday") for k in ("americanholiday", "austrianholiday", "canadianholiday"))
        assert flags == hol, day
        assert r["period"] == period
    r = _calendar(spark, dt.date(2016, 1, 3))
    assert r["monthname"] == "January" and r["formatteddate"] == "03. 01. 2016"
    assert r["quartal"] == "Q1" and r["yearquartal"] == "2016/Q1" and r["yearmonth"] == "2016/01"
    assert r["weekend"] == "Weekend" and r["dayofyear"] == 3 and r["calendarweek"] == 53


def test_folder_of_an_export_file_is_cut_off_without_a_pattern(spark):
    folders = {"exports/a/1/x.csv": "exports/a/1/", "x.csv": "", "exports/a/": "exports/a/", "exports/a\nb/1/x.csv": "exports/a\nb/1/", None: None}
    for file, folder in folders.items():
        assert _one(spark, lambda _: snapshot_folder("v"), file) == folder
    assert "regexp" not in str(snapshot_folder("v")).lower()
