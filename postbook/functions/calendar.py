"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed holidays as MMdd, per country calendar.
AMERICAN_HOLIDAYS = ["0101", "0704", "1225", "1226"]
AUSTRIAN_HOLIDAYS = ["0101", "0106", "0501", "0815", "1101", "1208", "1225", "1226"]
CANADIAN_HOLIDAYS = ["0101", "0701", "1225", "1226"]


def month_of(d: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(d, "month")


def iso_week_year(d: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), d)


def _holiday(md: Column, days: list[str]) -> Column:
    return F.when(md.isin(days), F.lit("Holiday")).otherwise(F.lit("No holiday"))


def period_of_year(md: Column) -> Column:
    """Seasonal period of a MMdd string."""
    return (
        F.when(md.between("0701", "0831"), F.lit("Summer break"))
        .when(md.between("1115", "1225"), F.lit("Christmas season"))
        .when((md > "1225") | (md <= "0106"), F.lit("Winter break"))
        .otherwise(F.lit("Normal"))
    )


def calendar_columns(d: Column) -> list[Column]:
    """The calendar dimension's columns for date column `d`, English names, ISO weeks."""
    md = F.date_format(d, "MMdd")
    weekday = F.weekday(d)  # Monday = 0 .. Sunday = 6
    return [
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("monthname"),
        F.dayofmonth(d).alias("day"),
        F.dayofyear(d).alias("dayofyear"),
        F.date_format(d, "EEEE").alias("weekdayname"),
        F.weekofyear(d).alias("calendarweek"),
        F.date_format(d, "dd. MM. yyyy").alias("formatteddate"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quartal"),
        F.concat(F.date_format(d, "yyyy"), F.lit("/Q"), F.quarter(d).cast("string")).alias("yearquartal"),
        F.date_format(d, "yyyy/MM").alias("yearmonth"),
        F.format_string("%04d/%02d", iso_week_year(d), F.weekofyear(d)).alias("yearcalendarweek"),
        F.when(weekday >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("weekend"),
        _holiday(md, AMERICAN_HOLIDAYS).alias("americanholiday"),
        _holiday(md, AUSTRIAN_HOLIDAYS).alias("austrianholiday"),
        _holiday(md, CANADIAN_HOLIDAYS).alias("canadianholiday"),
        period_of_year(md).alias("period"),
        F.date_sub(d, weekday).alias("cwstart"),
        F.date_add(d, F.lit(6) - weekday).alias("cwend"),
        F.trunc(d, "month").alias("monthstart"),
        F.last_day(d).alias("monthend"),
    ]
