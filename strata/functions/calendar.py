"""Date keys and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.repair import ColumnOrName, _col

# Day names that mark a weekend, matched exactly (case and spaces matter).
WEEKEND_DAYS = ("Saturday", "Sunday")


def date_key(c: ColumnOrName) -> Column:
    """Date to a ``yyyyMMdd`` integer key; NULL stays NULL."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def month_name(c: ColumnOrName) -> Column:
    """Full English month name of a date."""
    return F.date_format(_col(c), "MMMM")


def weekend_flag(day_name: ColumnOrName) -> Column:
    """1 when the day name is exactly a weekend day, else 0 (NULL gives 0)."""
    return F.when(_col(day_name).isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0))


def quarter_label(quarter: ColumnOrName, year: ColumnOrName) -> Column:
    """``Q3-2025``; empty text when either part is NULL."""
    return F.coalesce(F.concat(F.lit("Q"), _col(quarter), F.lit("-"), _col(year)), F.lit(""))


def week_label(week: ColumnOrName, year: ColumnOrName) -> Column:
    """``Week31-2025`` (unpadded, sign removed); empty text when a part is NULL."""
    return F.coalesce(
        F.concat(F.lit("Week"), F.abs(_col(week)), F.lit("-"), _col(year)), F.lit(""))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
