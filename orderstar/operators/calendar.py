"""Calendar dimension: build, top up, holiday flags.

The calendar has one row per day, so its size is bounded by the span of
dates it covers (about 366 rows a year) and never by the order volume.  That
proven bound is why report joins may broadcast it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas as S

DEFAULT_DAYS = 365


def calendar_columns(date_id: Column) -> list[Column]:
    """The calendar row for ``date_id``: parts, weekend flag, holiday false.

    Saturday and Sunday are the weekend (``dayofweek`` numbers Sunday 1 and
    Saturday 7).  Holidays come from a supplied list, see ``mark_holidays``.
    """
    return [
        date_id.alias("date_id"),
        F.year(date_id).alias("year"),
        F.month(date_id).alias("month"),
        F.dayofmonth(date_id).alias("day"),
        F.quarter(date_id).alias("quarter"),
        F.dayofweek(date_id).isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]


def calendar_rows(dates: DataFrame, date_col: str = "date_id") -> DataFrame:
    """Calendar rows for the distinct non-null dates in ``dates[date_col]``."""
    day = F.col(date_col)
    return dates.where(day.isNotNull()).select(day.alias("_d")).distinct().select(*calendar_columns(F.col("_d")))


def calendar_build(spark: SparkSession, start: dt.date | str, days: int = DEFAULT_DAYS) -> DataFrame:
    """``days`` consecutive calendar rows from ``start``."""
    start_col = F.to_date(F.lit(str(start)))
    return spark.range(days).select(*calendar_columns(F.date_add(start_col, F.col("id").cast("int"))))


def missing_dates(calendar: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of ``candidates`` whose date_id the calendar lacks."""
    stored = calendar.select("date_id").where(F.col("date_id").isNotNull())
    return candidates.join(stored, "date_id", "left_anti")


def calendar_top_up(
    spark: SparkSession, calendar: DataFrame, start: dt.date | str, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The calendar plus the days of ``calendar_build(start, days)`` it lacks.

    Stored rows are never altered or duplicated, gaps before ``start`` stay,
    and applying it again to its own output adds nothing.
    """
    fresh = missing_dates(calendar, calendar_build(spark, start, days))
    return calendar.select(*S.DIM_DATE_COLUMNS).unionByName(fresh)


def mark_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """The calendar with ``is_holiday`` true exactly on supplied holiday dates.

    Holiday names play no part; several names on one date, a holiday listed
    twice or a row without a date never add calendar rows.
    """
    holiday_dates = (
        holidays.where(F.col("holiday_date").isNotNull())
        .select(F.col("holiday_date").alias("_hd"))
        .distinct()
        .withColumn("_is_holiday", F.lit(True))
    )
    flagged = calendar.join(holiday_dates, calendar["date_id"] == holiday_dates["_hd"], "left")
    return flagged.select(
        *[c for c in S.DIM_DATE_COLUMNS if c != "is_holiday"],
        F.coalesce(F.col("_is_holiday"), F.lit(False)).alias("is_holiday"),
    )
