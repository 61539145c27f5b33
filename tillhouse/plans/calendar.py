"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    CALENDAR_END, CALENDAR_START, date_key_of, month_name, sunday_based_day,
)


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when start > end.

    Columns: date_key (yyyyMMdd), full_date, year_number, month_number,
    month_name, quarter_number, day_of_week (Sunday = 0), is_weekend.
    Built from ``spark.range`` so it needs no driver-side loop.
    """
    days = max((end - start).days + 1, 0)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date"))
            .select(date_key_of("full_date").alias("date_key"), "full_date",
                    F.year("full_date").alias("year_number"),
                    F.month("full_date").alias("month_number"),
                    month_name("full_date").alias("month_name"),
                    F.quarter("full_date").alias("quarter_number"),
                    sunday_based_day("full_date").alias("day_of_week"))
            .withColumn("is_weekend", F.col("day_of_week").isin(0, 6)))


def build_dim_date_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The default business calendar (the landing folder is not needed)."""
    return build_dim_date(spark)

# The calendar in DuckDB, for reference SQL.
CALENDAR_SQL = """
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year_number, CAST(month(d) AS INTEGER) AS month_number,
         monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter_number,
         CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(DATE '2023-11-30', DATE '2025-11-30', INTERVAL 1 DAY)) AS DATE) AS d)
)"""
