"""Pick one row per group under a total order.

``row_number() == 1`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most one row per key: a key that holds a third of all rows
still moves only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    """Ascending, binary (code point) order with NULLs last, column by column."""
    return [F.col(c).asc_nulls_last() for c in cols]


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of every ``keys`` group under ``order`` (NULL keys form a group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def newest_per_key(df: DataFrame, key: str, attrs: Sequence[str], ts: str = "load_timestamp") -> DataFrame:
    """Each key's row with the latest ``ts``; ties go to the least attributes, NULLs last."""
    return first_per_group(df, [key], [F.col(ts).desc_nulls_last(), *asc_nulls_last(attrs)])


def earliest_per_key(df: DataFrame, key: str, attrs: Sequence[str], ts: str = "load_timestamp") -> DataFrame:
    """Each key's row with the earliest ``ts``; ties go to the least attributes, NULLs last."""
    return first_per_group(df, [key], [F.col(ts).asc_nulls_last(), *asc_nulls_last(attrs)])


def one_per_attribute_tuple(df: DataFrame, key: str, attrs: Sequence[str],
                            ts: str = "load_timestamp") -> DataFrame:
    """One row per raw attribute tuple (NULLs equal): the newest, ties the lowest key.

    This is the attribute dedupe of the product and customer loads: distinct
    business keys that carry identical raw attributes collapse to one.
    """
    return first_per_group(df, list(attrs), [F.col(ts).desc_nulls_last(), F.col(key).asc_nulls_last()])
