"""Exact equal-count tiles over a global order, without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import global_position


def exact_ntile(df: DataFrame, order: Sequence[Column], tiles: int, out: str) -> DataFrame:
    """``ntile(tiles)`` over ``order``, computed from global positions.

    With ``N = tiles * q + r`` rows, the first ``r`` tiles hold ``q + 1`` rows
    and the rest ``q``, exactly as SQL's NTILE.  Positions come from a
    range-partitioned sort, so no task ever holds the whole input.
    """
    pos = global_position(df, order, "_p")
    n = pos.agg(F.count(F.lit(1)).alias("_n"))
    q = F.floor(F.col("_n") / tiles).cast("long")
    r = (F.col("_n") % tiles).cast("long")
    p = F.col("_p")
    big = r * (q + 1)
    tile = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(
        F.when(q > 0, r + F.floor((p - big) / F.greatest(q, F.lit(1))) + 1))
    return (pos.crossJoin(F.broadcast(n)).withColumn(out, tile.cast("int")).drop("_p", "_n"))
