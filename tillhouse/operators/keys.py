"""Dense numbering at any scale.

A global ``row_number()`` would move every row into one task.  Instead rows
are range-partitioned on a total order, sorted inside each partition and
numbered there; partition sizes (one small row per partition) give each
partition its offset.  The numbering is a pure function of the order, so it
does not depend on how the input was split; with a unique order it is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ``order``.

    Rows equal in every order column are interchangeable; they receive
    consecutive positions in some order, and they share one range partition,
    so callers whose rows may repeat many times add a unique tie-breaker.  The sorted, numbered rows are
    checkpointed so that counting the partitions and reading the rows see one
    materialised copy (and lineage is cut for executor loss).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.fillna(0, subset=["_off"])
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_off") + F.col("_idx")).cast("long"))
            .drop("_pid", "_idx", "_off"))


def dense_number(df: DataFrame, order: Sequence[Column], out: str, start: int | Column = 0) -> DataFrame:
    """Number rows ``start + 1`` to ``start + n`` following ``order``."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (global_position(df, order, "_pos")
            .withColumn(out, (start_col + F.col("_pos") + 1).cast("long")).drop("_pos"))


def row_identity(df: DataFrame, out: str) -> DataFrame:
    """A distinct positive number per row without a shuffle.

    Taken straight after a file scan, where the split and row order are fixed,
    so a retried task numbers its rows the same way.  Values are sparse.
    """
    return df.withColumn(out, F.monotonically_increasing_id() + 1)



def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str, block: int = 100_000) -> DataFrame:
    """Add the exact sum of ``value`` over each row and all rows before it in ``order``.

    Rows are summed within blocks of ``block`` positions, and each block starts from the
    sum of the blocks before it, so no task ever holds more than a block, or one
    row per block.  ``order`` must be unique.
    """
    placed = global_position(df, order, "_pos").withColumn("_block", F.floor(F.col("_pos") / block))
    inside = Window.partitionBy("_block").orderBy("_pos")
    before = placed.groupBy("_block").agg(F.sum(value).alias("_sum")).select("_block", F.coalesce(F.sum("_sum").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return (placed.withColumn("_inside", F.sum(value).over(inside)).join(before, "_block")
            .withColumn(out, F.col("_before") + F.col("_inside")).drop("_pos", "_block", "_inside", "_before"))
