"""Integrity checks as Spark jobs.

Parquet enforces no constraints, so each check returns the offending rows;
an empty result passes.  Checks aggregate before they join, so a key that
repeats millions of times costs one partial count per task, not a fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(Exception):
    """A load found rows that break a warehouse constraint."""


def null_violations(df: DataFrame, required: Sequence[str], copy: Sequence[str]) -> DataFrame:
    """One row per (input row, required column that is NULL in it), with ``column_name``."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                       lambda x: x.isNotNull())
    any_null = None
    for c in required:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return (df.filter(any_null).select(*copy, F.explode(missing).alias("column_name")))


def duplicate_keys(df: DataFrame, key: str, out: str = "copies") -> DataFrame:
    """Non-NULL key values found in more than one row, with their row count."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
            .filter(F.col(out) > 1))


def orphan_references(fact: DataFrame, fk: str, known_keys: DataFrame, key: str) -> DataFrame:
    """Non-NULL ``fk`` values of ``fact`` that are absent from ``known_keys[key]``, with line counts."""
    counts = fact.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("lines"))
    keys = known_keys.select(F.col(key).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return counts.join(keys, fk, "left_anti")


def too_long(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """Values longer (in characters) than their column's limit, with how many rows hold them."""
    parts = []
    for column, limit in limits.items():
        parts.append(df.filter(F.length(column) > limit)
                     .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "value", F.length("value").cast("int").alias("char_length"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extra_current_rows(dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Business keys with more than one current version."""
    return (dim.filter(F.col("is_current")).groupBy(F.col(key).alias("business_key"))
            .agg(F.count(F.lit(1)).alias("current_rows")).filter(F.col("current_rows") > 1)
            .select(F.lit(dimension).alias("dimension"), "business_key", "current_rows"))


def history_problems(dim: DataFrame, key: str) -> DataFrame:
    """Type 2 history laws that fail, one row per (key, problem).

    ``version_gap``: versions are not exactly 1..n.  ``overlap_or_gap``: in
    version order a ``valid_to`` differs from the next ``valid_from``, or a
    ``valid_from`` is not before its ``valid_to``.  ``open_not_last``: a row
    other than the highest version is open.  ``flag_mismatch``: ``is_current``
    disagrees with an open ``valid_to``.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy("version")
    d = (dim.withColumn("_next_from", F.lead("valid_from").over(w))
         .withColumn("_max_version", F.max("version").over(Window.partitionBy(key))))
    per_row = d.select(
        key,
        (F.col("_next_from").isNotNull() & ~F.col("valid_to").eqNullSafe(F.col("_next_from"))
         | (F.col("valid_to").isNotNull() & (F.col("valid_from") >= F.col("valid_to")))).alias("overlap_or_gap"),
        (F.col("valid_to").isNull() & (F.col("version") != F.col("_max_version"))).alias("open_not_last"),
        (F.col("is_current") != F.col("valid_to").isNull()).alias("flag_mismatch"),
        "version")
    g = per_row.groupBy(key).agg(
        F.max(F.col("overlap_or_gap").cast("int")).alias("overlap_or_gap"),
        F.max(F.col("open_not_last").cast("int")).alias("open_not_last"),
        F.max(F.col("flag_mismatch").cast("int")).alias("flag_mismatch"),
        F.min("version").alias("lo"), F.max("version").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("version").alias("nd"))
    gap = ~((F.col("lo") == 1) & (F.col("hi") == F.col("n")) & (F.col("nd") == F.col("n")))
    problems = F.array(
        F.when(gap, F.lit("version_gap")),
        F.when(F.col("overlap_or_gap") == 1, F.lit("overlap_or_gap")),
        F.when(F.col("open_not_last") == 1, F.lit("open_not_last")),
        F.when(F.col("flag_mismatch") == 1, F.lit("flag_mismatch")))
    return (g.select(key, F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem")))


def fingerprint(df: DataFrame) -> DataFrame:
    """One row that is equal for two tables of the same columns when they hold the same rows equally often.

    Each row gives two 64-bit hashes of all its values and of which are NULL; their halves are added up, so
    neither order nor partitioning matters and no row is shuffled.  Tables that
    differ in any value or number of repeats get equal sums with a chance of about 2^-128.
    """
    nulls = [F.col(c).isNull() for c in df.columns]
    halves = [half for seed in (1, 2) for h in [F.xxhash64(F.lit(seed), *nulls, *df.columns)]
              for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *(F.coalesce(F.sum(h), F.lit(0)).alias(f"sum_{i}") for i, h in enumerate(halves)))


def require_empty(df: DataFrame, what: str) -> None:
    """Raise :class:`IntegrityError` when a check found rows (reads at most one row)."""
    if df.limit(1).count():
        raise IntegrityError(f"integrity check failed: {what}")


def require_all_empty(found: dict[str, DataFrame]) -> None:
    """Run several checks as one Spark job; raise naming every check that found rows."""
    if not found:
        return
    parts = [df.limit(1).select(F.lit(name).alias("check")) for name, df in found.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    failed = sorted({r["check"] for r in union.collect()})
    if failed:
        raise IntegrityError("integrity checks failed: " + ", ".join(failed))
