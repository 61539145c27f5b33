"""Slowly changing dimensions on immutable files.

Parquet has no UPDATE or MERGE, so every operation here is a pure function
from (dimension, batch) to the next dimension, which the caller writes to a
new location.  Comparisons are NULL-safe (``IS NOT DISTINCT FROM``).

* :func:`scd2_merge` applies one batch the way the warehouse's legacy
  Type 2 procedure does: expire changed current rows, pick candidates with
  no identical current row, optionally dedupe them on raw attributes, and
  insert them as the next version.
* :func:`scd2_history` replays every load of a feed in time order in one
  set-based pass (windows per key instead of a loop per load), and
  :func:`extend_history` applies only loads after a watermark to an existing
  history, so a stopped replay resumes where it stopped.
* :func:`scd1_update` and :func:`scd1_upsert` overwrite attributes in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import asc_nulls_last, first_per_group, newest_per_key
from tillhouse.operators.keys import dense_number

Normalizers = dict[str, Callable[[Column], Column]]


@dataclass(frozen=True)
class DimensionSpec:
    """How a feed maps onto a Type 2 dimension."""

    business_key: str
    surrogate_key: str
    attrs: tuple[str, ...]
    normalizers: dict

    def normalized(self) -> list[Column]:
        """The tracked attributes, normalised, under their own names."""
        out = []
        for a in self.attrs:
            f = self.normalizers.get(a)
            out.append((f(F.col(a)) if f else F.col(a)).alias(a))
        return out


def _same(attrs: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for a in attrs:
        c = F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
        cond = c if cond is None else cond & c
    return cond


def split_null_keys(feed: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, quarantined rows whose key is NULL)."""
    return feed.filter(F.col(key).isNotNull()), feed.filter(F.col(key).isNull())


def _next_key_start(dim: DataFrame, surrogate_key: str) -> int:
    return dim.agg(F.max(surrogate_key)).first()[0] or 0


def scd2_merge(dim: DataFrame, batch: DataFrame, spec: DimensionSpec, load_ts,
               attribute_dedup: str = "raw") -> DataFrame:
    """Apply one staging batch to a Type 2 dimension at time ``load_ts``.

    1. Each business key keeps its newest batch row (ties: least raw attributes).
    2. Current rows whose normalised attributes differ are closed at ``load_ts``.
    3. Candidates are batch rows with no identical current row left.
    4. ``attribute_dedup``: ``'raw'`` keeps one candidate per raw attribute
       tuple (newest, ties lowest key), the legacy behaviour, so keys
       sharing attributes are dropped; ``'normalized'`` dedupes on normalised
       values; ``'none'`` keeps every candidate (idempotent on rerun).
    5. Candidates are inserted open-ended as version max(previous) + 1, or 1.
    Keys absent from the batch are untouched; nothing is deleted.
    """
    k, sk = spec.business_key, spec.surrogate_key
    ts = F.lit(load_ts).cast("timestamp_ntz")
    latest = newest_per_key(batch.filter(F.col(k).isNotNull()), k, list(spec.attrs))
    norm = latest.select(k, *[F.col(a).alias("_raw_" + a) for a in spec.attrs],
                         "load_timestamp", *spec.normalized())
    current = dim.filter(F.col("is_current"))
    changed = (current.alias("d")
               .join(norm.alias("b"), (F.col(f"d.{k}") == F.col(f"b.{k}")) & ~_same(spec.attrs, "d", "b"),
                     "left_semi")
               .select(k, "version").withColumn("_expire", F.lit(True)))
    expired = (dim.join(changed, [k, "version"], "left")
               .withColumn("valid_to", F.when(F.col("_expire"), ts).otherwise(F.col("valid_to")))
               .withColumn("is_current", F.when(F.col("_expire"), F.lit(False)).otherwise(F.col("is_current")))
               .drop("_expire"))
    still_current = expired.filter(F.col("is_current"))
    candidates = norm.alias("b").join(still_current.alias("d"),
                                      (F.col(f"b.{k}") == F.col(f"d.{k}")) & _same(spec.attrs, "b", "d"),
                                      "left_anti")
    if attribute_dedup == "raw":
        candidates = first_per_group(candidates, ["_raw_" + a for a in spec.attrs],
                                     [F.col("load_timestamp").desc_nulls_last(), F.col(k).asc()])
    elif attribute_dedup == "normalized":
        candidates = first_per_group(candidates, list(spec.attrs),
                                     [F.col("load_timestamp").desc_nulls_last(), F.col(k).asc()])
    elif attribute_dedup != "none":
        raise ValueError(f"attribute_dedup must be 'raw', 'normalized' or 'none', not {attribute_dedup!r}")
    prior = dim.groupBy(k).agg(F.max("version").alias("_prior"))
    new = (candidates.join(prior, k, "left")
           .select(k, *spec.attrs, ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                   F.lit(True).alias("is_current"),
                   (F.coalesce(F.col("_prior"), F.lit(0)) + 1).cast("int").alias("version")))
    new = dense_number(new, [F.col(k).asc()], sk, _next_key_start(dim, sk))
    cols = [sk, k, *spec.attrs, "valid_from", "valid_to", "is_current", "version"]
    return expired.select(*cols).unionByName(new.select(*cols))


def _per_load_states(feed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One normalised state per (key, load): the key's least raw row in that load."""
    k = spec.business_key
    rows = first_per_group(feed, [k, "load_timestamp"], asc_nulls_last(spec.attrs))
    return rows.select(k, "load_timestamp", *spec.normalized())


def _versions_from_states(states: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keep the states that start a version: a key's first, and each that differs from its predecessor."""
    k = spec.business_key
    w = Window.partitionBy(k).orderBy("load_timestamp")
    changed = F.lit(False)
    for a in spec.attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag("load_timestamp").over(w).isNull()
    return states.withColumn("_starts", first | changed).filter(F.col("_starts")).drop("_starts")


def _close_versions(starts: DataFrame, spec: DimensionSpec, version_offset: Column | None = None) -> DataFrame:
    k = spec.business_key
    w = Window.partitionBy(k).orderBy("valid_from")
    v = F.row_number().over(w)
    if version_offset is not None:
        v = v + version_offset
    return (starts.withColumn("version", v.cast("int"))
            .withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))


def scd2_history(feed: DataFrame, spec: DimensionSpec, start_key: int = 0) -> DataFrame:
    """Full Type 2 history from replaying every load of ``feed`` in time order.

    A version starts at a key's first load and at every later load whose
    normalised tuple differs from the key's previous load (a reverted value
    starts one too; an unchanged load does not).  Rows with a NULL key must
    be split off beforehand with :func:`split_null_keys`.
    """
    k, sk = spec.business_key, spec.surrogate_key
    starts = _versions_from_states(_per_load_states(feed, spec), spec).withColumnRenamed(
        "load_timestamp", "valid_from")
    hist = _close_versions(starts, spec)
    hist = dense_number(hist, [F.col(k).asc(), F.col("version").asc()], sk, start_key)
    return hist.select(sk, k, *spec.attrs, "valid_from", "valid_to", "is_current", "version")


def extend_history(history: DataFrame, feed: DataFrame, spec: DimensionSpec, applied_through) -> DataFrame:
    """Apply only the loads after ``applied_through`` to an existing history.

    Each key's open version stands for its last applied load, so the result
    equals :func:`scd2_history` over all loads.  Loads at or before the
    watermark are ignored, so rerunning an applied load changes nothing.
    Closed versions pass through untouched; an open version is closed when a
    later load changes the key.
    """
    k, sk = spec.business_key, spec.surrogate_key
    fresh = feed.filter(F.col("load_timestamp") > F.lit(applied_through).cast("timestamp_ntz"))
    states = _per_load_states(fresh, spec)
    current = history.filter(F.col("is_current"))
    seed = current.select(k, F.col("valid_from").alias("load_timestamp"), *spec.attrs,
                          F.col("version").alias("_v"), F.col(sk).alias("_sk"))
    combined = seed.unionByName(states.withColumn("_v", F.lit(None).cast("int"))
                                .withColumn("_sk", F.lit(None).cast("long")))
    starts = _versions_from_states(combined, spec).withColumnRenamed("load_timestamp", "valid_from")
    base = F.first("_v", ignorenulls=True).over(Window.partitionBy(k))
    reopened = _close_versions(starts.withColumn("_base", base), spec,
                               F.coalesce(F.col("_base") - 1, F.lit(0)))
    kept = reopened.filter(F.col("_sk").isNotNull())
    new = reopened.filter(F.col("_sk").isNull())
    new = dense_number(new, [F.col(k).asc(), F.col("version").asc()], sk, _next_key_start(history, sk))
    cols = [sk, k, *spec.attrs, "valid_from", "valid_to", "is_current", "version"]
    closed = history.filter(~F.col("is_current"))
    return (closed.select(*cols)
            .unionByName(kept.withColumnRenamed("_sk", sk).select(*cols))
            .unionByName(new.select(*cols)))


def scd1_update(dim: DataFrame, updates: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Overwrite ``attrs`` of dimension rows whose key has an update row; insert nothing.

    A NULL in the update overwrites a value (matched rows take the update
    as is, rather than ``coalesce``), and surrogate keys never change.
    """
    u = updates.select(key, *[F.col(a).alias("_new_" + a) for a in attrs], F.lit(True).alias("_hit"))
    j = dim.join(u, key, "left")
    for a in attrs:
        j = j.withColumn(a, F.when(F.col("_hit"), F.col("_new_" + a)).otherwise(F.col(a)))
    return j.select(*dim.columns)


def scd1_upsert(dim: DataFrame, batch: DataFrame, key: str, surrogate_key: str,
                attrs: Sequence[str]) -> DataFrame:
    """Overwrite existing keys from ``batch`` and insert new keys after the largest surrogate key."""
    updated = scd1_update(dim, batch, key, attrs)
    new = batch.join(dim.select(key), key, "left_anti").select(key, *attrs)
    new = dense_number(new, [F.col(key).asc()], surrogate_key, _next_key_start(dim, surrogate_key))
    return updated.unionByName(new.select(*dim.columns))
