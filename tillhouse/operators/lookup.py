"""Dimension lookups that broadcast only a side of proven size.

A dimension is broadcast when an upper bound on its row count (usually the
row count of the raw feed it was built from, which Parquet answers from file
metadata) is below ``tillhouse.broadcast.maxRows``.  Otherwise the join
shuffles both sides; keys whose fact rows exceed ``tillhouse.skew.hotKeyRows``
are salted so that one hot key (a shared guest account, the web store) is
spread over many tasks instead of one.  :func:`lookup_in_cells` joins several large
dimensions and moves every fact row only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil, prod
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_SALTS = 32

#: The fewest and the most fact rows that a cell of a grid should hold.
CELL_ROWS = 100_000, 3_000_000
#: Keys are counted by this many hashes, so that a count moves few rows however many keys there are.
KEY_HASHES = 65_536


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


_BOUNDS: dict = {}


def row_bound(df: DataFrame) -> int:
    """The exact row count of a dimension's source, used as its size bound.

    Counts are remembered per (plan, input files), so jobs in one session do
    not recount an unchanged feed; new or rewritten files give a new entry.
    """
    try:
        key = (df.semanticHash(), tuple(sorted(df.inputFiles())))
    except Exception:
        return df.count()
    if key not in _BOUNDS:
        _BOUNDS[key] = df.count()
    return _BOUNDS[key]


def fits_broadcast(df: DataFrame, bound: int | None = None) -> bool:
    """True when the frame (or the given upper bound on its rows) is small enough to broadcast."""
    limit = _conf_int(df, "tillhouse.broadcast.maxRows", DEFAULT_MAX_BROADCAST_ROWS)
    if bound is None:
        bound = df.limit(limit + 1).count()
    return bound <= limit


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "inner",
           bound: int | None = None) -> DataFrame:
    """Join a fact to a dimension on equal keys.

    Broadcast when the dimension's size is proven small, otherwise a shuffle
    join with hot keys salted.  ``bound`` is an upper bound on the dimension's
    rows; without it the dimension is counted.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dim, bound):
        return fact.join(F.broadcast(dim), on, how)
    if fact.isStreaming:
        # A stream joins a static side per micro-batch; hot keys cannot be
        # counted ahead of time, so the plain shuffle join is used.
        return fact.join(dim, on, how)
    return salted_join(fact, dim, on, how)


def lookup_all(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, int | None]]) -> DataFrame:
    """Join a fact to several (dimension, key, row bound) on equal keys.

    Dimensions that need a shuffle come first, while the rows still lack the
    attributes of the others, and hot keys are counted in the fact as given, so
    no join is computed again for counting.
    """
    small = [fits_broadcast(dim, bound) for dim, _, bound in dims]
    out = fact
    for (dim, key, _), fits in zip(dims, small):
        if not fits:
            out = salted_join(out, dim, [key], counted=fact)
    for (dim, key, _), fits in zip(dims, small):
        if fits:
            out = out.join(F.broadcast(dim), key)
    return out


def salted_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner",
                hot_rows: int | None = None, salts: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Shuffle join where keys with very many fact rows are split over ``salts`` tasks.

    Hot keys are found exactly by a map-side-combined count of the fact's key
    columns.  There are at most ``fact rows / hot_rows`` of them, so the list is
    bounded and broadcast.  Fact rows of a hot key get a salt from a hash of
    the whole row; the dimension rows of hot keys are copied once per salt.
    ``counted`` holds the keys at least as often as ``fact`` and is cheaper to count.
    """
    on = list(on)
    hot_rows = hot_rows or _conf_int(fact, "tillhouse.skew.hotKeyRows", DEFAULT_HOT_KEY_ROWS)
    salts = salts or _conf_int(fact, "tillhouse.skew.salts", DEFAULT_SALTS)
    hot = ((fact if counted is None else counted).groupBy(*on).count().filter(F.col("count") >= hot_rows)
           .select(*on, F.lit(True).alias("_hot")))
    hot = F.broadcast(hot)
    # A NULL key matches nothing, so its rows may go anywhere.
    spread = reduce(or_, (F.col(c).isNull() for c in on), F.col("_hot"))
    f = (fact.join(hot, on, "left")
         .withColumn("_salt", F.when(spread, F.pmod(F.xxhash64(*fact.columns), F.lit(salts)))
                     .otherwise(F.lit(0)).cast("int"))
         .drop("_hot"))
    d = (dim.join(hot, on, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                        .otherwise(F.array(F.lit(0)))))
         .drop("_hot"))
    return f.join(d.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _key_hash(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(KEY_HASHES))


def _hot_hashes(fact: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """For each key column, the hashes that at least ``tillhouse.skew.hotKeyRows`` fact rows share."""
    counts = [fact.where(F.col(k).isNotNull()).groupBy(_key_hash(k).alias("hash")).count().select(F.lit(k).alias("key"), "hash", "count")
              for k in keys]
    hot = reduce(DataFrame.unionByName, counts).where(F.col("count") >= _conf_int(fact, "tillhouse.skew.hotKeyRows", DEFAULT_HOT_KEY_ROWS))
    found = {k: [] for k in keys}
    for row in hot.collect():
        found[row["key"]].append(row["hash"])
    return found


def _grid(bounds: Sequence[int], cells: int) -> list[int]:
    """How many slices to cut each dimension into for at least ``cells`` cells, the largest slice always cut first."""
    sizes = [1] * len(bounds)
    while prod(sizes) < cells:
        widest = max(range(len(bounds)), key=lambda i: bounds[i] / sizes[i])
        sizes[widest] += 1
    return sizes


def lookup_in_cells(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, int]], how: str = "inner",
                    counted: DataFrame | None = None, arrange: bool = False) -> DataFrame:
    """Join a fact to several (dimension, key, row bound) on equal keys, shuffling its rows at most once.

    The tasks form a grid with an axis per dimension, cut into slices in proportion to the
    dimensions' sizes.  A fact row goes to the one cell that its keys' hashes name.  Rows of a
    dimension too large to broadcast are copied to all cells of their slice, so every cell
    joins all dimensions by itself.  Fact rows of hot or NULL keys are dealt over all slices, and a hot
    key's dimension row is in every cell.

    Without large dimensions nothing is shuffled, unless ``arrange`` asks for the grid's
    layout.  ``counted`` is a cheaper frame with the same keys, used to count rows.
    """
    large = [not fits_broadcast(dim, bound) for dim, _, bound in dims]
    out = fact
    if any(large) or arrange:
        counted = fact if counted is None else counted
        rows = row_bound(counted)
        fewest, most = CELL_ROWS
        tasks = 2 * fact.sparkSession.sparkContext.defaultParallelism
        sizes = _grid([bound for *_, bound in dims], max(min(tasks, ceil(rows / fewest)), ceil(rows / most)))
        keys = [key for _, key, _ in dims]
        many = rows >= _conf_int(fact, "tillhouse.skew.hotKeyRows", DEFAULT_HOT_KEY_ROWS)
        hot = _hot_hashes(counted, keys) if many else dict.fromkeys(keys, [])
        cell = F.lit(0)
        for axis, (key, size) in enumerate(zip(keys, sizes)):
            anywhere = F.col(key).isNull() | _key_hash(key).isin(hot[key])
            dealt = F.when(anywhere, F.xxhash64(F.lit(axis), *fact.columns)).otherwise(F.xxhash64(key))
            cell = cell * size + F.pmod(dealt, F.lit(size)).cast("int")
        out = fact.withColumn("_cell", cell).repartitionById(prod(sizes), "_cell")
    for axis, (dim, key, _) in enumerate(dims):
        if not large[axis]:
            out = out.join(F.broadcast(dim), key, how)
            continue
        inner = prod(sizes[axis + 1:])
        first = F.pmod(F.xxhash64(key), F.lit(sizes[axis])).cast("int") * inner
        slices = F.array(*(first + outer * sizes[axis] * inner + i for outer in range(prod(sizes[:axis])) for i in range(inner)))
        everywhere = F.sequence(F.lit(0), F.lit(prod(sizes) - 1))
        copies = dim.withColumn("_cell", F.explode(F.when(_key_hash(key).isin(hot[key]), everywhere).otherwise(slices)))
        out = out.join(copies.repartitionById(prod(sizes), "_cell").hint("shuffle_hash"), ["_cell", key], how)
    return out.drop("_cell")
