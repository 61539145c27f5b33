"""Near-duplicate embeddings by sorted projection passes.

Each pass draws random hyperplanes and writes on which side of each a vector
lies as one string of bits.  Sorted by label and these bits, similar vectors
mostly come to stand close together, so each vector is compared with a bounded
window of the vectors after it.  Verified links of all passes are united into
components.  All links of a vector lie within its component, where the vectors
are then compared exactly, block by block, to count them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.tables import table, written

SIMILAR = 0.98
PASSES, BITS, WINDOW = 12, 63, 32
BLOCK = 2_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the vectors that may link, the embedding as doubles.

    A vector may link if it has an id and a label, only finite components, and
    one that isn't zero.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null and label is not null and embedding is not null")
            .select("vec_id", "label", v.alias("embedding"))
            .where(finite & F.exists(v, lambda x: x != 0)))


def directions(column: pa.Array) -> np.ndarray:
    """Unit vectors, one per row; scaled by the largest component first so that squares stay finite."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def with_sort_keys(vectors: DataFrame, passes: int = PASSES, seed: int = 11) -> DataFrame:
    """Repeat each vector once per pass, with the pass number and its bits there."""
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def keys(embeddings: pd.Series) -> pd.Series:
        out, sizes = pd.Series(index=embeddings.index, dtype=object), embeddings.map(len)
        for size in sizes.unique():
            some = embeddings[sizes == size]
            rows = np.stack(some.to_numpy())
            planes = np.random.default_rng([seed, size]).standard_normal((passes, size, BITS))
            bits = np.stack([((rows @ p) > 0) @ weights for p in planes], 1)
            out[some.index] = pd.Series(list(bits), index=some.index)
        return out

    # Only vectors of one length can be compared, so the length sorts before the bits.
    return (vectors.withColumn("size", F.size("embedding")).withColumn("keys", keys("embedding"))
            .select("vec_id", "label", "size", "embedding", F.posexplode("keys").alias("turn", "key")))


class Forest:
    """Keeps only links that join what earlier links left apart."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.up
        while (above := up.get(x, x)) != x:
            up[x] = x = up.get(above, above)
        return x

    def joins(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.up[a] = b
        return a != b


def window_links(keyed: DataFrame, similar: float = SIMILAR, window: int = WINDOW) -> DataFrame:
    """Links (a, b) between vectors that stand within ``window`` places in some pass.

    A task sees its stretch of the order only; two neighbours that a stretch's
    end parts in one pass meet in others, where the ends fall elsewhere.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, before = Forest(), None
        for batch in batches:
            groups = np.stack([batch[c].to_numpy() for c in ("turn", "label", "size")], 1)
            ids, found = batch["vec_id"].to_numpy(), []
            cuts = [0, *(np.flatnonzero((groups[1:] != groups[:-1]).any(1)) + 1), len(ids)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                rows, own = directions(batch["embedding"].slice(start, end - start)), ids[start:end]
                if before and (before[0] == groups[start]).all():
                    rows, own = np.concatenate([before[1], rows]), np.concatenate([before[2], own])
                for gap in range(1, min(window, len(own) - 1) + 1):
                    close = np.flatnonzero(np.einsum("ij,ij->i", rows[:-gap], rows[gap:]) >= similar)
                    found += [(a, b) for a, b in zip(own[close].tolist(), own[close + gap].tolist()) if forest.joins(a, b)]
                before = (groups[start], rows[-window:], own[-window:])
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()),
                                              pa.array([b for _, b in found], pa.int64())], names=["a", "b"])

    order = ["turn", "label", "size", "key", "vec_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def count_links(vectors: DataFrame, components: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(vec_id, n_links): how many others each vector links with, by comparing whole components.

    A component is dealt into blocks of about ``BLOCK`` vectors and each pair of
    blocks is compared by a task of its own, which returns counts, not pairs.
    """
    members = written(vectors.join(components.withColumnRenamed("id", "vec_id"), "vec_id"), "linked-vectors")
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "own", "vec_id", "embedding"))

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        i, j = key[1].as_py(), key[2].as_py()
        rows = rows.combine_chunks()
        units = directions(rows["embedding"].combine_chunks())
        own, ids = rows["own"].to_numpy(), rows["vec_id"].to_numpy()
        first, second = np.flatnonzero(own == i), np.flatnonzero(own == j)
        close = units[first] @ units[second].T >= similar
        if i == j:
            np.fill_diagonal(close, False)
            return pa.table({"vec_id": ids[first], "n": close.sum(1)})
        return pa.table({"vec_id": np.concatenate([ids[first], ids[second]]),
                         "n": np.concatenate([close.sum(1), close.sum(0)])})

    # Without this, all block pairs of a component would stay in the task that the join before has dealt it to.
    return (dealt.repartition("component", "i", "j").groupBy("component", "i", "j").applyInArrow(count, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n_links")))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least 0.98.
    Null, zero or non-finite vectors and those without a label link with
    nothing.  Ids are taken to be unique; rows that repeat one share its result.
    """
    usable = written(usable_vectors(vectors), "vectors")
    components = written(connected_components(window_links(with_sort_keys(usable))), "vector-components")
    links = count_links(usable, components)
    return (vectors.select("vec_id")
            .join(components.select(F.col("id").alias("vec_id"), F.col("component").alias("component_id")), "vec_id", "left")
            .join(links, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(table(spark, sf_dir, "embeddings"))
