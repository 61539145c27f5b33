"""Whitening embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The vectors to fit, centred, are the rows of a tall matrix X.  Each turn takes a
direction v, forms X v row by row where the rows lie, and sums Xᵀ(X v) over all
of them; the driver keeps only what is as short as a vector.  The turns reduce X to
a small bidiagonal matrix, whose singular value decomposition gives the
principal components and the deviations along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import table, written

COMPONENTS = 16
STEP, SHIFT = 64, 1_000_000  # entries are counted in 64ths, from a million up
BLOCK = 4_096
ROUNDING = 1e-12


def whole_entries(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the vectors whose entries are all finite, x being their entries as whole numbers."""
    v = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform(v, lambda c: F.floor(STEP * c).cast("long") + SHIFT).alias("x")))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_blocks(distinct: DataFrame) -> DataFrame:
    """The vectors ``x`` as blocks of up to ``BLOCK`` rows, so that each turn reads them as ready matrices."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = matrix(batch["x"].slice(start, BLOCK))
                yield pa.RecordBatch.from_pydict({"n": [len(rows)], "rows": [rows.astype("<i8").tobytes()]})

    return distinct.mapInArrow(pack, "n long, rows binary")


def summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks; ``part`` returns as many numbers for each block.

    Every task adds up its own blocks first, and Spark adds the tasks' sums place by place.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for n, rows in zip(batch["n"].to_pylist(), batch["rows"]):
                value = part(np.frombuffer(rows.as_buffer(), "<i8").reshape(n, -1))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    sums = blocks.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The bidiagonal B and the orthonormal V with X V = U B, for an X of ``size`` columns.

    X is reached through ``product(W)`` alone: for the last column w of W it returns
    Xᵀ X w, followed by the inner products of X w with X times each column of W.  A left
    vector is X times a few coefficients, so that no vector as long as X is ever
    stored: tasks form their rows of it anew.  Both sides are orthogonalised
    against all earlier vectors.  Where a turn finds nothing new, the next starts from
    a fresh direction, so that equal deviations are all found.
    """
    rng = np.random.default_rng(seed)
    right, left, images = (np.zeros((size, size)) for _ in range(3))  # V; U = X left; images = Xᵀ U
    bidiagonal = np.zeros((size, size))
    v, longest = rng.standard_normal(size), 0.0
    for k in range(size):
        for _ in range(3):
            v = v - right[:, :k] @ (right[:, :k].T @ v)
            v /= np.linalg.norm(v)
        right[:, k] = coefficients = v
        for again in (False, True):
            answer = product(np.column_stack([left[:, :k], coefficients]))
            image, along, square = answer[:size], answer[size:-1], answer[-1]
            if k and not again:
                bidiagonal[k - 1, k] = along[-1]
            coefficients, image = coefficients - left[:, :k] @ along, image - images[:, :k] @ along
            length = np.sqrt(max(square - along @ along, 0.0))
            if length > 0.1 * np.sqrt(square):
                break  # else the difference is mostly rounding, and is taken once more from what is left
        longest = max(longest, length)
        v = rng.standard_normal(size)
        if length > ROUNDING * longest:
            bidiagonal[k, k] = length
            left[:, k], images[:, k] = coefficients / length, image / length
            onward = images[:, k] - right[:, :k + 1] @ (right[:, :k + 1].T @ images[:, k])
            if np.linalg.norm(onward) > ROUNDING * longest:
                v = onward
    return bidiagonal, right


WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``vectors`` (vec_id, embedding) along the first principal components, one row each.

    ``whitened`` is the centred vector's part along the component over the standard
    deviation there.  The components are fitted to each distinct vector once, ``n`` in
    all, with entries rounded down to 64ths.  ``explained`` is the component's share of the
    whole variance, ``deviation`` the squared distance of n times the vector from the sum
    of all, and ``identity_error`` says how far the covariance of the result is from the
    identity.  Left out are null vectors, vectors with a null or non-finite entry, those
    of another length than most, and components without any variance; a table
    without two different vectors thus gives no rows.  Rows that repeat are all kept,
    other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = written(whole_entries(vectors), "whole-entries")
    common = (usable.groupBy(F.size("x").alias("size")).count().where("size > 0")
              .orderBy(F.desc("count"), F.desc("size")).first())
    if common is None:
        return spark.createDataFrame([], WHITENED)
    size = common["size"]
    usable = usable.where(F.size("x") == size)
    blocks = written(in_blocks(usable.select("x").distinct()), "vector-blocks")
    n = blocks.agg(F.sum("n")).first()[0]
    sums = summed(blocks, lambda rows: rows.sum(0), "long")

    def product(columns: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = (n * rows - sums) / n
            along = centred @ columns
            return np.concatenate([centred.T @ along[:, -1], along.T @ along[:, -1]])
        return summed(blocks, part, "double")

    bidiagonal, right = bidiagonalise(product, size)
    _, lengths, turned = np.linalg.svd(bidiagonal)
    kept = min(components, int((lengths > size * ROUNDING * lengths[0]).sum()))
    if not kept:
        return spark.createDataFrame([], WHITENED)
    explained = (lengths ** 2 / (lengths ** 2).sum())[:kept]
    whiten = (right @ turned.T)[:, :kept] / (lengths[:kept] / np.sqrt(n))

    def spread(rows: np.ndarray) -> np.ndarray:
        white = (n * rows - sums) / n @ whiten
        return (white.T @ white).ravel()

    error = float(np.abs(summed(blocks, spread, "double").reshape(kept, kept) / n - np.eye(kept)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = n * matrix(batch["x"]) - sums
            if ((apart.astype(float) ** 2).sum(1) >= 2.0 ** 63).any():
                raise OverflowError("a squared deviation does not fit into a long")
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(batch.num_rows), kept))),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows),
                "n": np.full(batch.num_rows * kept, n),
                "deviation": np.repeat((apart ** 2).sum(1), kept),
                "whitened": (apart / n @ whiten).ravel(),
                "explained": np.tile(explained, batch.num_rows),
                "identity_error": np.full(batch.num_rows * kept, error)})

    return usable.mapInArrow(place, WHITENED)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 16 strongest components."""
    return whitened_vectors(table(spark, sf_dir, "embeddings"))
