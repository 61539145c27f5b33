"""Text quality scores learned from preferences between documents.

Each labelled good text is preferred to labelled bad ones.  A Bradley-Terry
model gives every document a strength, linear in statistics of its whole text,
so that the chance of one being preferred to another follows from the
difference of their strengths; it is fitted by logistic loss over all pairs.
The cut between good and bad is the quantile of the learned strengths at the
share of bad texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.labelled import fold, known_labels
from tillhouse.llm.tables import table, written
from tillhouse.operators.keys import global_position

KEEP = 0.7  # the score at the cut
STATISTICS = 16
BAND, FARTHEST = 1 / 32, 40.0  # width of a band of strengths, and the strength from which they share one


def _character_classes() -> np.ndarray:
    """Class of each character below U+0250: 1 lower-case or caseless letter, 2 upper-case, 3 digit, 4 white space, 5 sentence mark, 6 other."""
    def kind(c: str) -> int:
        if c.isupper():
            return 2
        return 1 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 5 if c in ".,;:?'\"()-" else 6
    return np.array([kind(chr(i)) for i in range(0x250)], np.uint8)


CLASSES = _character_classes()


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text that don't depend on its language or length; zeros for an empty one."""
    words = (text or "").split()
    if not words:
        return np.zeros(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(np.where(codes < 0x250, CLASSES[np.minimum(codes, 0x24F)], 1), minlength=7)
    visible = len(codes) - kinds[4]
    letters = kinds[1] + kinds[2]
    n, lines = len(words), [x for x in text.split("\n") if x.strip()]
    shares = np.array([
        kinds[2] / max(letters, 1), kinds[3] / visible, kinds[5] / visible, kinds[6] / visible,
        sum(map(eq, words, words[1:])) / n,  # words that repeat the word before them
        1 - len(set(lines)) / len(lines),
        min(abs(np.log(letters / n + 0.1) - np.log(5.5)), 3),
    ])
    return np.concatenate([shares, np.sqrt(shares), [1, min(np.log1p(n), 5) / 5]])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """0 to 1, with ``KEEP`` at the cut."""
        strength = (statistics - self.mean) @ self.weights
        return 1 / (1 + np.exp(-np.clip((strength - self.cut) / self.spread + np.log(KEEP / (1 - KEEP)), -500, 500)))


def _described(texts: DataFrame, key: str) -> DataFrame:
    """(key, x0, x1, ...): the statistics of each text beside one other column."""
    names = [f"x{k}" for k in range(STATISTICS)]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_statistics(t.as_py()) for t in batch["text"]]).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch[key], *(pa.array(x[:, k]) for k in range(STATISTICS))], names=[key, *names])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select("text", key).mapInArrow(describe, f"`{key}` {kind}, " + ", ".join(f"{x} double" for x in names))


def _moments(rows: DataFrame) -> tuple[dict[bool, int], np.ndarray, np.ndarray]:
    """The number of good and bad texts, and the mean and covariance of all statistics."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([c.to_numpy() for c in batch.columns[1:]], 1)
            good = int(batch["good"].to_numpy(zero_copy_only=False).sum())
            sums = np.concatenate([[good, len(x) - good], x.sum(0), (x.T @ x).ravel()])
            yield pa.RecordBatch.from_pydict({"k": np.arange(len(sums), dtype=np.int32), "v": sums})

    sums = rows.mapInArrow(add_up, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas().sort_values("k")["v"].to_numpy()
    if not len(sums):
        return {True: 0, False: 0}, np.zeros(STATISTICS), np.zeros((STATISTICS, STATISTICS))
    n, mean = sums[0] + sums[1], sums[2:2 + STATISTICS] / (sums[0] + sums[1])
    return ({True: int(sums[0]), False: int(sums[1])}, mean,
            sums[2 + STATISTICS:].reshape(STATISTICS, STATISTICS) / n - np.outer(mean, mean))


def _strength(weights: np.ndarray, mean: np.ndarray) -> Column:
    return reduce(add, ((F.col(f"x{k}") - float(m)) * float(w) for k, (w, m) in enumerate(zip(weights, mean))))


def _by_strength(rows: DataFrame, weights: np.ndarray, mean: np.ndarray) -> dict[bool, tuple[np.ndarray, ...]]:
    """For good and for bad texts: the mean strength, number and mean statistics of those in each narrow band of strengths."""
    band = F.round(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), _strength(weights, mean))) / BAND)
    bands = (rows.groupBy("good", band.alias("band"))
             .agg(F.count(F.lit(1)).alias("n"), *(F.avg(f"x{k}").alias(f"x{k}") for k in range(STATISTICS))).toPandas())
    found = {}
    for good in (True, False):
        own = bands[bands["good"] == good]
        x = own[[f"x{k}" for k in range(STATISTICS)]].to_numpy() - mean
        found[good] = x @ weights, own["n"].to_numpy() / own["n"].sum(), x
    return found


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> QualityModel:
    """Learn from all documents that have a label in ``quality``; ``learn_from`` limits the labels that may be seen.

    The statistics are made where the texts lie, and only these are joined with the labels.
    """
    statistics = _described(docs.where("doc_id is not null"), "doc_id")
    return _fit(statistics.join(known_labels(labels, "quality", learn_from), "doc_id"))


def fit_quality(texts: DataFrame) -> QualityModel:
    """Learn from (text, label) rows, label 1 being good."""
    return _fit(_described(texts, "label"))


def _fit(described: DataFrame, strength: float = 1e-4, steps: int = 50) -> QualityModel:
    """Learn from the statistics and the label of each text.

    Every pair of a good and a bad text counts.  The chance of a pair depends on
    the two strengths alone, so each step of Newton's method adds the texts up by
    narrow bands of strength on the executors, and the driver pairs the bands,
    whose number is bounded.  The cut comes from the strengths of all texts.
    Without both labels, every text gets a score above the cut, or below it where
    only bad texts are known.
    """
    rows = written(described.select((F.col("label") == 1).alias("good"), *(f"x{k}" for k in range(STATISTICS))), "quality-statistics")
    counts, mean, covariance = _moments(rows)
    if not counts[True] or not counts[False]:
        return QualityModel(np.zeros(STATISTICS), np.zeros(STATISTICS), 5.0 if counts[False] else -5.0, 1.0)
    scale = np.sqrt(np.maximum(np.diag(covariance), 0))
    scale[scale < 1e-7] = np.inf  # a statistic without variation says nothing
    shape = covariance / np.outer(scale, scale)

    def slope(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss over all pairs, its gradient and about its curvature."""
        bands = _by_strength(rows, weights / scale, mean)
        (s, n, x), (t, m, y) = bands[True], bands[False]
        x, y, ahead, pairs = x / scale, y / scale, s[:, None] - t, np.outer(n, m)
        missed = pairs / (1 + np.exp(np.clip(ahead, -500, 500)))
        bend = missed * (1 - missed / pairs)
        between = x.T @ bend @ y
        within = np.maximum(np.diag(shape - (x.T * n) @ x * counts[True] / sum(counts.values())
                                    - (y.T * m) @ y * counts[False] / sum(counts.values())), 0)
        curve = (x.T * bend.sum(1)) @ x + (y.T * bend.sum(0)) @ y - between - between.T + np.diag(2 * bend.sum() * within + strength)
        return ((pairs * np.logaddexp(0, -ahead)).sum() + strength / 2 * weights @ weights,
                missed.sum(0) @ y - missed.sum(1) @ x + strength * weights, curve)

    weights = np.zeros(STATISTICS)
    loss, gradient, curve = slope(weights)
    part = 1.0
    for _ in range(steps):
        step = np.linalg.solve(curve, gradient)
        if gradient @ step < 1e-7:
            break
        tried = slope(weights - part * step)
        if tried[0] < loss:
            weights, (loss, gradient, curve), part = weights - part * step, tried, min(1.0, 2 * part)
        else:
            part /= 4
    weights = weights / scale
    # The quantile at the share of bad texts, half-way to the next text.
    placed = global_position(rows.select(_strength(weights, mean).alias("strength")), [F.col("strength")])
    cut = placed.where(F.col("position").isin(counts[False] - 1, counts[False])).agg(F.avg("strength")).first()[0]
    return QualityModel(mean, weights, float(cut), float(np.sqrt(max(weights @ covariance @ weights, 0)) + 1e-9) / 4)


def score_quality(docs: DataFrame, model: QualityModel, score: str = "score", text: str = "text") -> DataFrame:
    """Add a quality score, 0 to 1, for each whole text; from ``KEEP`` on, a text counts as good.

    Every row stays; null texts count as empty, and a column named like
    ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([text_statistics(t) for t in texts]).reshape(len(texts), STATISTICS)))

    return docs.withColumn(score, quality(F.col(text)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of one fold in four."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = learn_quality(docs, labels, fold(F.col("doc_id"), 4) != 2)
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= KEEP).cast("int").alias("predicted")))
