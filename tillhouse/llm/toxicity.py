"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the character n-grams that occur in it, each scaled by
its naive Bayes log-count ratio: the log of how much more often toxic texts
hold it than other texts do.  A logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.labelled import fold, labelled_texts
from tillhouse.llm.tables import table

LENGTHS = (3, 4, 5)
SLOT_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class NgramReader:
    """Finds the distinct n-gram slots of whole texts; n-grams are hashed to 2**SLOT_BITS slots."""

    def __init__(self) -> None:
        self.place = np.zeros(2 ** SLOT_BITS, np.int32)

    def __call__(self, text: str | None) -> np.ndarray:
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        grams, running = [], codes
        for n in range(2, max(LENGTHS) + 1):
            if len(running) < 2:
                break
            running = (running[:-1] * _MIX) ^ codes[n - 1:]
            if n in LENGTHS:
                grams.append(((running + np.uint64(n)) * _MIX) >> np.uint64(64 - SLOT_BITS))
        if not grams:
            return np.empty(0, np.int64)
        slots = np.concatenate(grams).astype(np.int64)
        order = np.arange(len(slots), dtype=np.int32)
        self.place[slots] = order  # the last of equal slots stays
        return slots[self.place[slots] == order]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per slot (log-count ratio times regression weight) and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(texts: DataFrame, max_features: int = 8192, strength: float = 1.0) -> ToxicityModel:
    """Learn from (text, label) rows, label 1 being toxic.

    N-gram counts come from all the rows; the ``max_features`` n-grams that
    tell the labels apart most clearly are kept, so what reaches the driver is
    bounded by the rows times the features.  With one label only, or no rows at
    all, every text gets the label's share (one half without rows).
    """
    spark = texts.sparkSession
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        share = (toxic + 0.5) / (toxic + other + 1)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, counts = NgramReader(), np.zeros((2, 2 ** SLOT_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[int(label.as_py() == 1), read(text.as_py())] += 1
        slots = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[1, slots]), pa.array(counts[0, slots])],
                                         names=["slot", "toxic", "other"])

    share = toxic / (toxic + other)
    found = F.col("toxic") + F.col("other")
    apart = F.abs(F.col("toxic") - found * share) / F.sqrt(found * share * (1 - share) + 1)
    kept = (texts.mapInArrow(count, "slot long, toxic long, other long").groupBy("slot")
            .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .orderBy(apart.desc(), "slot").limit(max_features).toPandas().sort_values("slot"))
    # Counts are smoothed towards the labels' shares, so that a rare n-gram says little.
    ratios = np.log((kept["toxic"] + share) / toxic) - np.log((kept["other"] + 1 - share) / other)
    slots, ratios = kept["slot"].to_numpy(np.int64), ratios.to_numpy(float)
    known = spark.sparkContext.broadcast(slots)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, column = NgramReader(), np.full(2 ** SLOT_BITS, -1, np.int32)
        column[known.value] = np.arange(len(known.value))
        for batch in batches:
            rows = [column[read(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array([r[r >= 0].tobytes() for r in rows], pa.binary()), batch["label"]],
                                             names=["columns", "label"])

    rows = texts.mapInArrow(features, "columns binary, label int").toPandas()
    held = [np.frombuffer(x, np.int32) for x in rows["columns"]]
    weights, intercept = _regress(held, (rows["label"] == 1).to_numpy(float), ratios, strength)
    return ToxicityModel(slots, weights * ratios, intercept)


def _regress(held: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, strength: float,
             steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on present features with the given scales, by accelerated gradient descent."""
    # One more column stands for the intercept, so that every row holds something.
    scale = np.append(scale, 1.0)
    always = np.array([len(scale) - 1], np.int32)
    blocks = []
    for start in range(0, len(held), 1000):
        some = held[start:start + 1000]
        sizes = np.array([len(x) + 1 for x in some])
        blocks.append((np.concatenate([y for x in some for y in (x, always)]), sizes, np.cumsum(sizes) - sizes,
                       labels[start:start + 1000]))
    squares = sum(float((scale[columns] ** 2).sum()) for columns, *_ in blocks) / len(held)
    step = 1 / (0.25 * squares * len(held) + strength)
    penalty = np.append(np.full(len(scale) - 1, strength), 0.0)
    weights = np.zeros(len(scale))
    weights[-1] = np.log(labels.mean() / (1 - labels.mean()))
    ahead = weights
    for k in range(steps):
        slope, scaled = np.zeros(len(scale)), ahead * scale
        for columns, sizes, starts, wanted in blocks:  # a block at a time keeps the driver's memory small
            margin = np.add.reduceat(scaled[columns], starts)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - wanted
            slope += np.bincount(columns, np.repeat(error, sizes), len(scale))
        new = ahead - step * (slope * scale + penalty * ahead)
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return weights[:-1], float(weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score", text: str = "text") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is toxic; a null text counts as empty.

    Every row stays; a column named like ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, read = shared.value, NgramReader()
        weights = np.zeros(2 ** SLOT_BITS)
        weights[known.slots] = known.weights
        for texts in batches:
            margins = np.array([weights[read(t)].sum() for t in texts]) + known.intercept
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return docs.withColumn(score, probability(F.col(text)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of one fold in five."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", fold(F.col("doc_id"), 5) != 0))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
