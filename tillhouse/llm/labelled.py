"""Labels for fitting classifiers: all of them, or texts for a bounded sample that is spread over the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tables import written


def known_labels(labels: DataFrame, label: str, learn_from: Column | None = None) -> DataFrame:
    """(doc_id, label) of all rows that have both and that ``learn_from`` allows to be seen."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    return usable.select("doc_id", F.col(label).cast("int").alias("label"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None = None,
                   max_rows: int = 20_000) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents, kept in the work folder.

    The rows with the smallest hashes of doc_id are taken, so the sample covers
    every part of the labels and is the same in every run.  ``learn_from`` limits the
    labels that may be seen.  Rows with a null id or label are left out, null
    texts count as empty.  Only the sampled ids, whose number is bounded, are
    broadcast; the documents stay where they are.
    """
    sample = (known_labels(labels, label, learn_from)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return written(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                   .join(F.broadcast(sample), "doc_id").select("text", "label"), "labelled")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds
