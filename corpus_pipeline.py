"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it left and returns those it
leaves, with the same columns; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.jaccard_join import near_duplicates
from tillhouse.llm.labelled import labelled_texts
from tillhouse.llm.mixing import language_domains, mix_documents
from tillhouse.llm.quality_rank import KEEP, learn_quality, score_quality
from tillhouse.llm.tables import table, written
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity


def _free_name(docs: DataFrame, wish: str) -> str:
    """A column name that ``docs`` doesn't use yet."""
    taken = {c.lower() for c in docs.columns}
    while wish in taken:
        wish += "_"
    return wish


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave the documents that are more likely not toxic than toxic.

    Null texts are judged like empty ones.
    """
    model = fit_toxicity(labelled_texts(docs, table(spark, sf_dir, "labels"), "toxic"))
    score = _free_name(docs, "score")
    return score_toxicity(docs, model, score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave the documents on the good side of the quality cut.

    Null texts are judged like empty ones.
    """
    model = learn_quality(docs, table(spark, sf_dir, "labels"))
    score = _free_name(docs, "score")
    return score_quality(docs, model, score).where(F.col(score) >= KEEP).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text stay once, as do rows without an id that repeat a text.
    """
    extra = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.dropDuplicates(["doc_id", "text"]).join(extra, "doc_id", "left_anti").select(*docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of the smaller languages so that these gain weight; none is dropped.

    A document without an id stays once.
    """
    copies, copy = _free_name(docs, "copies"), _free_name(docs, "copy")
    rates = mix_documents(docs, language_domains(docs)).select("doc_id", F.col("copies").alias(copies))
    times = F.greatest(F.coalesce(copies, F.lit(1)), F.lit(1))
    return (docs.join(rates, "doc_id", "left").withColumn(copy, F.explode(F.sequence(F.lit(1), times)))
            .select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by ``token_ids`` and their number, ``n_tokens``; earlier columns of these names give way.

    Null and empty texts have no ids.
    """
    return encode_documents(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near duplicates", drop_near_duplicates),
          ("mixing", mix_languages), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
