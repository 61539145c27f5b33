"""How customers word praise and complaint, learned from their ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.plans.written import computed_once
from tillhouse.sources.landing import Landing
from tillhouse.sources.reviews import upsert_stg_reviews

SCALE = 1_000_000  # weights are whole numbers, so that sums don't depend on their order


def words_of(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a text, in small letters."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}']+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit("."))))
    return F.array_distinct(F.concat(words, pairs))


def word_weights(labelled: DataFrame) -> DataFrame | None:
    """(word, weight): how much more a word speaks for praise than for complaint; None if either is missing.

    ``labelled`` has review_text and praise.  Weights are naive Bayes log ratios of the shares of
    praising and complaining reviews that hold the word.
    """
    totals = labelled.agg(F.count(F.when(F.col("praise"), 1)).alias("p"), F.count(F.when(~F.col("praise"), 1)).alias("c")).first()
    if not totals.p or not totals.c:
        return None
    counts = (labelled.select("praise", F.explode(words_of(F.col("review_text"))).alias("word")).groupBy("word")
              .agg(F.count(F.when(F.col("praise"), 1)).alias("p"), F.count(F.when(~F.col("praise"), 1)).alias("c")))
    ratio = F.log((F.col("p") + 1) / (totals.p + 2)) - F.log((F.col("c") + 1) / (totals.c + 2))
    return counts.where("p + c > 1").select("word", F.round(ratio * SCALE).cast("long").alias("weight"))


def score_review_sentiment(reviews: DataFrame, split: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Score the text of each review dated ``split`` or later by what earlier rated reviews taught.

    Ratings 4 and 5 praise, 1 and 2 complain.  ``positive_score`` depends on the text alone, from 0 to 1,
    and is NULL if the earlier reviews lack either kind.  Each different text is scored once.
    """
    usable = computed_once(reviews.where("review_date is not null and review_text is not null")
                           .select("review_id", "review_date", "rating", "review_text"), "reviews")
    earlier = usable.where((F.col("review_date") < F.lit(split)) & F.col("rating").isin(1, 2, 4, 5))
    weights = word_weights(earlier.select("review_text", (F.col("rating") >= 4).alias("praise")))
    scored = usable.where(F.col("review_date") >= F.lit(split))
    if weights is None:
        return scored.select("review_id", "review_date", "rating", F.lit(None).cast("double").alias("positive_score"),
                             F.lit(None).cast("string").alias("sentiment"))
    texts = scored.select("review_text").distinct()
    words = lookup(texts.select("review_text", F.explode(words_of(F.col("review_text"))).alias("word")), weights, "word")
    sums = words.groupBy("review_text").agg(F.sum("weight").alias("sum"))
    score = 1 / (1 + F.exp(-F.greatest(F.least(F.coalesce("sum", F.lit(0)) / SCALE, F.lit(500.0)), F.lit(-500.0))))
    return (scored.join(sums, "review_text", "left").withColumn("positive_score", score)
            .select("review_id", "review_date", "rating", "positive_score",
                    F.when(F.col("positive_score") >= 0.5, "positive").otherwise("negative").alias("sentiment")))


def score_review_sentiment_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return score_review_sentiment(upsert_stg_reviews(Landing(spark, landing_dir).review_feed))
