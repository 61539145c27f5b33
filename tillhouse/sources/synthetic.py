"""Synthetic staging rows, drawn as distributed Spark jobs.

Every draw is ``pmod(xxhash64(seed, row id, column tag), m)`` on rows of
``spark.range(n)``, so a row's values depend only on the seed and its row
number: the same parameters give the same rows on any number of machines,
and generation scales with ``n`` without a driver-side loop.  Foreign keys
are drawn uniformly from the distinct keys of the given feeds: the keys are
numbered densely, and each row joins on its drawn number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR_END, CALENDAR_START, date_key_of
from tillhouse.operators.keys import dense_number
from tillhouse.operators.lookup import lookup, row_bound

REVIEW_START = dt.date(2023, 11, 30)
REVIEW_END = dt.date(2024, 12, 31)

# Review texts by rating (1 to 5), three per rating; a review takes one of its rating's three.
REVIEW_TEXTS = {
    1: ["Broke after a week", "Not as described", "Would not buy again"],
    2: ["Stopped charging after a month", "Works, but poorly made", "Arrived late and scratched"],
    3: ["Average for the price", "Does the job", "Some good points, some bad"],
    4: ["Good value", "Works well, minor flaws", "Happy with it overall"],
    5: ["Excellent quality", "Exactly what I needed", "Highly recommended"],
}


def draw(seed: int, tag: str, modulus: int | Column) -> Column:
    """A uniform integer in [0, modulus) from the seed, the row id and a column tag."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(tag)), m)


def _key_pool(keys: DataFrame, key: str, alias: str) -> tuple[DataFrame, DataFrame]:
    """Distinct non-NULL keys numbered 0..k-1, and a one-row frame holding k."""
    distinct = keys.select(F.col(key).alias(alias)).filter(F.col(alias).isNotNull()).distinct()
    numbered = dense_number(distinct, [F.col(alias).asc()], "_slot", -1)
    size = numbered.agg(F.count(F.lit(1)).alias("_k_" + alias))
    return numbered, size


def _sample_keys(rows: DataFrame, seed: int, pools: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    for alias, (feed, key) in pools.items():
        numbered, size = _key_pool(feed, key, alias)
        rows = (rows.crossJoin(F.broadcast(size))
                .withColumn("_slot", draw(seed, alias, F.col("_k_" + alias)))
                .drop("_k_" + alias))
        rows = lookup(rows, numbered, "_slot", bound=row_bound(feed)).drop("_slot")
    return rows


def generate_sales(spark: SparkSession, customers: DataFrame, products: DataFrame, stores: DataFrame,
                   n: int = 170_000, seed: int = 0, load_ts: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """``n`` synthetic staged sale lines with keys sampled from the staged feeds.

    Calendar day 2023-11-30 to 2025-11-30, transaction 1,000,000,000 to
    1,999,999,999, quantity 1 to 1000, unit price 5.00 to 700.00 in whole cents.
    """
    days = (CALENDAR_END - CALENDAR_START).days + 1
    rows = spark.range(n).select(
        "id",
        date_key_of(F.date_add(F.lit(CALENDAR_START), draw(seed, "date", days).cast("int"))).alias("date_key"),
        (F.lit(1_000_000_000) + draw(seed, "transaction", 1_000_000_000)).alias("transaction_id"),
        (draw(seed, "quantity", 1000) + 1).cast("int").alias("quantity"),
        ((draw(seed, "price", 69_501) + 500).cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("unit_price"))
    rows = _sample_keys(rows, seed, {
        "customer_business_key": (customers, "customer_business_key"),
        "product_business_key": (products, "product_business_key"),
        "store_business_key": (stores, "id"),
    })
    return rows.select("date_key", "customer_business_key", "store_business_key", "product_business_key",
                       "transaction_id", "quantity", "unit_price",
                       F.lit(load_ts).cast("timestamp_ntz").alias("load_timestamp"))


def generate_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    from tillhouse.sources.landing import Landing
    land = Landing(spark, landing_dir)
    return generate_sales(spark, land.stg_customer, land.stg_product, land.stg_store)


def generate_reviews(spark: SparkSession, customers: DataFrame, products: DataFrame,
                     n: int = 10_000, seed: int = 0) -> DataFrame:
    """``n`` synthetic review objects for the given customers and products.

    Rating 1 to 5 with one of three texts per rating; review date 2023-11-30
    to 2024-12-31; sentiment -1.00 to 1.00, independent of the rating;
    ``review_id`` is ``REV-`` and eight lower-case hex digits.
    """
    days = (REVIEW_END - REVIEW_START).days + 1
    texts = F.array(*[F.lit(t) for r in sorted(REVIEW_TEXTS) for t in REVIEW_TEXTS[r]])
    rating = (draw(seed, "rating", 5) + 1).cast("int")
    rows = spark.range(n).select(
        "id",
        F.concat(F.lit("REV-"), F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"))), 1, 8))
        .alias("review_id"),
        F.date_add(F.lit(REVIEW_START), draw(seed, "date", days).cast("int")).alias("review_date"),
        rating.alias("rating"),
        ((draw(seed, "sentiment", 201) - 100).cast("decimal(5,0)") / 100).cast("decimal(3,2)").alias("sentiment_score"))
    rows = rows.withColumn("review_text", F.element_at(texts, ((F.col("rating") - 1) * 3
                                                               + draw(seed, "text", 3) + 1).cast("int")))
    rows = _sample_keys(rows, seed, {
        "customer_business_key": (customers, "customer_business_key"),
        "product_business_key": (products, "product_business_key"),
    })
    return rows.select("review_id", "review_date", "customer_business_key", "product_business_key", "rating",
                       "review_text", "sentiment_score")


def generate_reviews_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    from tillhouse.sources.landing import Landing
    land = Landing(spark, landing_dir)
    return generate_reviews(spark, land.stg_customer, land.stg_product)
