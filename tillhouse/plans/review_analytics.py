"""Review analytics beside sales, each measured at its own grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup, row_bound
from tillhouse.plans.calendar import CALENDAR_END, CALENDAR_START
from tillhouse.plans.star import STAR_SALES_SQL, Feeds, product_attributes, star_sales
from tillhouse.schemas import TOTAL
from tillhouse.sources.landing import Landing
from tillhouse.sources.reviews import CLASSIFY_REVIEWS_SQL, upsert_stg_reviews


def valid_reviews(review_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The upserted reviews (latest message per review_id) that are fit for analysis.

    Rating 1 to 5, a calendar review date, and both keys known to their feeds.
    """
    r = upsert_stg_reviews(review_feed).filter(
        F.col("rating").between(1, 5)
        & F.col("review_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
        & F.col("customer_business_key").isNotNull() & F.col("product_business_key").isNotNull())
    ck = customers.select("customer_business_key").distinct()
    pk = products.select("product_business_key").distinct()
    r = lookup(r, pk, "product_business_key", "left_semi", bound=row_bound(products))
    return lookup(r, ck, "customer_business_key", "left_semi", bound=row_bound(customers))


def _exact_mean_as_double(col: str) -> F.Column:
    # The exact decimal sum, parsed as the nearest double, over the count.
    return F.sum(col).cast("string").cast("double") / F.count(col).cast("double")


def product_rating_vs_revenue(feeds: Feeds, review_feed: DataFrame) -> DataFrame:
    """Per product: revenue from star sales beside review count and mean rating.

    Both sides are aggregated to one row per product before they meet in a
    full outer join, so sales never multiply reviews nor the reverse.
    """
    sales = star_sales(feeds).groupBy("product_business_key").agg(F.sum("amount").cast(TOTAL).alias("total_sales"))
    revs = (valid_reviews(review_feed, feeds.customers, feeds.products).groupBy("product_business_key")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")))
    return (sales.join(revs, "product_business_key", "full")
            .select("product_business_key", "total_sales",
                    F.coalesce(F.col("reviews"), F.lit(0)).alias("reviews"), "avg_rating"))


def product_rating_vs_revenue_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    feeds = Feeds.from_landing(spark, landing_dir)
    return product_rating_vs_revenue(feeds, Landing(spark, landing_dir).review_feed)


def review_rating_by_category_month(review_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Review count, mean rating and mean sentiment per (product category, review year and month)."""
    r = valid_reviews(review_feed, customers, products)
    cat = product_attributes(products).select("product_business_key", "category")
    r = lookup(r, cat, "product_business_key", bound=row_bound(products))
    return (r.groupBy("category", F.year("review_date").alias("year_number"),
                      F.month("review_date").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
                 _exact_mean_as_double("sentiment_score").alias("avg_sentiment")))


def review_rating_by_category_month_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    return review_rating_by_category_month(land.review_feed, land.stg_customer, land.stg_product)


_VALID_REVIEWS_SQL = """
vr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, feed_offset DESC) AS rn
        FROM (""" + CLASSIFY_REVIEWS_SQL + """) WHERE reason IS NULL AND review_id IS NOT NULL) WHERE rn = 1
       AND rating BETWEEN 1 AND 5 AND review_date BETWEEN DATE '2023-11-30' AND DATE '2025-11-30'
       AND customer_business_key IN (SELECT customer_business_key FROM stg_customer)
       AND product_business_key IN (SELECT product_business_key FROM stg_product))"""

PRODUCT_RATING_VS_REVENUE_SQL = STAR_SALES_SQL + "," + _VALID_REVIEWS_SQL + """,
s AS (SELECT product_business_key, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY 1),
r AS (SELECT product_business_key, COUNT(*) AS reviews, AVG(rating) AS avg_rating FROM vr GROUP BY 1)
SELECT coalesce(s.product_business_key, r.product_business_key) AS product_business_key, total_sales,
       coalesce(reviews, 0) AS reviews, avg_rating
FROM s FULL OUTER JOIN r ON s.product_business_key = r.product_business_key
"""

REVIEW_RATING_BY_CATEGORY_MONTH_SQL = "WITH" + _VALID_REVIEWS_SQL + """,
prod AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_business_key
      ORDER BY load_timestamp DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
               subcategory ASC NULLS LAST) AS rn
    FROM stg_product WHERE product_business_key IS NOT NULL) WHERE rn = 1)
SELECT p.category, CAST(year(review_date) AS INTEGER) AS year_number, CAST(month(review_date) AS INTEGER) AS month_number,
       COUNT(*) AS reviews, AVG(rating) AS avg_rating, AVG(sentiment_score) AS avg_sentiment
FROM vr JOIN prod p USING (product_business_key) GROUP BY 1, 2, 3
"""


def review_resends(review_feed: DataFrame) -> DataFrame:
    """Review ids received in more than one usable message.

    ``messages`` counts the messages, ``versions`` the distinct contents
    among them (rating, text, sentiment, date and keys; NULLs equal), so
    ``versions == 1`` means pure resends and more means revisions.
    ``last_received`` is the latest arrival.  Counting per (id, content)
    first keeps a review resent very often to partial counts per task.
    """
    from tillhouse.sources.reviews import staged_with_arrival
    content = ["review_date", "customer_business_key", "product_business_key", "rating", "review_text",
               "sentiment_score"]
    rows = staged_with_arrival(review_feed).filter(F.col("review_id").isNotNull())
    per_content = rows.groupBy("review_id", *content).agg(F.count(F.lit(1)).alias("n"),
                                                          F.max("received_at").alias("last"))
    return (per_content.groupBy("review_id")
            .agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("versions"),
                 F.max("last").alias("last_received"))
            .filter(F.col("messages") > 1))


def review_resends_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return review_resends(Landing(spark, landing_dir).review_feed)


REVIEW_RESENDS_SQL = """
WITH r AS (SELECT * FROM (""" + CLASSIFY_REVIEWS_SQL + """) WHERE reason IS NULL AND review_id IS NOT NULL),
c AS (SELECT review_id, review_date, customer_business_key, product_business_key, rating, review_text,
             sentiment_score, COUNT(*) AS n, MAX(received_at) AS last FROM r GROUP BY ALL)
SELECT review_id, CAST(SUM(n) AS BIGINT) AS messages, COUNT(*) AS versions, MAX(last) AS last_received
FROM c GROUP BY review_id HAVING SUM(n) > 1
"""
