"""Receipt and return analytics over star sale lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_div
from tillhouse.operators.lookup import lookup, row_bound
from tillhouse.plans.facts import LOAD_FACT_SALES_ROWS_SQL, load_fact_sales
from tillhouse.plans.star import STAR_SALES_SQL, Feeds, star_sales
from tillhouse.plans.written import computed_once
from tillhouse.schemas import TOTAL


def returns_by_product(star: DataFrame) -> DataFrame:
    """Per product with at least one return line: units sold, units returned, refunds and return rate.

    Return lines carry a negative quantity.  ``return_rate`` is returned units
    over sold units (NULL when nothing was sold); ``refunded`` is the exact
    value of the returned units.
    """
    q, a = F.col("quantity"), F.col("amount")
    g = star.groupBy("product_business_key").agg(
        F.sum(F.when(q > 0, q).otherwise(0)).alias("sold_units"),
        F.sum(F.when(q < 0, -q).otherwise(0)).alias("returned_units"),
        F.count(F.when(q < 0, 1)).alias("return_lines"),
        F.sum(F.when(q < 0, -a)).cast(TOTAL).alias("refunded"))
    return (g.filter(F.col("return_lines") > 0)
            .withColumn("return_rate", F.when(F.col("sold_units") > 0,
                                              F.col("returned_units") / F.col("sold_units")))
            .select("product_business_key", "sold_units", "returned_units", "return_lines", "refunded",
                    "return_rate"))


def returns_by_product_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return returns_by_product(star_sales(Feeds.from_landing(spark, landing_dir)))


RETURNS_BY_PRODUCT_SQL = STAR_SALES_SQL + """,
g AS (SELECT product_business_key,
             SUM(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS sold_units,
             SUM(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS returned_units,
             COUNT(CASE WHEN quantity < 0 THEN 1 END) AS return_lines,
             CAST(SUM(CASE WHEN quantity < 0 THEN -amount END) AS DECIMAL(20,2)) AS refunded
      FROM star GROUP BY 1)
SELECT product_business_key, CAST(sold_units AS BIGINT) AS sold_units, CAST(returned_units AS BIGINT) AS returned_units,
       return_lines, refunded,
       CASE WHEN sold_units > 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate
FROM g WHERE return_lines > 0
"""


def basket_summary_by_store(star: DataFrame) -> DataFrame:
    """Per store: receipts, lines, mean lines per receipt and mean receipt value.

    A receipt is a (store, transaction) pair.  Lines are summed per receipt
    first, so the busiest store's lines are combined map-side before any
    shuffle.  The mean receipt value is exact, rounded half away from zero.
    """
    receipts = star.groupBy("store_business_key", "transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    g = receipts.groupBy("store_business_key").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("n").alias("lines"), F.sum("v").cast(TOTAL).alias("total_sales"))
    return g.select("store_business_key", "receipts", "lines",
                    (F.col("lines") / F.col("receipts")).alias("lines_per_receipt"),
                    round_div(F.col("total_sales"), F.col("receipts"), 2, 0, 2).alias("mean_receipt_value"),
                    "total_sales")


def basket_summary_by_store_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return basket_summary_by_store(star_sales(Feeds.from_landing(spark, landing_dir)))


BASKET_SUMMARY_BY_STORE_SQL = STAR_SALES_SQL + """,
r AS (SELECT store_business_key, transaction_id, COUNT(*) AS n, SUM(amount) AS v FROM star GROUP BY 1, 2),
g AS (SELECT store_business_key, COUNT(*) AS receipts, SUM(n) AS lines,
             CAST(SUM(v) AS DECIMAL(20,2)) AS total_sales FROM r GROUP BY 1)
SELECT store_business_key, receipts, CAST(lines AS BIGINT) AS lines, CAST(lines AS DOUBLE) / receipts AS lines_per_receipt,
       CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) + receipts)
            // (2 * receipts)) / 100 AS DECIMAL(38,2)) AS mean_receipt_value,
       total_sales
FROM g
"""


def customer_cohorts(star: DataFrame, stg_customer: DataFrame) -> DataFrame:
    """Star revenue by the month a customer first appeared in the customer feed and the month of sale.

    ``buyers`` counts distinct customers.  Lines are first summed per
    (sale month, customer), so the distinct count is a plain count of
    pre-aggregated rows, only these meet the customers' first months, and a very
    busy customer (the guest account) costs one partial row per task.
    """
    first = (stg_customer.filter(F.col("customer_business_key").isNotNull()).groupBy("customer_business_key")
             .agg(F.min("load_timestamp").alias("_first")))
    per_buyer = star.groupBy("year_number", "month_number", "customer_business_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    cohort = [F.year("_first").alias("cohort_year"), F.month("_first").alias("cohort_month")]
    return (per_buyer.join(first, "customer_business_key").groupBy(*cohort, "year_number", "month_number")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("n").alias("lines"),
                 F.sum("s").cast(TOTAL).alias("total_sales")))


def customer_cohorts_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    feeds = Feeds.from_landing(spark, landing_dir)
    return customer_cohorts(star_sales(feeds), feeds.customers)


CUSTOMER_COHORTS_SQL = STAR_SALES_SQL + """,
f AS (SELECT customer_business_key, MIN(load_timestamp) AS first_seen FROM stg_customer
      WHERE customer_business_key IS NOT NULL GROUP BY 1)
SELECT CAST(year(f.first_seen) AS INTEGER) AS cohort_year, CAST(month(f.first_seen) AS INTEGER) AS cohort_month,
       year_number, month_number, COUNT(DISTINCT s.customer_business_key) AS buyers, COUNT(*) AS lines,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star s JOIN f USING (customer_business_key)
GROUP BY 1, 2, 3, 4
"""


# -- products bought together ------------------------------------------------------

def product_pairs(baskets: DataFrame, block: int = 500) -> DataFrame:
    """(a, b, baskets_together) for products a < b that share a basket.

    ``baskets`` has one row per basket with its distinct ``products`` in order.  Large baskets are
    cut into blocks, and each two blocks are paired off by a task of their own.
    """
    blocks = F.ceil(F.size("products") / block).cast("int")

    def pairs(rows: DataFrame) -> DataFrame:
        return (rows.select("second", "same", F.posexplode("first").alias("at", "a"))
                .select("a", F.explode(F.when(F.col("same"), F.slice("second", F.col("at") + 2, block)).otherwise(F.col("second"))).alias("b")))

    small = baskets.where(blocks == 1).select(F.col("products").alias("first"), F.col("products").alias("second"), F.lit(True).alias("same"))
    numbers = F.sequence(F.lit(0), blocks - 1)
    large = (baskets.where(blocks > 1).select("products", F.explode(numbers).alias("i"), numbers.alias("all"))
             .select("products", "i", F.explode(F.filter("all", lambda j: j >= F.col("i"))).alias("j"))
             .select(F.slice("products", F.col("i") * block + 1, block).alias("first"),
                     F.slice("products", F.col("j") * block + 1, block).alias("second"), (F.col("i") == F.col("j")).alias("same"))
             .repartition(F.xxhash64("first", "second")))
    return pairs(small).union(pairs(large)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets_together"))


def bought_together(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that share most baskets with it.

    A basket is the set of products sold (quantity above 0) under one store and transaction.  Ties
    go to the companion in fewer baskets, then to the lower key.  ``confidence`` is the share of
    the product's baskets that hold the companion, ``lift`` how many times more often that is than in all baskets.
    """
    baskets = computed_once(sales.where("quantity > 0").groupBy("store_business_key", "transaction_id")
                            .agg(F.array_sort(F.collect_set("product_business_key")).alias("products")), "baskets")
    held = baskets.select(F.explode("products").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    number = baskets.agg(F.count(F.lit(1)).alias("number"))
    pairs = product_pairs(baskets)

    def pair(one: str, other: str) -> Column:
        return F.struct(F.col(one).alias("product_business_key"), F.col(other).alias("companion_business_key"))

    both = pairs.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("p"), "baskets_together").select("p.*", "baskets_together")
    both = lookup(both, held.select(F.col("key").alias("companion_business_key"), F.col("n").alias("companion_n")), "companion_business_key")
    order = Window.partitionBy("product_business_key").orderBy(F.desc("baskets_together"), "companion_n", "companion_business_key")
    best = both.withColumn("companion_rank", F.row_number().over(order)).where(F.col("companion_rank") <= k)
    best = lookup(best, held.withColumnRenamed("key", "product_business_key"), "product_business_key").crossJoin(F.broadcast(number))
    together = F.col("baskets_together")
    return best.select("product_business_key", "companion_business_key", "companion_rank", "baskets_together",
                       (together / F.col("n")).alias("confidence"),
                       (together.cast("double") * F.col("number") / (F.col("n").cast("double") * F.col("companion_n"))).alias("lift"))


def bought_together_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return bought_together(load_fact_sales(Feeds.from_landing(spark, landing_dir)).rows)


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT store_business_key AS s, transaction_id AS t, product_business_key AS p
           FROM (""" + LOAD_FACT_SALES_ROWS_SQL + """) WHERE quantity > 0),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.p AS a, y.p AS c, COUNT(*) AS together FROM b x JOIN b y ON x.s = y.s AND x.t = y.t AND x.p <> y.p GROUP BY 1, 2),
ranked AS (SELECT a, c, together, na.n AS na, nc.n AS nc,
                  row_number() OVER (PARTITION BY a ORDER BY together DESC, nc.n, c) AS r
           FROM pairs JOIN n na ON na.p = a JOIN n nc ON nc.p = c)
SELECT a, c, CAST(r AS INTEGER), together, together / na,
       together * CAST((SELECT COUNT(*) FROM (SELECT DISTINCT s, t FROM b)) AS DOUBLE) / (CAST(na AS DOUBLE) * nc)
FROM ranked WHERE r <= 5
"""
