"""One row per real product, and products classed by what they earn."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import title_case
from tillhouse.operators.keys import running_total
from tillhouse.operators.lookup import lookup
from tillhouse.plans.facts import FACT_ROW_COLUMNS, LOAD_FACT_SALES_ROWS_SQL, load_fact_sales
from tillhouse.plans.sqltext import TITLE_CASE_SQL
from tillhouse.plans.star import PRODUCT_ATTRS, Feeds, product_attributes
from tillhouse.plans.written import load_table
from tillhouse.schemas import TOTAL
from tillhouse.session import fresh_work_dir
from tillhouse.sources.store import TableStore


class MergedProducts(NamedTuple):
    dimension: DataFrame   # one row per product, with the keys merged into it
    key_map: DataFrame     # every product key and the key kept for it


def merge_duplicate_products(stg_product: DataFrame) -> MergedProducts:
    """Products that agree on title-cased name, category and subcategory become one.

    A key stands for its newest catalogue row; NULL attributes equal each other.  The
    key with the newest row is kept, ties go to the lowest.
    """
    newest = product_attributes(stg_product).withColumn("product_name", title_case("product_name"))
    key = F.col("product_business_key")
    merged = (newest.groupBy(*PRODUCT_ATTRS)
              .agg(F.max(F.struct("load_timestamp", (-key).alias("key"))).alias("_kept"),
                   F.array_sort(F.collect_set(key)).alias("merged_keys"))
              .select((-F.col("_kept.key")).alias("product_business_key"), *PRODUCT_ATTRS, "merged_keys"))
    return MergedProducts(merged, merged.select(F.explode("merged_keys").alias("product_business_key"),
                                                key.alias("kept_key")))


def merged_product_sales(feeds: Feeds, store: TableStore) -> DataFrame:
    """Write the merged dimension, the key map and a sales fact that refers to the merged products.

    Returns each product with its number of sale lines and their exact total (NULL without lines).
    """
    merged = merge_duplicate_products(feeds.products)
    dim = load_table("dim_product", merged.dimension, ["product_business_key"], "product_business_key", store=store)
    keys = dim.select(F.explode("merged_keys").alias("product_business_key"), F.col("product_business_key").alias("kept_key"))
    keys = load_table("product_key_map", keys, ["product_business_key", "kept_key"], "product_business_key", store=store)
    rows = lookup(load_fact_sales(feeds).rows, keys, "product_business_key").withColumn("product_business_key", F.col("kept_key"))
    fact = load_table("fact_sales", rows.select(*FACT_ROW_COLUMNS), FACT_ROW_COLUMNS, "sales_key",
                      references={"product_business_key": (dim, "product_business_key")}, store=store)
    sales = fact.groupBy("product_business_key").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast(TOTAL).alias("total_sales"))
    return (dim.join(sales, "product_business_key", "left")
            .select(*dim.columns, F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "total_sales"))


def merge_duplicate_products_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return merged_product_sales(Feeds.from_landing(spark, landing_dir), TableStore(spark, fresh_work_dir(spark, "merged-products")))


MERGE_DUPLICATE_PRODUCTS_SQL = """
WITH newest AS (
  SELECT product_business_key AS k, """ + TITLE_CASE_SQL.format(c="product_name") + """ AS product_name, category, subcategory, load_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY product_business_key ORDER BY load_timestamp DESC NULLS LAST,
          product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST) AS rn
        FROM stg_product WHERE product_business_key IS NOT NULL) WHERE rn = 1),
kept AS (
  SELECT *, first_value(k) OVER (PARTITION BY product_name, category, subcategory ORDER BY load_timestamp DESC, k) AS kept_key
  FROM newest),
sales AS (
  SELECT kept_key, COUNT(*) AS lines, SUM(total_amount) AS total
  FROM (""" + LOAD_FACT_SALES_ROWS_SQL + """) JOIN kept ON k = product_business_key GROUP BY 1)
SELECT p.kept_key AS product_business_key, any_value(product_name), any_value(category), any_value(subcategory),
       list(k ORDER BY k) AS merged_keys, coalesce(any_value(s.lines), 0) AS lines,
       CAST(any_value(s.total) AS DECIMAL(20,2)) AS total_sales
FROM kept p LEFT JOIN sales s ON s.kept_key = p.kept_key GROUP BY p.kept_key
"""


def product_abc_classes(sales: DataFrame, limit_a: int = 80, limit_b: int = 95) -> DataFrame:
    """Products by falling revenue, with their running total and class.

    A product is of class A while the products before it earn less than ``limit_a`` percent of all
    revenue, of class B below ``limit_b`` percent, else of class C.  ``sales`` has
    product_business_key and total_amount.
    """
    totals = sales.groupBy("product_business_key").agg(F.sum("total_amount").cast(TOTAL).alias("total_sales"))
    ranked = running_total(totals, [F.col("total_sales").desc(), F.col("product_business_key").asc()],
                           "total_sales", "cumulative_sales")
    everything = ranked.agg(F.sum("total_sales").alias("_all"))
    share = 100 * (F.col("cumulative_sales") - F.col("total_sales"))
    return (ranked.crossJoin(F.broadcast(everything))
            .withColumn("abc_class", F.when(share < limit_a * F.col("_all"), "A").when(share < limit_b * F.col("_all"), "B").otherwise("C"))
            .select("product_business_key", "total_sales", F.col("cumulative_sales").cast(TOTAL).alias("cumulative_sales"), "abc_class"))


def product_abc_classes_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return product_abc_classes(load_fact_sales(Feeds.from_landing(spark, landing_dir)).rows)


PRODUCT_ABC_CLASSES_SQL = """
WITH t AS (SELECT product_business_key, SUM(total_amount) AS total FROM (""" + LOAD_FACT_SALES_ROWS_SQL + """) GROUP BY 1),
c AS (SELECT *, SUM(total) OVER (ORDER BY total DESC, product_business_key ROWS UNBOUNDED PRECEDING) AS running,
             SUM(total) OVER () AS everything FROM t)
SELECT product_business_key, CAST(total AS DECIMAL(20,2)) AS total_sales, CAST(running AS DECIMAL(20,2)) AS cumulative_sales,
       CASE WHEN 100 * (running - total) < 80 * everything THEN 'A' WHEN 100 * (running - total) < 95 * everything THEN 'B' ELSE 'C' END
FROM c
"""
