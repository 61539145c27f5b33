"""Star sale lines: staged sales resolved against the feeds' attributes.

A star line is a staged sale line (repeats kept) whose ``date_key`` is a real
calendar day, whose quantity and unit price are present, and whose customer,
product and store keys are all known to their feeds.  Products and customers
take their newest feed row, a store its earliest listing.  Reports and
dashboards read star lines so that they do not pay for a full warehouse load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import exact_amount, parse_population
from tillhouse.functions.text import title_case
from tillhouse.operators.dedupe import earliest_per_key, newest_per_key
from tillhouse.operators.lookup import lookup_all, row_bound
from tillhouse.plans.calendar import CALENDAR_SQL, build_dim_date
from tillhouse.plans.sqltext import POPULATION_SQL, TITLE_CASE_SQL
from tillhouse.sources.landing import Landing

CUSTOMER_ATTRS = ["first_name", "last_name", "country"]
PRODUCT_ATTRS = ["product_name", "category", "subcategory"]
STORE_ATTRS = ["city", "city_ascii", "lat", "lng", "country", "iso2", "iso3", "admin_name",
               "capital", "population"]
SALE_COLUMNS = ["date_key", "customer_business_key", "store_business_key", "product_business_key",
                "transaction_id", "quantity", "unit_price", "load_timestamp"]


def customer_attributes(stg_customer: DataFrame) -> DataFrame:
    """Each known customer key with its newest feed row."""
    c = stg_customer.filter(F.col("customer_business_key").isNotNull())
    return newest_per_key(c, "customer_business_key", CUSTOMER_ATTRS)


def product_attributes(stg_product: DataFrame) -> DataFrame:
    """Each known product key with its newest catalogue row."""
    p = stg_product.filter(F.col("product_business_key").isNotNull())
    return newest_per_key(p, "product_business_key", PRODUCT_ATTRS)


def store_attributes(stg_store: DataFrame) -> DataFrame:
    """Each listed city id with its earliest listing (insert-if-absent semantics)."""
    s = stg_store.filter(F.col("id").isNotNull())
    return earliest_per_key(s, "id", STORE_ATTRS)


@dataclass
class Feeds:
    """The landing tables a star needs."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    stores: DataFrame

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_dir: str) -> "Feeds":
        land = Landing(spark, landing_dir)
        return cls(land.stg_sales, land.stg_customer, land.stg_product, land.stg_store)


def star_sales(feeds: Feeds, calendar: DataFrame | None = None, product_name=None,
               store_population=None) -> DataFrame:
    """Star lines with calendar, product, customer and store attributes and ``amount``.

    Joins run fact-first, those that shuffle before all others.  The calendar is bounded
    by its date range and is broadcast; each dimension is broadcast only when its feed's row count
    proves it small, and otherwise shuffled with hot keys salted.
    ``product_name`` and ``store_population`` optionally transform those
    attributes on the dimension side, once per product or store rather than
    once per sale line.
    """
    spark = feeds.sales.sparkSession
    cal = calendar if calendar is not None else build_dim_date(spark)
    cal = cal.select("date_key", "full_date", "year_number", "quarter_number", "month_number",
                     "month_name", "day_of_week", "is_weekend")
    lines = feeds.sales.filter(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
        & F.col("customer_business_key").isNotNull() & F.col("product_business_key").isNotNull()
        & F.col("store_business_key").isNotNull() & F.col("date_key").isNotNull())
    name = F.col("product_name")
    products = product_attributes(feeds.products).select(
        "product_business_key", (product_name(name) if product_name else name).alias("product_name"),
        "category", "subcategory")
    population = F.col("population")
    stores = store_attributes(feeds.stores).select(
        F.col("id").alias("store_business_key"), F.col("city_ascii").alias("city"),
        F.col("city").alias("store_city"), F.col("country").alias("store_country"),
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        (store_population(population) if store_population else population).alias("population_text"))
    customers = customer_attributes(feeds.customers).select(
        "customer_business_key", F.col("country").alias("customer_country"))
    lines = lookup_all(lines, [(products, "product_business_key", row_bound(feeds.products)),
                               (stores, "store_business_key", row_bound(feeds.stores)),
                               (customers, "customer_business_key", row_bound(feeds.customers))])
    return lines.join(F.broadcast(cal), "date_key").withColumn("amount", exact_amount("quantity", "unit_price"))


def star_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return star_sales(Feeds.from_landing(spark, landing_dir))


def sales_star_view(feeds: Feeds) -> DataFrame:
    """The related star a dashboard binds: one row per star line, nothing summed.

    Product names are title-cased; the store's population is parsed as the
    store dimension stores it.
    """
    s = star_sales(feeds, product_name=title_case, store_population=parse_population)
    return s.select(
        "full_date", "customer_business_key", "store_business_key", "product_business_key",
        "transaction_id", "quantity", "unit_price", F.col("amount").cast("decimal(10,2)").alias("amount"),
        "product_name", "category", "subcategory", "customer_country", "city", "store_country",
        "latitude", "longitude", F.col("population_text").alias("population"))


def sales_star_view_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_star_view(Feeds.from_landing(spark, landing_dir))


# Star lines in DuckDB, as a WITH-clause prefix for reference SQL.
STAR_SALES_SQL = "WITH" + CALENDAR_SQL + """,
cust AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_business_key
      ORDER BY load_timestamp DESC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
               country ASC NULLS LAST) AS rn
    FROM stg_customer WHERE customer_business_key IS NOT NULL) WHERE rn = 1),
prod AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_business_key
      ORDER BY load_timestamp DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
               subcategory ASC NULLS LAST) AS rn
    FROM stg_product WHERE product_business_key IS NOT NULL) WHERE rn = 1),
store AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY load_timestamp ASC NULLS LAST, city ASC NULLS LAST, city_ascii ASC NULLS LAST,
               lat ASC NULLS LAST, lng ASC NULLS LAST, country ASC NULLS LAST, iso2 ASC NULLS LAST,
               iso3 ASC NULLS LAST, admin_name ASC NULLS LAST, capital ASC NULLS LAST,
               population ASC NULLS LAST) AS rn
    FROM stg_store WHERE id IS NOT NULL) WHERE rn = 1),
star AS (
  SELECT s.date_key, s.customer_business_key, s.store_business_key, s.product_business_key,
         s.transaction_id, s.quantity, s.unit_price, s.load_timestamp,
         c.full_date, c.year_number, c.quarter_number, c.month_number, c.month_name, c.day_of_week,
         CAST(s.quantity AS DECIMAL(10,0)) * s.unit_price AS amount,
         p.product_name, p.category, p.subcategory, cu.country AS customer_country,
         st.city_ascii AS city, st.country AS store_country, st.lat AS latitude, st.lng AS longitude,
         st.population AS population_text
  FROM stg_sales s
  JOIN cal c ON s.date_key = c.date_key
  JOIN prod p ON p.product_business_key = s.product_business_key
  JOIN store st ON st.id = s.store_business_key
  JOIN cust cu ON cu.customer_business_key = s.customer_business_key
  WHERE s.quantity IS NOT NULL AND s.unit_price IS NOT NULL)
"""

SALES_STAR_VIEW_SQL = STAR_SALES_SQL + """
SELECT full_date, customer_business_key, store_business_key, product_business_key, transaction_id, quantity,
       unit_price, CAST(amount AS DECIMAL(10,2)) AS amount, """ + TITLE_CASE_SQL.format(c="product_name") + """ AS product_name,
       category, subcategory, customer_country, city, store_country, latitude, longitude,
       """ + POPULATION_SQL.format(c="population_text") + """ AS population
FROM star
"""


def warehouse_star(store, dimensions: Sequence[str] = ("date", "product", "store", "customer"), summed: bool = False) -> DataFrame:
    """Star lines from a built warehouse: the written fact joined to its dimensions by surrogate key.

    Gives the columns reports read (calendar parts, amount, product,
    customer and store attributes) without recomputing any feed dedupe.
    The fact is partitioned by sale month, so a report filtered on dates
    prunes whole partitions.  Dimension joins broadcast only when the
    dimension's row count is below the broadcast limit.  Every line has a row in each
    dimension, so naming only some ``dimensions`` loses none.  ``summed`` gives one row per
    combination of their keys, with the sum of its lines' amounts.
    """
    fact = store.read("fact_sales").withColumn("amount", exact_amount("quantity", "unit_price"))
    if summed:
        fact = fact.groupBy(*(f"{d}_key" for d in dimensions)).agg(F.sum("amount").alias("amount"))
    columns = {"product": ["product_business_key", "product_name", "category", "subcategory"],
               "store": ["store_business_key", "city", F.col("country").alias("store_country"), "latitude", "longitude",
                         F.col("population").alias("population_text")],
               "customer": ["customer_business_key", F.col("country").alias("customer_country")]}
    lines = lookup_all(fact, [(store.read(f"dim_{d}").select(f"{d}_key", *columns[d]), f"{d}_key", None)
                              for d in columns if d in dimensions])
    if "date" in dimensions:
        cal = store.read("dim_date").select("date_key", "full_date", "year_number", "quarter_number", "month_number",
                                            "month_name", "day_of_week", "is_weekend")
        lines = lines.join(F.broadcast(cal), "date_key")
    return lines
