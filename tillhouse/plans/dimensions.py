"""The store dimension and the feed-level product and customer views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_population
from tillhouse.functions.text import title_case
from tillhouse.operators.dedupe import first_per_group
from tillhouse.operators.keys import dense_number
from tillhouse.plans.star import STORE_ATTRS, product_attributes, store_attributes
from tillhouse.sources.landing import Landing
from tillhouse.plans.sqltext import POPULATION_SQL, TITLE_CASE_SQL

STORE_COLUMNS = ["store_key", "store_business_key", "store_name", "city", "country", "latitude",
                 "longitude", "country_code", "admin_name", "population"]


def store_rows(stg_store: DataFrame) -> DataFrame:
    """One derived store row per city id, without a surrogate key.

    The earliest listing of an id wins (insert-if-absent); the name is
    ``Drug store <city_ascii>``, the code is the first two characters of iso2
    and the population is parsed from its listed text.
    """
    s = store_attributes(stg_store)
    return s.select(
        F.col("id").alias("store_business_key"),
        F.concat(F.lit("Drug store "), F.col("city_ascii")).alias("store_name"),
        F.col("city_ascii").alias("city"), "country",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        F.substring("iso2", 1, 2).alias("country_code"), "admin_name",
        parse_population("population").alias("population"))


def load_dim_store(stg_store: DataFrame, existing: DataFrame | None = None, key: str = "id",
                   seed: int = 0) -> DataFrame:
    """The store dimension after inserting business keys not yet present.

    ``key='id'`` uses the city id as the business key.  ``key='random'``
    draws a six-digit key per city from ``seed`` instead (the legacy key
    scheme); colliding cities then keep only the lowest id, since keys
    already taken are never updated.  New stores are numbered densely after
    the existing maximum ``store_key``.
    """
    rows = store_rows(stg_store)
    if key == "random":
        drawn = F.lit(100_000) + F.pmod(F.xxhash64(F.lit(seed), F.col("store_business_key"), F.lit("store")),
                                        F.lit(900_000))
        rows = (rows.withColumn("_id", F.col("store_business_key"))
                .withColumn("store_business_key", drawn.cast("long")))
        rows = first_per_group(rows, ["store_business_key"], [F.col("_id").asc()]).drop("_id")
    elif key != "id":
        raise ValueError(f"key must be 'id' or 'random', not {key!r}")
    start = 0
    if existing is not None:
        rows = rows.join(existing.select("store_business_key"), "store_business_key", "left_anti")
        start = existing.agg(F.max("store_key")).first()[0] or 0
    new = dense_number(rows, [F.col("store_business_key").asc()], "store_key", start)
    new = new.select(*STORE_COLUMNS)
    return new if existing is None else existing.select(*STORE_COLUMNS).unionByName(new)


LOAD_DIM_STORE_SQL = """
SELECT id AS store_business_key, 'Drug store ' || city_ascii AS store_name, city_ascii AS city, country,
       lat AS latitude, lng AS longitude, substring(iso2, 1, 2) AS country_code, admin_name,
       """ + POPULATION_SQL.format(c="population") + """ AS population
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_timestamp ASC NULLS LAST,
        city ASC NULLS LAST, city_ascii ASC NULLS LAST, lat ASC NULLS LAST, lng ASC NULLS LAST,
        country ASC NULLS LAST, iso2 ASC NULLS LAST, iso3 ASC NULLS LAST, admin_name ASC NULLS LAST,
        capital ASC NULLS LAST, population ASC NULLS LAST) AS rn
      FROM stg_store WHERE id IS NOT NULL) WHERE rn = 1
"""


def parse_population_values(stg_store: DataFrame) -> DataFrame:
    """Each distinct listed population text with its parsed whole number."""
    p = stg_store.select("population").filter(F.col("population").isNotNull()).distinct()
    return p.select("population", parse_population("population").alias("population_value"))


def parse_population_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return parse_population_values(Landing(spark, landing_dir).stg_store)


PARSE_POPULATION_SQL = ("SELECT population, " + POPULATION_SQL.format(c="population")
                        + " AS population_value FROM (SELECT DISTINCT population FROM stg_store"
                        " WHERE population IS NOT NULL)")


def title_case_names(stg_product: DataFrame) -> DataFrame:
    """Each distinct product name with its title-cased form."""
    n = stg_product.select("product_name").filter(F.col("product_name").isNotNull()).distinct()
    return n.select("product_name", title_case("product_name").alias("title_name"))


def title_case_names_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return title_case_names(Landing(spark, landing_dir).stg_product)


TITLE_CASE_NAMES_SQL = ("SELECT product_name, " + TITLE_CASE_SQL.format(c="product_name")
                        + " AS title_name FROM (SELECT DISTINCT product_name FROM stg_product"
                        " WHERE product_name IS NOT NULL)")


def latest_customer_rows(stg_customer: DataFrame) -> DataFrame:
    """The newest feed row of every customer key, unchanged."""
    from tillhouse.plans.star import customer_attributes
    return customer_attributes(stg_customer).select(
        "customer_business_key", "first_name", "last_name", "country", "load_timestamp")


def latest_per_key_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return latest_customer_rows(Landing(spark, landing_dir).stg_customer)


LATEST_PER_KEY_SQL = """
SELECT customer_business_key, first_name, last_name, country, load_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY customer_business_key ORDER BY load_timestamp DESC NULLS LAST,
        first_name ASC NULLS LAST, last_name ASC NULLS LAST, country ASC NULLS LAST) AS rn
      FROM stg_customer WHERE customer_business_key IS NOT NULL) WHERE rn = 1
"""

__all__ = ["STORE_ATTRS", "product_attributes", "store_rows", "load_dim_store"]
