"""Product and customer dimensions with Type 2 history, and Type 1 product maintenance."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.text import title_case
from tillhouse.operators import checks
from tillhouse.operators.dedupe import asc_nulls_last, first_per_group, one_per_attribute_tuple
from tillhouse.operators.keys import dense_number
from tillhouse.operators.lookup import lookup, row_bound
from tillhouse.operators.scd import (
    DimensionSpec, extend_history, scd1_update, scd1_upsert, scd2_history, scd2_merge, split_null_keys,
)
from tillhouse.plans.star import PRODUCT_ATTRS, Feeds, product_attributes, star_sales
from tillhouse.plans.written import load_table
from tillhouse.schemas import TOTAL
from tillhouse.session import fresh_work_dir
from tillhouse.sources.landing import Landing
from tillhouse.sources.store import TableStore

# The first instant after the business calendar; the default load time of one-shot loads.
DEFAULT_LOAD_TS = dt.datetime(2025, 12, 1, 0, 0, 0)

PRODUCT = DimensionSpec("product_business_key", "product_key", ("product_name", "category", "subcategory"),
                        {"product_name": title_case})
CUSTOMER = DimensionSpec("customer_business_key", "customer_key", ("first_name", "last_name", "country"),
                         {"first_name": title_case, "last_name": F.upper})


class DimensionLoad(NamedTuple):
    dimension: DataFrame
    quarantine: DataFrame


def _written(load: DimensionLoad, spec: DimensionSpec) -> DataFrame:
    """The dimension after writing it and its quarantine."""
    return load_table(f"dim_{spec.surrogate_key.removesuffix('_key')}", load.dimension,
                      [spec.surrogate_key, spec.business_key], spec.surrogate_key, load.quarantine)


def _single_load(feed: DataFrame, spec: DimensionSpec, schema, load_ts, attribute_dedup: str) -> DimensionLoad:
    good, bad = split_null_keys(feed, spec.business_key)
    empty = feed.sparkSession.createDataFrame([], schema)
    return DimensionLoad(scd2_merge(empty, good, spec, load_ts, attribute_dedup), bad)


def scd2_product_load(stg_product: DataFrame, load_ts=DEFAULT_LOAD_TS, attribute_dedup: str = "raw") -> DimensionLoad:
    """The whole catalogue feed merged into an empty Type 2 product dimension as one batch."""
    return _single_load(stg_product, PRODUCT, schemas.DIM_PRODUCT, load_ts, attribute_dedup)


def scd2_customer_load(stg_customer: DataFrame, load_ts=DEFAULT_LOAD_TS, attribute_dedup: str = "raw") -> DimensionLoad:
    """The whole customer feed merged into an empty Type 2 customer dimension as one batch."""
    return _single_load(stg_customer, CUSTOMER, schemas.DIM_CUSTOMER, load_ts, attribute_dedup)


def scd2_product_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _written(scd2_product_load(Landing(spark, landing_dir).stg_product), PRODUCT)


def scd2_customer_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _written(scd2_customer_load(Landing(spark, landing_dir).stg_customer), CUSTOMER)


def product_history(stg_product: DataFrame) -> DimensionLoad:
    """Type 2 product history from replaying every catalogue load in time order."""
    good, bad = split_null_keys(stg_product, PRODUCT.business_key)
    return DimensionLoad(scd2_history(good, PRODUCT), bad)


def customer_history(stg_customer: DataFrame) -> DimensionLoad:
    """Type 2 customer history from replaying every customer load in time order."""
    good, bad = split_null_keys(stg_customer, CUSTOMER.business_key)
    return DimensionLoad(scd2_history(good, CUSTOMER), bad)


def extend_product_history(history: DataFrame, stg_product: DataFrame, applied_through) -> DataFrame:
    """Apply the catalogue loads after ``applied_through`` to a written product history."""
    good, _ = split_null_keys(stg_product, PRODUCT.business_key)
    return extend_history(history, good, PRODUCT, applied_through)


def extend_customer_history(history: DataFrame, stg_customer: DataFrame, applied_through) -> DataFrame:
    """Apply the customer loads after ``applied_through`` to a written customer history."""
    good, _ = split_null_keys(stg_customer, CUSTOMER.business_key)
    return extend_history(history, good, CUSTOMER, applied_through)


# -- history checks ------------------------------------------------------------

def check_one_current(product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Business keys with more than one current version, in either dimension."""
    return (checks.extra_current_rows(product_dim, "product_business_key", "product")
            .unionByName(checks.extra_current_rows(customer_dim, "customer_business_key", "customer")))


def check_one_current_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    return check_one_current(product_history(land.stg_product).dimension,
                             customer_history(land.stg_customer).dimension)


# Correct histories have no violations: the expected result is empty, with these types.
CHECK_ONE_CURRENT_SQL = ("SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS BIGINT) AS business_key, "
                         "CAST(NULL AS BIGINT) AS current_rows WHERE false")


def check_history_consistency(product_dim: DataFrame) -> DataFrame:
    """Product keys whose history breaks a Type 2 law, one row per (key, problem)."""
    return checks.history_problems(product_dim, "product_business_key")


def check_history_consistency_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_history_consistency(product_history(Landing(spark, landing_dir).stg_product).dimension)


CHECK_HISTORY_CONSISTENCY_SQL = ("SELECT CAST(NULL AS BIGINT) AS product_business_key, "
                                 "CAST(NULL AS VARCHAR) AS problem WHERE false")


# -- Type 1 --------------------------------------------------------------------

def _first_load_products(stg_product: DataFrame) -> DataFrame:
    """One row per key of the earliest catalogue load (least raw attributes), numbered."""
    p = stg_product.filter(F.col("product_business_key").isNotNull())
    first_ts = stg_product.agg(F.min("load_timestamp").alias("_first"))
    first = p.join(F.broadcast(first_ts), F.col("load_timestamp") == F.col("_first"), "left_semi")
    rows = first_per_group(first, ["product_business_key"], asc_nulls_last(PRODUCT_ATTRS))
    return dense_number(rows.select("product_business_key", *PRODUCT_ATTRS),
                        [F.col("product_business_key").asc()], "product_key")


DIM_TYPE1 = ["product_key", "product_business_key", *PRODUCT_ATTRS]


def _rewritten_products(stg_product: DataFrame, first: DataFrame, change) -> DataFrame:
    """Write the first load's dimension, then what ``change`` makes of the written one and the whole feed."""
    store = TableStore(stg_product.sparkSession, fresh_work_dir(stg_product.sparkSession, "dim-product"))
    for step in (lambda: first, lambda: change(store.read("dim_product"), stg_product)):
        dim = load_table("dim_product", step(), ["product_key", "product_business_key"], "product_business_key", store=store)
    return dim


def scd1_update_product(dim: DataFrame, stg_product: DataFrame) -> DataFrame:
    """Type 1 update: each product of ``dim`` takes the attributes of its newest raw row."""
    return scd1_update(dim, product_attributes(stg_product), "product_business_key", PRODUCT_ATTRS)


def scd1_update_product_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    feed = Landing(spark, landing_dir).stg_product
    return _rewritten_products(feed, _first_load_products(feed).select(*DIM_TYPE1), scd1_update_product)


def scd1_upsert_product(dim: DataFrame, stg_product: DataFrame) -> DataFrame:
    """Type 1 upsert of the whole feed into ``dim``.

    The batch is each key's newest row, deduped on raw attributes (newest,
    ties lowest key), with names title-cased.  Existing keys take the batch
    values; new keys are inserted; other keys keep theirs.
    """
    batch = one_per_attribute_tuple(product_attributes(stg_product), "product_business_key", PRODUCT_ATTRS)
    batch = batch.withColumn("product_name", title_case("product_name"))
    return scd1_upsert(dim, batch, "product_business_key", "product_key", PRODUCT_ATTRS)


def scd1_upsert_product_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    feed = Landing(spark, landing_dir).stg_product
    first = _first_load_products(feed).withColumn("product_name", title_case("product_name")).select(*DIM_TYPE1)
    return _rewritten_products(feed, first, scd1_upsert_product)


# -- as-of attribution -----------------------------------------------------------

def as_of_intervals(history: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """History plus, per key, an open-start interval before its first version with NULL attributes.

    The intervals of a key then cover all time without overlap, so an
    equi-join on the key followed by a range test matches exactly one row.
    """
    first = history.groupBy(key).agg(F.min("valid_from").alias("valid_to"))
    before = first.select(key, *[F.lit(None).cast("string").alias(a) for a in attrs],
                          F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    return history.select(key, *attrs, "valid_from", "valid_to").unionByName(before)


def sales_by_category_as_of_load(feeds: Feeds, history: DataFrame | None = None) -> DataFrame:
    """Revenue by the product category current when each star line was loaded."""
    hist = history if history is not None else product_history(feeds.products).dimension
    intervals = as_of_intervals(hist, "product_business_key", ["category"]).withColumnRenamed(
        "category", "as_of_category")
    lines = star_sales(feeds).select("product_business_key", "load_timestamp", "amount")
    ts = F.col("load_timestamp")
    matched = (lookup(lines, intervals, "product_business_key", bound=row_bound(feeds.products) * 2)
               .filter((F.col("valid_from").isNull() | (F.col("valid_from") <= ts))
                       & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))))
    return matched.groupBy(F.col("as_of_category").alias("category")).agg(
        F.sum("amount").cast(TOTAL).alias("total_sales"))


def sales_by_category_as_of_load_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_by_category_as_of_load(Feeds.from_landing(spark, landing_dir))


# -- written histories -----------------------------------------------------------

def continued_history(history: DataFrame | None, feed: DataFrame, spec: DimensionSpec) -> DimensionLoad:
    """The history after every load of ``feed``, going on from a written ``history`` if there is one.

    Only loads later than the last change in ``history`` are applied.  Loads since then
    that the history already saw changed nothing, and change nothing again.  Existing
    versions keep their surrogate keys.
    """
    good, bad = split_null_keys(feed, spec.business_key)
    applied = history.agg(F.max("valid_from")).first()[0] if history is not None else None
    if applied is None:
        return DimensionLoad(scd2_history(good, spec), bad)
    return DimensionLoad(extend_history(history, good, spec, applied), bad)


def merged_batch(history: DataFrame | None, feed: DataFrame, spec: DimensionSpec, load_ts: dt.datetime) -> DimensionLoad:
    """``history`` after merging the whole ``feed`` as one batch at ``load_ts``, with the raw-attribute dedupe."""
    good, bad = split_null_keys(feed, spec.business_key)
    if history is None:
        schema = schemas.DIM_PRODUCT if spec is PRODUCT else schemas.DIM_CUSTOMER
        history = feed.sparkSession.createDataFrame([], schema)
    return DimensionLoad(scd2_merge(history, good, spec, load_ts, "raw"), bad)
