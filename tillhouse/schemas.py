"""Explicit schemas of the landing, warehouse and export tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
COORD = DecimalType(9, 6)
SENTIMENT = DecimalType(3, 2)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Landing (staging) tables.
STG_STORE = _s(("city", StringType()), ("city_ascii", StringType()), ("lat", COORD), ("lng", COORD),
               ("country", StringType()), ("iso2", StringType()), ("iso3", StringType()),
               ("admin_name", StringType()), ("capital", StringType()), ("population", StringType()),
               ("id", LongType()), ("load_timestamp", TimestampNTZType()))
STG_PRODUCT = _s(("product_business_key", LongType()), ("product_name", StringType()),
                 ("category", StringType()), ("subcategory", StringType()),
                 ("load_timestamp", TimestampNTZType()))
STG_CUSTOMER = _s(("customer_business_key", LongType()), ("first_name", StringType()),
                  ("last_name", StringType()), ("country", StringType()),
                  ("load_timestamp", TimestampNTZType()))
STG_SALES = _s(("date_key", IntegerType()), ("customer_business_key", LongType()),
               ("store_business_key", LongType()), ("product_business_key", LongType()),
               ("transaction_id", LongType()), ("quantity", IntegerType()), ("unit_price", MONEY),
               ("load_timestamp", TimestampNTZType()))
REVIEW_FEED = _s(("feed_offset", LongType()), ("file_name", StringType()),
                 ("received_at", TimestampNTZType()), ("body", StringType()))
STG_REVIEWS = _s(("feed_offset", LongType()), ("review_id", StringType()), ("review_date", DateType()),
                 ("customer_business_key", LongType()), ("product_business_key", LongType()),
                 ("rating", IntegerType()), ("review_text", StringType()), ("sentiment_score", SENTIMENT),
                 ("raw_source", StringType()))

# The seven review fields, as written to and read from review JSON files.
REVIEW_OBJECT = _s(("review_id", StringType()), ("review_date", DateType()),
                   ("customer_business_key", LongType()), ("product_business_key", LongType()),
                   ("rating", IntegerType()), ("review_text", StringType()),
                   ("sentiment_score", SENTIMENT))

# Warehouse tables.
DIM_DATE = _s(("date_key", IntegerType()), ("full_date", DateType()), ("year_number", IntegerType()),
              ("month_number", IntegerType()), ("month_name", StringType()),
              ("quarter_number", IntegerType()), ("day_of_week", IntegerType()),
              ("is_weekend", BooleanType()))
DIM_STORE = _s(("store_key", LongType()), ("store_business_key", LongType()), ("store_name", StringType()),
               ("city", StringType()), ("country", StringType()), ("latitude", COORD),
               ("longitude", COORD), ("country_code", StringType()), ("admin_name", StringType()),
               ("population", LongType()))
DIM_PRODUCT = _s(("product_key", LongType()), ("product_business_key", LongType()),
                 ("product_name", StringType()), ("category", StringType()), ("subcategory", StringType()),
                 ("valid_from", TimestampNTZType()), ("valid_to", TimestampNTZType()),
                 ("is_current", BooleanType()), ("version", IntegerType()))
DIM_CUSTOMER = _s(("customer_key", LongType()), ("customer_business_key", LongType()),
                  ("first_name", StringType()), ("last_name", StringType()), ("country", StringType()),
                  ("valid_from", TimestampNTZType()), ("valid_to", TimestampNTZType()),
                  ("is_current", BooleanType()), ("version", IntegerType()))
FACT_SALES = _s(("sales_key", LongType()), ("date_key", IntegerType()), ("customer_key", LongType()),
                ("store_key", LongType()), ("product_key", LongType()), ("transaction_id", LongType()),
                ("quantity", IntegerType()), ("unit_price", MONEY), ("total_amount", MONEY))
FACT_REVIEWS = _s(("review_key", LongType()), ("feed_offset", LongType()), ("date_key", IntegerType()),
                  ("customer_key", LongType()), ("product_key", LongType()), ("rating", IntegerType()),
                  ("review_text", StringType()), ("sentiment_score", SENTIMENT),
                  ("created_at", TimestampNTZType()))
MV_SALES_TIME_AGG = _s(("year_number", IntegerType()), ("quarter_number", IntegerType()),
                       ("month_number", IntegerType()), ("total_sales", TOTAL))

STAGING_TABLES = {
    "stg_customer": STG_CUSTOMER, "stg_store": STG_STORE, "stg_product": STG_PRODUCT,
    "stg_sales": STG_SALES, "stg_reviews": STG_REVIEWS,
}
WAREHOUSE_TABLES = {
    "dim_date": DIM_DATE, "dim_customer": DIM_CUSTOMER, "dim_store": DIM_STORE,
    "dim_product": DIM_PRODUCT, "fact_sales": FACT_SALES, "fact_reviews": FACT_REVIEWS,
}
