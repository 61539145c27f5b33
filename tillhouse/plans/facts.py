"""Fact loads: sales and reviews, with quarantines and checks before writing."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_of
from tillhouse.functions.numbers import line_amount
from tillhouse.operators import checks
from tillhouse.operators.keys import row_identity
from tillhouse.operators.lookup import lookup, lookup_in_cells, row_bound
from tillhouse.plans.calendar import CALENDAR_END, CALENDAR_START
from tillhouse.plans.history import DEFAULT_LOAD_TS, customer_history, product_history
from tillhouse.plans.quality import (
    SALE_COLUMNS, VALIDATE_STG_SALES_SQL, calendar_flag, known_keys, rejection_reason, with_known_flags,
)
from tillhouse.plans.reports import REVENUE_TIME_ROLLUP_SQL
from tillhouse.plans.star import Feeds
from tillhouse.plans.written import load_table
from tillhouse.schemas import TOTAL

FACT_ROW_COLUMNS = ["sales_key", "date_key", "customer_business_key", "store_business_key",
                    "product_business_key", "transaction_id", "quantity", "unit_price", "total_amount"]


class FactLoad(NamedTuple):
    rows: DataFrame          # loaded rows, with business keys
    quarantine: DataFrame    # rejected input rows with a reason
    rejected: DataFrame | None = None   # every input row that did not load, with its first failing rule


def _keyed_feeds(feeds: Feeds) -> Feeds:
    # The line identity is taken straight after the scan, where splits and row
    # order are fixed, so a retried task numbers its lines the same way.
    return Feeds(row_identity(feeds.sales, "sales_key"), feeds.customers, feeds.products, feeds.stores)


def load_fact_sales(feeds: Feeds) -> FactLoad:
    """The sales fact rebuilt from staged lines.

    Valid lines (known non-NULL keys, a calendar date, both measures) load,
    repeats kept, with ``total_amount = quantity * unit_price`` as
    decimal(10,2) (an overflow fails the load).  A NULL or unknown key drops
    the line; a known line with a bad date or a missing measure goes to the
    quarantine instead of failing the whole load.
    """
    flagged = with_known_flags(_keyed_feeds(feeds)).withColumn("reason", rejection_reason())
    rows = (flagged.filter(F.col("reason").isNull())
            .withColumn("total_amount", line_amount("quantity", "unit_price"))
            .select(*FACT_ROW_COLUMNS))
    quarantine = (flagged.filter(F.col("reason").isin("bad_date", "missing_measure"))
                  .select(*SALE_COLUMNS, "reason"))
    rejected = flagged.filter(F.col("reason").isNotNull()).select(*SALE_COLUMNS, "reason")
    return FactLoad(rows, quarantine, rejected)


def keyed_sales(feeds: Feeds, dim_customer: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Staged lines with their first failing rule and the surrogate keys of current dimension rows.

    Validation and surrogate keys share one join per dimension.  What only rejected lines need,
    business keys and load time, is NULL in valid lines (``reason`` is NULL).
    """
    surrogates = {
        "customer_business_key": dim_customer.filter("is_current").select("customer_business_key", "customer_key"),
        "product_business_key": dim_product.filter("is_current").select("product_business_key", "product_key"),
        "store_business_key": dim_store.select("store_business_key", "store_key")}
    flagged = with_known_flags(feeds, surrogates).withColumn("reason", rejection_reason())
    rejected_only = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in (*surrogates, "load_timestamp")]
    return flagged.select("date_key", "customer_key", "store_key", "product_key", "transaction_id",
                          "quantity", "unit_price", "reason", *rejected_only)


def loaded_lines(keyed: DataFrame) -> DataFrame:
    """The sales fact of :func:`keyed_sales`: valid lines whose keys all have a current dimension row."""
    return (keyed.filter("reason IS NULL").dropna(subset=["customer_key", "store_key", "product_key"])
            .withColumn("total_amount", line_amount("quantity", "unit_price")))


def with_business_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """A written fact with business keys in place of the surrogate keys of ``dims`` (name -> dimension)."""
    for name, dim in dims.items():
        fact = lookup(fact, dim.select(f"{name}_key", f"{name}_business_key"), f"{name}_key").drop(f"{name}_key")
    return fact


def with_version_keys(rows: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_store: DataFrame) -> DataFrame:
    """Surrogate keys of the exact customer and product versions each row names."""
    cust = dim_customer.select("customer_business_key", F.col("version").alias("customer_version"), "customer_key")
    prod = dim_product.select("product_business_key", F.col("version").alias("product_version"), "product_key")
    store = dim_store.select("store_business_key", "store_key")
    out = lookup(rows, prod, ["product_business_key", "product_version"])
    out = lookup(out, store, "store_business_key")
    return lookup(out, cust, ["customer_business_key", "customer_version"])


def sales_fact_checks(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_store: DataFrame) -> dict[str, DataFrame]:
    """Not-null, unique ``sales_key`` and foreign-key checks of a sales fact with surrogate keys."""
    required = ["sales_key", "date_key", "customer_key", "store_key", "product_key", "transaction_id",
                "quantity", "unit_price", "total_amount"]
    found = {"fact_sales NOT NULL": checks.null_violations(fact, required, ["sales_key"]),
             "fact_sales unique sales_key": checks.duplicate_keys(fact, "sales_key")}
    for fk, dim in [("customer_key", dim_customer), ("product_key", dim_product), ("store_key", dim_store)]:
        found[f"fact_sales foreign key {fk}"] = checks.orphan_references(fact, fk, dim, fk)
    return found


def load_fact_sales_all_versions(feeds: Feeds, customer_dim: DataFrame | None = None,
                                 product_dim: DataFrame | None = None) -> DataFrame:
    """The sales fact loaded with lookups that ignore the current flag.

    Each valid line repeats once per (customer version, product version) of
    its keys, which inflates revenue; it reproduces the legacy load for comparison.
    Lines meet each key's list of versions and are repeated only after all joins.
    """
    cust = customer_dim if customer_dim is not None else customer_history(feeds.customers).dimension
    prod = product_dim if product_dim is not None else product_history(feeds.products).dimension
    lines = (calendar_flag(feeds.sales).filter(F.col("_calendar_day") & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
             .select(*FACT_ROW_COLUMNS[1:-1]))
    stores, bound = known_keys(feeds)["store_business_key"]
    out = lookup(lines, stores, "store_business_key", "left_semi", bound=bound)
    for dim, name in ((cust, "customer"), (prod, "product")):
        versions = dim.groupBy(f"{name}_business_key").agg(F.sort_array(F.collect_list("version"), asc=False).alias(f"{name}_version"))
        out = lookup(out, versions, f"{name}_business_key")
    out = out.withColumn("total_amount", line_amount("quantity", "unit_price"))
    for name in ("product", "customer"):
        out = out.withColumn(f"{name}_version", F.explode(f"{name}_version"))
    return row_identity(out, "sales_key").select(*FACT_ROW_COLUMNS, "customer_version", "product_version")


def load_fact_sales_all_versions_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = load_fact_sales_all_versions(Feeds.from_landing(spark, landing_dir))
    return load_table("fact_sales", rows, rows.columns, "sales_key")


# -- reviews ---------------------------------------------------------------------

REVIEW_FACT_COLUMNS = ["review_key", "feed_offset", "date_key", "customer_business_key", "product_business_key",
                       "rating", "review_text", "sentiment_score", "created_at"]


def load_fact_reviews(staged: DataFrame, customers: DataFrame, products: DataFrame,
                      load_ts: dt.datetime = DEFAULT_LOAD_TS) -> FactLoad:
    """Reviews to append to the review fact, stamped with ``load_ts``.

    A review loads when its date is a calendar day and both keys are known;
    other rows are dropped.  A loaded review with a rating outside 1 to 5 is
    quarantined; a NULL rating loads.  Every message counts, so a resent
    review loads again.
    """
    in_calendar = F.col("review_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    r = staged.filter(in_calendar & F.col("customer_business_key").isNotNull()
                      & F.col("product_business_key").isNotNull())
    r = row_identity(r, "review_key")
    known = [(feed.select(key).filter(F.col(key).isNotNull()).distinct(), key, row_bound(feed))
             for feed, key in ((products, "product_business_key"), (customers, "customer_business_key"))]
    # The known keys are distinct, so an inner join keeps each review once; Spark would move a semi join before the shared shuffle.
    r = lookup_in_cells(r, known, counted=staged).select(*r.columns)
    bad = F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)
    rows = (r.filter(~bad).withColumn("date_key", date_key_of("review_date"))
            .withColumn("created_at", F.lit(load_ts).cast("timestamp_ntz")).select(*REVIEW_FACT_COLUMNS))
    quarantine = r.filter(bad).withColumn("reason", F.lit("rating_out_of_range"))
    return FactLoad(rows, quarantine)


# -- summary -----------------------------------------------------------------------

def sales_time_summary(star: DataFrame) -> DataFrame:
    """Revenue per calendar month, with no subtotal rows: the warehouse's summary table."""
    return (star.groupBy("year_number", "quarter_number", "month_number")
            .agg(F.sum("amount").cast(TOTAL).alias("total_sales")))


def sales_time_summary_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    from tillhouse.plans.star import star_sales
    summary = sales_time_summary(star_sales(Feeds.from_landing(spark, landing_dir)))
    return load_table("sales_time_summary", summary, ["year_number", "month_number", "total_sales"])


SALES_TIME_SUMMARY_SQL = """
SELECT year_number, quarter_number, month_number, total_sales FROM (
""" + REVENUE_TIME_ROLLUP_SQL.replace("ORDER BY year_number NULLS LAST, quarter_number NULLS LAST, month_number NULLS LAST", "") + """
) WHERE month_number IS NOT NULL
"""

# The loaded sales rows without their (open) sales_key.
LOAD_FACT_SALES_ROWS_SQL = """
SELECT date_key, customer_business_key, store_business_key, product_business_key, transaction_id, quantity,
       unit_price, CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(10,2)) AS total_amount
FROM (""" + VALIDATE_STG_SALES_SQL.replace(
    "WHERE reason IS NOT NULL", "WHERE reason IS NULL") + ")"
