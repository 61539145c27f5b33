"""Revenue, buyers and typical receipts per month, quarter and year, kept up to date month by month.

A month is stored as its exact revenue and two sketches that can be merged: one counts
distinct buyers, one holds the spread of receipt values.  Longer periods come from
the stored months alone, and new lines rewrite only the months they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import first_per_group
from tillhouse.plans.calendar import build_dim_date
from tillhouse.plans.facts import load_fact_sales
from tillhouse.plans.star import Feeds
from tillhouse.plans.written import computed_once
from tillhouse.schemas import TOTAL
from tillhouse.session import fresh_work_dir
from tillhouse.sources.landing import Landing
from tillhouse.sources.store import TableStore

MONTH = ["year_number", "quarter_number", "month_number"]
RANKS = 800      # of the receipt sketch: ranks are within half a percent
REGISTERS = 14   # of the buyer sketch, as a power of two: counts are within 2 percent in nearly all cases


def month_summary(sales: DataFrame) -> DataFrame:
    """The stored form of each month in ``sales`` (sale lines with business keys)."""
    days = build_dim_date(sales.sparkSession).select("date_key", *MONTH)
    receipts = (sales.join(F.broadcast(days), "date_key").groupBy(*MONTH, "store_business_key", "transaction_id")
                .agg(F.sum("total_amount").alias("value"), F.collect_set("customer_business_key").alias("customers")))
    cents = (F.col("value") * 100).cast("long")
    buyers = (receipts.select(*MONTH, F.explode("customers").alias("customer")).groupBy(*MONTH)
              .agg(F.hll_sketch_agg("customer", REGISTERS).alias("buyers")))
    return (receipts.groupBy(*MONTH).agg(F.sum("value").cast(TOTAL).alias("total_sales"), F.kll_sketch_agg_bigint(cents, RANKS).alias("receipts"))
            .join(buyers, MONTH))


def stored_months(store: TableStore) -> DataFrame:
    """Each month as it was last written."""
    return first_per_group(store.read("period_kpis"), MONTH, [F.col("seen_through").desc()])


def refresh_months(store: TableStore, feeds: Feeds) -> DataFrame | None:
    """Write anew the months that got sale lines since the last run; returns them, or None if there are none."""
    seen, latest = None, feeds.sales.agg(F.max("load_timestamp")).first()[0]
    if store.holds("period_kpis"):
        seen = store.read("period_kpis").agg(F.max("seen_through")).first()[0]
    if latest is None or (seen is not None and latest <= seen):
        return None

    def loaded(sales: DataFrame) -> DataFrame:
        return load_fact_sales(Feeds(sales, feeds.customers, feeds.products, feeds.stores)).rows

    month, sales = F.floor(F.col("date_key") / 100), feeds.sales
    if seen is not None:
        # Loaded lines lie in the calendar, so their months are few; as numbers they prune the scan.
        fresh = loaded(sales.where(F.col("load_timestamp") > F.lit(seen).cast("timestamp_ntz")))
        touched = sorted(r.m for r in fresh.select(month.alias("m")).distinct().collect())
        if not touched:
            return None
        sales = sales.where(F.col("date_key").between(touched[0] * 100, touched[-1] * 100 + 99) & month.isin(touched))
    rows = loaded(sales)
    summary = month_summary(rows).withColumn("seen_through", F.lit(latest).cast("timestamp_ntz"))
    staged = store.stage(f"through {latest.isoformat()}", {"period_kpis": summary}, append=["period_kpis"])
    store.commit(staged)
    return staged.read("period_kpis")


def period_kpis(months: DataFrame) -> DataFrame:
    """Revenue, buyers and median receipt per month, quarter, year and for all time, from stored months."""
    parts = {"month": 3, "quarter": 2, "year": 1, "all": 0}
    periods = F.array(*(F.struct(F.lit(name).alias("period"), *((F.col(c) if i < kept else F.lit(None).cast("int")).alias(c)
                                                               for i, c in enumerate(MONTH))) for name, kept in parts.items()))
    return (months.select(F.explode(periods).alias("p"), "total_sales", "buyers", "receipts")
            .groupBy("p").agg(F.sum("total_sales").cast(TOTAL).alias("total_sales"),
                              F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
                              F.kll_merge_agg_bigint("receipts", RANKS).alias("receipts"))
            .select("p.*", "total_sales", "buyers",
                    (F.kll_sketch_get_quantile_bigint("receipts", F.lit(0.5)).cast("decimal(20,0)") / 100).cast(TOTAL).alias("median_receipt")))


def refresh_period_kpis(store: TableStore, feeds: Feeds) -> DataFrame:
    """All periods after adding what has landed; ``rewritten`` says which months had to be written anew."""
    new = refresh_months(store, feeds)
    all_periods = period_kpis(stored_months(store))
    none = store.spark.createDataFrame([], "year_number int, month_number int")
    touched = (none if new is None else new.select("year_number", "month_number")).withColumn("_new", F.lit(True))
    return (all_periods.join(F.broadcast(touched), ["year_number", "month_number"], "left")
            .select("period", *MONTH, "total_sales", "buyers", "median_receipt",
                    F.when(F.col("period") == "month", F.coalesce("_new", F.lit(False))).alias("rewritten")))


def refresh_period_kpis_job(spark: SparkSession, landing_dir: str, cutoff: dt.datetime = dt.datetime(2025, 11, 1)) -> DataFrame:
    """Summarise the sale lines landed before ``cutoff``, then bring the summary up to date with the rest."""
    store, feeds = TableStore(spark, fresh_work_dir(spark, "period-kpis")), Feeds.from_landing(spark, landing_dir)
    early = Landing(spark, landing_dir, before=cutoff).stg_sales
    refresh_months(store, Feeds(early, feeds.customers, feeds.products, feeds.stores))
    return computed_once(refresh_period_kpis(store, feeds), "period-kpis-result")
