"""Properties that must hold whatever the data or the cluster layout."""

import datetime as dt

from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators.scd import scd2_merge
from tillhouse.plans import history as H
from tillhouse.plans import reports as R
from tests.oracle import rows_of


def test_tiles_and_keys_do_not_depend_on_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(R.customer_segments_job(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(R.customer_segments_job(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_merge_without_attribute_dedupe_is_idempotent(spark, odd):
    feed = spark.read.parquet(f"{odd}/stg_product.parquet").filter(F.col("product_business_key").isNotNull())
    empty = spark.createDataFrame([], schemas.DIM_PRODUCT)
    ts = dt.datetime(2025, 12, 1)
    once = scd2_merge(empty, feed, H.PRODUCT, ts, attribute_dedup="none").cache()
    twice = scd2_merge(once, feed, H.PRODUCT, ts + dt.timedelta(days=1), attribute_dedup="none")
    drop = lambda df: sorted(map(repr, (tuple(r)[1:] for r in df.collect())))
    assert drop(once) == drop(twice)
    assert once.filter("is_current").groupBy("product_business_key").count().filter("count > 1").count() == 0


def test_rollup_subtotals_add_up(spark, odd):
    rows = R.revenue_time_rollup_job(spark, odd).collect()
    months = [r for r in rows if r.month_number is not None]
    quarters = {(r.year_number, r.quarter_number): r.total_sales for r in rows
                if r.quarter_number is not None and r.month_number is None}
    years = {r.year_number: r.total_sales for r in rows if r.year_number is not None and r.quarter_number is None}
    grand = [r.total_sales for r in rows if r.year_number is None][0]
    for (y, q), total in quarters.items():
        assert total == sum(m.total_sales for m in months if (m.year_number, m.quarter_number) == (y, q))
    for y, total in years.items():
        assert total == sum(v for (yy, _), v in quarters.items() if yy == y)
    assert grand == sum(years.values())
