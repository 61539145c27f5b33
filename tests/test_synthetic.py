import datetime as dt

from pyspark.sql import functions as F

from tillhouse.sources import synthetic as G
from tillhouse.sources.landing import Landing


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_generated_sales_obey_ranges_and_do_not_depend_on_partitioning(spark, odd):
    land = Landing(spark, odd)
    a = G.generate_sales(spark, land.stg_customer, land.stg_product, land.stg_store, n=3000, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = G.generate_sales(spark, land.stg_customer.repartition(5), land.stg_product, land.stg_store,
                             n=3000, seed=7)
        rb = _rows(b)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = a.collect()
    assert len(rows) == 3000 and _rows(a) == rb
    cust = {r[0] for r in land.stg_customer.select("customer_business_key").collect()}
    stores = {r[0] for r in land.stg_store.select("id").collect()}
    for r in rows:
        assert 20231130 <= r.date_key <= 20251130
        assert 1_000_000_000 <= r.transaction_id <= 1_999_999_999
        assert 1 <= r.quantity <= 1000
        assert 5 <= r.unit_price <= 700
        assert r.customer_business_key in cust and r.store_business_key in stores
        assert r.load_timestamp == dt.datetime(2025, 12, 1)
    assert a.select(F.countDistinct("date_key")).first()[0] > 500
    assert _rows(G.generate_sales(spark, land.stg_customer, land.stg_product, land.stg_store, n=3000, seed=8)) != rb


def test_generated_reviews_obey_ranges(spark, odd):
    land = Landing(spark, odd)
    rows = G.generate_reviews(spark, land.stg_customer, land.stg_product, n=2000, seed=3).collect()
    assert len(rows) == 2000
    for r in rows:
        assert r.review_id.startswith("REV-") and len(r.review_id) == 12
        assert int(r.review_id[4:], 16) >= 0 and r.review_id[4:] == r.review_id[4:].lower()
        assert dt.date(2023, 11, 30) <= r.review_date <= dt.date(2024, 12, 31)
        assert 1 <= r.rating <= 5 and r.review_text in G.REVIEW_TEXTS[r.rating]
        assert -1 <= r.sentiment_score <= 1
