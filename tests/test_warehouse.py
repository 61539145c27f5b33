import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import rows_of, same_multiset
from tillhouse import schemas
from tillhouse.plans import facts as FA
from tillhouse.plans import history as H
from tillhouse.plans import warehouse as W
from tillhouse.plans.star import Feeds
from tillhouse.sources import files
from tillhouse.sources.reviews import read_reviews_json
from tillhouse.sources.landing import Landing


def _content(df, drop=()):
    return sorted(map(repr, (tuple(r) for r in df.drop(*drop).collect())))


SURROGATE = {"dim_store": ["store_key"], "dim_product": ["product_key"], "dim_customer": ["customer_key"],
             "fact_sales": ["sales_key", "customer_key", "product_key", "store_key"],
             "fact_reviews": ["review_key", "customer_key", "product_key"]}


def test_stopped_build_resumes_to_the_same_tables(spark, odd, scratch):
    full = W.build_warehouse(spark, odd, f"{scratch}/full")
    part = W.build_warehouse(spark, odd, f"{scratch}/part", stop_after="dim_customer")
    assert part.holds("dim_customer") and not part.holds("fact_sales")
    resumed = W.build_warehouse(spark, odd, f"{scratch}/part")
    first_commit = resumed.current("dim_product")
    again = W.build_warehouse(spark, odd, f"{scratch}/part")
    assert again.current("dim_product") == first_commit  # committed steps are not redone
    for t in W.WAREHOUSE_TABLES:
        assert _content(again.read(t), SURROGATE.get(t, [])) == _content(full.read(t), SURROGATE.get(t, [])), t
    counts = {r.table_name: r.row_count for r in W.table_counts(again).collect()}
    assert counts["dim_date"] == 732
    assert counts["fact_reviews"] == full.read("fact_reviews").count()


def test_refreshed_warehouse_equals_a_new_build(spark, odd, scratch):
    early, late = dt.datetime(2024, 9, 1), dt.datetime(2025, 4, 1)
    store = W.build_warehouse(spark, odd, f"{scratch}/wh", before=early)
    tables = W.WAREHOUSE_TABLES
    for cutoff in (late, None):
        before = {t: store.read(t) for t in tables}
        W.build_warehouse(spark, odd, f"{scratch}/wh", before=cutoff)
        for t, key in [("dim_store", "store"), ("dim_product", "product"), ("dim_customer", "customer")]:
            kept = [f"{key}_key", f"{key}_business_key"] + ["version"] * (t != "dim_store")
            assert not before[t].select(kept).exceptAll(store.read(t).select(kept)).count(), t  # keys stay with their rows
    fresh = W.build_warehouse(spark, odd, f"{scratch}/fresh")
    for t in [*tables, "quarantine_sales", "quarantine_reviews", "quarantine_product", "stg_reviews"]:
        drop = SURROGATE.get(t, [])
        assert _content(store.read(t), drop) == _content(fresh.read(t), drop), t
    assert same_multiset(rows_of(W.sales_rows(store).drop("sales_key")), rows_of(W.sales_rows(fresh).drop("sales_key")))
    reviews = store.read("fact_reviews")
    assert reviews.count() == reviews.select("feed_offset").distinct().count()

    loads = {t: store.current(t) for t in tables}
    report = {r.table_name: r for r in W.refresh_warehouse(spark, odd, f"{scratch}/wh").collect()}
    assert {t: store.current(t) for t in tables} == loads  # nothing new has landed, so nothing is written
    assert all(r.rows_before == r.rows_after and r.rows_closed == 0 for r in report.values())


def test_refresh_reports_closed_versions(spark, odd):
    report = {r.table_name: r for r in W.refresh_warehouse_job(spark, odd).collect()}
    assert set(report) == set(W.WAREHOUSE_TABLES)
    assert report["dim_date"].rows_before == report["dim_date"].rows_after == 732
    assert report["fact_sales"].rows_before < report["fact_sales"].rows_after
    cut = dt.datetime(2025, 1, 1)
    history = spark.createDataFrame(H.product_history(Landing(spark, odd).stg_product).dimension.collect(), schemas.DIM_PRODUCT)
    closed = history.filter((F.col("valid_from") < F.lit(cut)) & (F.col("valid_to") >= F.lit(cut))).count()
    assert report["dim_product"].rows_closed == closed > 0


def test_another_load_replaces_every_table(spark, odd, data_root, scratch):
    W.build_warehouse(spark, f"{data_root}/sf0.001", f"{scratch}/wh")
    reloaded = W.build_warehouse(spark, odd, f"{scratch}/wh")
    fresh = W.build_warehouse(spark, odd, f"{scratch}/fresh")
    for t in W.WAREHOUSE_TABLES:
        assert _content(reloaded.read(t), SURROGATE.get(t, [])) == _content(fresh.read(t), SURROGATE.get(t, [])), t


def test_clustered_layout_keeps_rows_and_prunes(spark, odd, scratch):
    rows = FA.load_fact_sales(Feeds.from_landing(spark, odd)).rows.cache()
    back = W.write_clustered_sales(rows, f"{scratch}/clustered")
    assert _content(back) == _content(rows)
    month = spark.read.parquet(f"{scratch}/clustered").filter("sale_year = 2024 AND sale_month = 2")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_month" in plan
    assert _content(month.select(*FA.FACT_ROW_COLUMNS)) == _content(
        rows.filter((F.col("date_key") >= 20240201) & (F.col("date_key") <= 20240229)))
    one = rows.select("product_business_key").first()[0]
    assert _content(back.filter(F.col("product_business_key") == one)) == _content(
        rows.filter(F.col("product_business_key") == one))


def test_star_csv_round_trip(spark, odd, scratch):
    store = W.build_warehouse(spark, odd, f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in W.export_star_csv(store, f"{scratch}/csv").collect()}
    back = W.read_star_csv(store, f"{scratch}/csv").collect()
    assert all(r.matches for r in back)
    for r in back:
        assert counts[r.table_name] == r.row_count == store.read(r.table_name).count()
    header = spark.read.text(f"{scratch}/csv/dim_date").first()[0]
    assert header.startswith("date_key,full_date,year_number")
    lines = spark.read.text(f"{scratch}/csv/dim_product").collect()
    assert any(",True," in r.value or r.value.endswith(",True,1") for r in lines)


def test_review_json_round_trip(spark, odd, scratch):
    staged = read_reviews_json(Landing(spark, odd).review_feed)
    files.write_reviews_json(staged, f"{scratch}/json")
    back = files.read_review_objects(spark, f"{scratch}/json")
    cols = back.columns
    assert _content(back) == _content(staged.select(*cols))
    nulls = staged.filter(F.col("rating").isNull()).count()
    assert spark.read.text(f"{scratch}/json").filter(F.col("value").contains('"rating":null')).count() == nulls


def test_empty_warehouse_has_eleven_typed_tables(spark, data_root, scratch):
    W.build_warehouse(spark, f"{data_root}/sf0.001", f"{scratch}/empty", tables=["dim_product"])
    out = W.create_empty_warehouse(spark, f"{scratch}/empty").collect()
    assert len(out) == 11
    from tillhouse.sources.store import TableStore
    store = TableStore(spark, f"{scratch}/empty")
    assert store.read("fact_sales").count() == store.read("dim_product").count() == 0
    rebuilt = W.build_warehouse(spark, f"{data_root}/sf0.001", f"{scratch}/empty", tables=["dim_product"])
    assert rebuilt.read("dim_product").count() > 0
    assert store.read("fact_sales").schema["total_amount"].dataType.simpleString() == "decimal(10,2)"


def test_review_loads_append_and_reruns_do_not(spark, odd, scratch):
    store = W.build_warehouse(spark, odd, f"{scratch}/wh")
    land = Landing(spark, odd)
    first = store.read("fact_reviews").count()
    later = dt.datetime(2025, 12, 2)
    W.append_fact_reviews(store, land.review_feed, land.stg_customer, land.stg_product, later)
    W.append_fact_reviews(store, land.review_feed, land.stg_customer, land.stg_product, later)
    fact = store.read("fact_reviews")
    assert fact.count() == 2 * first
    assert fact.select("review_key").distinct().count() == 2 * first
    assert fact.filter(F.col("created_at") == F.lit(later)).count() == first


def test_stage_rows_stamps_one_load_time(spark, odd, scratch):
    from tillhouse.sources.store import TableStore
    store = TableStore(spark, f"{scratch}/st")
    feed = Landing(spark, odd).stg_product.drop("load_timestamp")
    ts = dt.datetime(2025, 12, 3)
    W.stage_rows(store, feed, "stg_product", ts)
    staged = store.read("stg_product")
    assert staged.count() == feed.count()
    assert [r[0] for r in staged.select("load_timestamp").distinct().collect()] == [ts]


def test_reports_over_the_built_warehouse_equal_reports_over_landing(spark, odd, scratch):
    from tillhouse.plans import reports as R
    from tillhouse.plans.star import warehouse_star
    from tests.oracle import rows_of, same_multiset
    store = W.build_warehouse(spark, odd, f"{scratch}/wh")
    star = warehouse_star(store)
    for report, job in [(R.revenue_time_rollup, R.revenue_time_rollup_job),
                        (R.store_rank_by_country, R.store_rank_by_country_job),
                        (R.top_products, R.top_products_job),
                        (R.customer_segments, R.customer_segments_job),
                        (R.category_cube, R.category_cube_job)]:
        assert same_multiset(rows_of(report(star)), rows_of(job(spark, odd))), report.__name__


def test_build_options_write_the_legacy_variants(spark, odd, scratch):
    from tillhouse.plans import history as H
    land = Landing(spark, odd)
    feeds = Feeds.from_landing(spark, odd)
    every = W.build_warehouse(spark, odd, f"{scratch}/all", versions="all")
    assert every.read("fact_sales").count() == FA.load_fact_sales_all_versions(feeds).count()
    single = W.build_warehouse(spark, odd, f"{scratch}/single", history="single_load")
    dim = single.read("dim_product")
    assert dim.count() == H.scd2_product_load(land.stg_product).dimension.count()
    kept = dim.select("product_business_key")
    kept_c = single.read("dim_customer").select("customer_business_key")
    want = (FA.load_fact_sales(feeds).rows.join(kept, "product_business_key", "left_semi")
            .join(kept_c, "customer_business_key", "left_semi").count())
    assert single.read("fact_sales").count() == want
