"""Plans that must stay lean over very large tables; all rows are made up."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators import checks, lookup
from tillhouse.plans import enquiries, facts, quality, star, warehouse
from tillhouse.sources.store import TableStore


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def feeds(spark):
    """A valid sale line and one of an unknown customer."""
    sales = spark.createDataFrame([(20240105, c, 3, 2, 9, 2, Decimal("1.50"), None) for c in (1, 5)], schemas.STG_SALES)
    return star.Feeds(sales, spark.createDataFrame([(1,)], "customer_business_key long"),
                      spark.createDataFrame([(2,)], "product_business_key long"), spark.createDataFrame([(3,)], "id long"))


def test_constraints_copy_no_row(spark):
    tables = {t: spark.createDataFrame([], schemas.WAREHOUSE_TABLES[t]) for t in enquiries.CONSTRAINTS}
    found = enquiries.check_warehouse_constraints(tables)
    assert "Generate" not in plan(found)
    assert [(r.distinct_values, r.violations) for r in found.collect()] == [(0, 0)] * 21


def test_amounts_are_summed_before_they_meet_a_dimension(spark):
    fact = spark.createDataFrame([(1, 90, 2, Decimal(3)), (2, 90, 1, Decimal(4)), (3, 91, 1, Decimal(5))],
                                 "sales_key long, store_key long, quantity int, unit_price decimal(10,2)")
    stores = spark.createDataFrame([(90, 3, "Aa", "X"), (91, 4, "Bb", "X")], "store_key long, store_business_key long, city string, country string")
    stores = stores.selectExpr("*", "0 AS latitude", "0 AS longitude", "0 AS population")
    store = SimpleNamespace(read={"fact_sales": fact, "dim_store": stores}.get)
    assert {(r.city, r.amount) for r in star.warehouse_star(store, ["store"], summed=True).collect()} == {("Aa", 10), ("Bb", 5)}


def test_fingerprints_tell_tables_apart(spark):
    def of(*rows):
        return checks.fingerprint(spark.createDataFrame(rows, "a string, b string")).first()

    some = of(("x", None), ("x", None), ("y", ""))
    assert some == of(("y", ""), ("x", None), ("x", None))
    for other in ([("x", None), ("y", ""), ("y", "")], [(None, "x"), (None, "x"), ("y", "")], [("x", None), ("x", None), ("y", None)], [("x", None), ("y", "")]):
        assert some != of(*other)


def test_validation_and_surrogate_keys_share_their_joins(spark):
    customers = spark.createDataFrame([(70, 1, False), (71, 1, True)], "customer_key long, customer_business_key long, is_current boolean")
    products = spark.createDataFrame([(80, 2, True)], "product_key long, product_business_key long, is_current boolean")
    stores = spark.createDataFrame([(90, 3)], "store_key long, store_business_key long")
    keyed = facts.keyed_sales(feeds(spark), customers, products, stores)
    assert plan(keyed).count("Join LeftOuter") == 7  # the calendar, and per dimension one with lines and one of its keys
    assert {(r.reason, r.customer_business_key, r.customer_key, r.store_key, r.product_key) for r in keyed.collect()} == {
        (None, None, 71, 90, 80), ("unknown_customer", 5, None, 90, 80)}
    assert [(r.customer_key, r.total_amount) for r in facts.loaded_lines(keyed).collect()] == [(71, Decimal("3.00"))]


def test_lines_are_repeated_for_versions_after_all_joins(spark):
    customers = spark.createDataFrame([(1, 1), (1, 2)], "customer_business_key long, version int")
    products = spark.createDataFrame([(2, 1), (2, 2), (2, 3)], "product_business_key long, version int")
    rows = facts.load_fact_sales_all_versions(feeds(spark), customers, products)
    assert plan(rows).rindex("Generate") < plan(rows).index("Join")
    assert sorted((r.customer_version, r.product_version) for r in rows.collect()) == [(c, p) for c in (1, 2) for p in (1, 2, 3)]


def test_large_dimensions_share_one_shuffle_of_the_fact(spark, monkeypatch):
    monkeypatch.setattr(lookup, "CELL_ROWS", (10, 1000))  # a grid of several cells
    # Key 0 of each dimension is hot, some keys are NULL and some unknown.
    keys = {k: F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % n == 1, None).otherwise(F.col("id") % n) for k, n in (("a", 50), ("b", 31), ("c", 17))}
    fact = spark.range(4000).withColumns(keys).localCheckpoint()
    dims = [(spark.range(n).select(F.col("id").alias(k), (F.col("id") * 10).alias(f"{k}_key")), k, n) for k, n in (("a", 45), ("b", 31), ("c", 9))]
    want = {how: fact for how in ("left", "inner")}
    for how in want:
        for dim, key, _ in dims:
            want[how] = want[how].join(dim, key, how)
    limits = {"tillhouse.broadcast.maxRows": "10", "tillhouse.skew.hotKeyRows": "1000"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        for how, rows in want.items():
            found = lookup.lookup_in_cells(fact, dims, how)
            steps = found._jdf.queryExecution().executedPlan().toString()
            assert steps.count("Exchange shufflepartitionid") == 3 and "ENSURE_REQUIREMENTS" not in steps.replace("BroadcastExchange", "")
            cells = {r[0]: r[1] for r in found.groupBy(F.spark_partition_id()).count().collect()}
            assert len(cells) > 4 and max(cells.values()) < 1000  # hot rows are spread
            assert sorted(map(str, found.select(*rows.columns).collect())) == sorted(map(str, rows.collect()))
    finally:
        for name in limits:
            spark.conf.unset(name)


def test_rejected_lines_are_found_without_a_shuffle_of_all_lines(spark):
    known = feeds(spark)
    many = spark.range(1, 4).select(F.col("id").alias("customer_business_key"))
    spark.conf.set("tillhouse.broadcast.maxRows", "2")
    try:
        rejected = quality.validate_stg_sales(star.Feeds(known.sales, many, known.products, known.stores))
        assert "_salt" not in plan(rejected) and "_cell" not in plan(rejected)
        assert [(r.customer_business_key, r.reason) for r in rejected.collect()] == [(5, "unknown_customer")]
    finally:
        spark.conf.unset("tillhouse.broadcast.maxRows")


def test_lines_of_a_customer_are_kept_together(spark, monkeypatch):
    monkeypatch.setattr(lookup, "CELL_ROWS", (10, 1000))  # a grid of several cells
    sales = spark.range(0, 2000, 1, 4).selectExpr("20240105 AS date_key", "id % 40 AS customer_business_key", "3L AS store_business_key",
                                                 "2L AS product_business_key", "id AS transaction_id", "1 AS quantity",
                                                 "CAST(1 AS DECIMAL(10,2)) AS unit_price", "CAST(NULL AS TIMESTAMP_NTZ) AS load_timestamp")
    customers = spark.range(40).selectExpr("id AS customer_business_key", "id AS customer_key", "true AS is_current")
    products = spark.sql("SELECT 2L AS product_business_key, 1L AS product_key, true AS is_current")
    stores = spark.sql("SELECT 3L AS store_business_key, 1L AS store_key")
    known = star.Feeds(sales, customers, products, stores.withColumnRenamed("store_business_key", "id"))
    lines = facts.loaded_lines(facts.keyed_sales(known, customers, products, stores))
    places = {(r[0], r[1]) for r in lines.select("customer_key", F.spark_partition_id()).collect()}
    assert len(places) == 40 and len({place for _, place in places}) > 4


def test_reviews_meet_both_large_dimensions_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(lookup, "CELL_ROWS", (1, 1000))  # a grid of several cells
    # Reviews made up for this test: a known pair of keys, an unknown customer, an unknown product and a bad rating.
    rows = [(i, f"r{i}", date(2024, 1, 5), c, p, n, "Fine", None, "{}") for i, (c, p, n) in enumerate([(1, 2, 5), (9, 2, 5), (1, 9, 5), (2, 3, 7)])]
    staged = spark.createDataFrame(rows, schemas.STG_REVIEWS)
    customers, products = (spark.range(1, 4).select(F.col("id").alias(f"{name}_business_key")) for name in ("customer", "product"))
    spark.conf.set("tillhouse.broadcast.maxRows", "2")
    try:
        load = facts.load_fact_reviews(staged, customers, products)
        steps = load.rows._jdf.queryExecution().executedPlan().toString()
        assert steps.count("Exchange shufflepartitionid") == 3 and "_salt" not in steps  # the reviews, and each dimension
        assert [r.feed_offset for r in load.rows.collect()] == [0] and [r.feed_offset for r in load.quarantine.collect()] == [3]
    finally:
        spark.conf.unset("tillhouse.broadcast.maxRows")


def test_tables_are_written_small(spark, scratch):
    store = TableStore(spark, scratch)
    keys = spark.range(0, 60_000, 1, 1).select(F.xxhash64("id").alias("customer_key"))
    sizes = {}
    for name, options in (("plain", {}), ("filtered", warehouse.LOOKUP_FILTERS)):
        store.commit(store.stage("load", {name: keys}, options={name: options}))
        file, = Path(scratch, name).rglob("*.parquet")
        assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
        sizes[name] = file.stat().st_size
    assert 30_000 < sizes["filtered"] - sizes["plain"] < 300_000  # a filter for 60,000 keys, not a megabyte
