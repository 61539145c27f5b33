import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillhouse.plans import dimensions as M
from tillhouse.plans import quality as Q
from tillhouse.plans import warehouse as W
from tests.oracle import assert_matches

CHECKS = [
    (Q.validate_stg_sales_job, Q.VALIDATE_STG_SALES_SQL),
    (Q.check_not_null_job, Q.CHECK_NOT_NULL_SQL),
    (Q.check_unique_job, Q.CHECK_UNIQUE_SQL),
    (Q.check_foreign_keys_job, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.check_widths_job, Q.CHECK_WIDTHS_SQL),
    (Q.duplicate_sale_lines_job, Q.DUPLICATE_SALE_LINES_SQL),
    (Q.late_arriving_sales_job, Q.LATE_ARRIVING_SALES_SQL),
    (Q.late_dimension_lines_job, Q.LATE_DIMENSION_LINES_SQL),
    (Q.cross_border_revenue_job, Q.CROSS_BORDER_REVENUE_SQL),
    (Q.dropped_products_by_dedupe_job, Q.DROPPED_PRODUCTS_BY_DEDUPE_SQL),
    (Q.sales_lost_to_dedupe_job, Q.SALES_LOST_TO_DEDUPE_SQL),
    (M.parse_population_job, M.PARSE_POPULATION_SQL),
    (M.title_case_names_job, M.TITLE_CASE_NAMES_SQL),
    (M.latest_per_key_job, M.LATEST_PER_KEY_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def test_store_dimension_matches_reference_sql(spark, odd):
    dim = W.load_dim_store_job(spark, odd)
    keys = [r[0] for r in dim.select("store_key").collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1
    assert_matches(dim.drop("store_key"), odd, M.LOAD_DIM_STORE_SQL)


def test_detect_dimension_changes_against_brute_force(spark, odd):
    got = {r[0]: list(r[1]) for r in Q.detect_dimension_changes_job(spark, odd).collect()}
    from tillhouse.plans.star import PRODUCT_ATTRS
    feed = pd.read_parquet(f"{odd}/stg_product.parquet")
    feed = feed[feed.product_business_key.notna()]
    titled = {r["product_name"]: r["t"] for r in spark.read.parquet(f"{odd}/stg_product.parquet")
              .select("product_name", M.title_case("product_name").alias("t")).distinct().collect()}
    want = {}
    for key, g in feed.groupby("product_business_key"):
        loads = []
        for ts, h in g.groupby("load_timestamp"):
            rows = sorted(h[PRODUCT_ATTRS].itertuples(index=False),
                          key=lambda r: tuple((v is None or v != v, "" if v is None or v != v else v) for v in r))
            name, cat, sub = [None if (v is None or v != v) else v for v in rows[0]]
            loads.append((ts, {"product_name": titled.get(name) if name is not None else None,
                               "category": cat, "subcategory": sub}))
        loads.sort(key=lambda x: x[0])
        if len(loads) >= 2:
            new, old = loads[-1][1], loads[-2][1]
            diff = sorted(c for c in new if new[c] != old[c])
            if diff:
                want[int(key)] = diff
    assert got == want


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark, odd):
    feed = spark.read.parquet(f"{odd}/stg_product.parquet")
    one = Q.assign_surrogate_keys(feed.repartition(1), start=100)
    many = Q.assign_surrogate_keys(feed.repartition(7), start=100)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    n = feed.filter(F.col("product_business_key").isNotNull()).select("product_business_key").distinct().count()
    assert a == b
    assert sorted(k for _, k in a) == list(range(101, 101 + n))


def test_random_store_keys_are_six_digits_and_unique(spark, odd):
    from tillhouse.sources.landing import Landing
    dim = M.load_dim_store(Landing(spark, odd).stg_store, key="random", seed=5).collect()
    keys = [r.store_business_key for r in dim]
    assert len(keys) == len(set(keys)) and all(100000 <= k <= 999999 for k in keys)
    assert len({r.store_key for r in dim}) == len(dim)
