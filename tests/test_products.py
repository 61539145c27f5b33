"""Merged products, ABC classes and baskets against reference SQL, and rows made up for the test."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tillhouse.operators.keys import running_total
from tillhouse.plans import baskets as B
from tillhouse.plans import products as P
from tillhouse.plans.warehouse import load_fact_sales_job


@pytest.mark.parametrize("job, sql", [(P.merge_duplicate_products_job, P.MERGE_DUPLICATE_PRODUCTS_SQL),
                                      (P.product_abc_classes_job, P.PRODUCT_ABC_CLASSES_SQL),
                                      (B.bought_together_job, B.BOUGHT_TOGETHER_SQL)])
def test_jobs_match_reference_sql(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_merging_loses_no_key_and_no_sale(spark, odd):
    merged = P.merge_duplicate_products_job(spark, odd).cache()
    keys = [k for r in merged.collect() for k in r.merged_keys]
    known = {r[0] for r in spark.read.parquet(f"{odd}/stg_product.parquet").select("product_business_key").collect()} - {None}
    assert len(keys) == len(set(keys)) and set(keys) == known
    fact = load_fact_sales_job(spark, odd).agg(F.count(F.lit(1)), F.sum("total_amount")).first()
    assert tuple(merged.agg(F.sum("lines"), F.sum("total_sales")).first()) == tuple(fact)


def test_running_total_over_several_blocks(spark):
    rows = spark.range(1, 1001).withColumn("v", F.col("id").cast("decimal(20,2)"))
    got = running_total(rows, [F.col("id").asc()], "v", "t", block=90).collect()
    assert all(r.t == r.id * (r.id + 1) // 2 for r in got) and len(got) == 1000


def test_large_baskets_are_paired_off_in_blocks(spark):
    sets = [list(range(0, 45)), list(range(30, 52)), [3, 7], [9], []]
    rows = spark.createDataFrame([(s,) for s in sets], "products array<long>")
    want = {}
    for s in sets:
        for pair in combinations(s, 2):
            want[pair] = want.get(pair, 0) + 1
    assert {(r.a, r.b): r.baskets_together for r in B.product_pairs(rows, block=10).collect()} == want
