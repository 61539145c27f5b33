import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.text import title_case
from tillhouse.operators.scd import scd2_merge
from tillhouse.plans import history as H
from tillhouse.plans import warehouse as W
from tests.oracle import assert_matches

T = [dt.datetime(2024, 1, d) for d in range(1, 7)]


def _batch(spark, rows, ts):
    return spark.createDataFrame([(k, n, "Hiking", s, ts) for k, n, s in rows], schemas.STG_PRODUCT)


def _state(dim):
    return sorted(((r.product_business_key, r.product_name, r.subcategory, r.version, r.is_current,
                    r.valid_to is None) for r in dim.collect()), key=repr)


def test_type2_merge_expires_dedupes_and_versions(spark):
    dim = spark.createDataFrame([], schemas.DIM_PRODUCT)
    t1 = _batch(spark, [(1, "TENT", "Budget"), (2, "tent", "Budget"), (3, "TENT", "Budget")], T[0])
    dim = scd2_merge(dim, t1, H.PRODUCT, T[1]).cache()
    # Raw dedupe: TENT/Budget keeps key 1, tent/Budget keeps key 2, key 3 is dropped.
    assert _state(dim) == [(1, "Tent", "Budget", 1, True, True), (2, "Tent", "Budget", 1, True, True)]
    dim = scd2_merge(dim, t1, H.PRODUCT, T[2]).cache()
    assert len(dim.collect()) == 3  # a rerun admits key 3
    t3 = _batch(spark, [(1, "tent", "Budget"), (2, "tent", None)], T[3])
    dim = scd2_merge(dim, t3, H.PRODUCT, T[3]).cache()
    assert len(dim.collect()) == 4
    assert {r for r in _state(dim) if r[0] == 2} == {(2, "Tent", None, 2, True, True),
                                                     (2, "Tent", "Budget", 1, False, False)}
    older = _batch(spark, [(2, "tent", "Premium")], T[3])
    newer = _batch(spark, [(2, "tent", "Budget")], T[4])
    dim = scd2_merge(dim, older.unionByName(newer), H.PRODUCT, T[4]).cache()
    assert len(dim.collect()) == 5
    assert max(r.version for r in dim.collect() if r.product_business_key == 2) == 3
    t5 = _batch(spark, [(1, "TARP", "Budget"), (3, "TARP", "Budget")], T[5])
    dim = scd2_merge(dim, t5, H.PRODUCT, T[5]).cache()
    rows = dim.collect()
    assert len(rows) == 6
    assert [r.version for r in rows if r.product_business_key == 1 and r.is_current] == [2]
    assert not [r for r in rows if r.product_business_key == 3 and r.is_current]


def test_history_laws_hold(spark, odd):
    assert H.check_history_consistency_job(spark, odd).count() == 0
    assert H.check_one_current_job(spark, odd).count() == 0


def _title_map(spark, path, col):
    return {r[0]: r[1] for r in spark.read.parquet(path).select(col, title_case(col)).distinct().collect()}


@pytest.mark.parametrize("kind", ["product", "customer"])
def test_history_equals_sequential_replay(spark, odd, kind):
    if kind == "product":
        spec, path, job = H.PRODUCT, f"{odd}/stg_product.parquet", W.scd2_product_history_job
    else:
        spec, path, job = H.CUSTOMER, f"{odd}/stg_customer.parquet", W.scd2_customer_history_job
    k, attrs = spec.business_key, list(spec.attrs)
    titles = _title_map(spark, path, attrs[0])
    feed = pd.read_parquet(path)
    feed = feed[feed[k].notna()]
    feed = feed.astype(object).where(feed.notna(), None)

    def norm(row):
        a = list(row)
        a[0] = titles.get(a[0]) if a[0] is not None else None
        if kind == "customer" and a[1] is not None:
            a[1] = spark.range(1).select(F.upper(F.lit(a[1]))).first()[0] if not a[1].isascii() else a[1].upper()
        return tuple(a)

    want = []
    for key, g in feed.groupby(k):
        versions = []
        for ts, h in sorted(g.groupby("load_timestamp"), key=lambda x: x[0]):
            rows = sorted(h[attrs].itertuples(index=False),
                          key=lambda r: tuple((v is None, "" if v is None else v) for v in r))
            state = norm(rows[0])
            if not versions or versions[-1][1] != state:
                versions.append((pd.Timestamp(ts).to_pydatetime(), state))
        for i, (start, state) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            want.append((int(key), *state, start, end, end is None, i + 1))
    got = [tuple(r)[1:] for r in job(spark, odd).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_extending_history_equals_full_replay_and_is_idempotent(spark, odd):
    feed = spark.read.parquet(f"{odd}/stg_product.parquet")
    stamps = sorted(r[0] for r in feed.select("load_timestamp").distinct().collect())
    cut = stamps[len(stamps) // 2]
    partial = H.product_history(feed.filter(F.col("load_timestamp") <= cut)).dimension.cache()
    extended = H.extend_product_history(partial, feed, cut).cache()
    full = H.product_history(feed).dimension
    drop_key = lambda df: sorted(map(repr, (tuple(r)[1:] for r in df.collect())))
    assert drop_key(extended) == drop_key(full)
    keys = [r[0] for r in extended.select("product_key").collect()]
    assert len(keys) == len(set(keys))
    again = H.extend_product_history(extended, feed, stamps[-1])
    assert drop_key(again) == drop_key(extended)


SCD1_UPDATE_SQL = """
WITH p AS (SELECT * FROM stg_product WHERE product_business_key IS NOT NULL),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_business_key ORDER BY
            product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST) AS rn
          FROM p WHERE load_timestamp = (SELECT MIN(load_timestamp) FROM p)) WHERE rn = 1),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_business_key ORDER BY
            load_timestamp DESC, product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST) AS rn
          FROM p) WHERE rn = 1)
SELECT f.product_business_key, n.product_name, n.category, n.subcategory
FROM first f JOIN newest n USING (product_business_key)
"""


def test_type1_update_matches_reference_sql(spark, odd):
    assert_matches(H.scd1_update_product_job(spark, odd).drop("product_key"), odd, SCD1_UPDATE_SQL)


def test_type1_upsert_keeps_existing_keys(spark, odd):
    before = {r.product_business_key: r.product_key for r in H.scd1_update_product_job(spark, odd).collect()}
    after = H.scd1_upsert_product_job(spark, odd).collect()
    keys = [r.product_key for r in after]
    assert len(keys) == len(set(keys))
    for r in after:
        if r.product_business_key in before:
            assert r.product_key == before[r.product_business_key]
        else:
            assert r.product_key > max(before.values())


def test_as_of_category_totals_all_star_sales(spark, odd):
    from tillhouse.plans.reports import revenue_time_rollup_job
    by_cat = H.sales_by_category_as_of_load_job(spark, odd)
    total = by_cat.agg(F.sum("total_sales")).first()[0]
    grand = [r for r in revenue_time_rollup_job(spark, odd).collect() if r.year_number is None][0].total_sales
    assert total == grand


def test_continued_history_equals_a_full_replay(spark, odd):
    feed = spark.read.parquet(f"{odd}/stg_product.parquet")
    stamps = sorted(r[0] for r in feed.select("load_timestamp").distinct().collect())
    done = None
    for cut in (stamps[len(stamps) // 3], stamps[-1], stamps[-1]):
        load = H.continued_history(done, feed.filter(F.col("load_timestamp") <= cut), H.PRODUCT)
        done = load.dimension.checkpoint()
    drop_key = lambda df: sorted(map(repr, (tuple(r)[1:] for r in df.collect())))
    assert drop_key(done) == drop_key(H.product_history(feed).dimension)
    assert load.quarantine.count() == feed.filter(F.col("product_business_key").isNull()).count()


def test_history_checks_catch_planted_faults(spark, odd):
    hist = H.product_history(spark.read.parquet(f"{odd}/stg_product.parquet")).dimension.cache()
    two = hist.groupBy("product_business_key").count().filter("count >= 2").first()[0]
    row = hist.filter((F.col("product_business_key") == two) & F.col("is_current"))
    # Planted faults: a second current row, a skipped version, an old version left open.
    doubled = hist.unionByName(row.withColumn("product_key", F.lit(-1).cast("long")))
    found = {(r.dimension, r.business_key) for r in H.check_one_current(doubled, hist.limit(0).withColumnRenamed(
        "product_business_key", "customer_business_key").withColumnRenamed("product_key", "customer_key")).collect()}
    assert ("product", two) in found
    gap = hist.withColumn("version", F.when((F.col("product_business_key") == two) & F.col("is_current"),
                                            F.col("version") + 1).otherwise(F.col("version")))
    open_old = hist.withColumn("valid_to", F.when((F.col("product_business_key") == two) & (F.col("version") == 1),
                                                  F.lit(None)).otherwise(F.col("valid_to")))
    problems = {r.problem for r in H.check_history_consistency(gap).collect()}
    assert "version_gap" in problems
    problems = {r.problem for r in H.check_history_consistency(open_old).collect()}
    assert {"open_not_last", "flag_mismatch", "overlap_or_gap"} <= problems
