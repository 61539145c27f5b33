import pytest
from pyspark.sql import functions as F

from tillhouse.plans import facts as FA
from tillhouse.plans import history as H
from tillhouse.plans.star import Feeds
from tillhouse.plans import warehouse as W
from tests.oracle import assert_matches


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sales_fact_rows_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = W.load_fact_sales_job(spark, folder).cache()
    keys = rows.select("sales_key").collect()
    assert len(keys) == len({k[0] for k in keys}) and min(k[0] for k in keys) > 0
    assert_matches(rows.drop("sales_key"), folder, FA.LOAD_FACT_SALES_ROWS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_summary_matches_month_rows_of_rollup(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(FA.sales_time_summary_job(spark, folder), folder, FA.SALES_TIME_SUMMARY_SQL)


def test_all_versions_load_repeats_lines_per_version_pair(spark, odd):
    feeds = Feeds.from_landing(spark, odd)
    cust = H.customer_history(feeds.customers).dimension.cache()
    prod = H.product_history(feeds.products).dimension.cache()
    every = FA.load_fact_sales_all_versions(feeds, cust, prod).cache()
    current = FA.load_fact_sales(feeds).rows
    cv = cust.groupBy("customer_business_key").agg(F.count(F.lit(1)).alias("cv"))
    pv = prod.groupBy("product_business_key").agg(F.count(F.lit(1)).alias("pv"))
    want = (current.join(cv, "customer_business_key").join(pv, "product_business_key")
            .agg(F.sum(F.col("cv") * F.col("pv"))).first()[0])
    assert every.count() == want
    keys = every.select("sales_key").distinct().count()
    assert keys == want


def test_sales_fact_quarantines_known_lines_with_bad_dates(spark, odd):
    load = FA.load_fact_sales(Feeds.from_landing(spark, odd))
    reasons = {r[0] for r in load.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"bad_date", "missing_measure"}
    assert load.quarantine.count() > 0


def test_sales_fact_checks_stop_a_faulty_load(spark, odd, scratch):
    import pytest as _pytest

    from tillhouse.operators.checks import IntegrityError, require_all_empty
    from tillhouse.plans import warehouse as W
    store = W.build_warehouse(spark, odd, f"{scratch}/wh")
    fact = store.read("fact_sales").select(*[c for c in store.read("fact_sales").columns
                                             if c not in ("sale_year", "sale_month")])
    dc, dp, ds = store.read("dim_customer"), store.read("dim_product"), store.read("dim_store")
    require_all_empty(FA.sales_fact_checks(fact, dc, dp, ds))
    # Planted faults: a repeated sales_key and a product key no dimension row has.
    one = fact.limit(1)
    bad = fact.unionByName(one).unionByName(one.withColumn("sales_key", F.lit(-5).cast("long"))
                                            .withColumn("product_key", F.lit(-7).cast("long")))
    with _pytest.raises(IntegrityError) as err:
        require_all_empty(FA.sales_fact_checks(bad, dc, dp, ds))
    assert "unique sales_key" in str(err.value) and "foreign key product_key" in str(err.value)
