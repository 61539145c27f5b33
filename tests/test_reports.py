import pytest

from tillhouse.plans import baskets as B
from tillhouse.plans import dashboards as D
from tillhouse.plans import reports as R
from tillhouse.plans import star as S
from tests.oracle import assert_matches

REPORTS = [
    (R.revenue_time_rollup_job, R.REVENUE_TIME_ROLLUP_SQL, True),
    (R.store_rank_by_country_job, R.STORE_RANK_BY_COUNTRY_SQL, False),
    (R.revenue_by_geography_job, R.REVENUE_BY_GEOGRAPHY_SQL, False),
    (R.revenue_by_geography_labeled_job, R.REVENUE_BY_GEOGRAPHY_LABELED_SQL, False),
    (R.revenue_by_weekday_job, R.REVENUE_BY_WEEKDAY_SQL, True),
    (R.top_products_job, R.TOP_PRODUCTS_SQL, True),
    (R.category_month_average_job, R.CATEGORY_MONTH_AVERAGE_SQL, True),
    (R.customer_segments_job, R.CUSTOMER_SEGMENTS_SQL, True),
    (R.category_cube_job, R.CATEGORY_CUBE_SQL, False),
    (R.annual_growth_job, R.ANNUAL_GROWTH_SQL, False),
    (D.sales_by_category_year_job, D.SALES_BY_CATEGORY_YEAR_SQL, False),
    (D.sales_by_city_job, D.SALES_BY_CITY_SQL, False),
    (D.sales_by_country_job, D.SALES_BY_COUNTRY_SQL, False),
    (D.population_vs_sales_job, D.POPULATION_VS_SALES_SQL, False),
    (D.sales_by_month_job, D.SALES_BY_MONTH_SQL, False),
    (D.country_drilldown_job, D.COUNTRY_DRILLDOWN_SQL, False),
    (D.city_drilldown_job, D.CITY_DRILLDOWN_SQL, False),
    (D.dashboard_filter_members_job, D.DASHBOARD_FILTER_MEMBERS_SQL, False),
    (S.sales_star_view_job, S.SALES_STAR_VIEW_SQL, False),
    (B.returns_by_product_job, B.RETURNS_BY_PRODUCT_SQL, False),
    (B.basket_summary_by_store_job, B.BASKET_SUMMARY_BY_STORE_SQL, False),
    (B.customer_cohorts_job, B.CUSTOMER_COHORTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[j.__name__ for j, _, _ in REPORTS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_segments_stay_within_the_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r.customer_business_key: r for r in R.customer_segments_job(spark, folder).collect()}
    approx = R.customer_segments_approx_job(spark, folder).collect()
    assert len(approx) == len(exact)
    n = len(exact)
    order = sorted(exact.values(), key=lambda r: (-r.total_spent, r.customer_business_key))
    pos = {r.customer_business_key: i for i, r in enumerate(order)}
    q, r = divmod(n, 4)
    bounds = [sum((q + 1) if i < r else q for i in range(k)) for k in (1, 2, 3)]
    for a in approx:
        e = exact[a.customer_business_key]
        assert a.total_spent == e.total_spent
        assert a.customer_segment == R.SEGMENTS[a.spend_quartile - 1]
        if a.spend_quartile != e.spend_quartile:
            p = pos[a.customer_business_key]
            assert abs(a.spend_quartile - e.spend_quartile) == 1
            assert min(abs(p - b) for b in bounds) <= 0.001 * n + 1


def test_approximate_segments_place_a_large_tie_group_exactly(spark):
    from pyspark.sql import functions as F
    # Made-up spends: half of all customers spend exactly the same amount.
    rows = [(k, "100.00" if k % 2 else str(k)) for k in range(1, 2001)]
    star = spark.createDataFrame(rows, "customer_business_key long, amount string").select(
        "customer_business_key", F.col("amount").cast("decimal(21,2)").alias("amount"))
    exact = {r.customer_business_key: r.spend_quartile for r in R.customer_segments(star).collect()}
    approx = {r.customer_business_key: r.spend_quartile for r in R.customer_segments_approx(star).collect()}
    assert approx == exact
