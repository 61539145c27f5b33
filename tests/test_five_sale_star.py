"""A five-line star worked by hand: values and row order of every report."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillhouse import schemas
from tillhouse.plans import dashboards as DB
from tillhouse.plans import reports as R
from tillhouse.plans.dimensions import store_rows
from tillhouse.plans.star import Feeds, star_sales

TS = dt.datetime(2025, 1, 10)
STORES = [("Lyon", "France", "500", 1, "45.750000", "4.850000"),
          ("Nice", "France", "300", 2, "43.700000", "7.250000"),
          ("Bern", "Switzerland", "100", 3, "46.950000", "7.450000"),
          ("Sion", "Switzerland", "30", 4, "46.230000", "7.360000")]
PRODUCTS = [(10, "Tent", "Hiking", "Premium"), (11, "Rug", "Home", "Budget"), (12, "Compass", "Hiking", "Budget")]
SALES = [(20231203, 1, 1, 10, 2, "50.00"), (20240229, 2, 1, 11, 1, "20.00"), (20240229, 3, 2, 10, 3, "40.00"),
         (20241202, 4, 3, 12, 1, "10.01"), (20250104, 5, 3, 11, 2, "15.00")]


@pytest.fixture(scope="module")
def star(spark):
    stores = spark.createDataFrame(
        [(c, c, D(lat), D(lng), country, "XX", "XXX", None, None, pop, i, TS)
         for c, country, pop, i, lat, lng in STORES], schemas.STG_STORE)
    products = spark.createDataFrame([(k, n, c, s, TS) for k, n, c, s in PRODUCTS], schemas.STG_PRODUCT)
    customers = spark.createDataFrame([(k, "a", "b", "C", TS) for k in range(1, 6)], schemas.STG_CUSTOMER)
    sales = spark.createDataFrame([(d, c, s, p, 100 + i, q, D(u), TS) for i, (d, c, s, p, q, u) in enumerate(SALES)],
                                  schemas.STG_SALES)
    feeds = Feeds(sales, customers, products, stores)
    return star_sales(feeds).cache(), store_rows(stores).cache()


def test_rollup(star):
    rows = [tuple(r) for r in R.revenue_time_rollup(star[0]).collect()]
    assert len(rows) == 12
    assert rows[-1] == (None, None, None, D("280.01"))
    assert rows[0] == (2023, 4, 12, D("100.00")) and rows[1] == (2023, 4, None, D("100.00"))


def test_store_ranks(star):
    rows = [(r.store_name, r.total_sales, r.rank_in_country) for r in R.store_rank_by_country(star[0]).collect()]
    assert rows == [("Drug store Lyon", D("120.00"), 1), ("Drug store Nice", D("120.00"), 1),
                    ("Drug store Bern", D("40.01"), 1)]


def test_geography(star):
    rows = [tuple(r) for r in R.revenue_by_geography(star[0]).collect()]
    assert rows == [("France", "Lyon", D("120.00")), ("France", "Nice", D("120.00")), ("France", None, D("240.00")),
                    ("Switzerland", "Bern", D("40.01")), ("Switzerland", None, D("40.01"))]
    labeled = [tuple(r) for r in R.revenue_by_geography(star[0], subtotal_label="multicity").collect()]
    assert ("France", "multicity", D("240.00")) in labeled


def test_weekday(star):
    rows = [(r.day_of_week, r.day_type, r.total_sales) for r in R.revenue_by_weekday(star[0]).collect()]
    assert rows == [("Thursday", "Weekday", D("140.00")), ("Sunday", "Weekend", D("100.00")),
                    ("Saturday", "Weekend", D("30.00")), ("Monday", "Weekday", D("10.01"))]


def test_top_products(star):
    rows = [(r.product_name, r.total_sales, r.sales_rank) for r in R.top_products(star[0]).collect()]
    assert rows == [("Tent", D("220.00"), 1), ("Rug", D("50.00"), 2), ("Compass", D("10.01"), 3)]


def test_category_month_average(star):
    rows = [tuple(r) for r in R.category_month_average(star[0]).collect()]
    assert rows == [("Hiking", "December", D("55.01")), ("Hiking", "February", D("120.00")),
                    ("Home", "February", D("20.00")), ("Home", "January", D("30.00"))]


def test_segments(star):
    rows = [(r.customer_business_key, r.customer_segment) for r in R.customer_segments(star[0]).collect()]
    assert rows == [(3, "Platinum"), (1, "Platinum"), (5, "Gold"), (2, "Silver"), (4, "Bronze")]
    approx = {r.customer_business_key: r.customer_segment for r in R.customer_segments_approx(star[0]).collect()}
    assert approx == dict(rows)


def test_cube(star):
    rows = R.category_cube(star[0]).collect()
    assert len(rows) == 8
    grand = rows[-1]
    assert grand.category is None and grand.subcategory is None and grand.total_sales == D("280.01")
    assert abs(grand.avg_price - 27.002) < 1e-12


def test_growth(star):
    rows = {r.year_number: r.growth_percent for r in R.annual_growth(star[0]).collect()}
    assert rows == {2023: None, 2024: D("50.01"), 2025: D("-80.00")}


def test_population_is_not_multiplied_by_sales(star):
    s, stores = star
    lyon = [("Lyon", "45.750000", "4.850000")]
    got = {r.measure_name: r.measure_value for r in DB.population_vs_sales(s, stores, lyon).collect()}
    assert got == {"population": D("500.00"), "total_sales": D("120.00")}
    every = {r.measure_name: r.measure_value for r in DB.population_vs_sales(s, stores).collect()}
    assert every == {"population": D("930.00"), "total_sales": D("280.01")}
    monthly = {r.month_number: r.total_sales for r in DB.city_drilldown(s, stores, lyon).monthly.collect()}
    assert monthly == {12: D("100.00"), 2: D("20.00")}


def test_filters(star):
    s = star[0]
    assert DB.sales_by_category_year(s, countries=[]).count() == 0
    ch = {(r.year_number, r.category): r.total_sales
          for r in DB.country_drilldown(s, ["Switzerland"]).collect()}
    assert ch == {(2024, "Hiking"): D("10.01"), (2025, "Home"): D("30.00")}
    assert DB.country_drilldown(s, []).count() == DB.sales_by_category_year(s).count()
    pts = DB.sales_by_city(s, lo=100, hi=120).collect()
    assert sorted(r.city for r in pts) == ["Lyon", "Nice"]


def test_empty_star_gives_one_all_null_rollup_row(star):
    empty = star[0].limit(0)
    assert [tuple(r) for r in R.revenue_time_rollup(empty).collect()] == [(None, None, None, None)]
    assert [tuple(r) for r in R.category_cube(empty).collect()] == [(None, None, None, None)]
