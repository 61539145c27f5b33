"""Datasets behind the two cross-filtered sales dashboards.

Country is always the store's country, never the customer's.  Selections
made on one chart arrive as plain Python lists and become small broadcast
frames joined with ``left_semi``, so filtering never fans rows out.
Population is summed per store and revenue per sale line, each at its own
grain, and only then put side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.plans.dimensions import LOAD_DIM_STORE_SQL, store_rows
from tillhouse.plans.star import STAR_SALES_SQL, Feeds, product_attributes, star_sales
from tillhouse.schemas import COORD, TOTAL
from tillhouse.session import fresh_work_dir
from tillhouse.sources.landing import Landing
from tillhouse.sources.store import TableStore

CityPoint = tuple  # (city, latitude, longitude)
_POINT = StructType([StructField("city", StringType()), StructField("latitude", COORD),
                     StructField("longitude", COORD)])


def _points(spark: SparkSession, cities: Iterable[CityPoint]) -> DataFrame:
    def dec(v):
        return None if v is None else Decimal(str(v))
    rows = [(c, dec(lat), dec(lng)) for c, lat, lng in cities]
    return spark.createDataFrame(rows, _POINT)


def _select_points(df: DataFrame, cities: Sequence[CityPoint] | None) -> DataFrame:
    """Keep rows whose (city, latitude, longitude) is one of ``cities``, a NULL matching a NULL; None keeps all."""
    if cities is None:
        return df
    sel = F.broadcast(_points(df.sparkSession, cities))
    same = [df[c].eqNullSafe(sel[c]) for c in ("city", "latitude", "longitude")]
    return df.join(sel, same, "left_semi")


def _total():
    return F.sum("amount").cast(TOTAL).alias("total_sales")


# -- sales_by_category_year --------------------------------------------------

def sales_by_category_year(star: DataFrame, countries: Sequence[str] | None = None,
                           subcategories: Sequence[str] | None = None) -> DataFrame:
    """Revenue by (year, category, subcategory), optionally filtered.

    A list keeps lines whose store country (or product subcategory) equals a
    member exactly; an empty list keeps nothing; None applies no filter.
    """
    s = star
    if countries is not None:
        s = s.filter(F.col("store_country").isin(list(countries)))
    if subcategories is not None:
        s = s.filter(F.col("subcategory").isin(list(subcategories)))
    return s.groupBy("year_number", "category", "subcategory").agg(_total())


def sales_by_category_year_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_by_category_year(star_sales(Feeds.from_landing(spark, landing_dir)))


SALES_BY_CATEGORY_YEAR_SQL = STAR_SALES_SQL + """
SELECT year_number, category, subcategory, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY 1, 2, 3
"""


# -- sales_by_city -----------------------------------------------------------

def sales_by_city(star: DataFrame, lo: Decimal | float | None = None,
                  hi: Decimal | float | None = None) -> DataFrame:
    """Revenue per store point (city, latitude, longitude), kept when lo <= total <= hi.

    Coordinates are group keys, so one city at two points gives two rows.
    A NULL bound is open.
    """
    g = star.groupBy("city", "latitude", "longitude").agg(_total())
    if lo is not None:
        g = g.filter(F.col("total_sales") >= F.lit(Decimal(str(lo))))
    if hi is not None:
        g = g.filter(F.col("total_sales") <= F.lit(Decimal(str(hi))))
    return g


def sales_by_city_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_by_city(star_sales(Feeds.from_landing(spark, landing_dir)))


SALES_BY_CITY_SQL = STAR_SALES_SQL + """
SELECT city, latitude, longitude, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY 1, 2, 3
"""


# -- sales_by_country --------------------------------------------------------

def sales_by_country(star: DataFrame) -> DataFrame:
    """Revenue per store country; a NULL country is its own row."""
    return star.groupBy(F.col("store_country").alias("country")).agg(_total())


def sales_by_country_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_by_country(star_sales(Feeds.from_landing(spark, landing_dir)))


SALES_BY_COUNTRY_SQL = STAR_SALES_SQL + """
SELECT store_country AS country, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY 1
"""


# -- population_vs_sales -----------------------------------------------------

def population_vs_sales(star: DataFrame, stores: DataFrame,
                        cities: Sequence[CityPoint] | None = None) -> DataFrame:
    """Two rows: total population and total revenue of the selected store points.

    Population is summed over the selected stores, each once whether it sells
    or not; revenue over the star lines of those stores.  Each total is
    computed from its own table before the two meet, so population is never
    multiplied by the number of sales.  A total with nothing to sum is NULL.
    """
    pop = _select_points(stores, cities).agg(F.sum("population").cast("decimal(38,2)").alias("v"))
    rev = _select_points(star, cities).agg(F.sum("amount").cast("decimal(38,2)").alias("v"))
    return (pop.select(F.lit("population").alias("measure_name"), F.col("v").alias("measure_value"))
            .unionByName(rev.select(F.lit("total_sales").alias("measure_name"),
                                    F.col("v").alias("measure_value"))))


def population_vs_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    feeds = Feeds.from_landing(spark, landing_dir)
    return population_vs_sales(star_sales(feeds), store_rows(feeds.stores))


POPULATION_VS_SALES_SQL = STAR_SALES_SQL + """,
dim AS (""" + LOAD_DIM_STORE_SQL + """)
SELECT 'population' AS measure_name, CAST(SUM(population) AS DECIMAL(38,2)) AS measure_value FROM dim
UNION ALL
SELECT 'total_sales', CAST(SUM(amount) AS DECIMAL(38,2)) FROM star
"""


# -- sales_by_month ----------------------------------------------------------

def sales_by_month(star: DataFrame, cities: Sequence[CityPoint] | None = None) -> DataFrame:
    """Revenue by month of year (1 to 12) at the selected store points, years pooled."""
    return _select_points(star, cities).groupBy("month_number").agg(_total())


def sales_by_month_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_by_month(star_sales(Feeds.from_landing(spark, landing_dir)))


SALES_BY_MONTH_SQL = STAR_SALES_SQL + """
SELECT month_number, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY 1
"""


# -- drill-down actions ------------------------------------------------------

def country_drilldown(star: DataFrame, selection: Sequence[str] | None = None) -> DataFrame:
    """Countries picked on the country map filter the category-by-year chart.

    An empty or missing pick clears the filter.
    """
    return sales_by_category_year(star, countries=list(selection) if selection else None)


def country_drilldown_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return country_drilldown(star_sales(Feeds.from_landing(spark, landing_dir)))


class CityDrilldown(NamedTuple):
    monthly: DataFrame
    population_vs_sales: DataFrame


def city_drilldown(star: DataFrame, stores: DataFrame,
                   selection: Sequence[CityPoint] | None = None) -> CityDrilldown:
    """City points picked on the map filter the monthly chart and the population view.

    An empty or missing pick means all stores.
    """
    cities = list(selection) if selection else None
    return CityDrilldown(sales_by_month(star, cities), population_vs_sales(star, stores, cities))


def write_city_drilldown(store: TableStore, feeds: Feeds, selection: Sequence[CityPoint] | None = None) -> None:
    """Write both views of a pick as ``sales_by_month`` and ``population_vs_sales``, for the dashboard to read."""
    views = city_drilldown(star_sales(feeds), store_rows(feeds.stores), selection)
    store.write("city drilldown", {"sales_by_month": views.monthly, "population_vs_sales": views.population_vs_sales})


def city_drilldown_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = TableStore(spark, fresh_work_dir(spark, "city-drilldown"))
    write_city_drilldown(store, Feeds.from_landing(spark, landing_dir))
    return store.read("sales_by_month")


# -- dashboard_filter_members ------------------------------------------------

def dashboard_filter_members(stg_store: DataFrame, stg_product: DataFrame) -> DataFrame:
    """The values the country and subcategory filters offer, exactly as stored."""
    countries = store_rows(stg_store).select(F.lit("country").alias("field"), F.col("country").alias("member"))
    subs = product_attributes(stg_product).select(F.lit("subcategory").alias("field"),
                                                  F.col("subcategory").alias("member"))
    return countries.unionByName(subs).filter(F.col("member").isNotNull()).distinct()


def dashboard_filter_members_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    return dashboard_filter_members(land.stg_store, land.stg_product)


DASHBOARD_FILTER_MEMBERS_SQL = """
SELECT DISTINCT field, member FROM (
  SELECT 'country' AS field, country AS member FROM (""" + LOAD_DIM_STORE_SQL + """)
  UNION ALL
  SELECT 'subcategory', subcategory FROM (
    SELECT *, row_number() OVER (PARTITION BY product_business_key ORDER BY load_timestamp DESC NULLS LAST,
      product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST) AS rn
    FROM stg_product WHERE product_business_key IS NOT NULL) WHERE rn = 1)
WHERE member IS NOT NULL
"""

COUNTRY_DRILLDOWN_SQL = SALES_BY_CATEGORY_YEAR_SQL
CITY_DRILLDOWN_SQL = SALES_BY_MONTH_SQL
