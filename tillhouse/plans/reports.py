"""The nine OLAP reports over star sale lines.

Each report aggregates to its finest grain first and only then expands into
subtotals, so ``Expand`` (rollup, cube, grouping sets) multiplies a handful of
pre-aggregated rows rather than every sale line.  Money stays exact decimal
throughout; averages and percentages are rounded half away from zero from
exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_name
from tillhouse.functions.numbers import percent_change, round_div
from tillhouse.functions.text import title_case
from tillhouse.operators.keys import global_position
from tillhouse.operators.tiles import exact_ntile
from tillhouse.plans.sqltext import TITLE_CASE_SQL
from tillhouse.plans.star import STAR_SALES_SQL, Feeds, star_sales
from tillhouse.schemas import TOTAL

SEGMENTS = ["Platinum", "Gold", "Silver", "Bronze"]


def _total(col: str = "amount") -> F.Column:
    return F.sum(col).cast(TOTAL).alias("total_sales")


def _nl(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def _star(spark: SparkSession, landing_dir: str) -> DataFrame:
    return star_sales(Feeds.from_landing(spark, landing_dir))


# -- revenue_time_rollup -----------------------------------------------------

def revenue_time_rollup(star: DataFrame) -> DataFrame:
    """Revenue by month, with quarter, year and grand-total subtotal rows, in calendar order.

    A subtotal row has NULL in the levels it sums over; the grand total (all
    NULL) sorts last and is present even when there are no sales.
    """
    keys = ["year_number", "quarter_number", "month_number"]
    monthly = star.groupBy(*keys).agg(F.sum("amount").alias("s"))
    parts = monthly.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(_total("s"))
    grand = monthly.agg(_total("s")).select(*[F.lit(None).cast("int").alias(k) for k in keys], "total_sales")
    return parts.unionByName(grand).orderBy(*_nl(*keys))


def revenue_time_rollup_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return revenue_time_rollup(_star(spark, landing_dir))


REVENUE_TIME_ROLLUP_SQL = STAR_SALES_SQL + """
SELECT year_number, quarter_number, month_number, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY ROLLUP (year_number, quarter_number, month_number)
ORDER BY year_number NULLS LAST, quarter_number NULLS LAST, month_number NULLS LAST
"""


# -- store_rank_by_country ---------------------------------------------------

def store_rank_by_country(star: DataFrame) -> DataFrame:
    """Stores ranked by revenue inside their country; ties share a rank and leave gaps.

    Stores are grouped by (name, city, country), so same-named cities of one
    country merge.  The window runs over one row per store, never per sale.
    """
    g = (star.groupBy(F.concat(F.lit("Drug store "), F.col("city")).alias("store_name"), "city",
                      F.col("store_country").alias("country"))
         .agg(_total()))
    w = Window.partitionBy("country").orderBy(F.col("total_sales").desc())
    return (g.withColumn("rank_in_country", F.rank().over(w).cast("int"))
            .orderBy(*_nl("country", "rank_in_country", "store_name", "city")))


def store_rank_by_country_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return store_rank_by_country(_star(spark, landing_dir))


STORE_RANK_BY_COUNTRY_SQL = STAR_SALES_SQL + """
SELECT store_name, city, country, total_sales,
       CAST(rank() OVER (PARTITION BY country ORDER BY total_sales DESC) AS INTEGER) AS rank_in_country
FROM (SELECT 'Drug store ' || city AS store_name, city, store_country AS country,
             CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
      FROM star GROUP BY 1, 2, 3)
ORDER BY country NULLS LAST, rank_in_country, store_name NULLS LAST, city NULLS LAST
"""


# -- revenue_by_geography ----------------------------------------------------

def revenue_by_geography(star: DataFrame, subtotal_label: str | None = None) -> DataFrame:
    """Revenue per (country, city) plus one subtotal per country; no grand total.

    A subtotal's city is NULL, or ``subtotal_label`` when given (the
    ``multicity`` label); a real NULL city stays NULL either way.
    """
    fine = star.groupBy(F.col("store_country").alias("country"), "city").agg(F.sum("amount").alias("s"))
    g = (fine.groupingSets([["country", "city"], ["country"]], "country", "city")
         .agg(_total("s"), F.grouping("city").alias("_sub")))
    if subtotal_label is not None:
        g = g.withColumn("city", F.when(F.col("_sub") == 1, F.lit(subtotal_label)).otherwise(F.col("city")))
    return g.select("country", "city", "total_sales").orderBy(*_nl("country", "city"))


def revenue_by_geography_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return revenue_by_geography(_star(spark, landing_dir))


def revenue_by_geography_labeled_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return revenue_by_geography(_star(spark, landing_dir), subtotal_label="multicity")


REVENUE_BY_GEOGRAPHY_SQL = STAR_SALES_SQL + """
SELECT store_country AS country, city, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY GROUPING SETS ((store_country, city), (store_country))
ORDER BY country NULLS LAST, city NULLS LAST
"""

REVENUE_BY_GEOGRAPHY_LABELED_SQL = STAR_SALES_SQL + """
SELECT store_country AS country,
       CASE WHEN GROUPING(city) = 1 THEN 'multicity' ELSE city END AS city,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY GROUPING SETS ((store_country, city), (store_country))
ORDER BY country NULLS LAST, city NULLS LAST
"""


# -- revenue_by_weekday ------------------------------------------------------

def revenue_by_weekday(star: DataFrame) -> DataFrame:
    """Revenue per day of week (Sunday = 0), with Weekend/Weekday type, highest first."""
    g = star.groupBy(F.col("day_of_week").alias("day_of_week_num")).agg(_total())
    return (g.select("day_of_week_num", day_name("day_of_week_num").alias("day_of_week"),
                     F.when(F.col("day_of_week_num").isin(0, 6), F.lit("Weekend"))
                     .otherwise(F.lit("Weekday")).alias("day_type"), "total_sales")
            .orderBy(F.col("total_sales").desc(), F.col("day_of_week_num").asc()))


def revenue_by_weekday_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return revenue_by_weekday(_star(spark, landing_dir))


REVENUE_BY_WEEKDAY_SQL = STAR_SALES_SQL + """
SELECT day_of_week AS day_of_week_num, dayname(MIN(full_date)) AS day_of_week,
       CASE WHEN day_of_week IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY day_of_week ORDER BY total_sales DESC, day_of_week_num
"""


# -- top_products ------------------------------------------------------------

def top_products(star: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (title-cased name, category, subcategory) groups with the highest revenue.

    Ties at the cut go to the least keys.  Lines are summed per raw attribute
    tuple first, so title casing runs once per product rather than per line;
    the cut plans as a top-k (``TakeOrderedAndProject``) and the rank is taken
    over the ``k`` kept rows only.
    """
    keys = ["product_name", "category", "subcategory"]
    raw = star.groupBy(*keys).agg(F.sum("amount").alias("s"))
    g = raw.groupBy(title_case("product_name").alias("product_name"), "category", "subcategory").agg(_total("s"))
    kept = g.orderBy(F.col("total_sales").desc(), *_nl(*keys)).limit(k)
    w = Window.orderBy(F.col("total_sales").desc())
    return (kept.withColumn("sales_rank", F.rank().over(w).cast("int"))
            .orderBy("sales_rank", *_nl(*keys)))


def top_products_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return top_products(_star(spark, landing_dir))


TOP_PRODUCTS_SQL = STAR_SALES_SQL + """,
g AS (SELECT """ + TITLE_CASE_SQL.format(c="product_name") + """ AS product_name, category, subcategory,
             CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
      FROM star GROUP BY 1, 2, 3),
kept AS (SELECT * FROM g ORDER BY total_sales DESC, product_name NULLS LAST, category NULLS LAST,
         subcategory NULLS LAST LIMIT 10)
SELECT product_name, category, subcategory, total_sales,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM kept ORDER BY sales_rank, product_name NULLS LAST, category NULLS LAST, subcategory NULLS LAST
"""


# -- category_month_average --------------------------------------------------

def category_month_average(star: DataFrame) -> DataFrame:
    """Mean sale-line amount per (category, month name), years pooled, to two places.

    The mean is exact (sum over count of lines), then rounded half away from
    zero; months sort alphabetically inside each category.
    """
    g = star.groupBy("category", "month_name").agg(F.sum("amount").alias("s"), F.count("amount").alias("n"))
    return (g.select("category", "month_name",
                     round_div(F.col("s"), F.col("n"), 2, 0, 2).alias("avg_monthly_sales"))
            .orderBy(*_nl("category", "month_name")))


def category_month_average_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return category_month_average(_star(spark, landing_dir))


CATEGORY_MONTH_AVERAGE_SQL = STAR_SALES_SQL + """,
g AS (SELECT category, month_name, CAST(SUM(amount) * 100 AS HUGEINT) AS c, COUNT(*) AS n
      FROM star GROUP BY category, month_name)
SELECT category, month_name,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 AS DECIMAL(38,2)) AS avg_monthly_sales
FROM g ORDER BY category NULLS LAST, month_name NULLS LAST
"""


# -- customer_segments -------------------------------------------------------

def customer_spend(star: DataFrame) -> DataFrame:
    return star.groupBy("customer_business_key").agg(F.sum("amount").cast(TOTAL).alias("total_spent"))


def _segment(col: str) -> F.Column:
    c = F.col(col)
    return (F.when(c == 1, SEGMENTS[0]).when(c == 2, SEGMENTS[1]).when(c == 3, SEGMENTS[2])
            .when(c == 4, SEGMENTS[3]))


def customer_segments(star: DataFrame) -> DataFrame:
    """Buying customers cut into four equal-count spend tiers, Platinum to Bronze.

    Tiles follow NTILE(4) over (total_spent desc, key asc) exactly, but are
    computed from range-partitioned global positions rather than a window
    over one partition, so the customer count is not limited by one task.
    """
    order = [F.col("total_spent").desc(), F.col("customer_business_key").asc()]
    t = exact_ntile(customer_spend(star), order, 4, "spend_quartile")
    return (t.withColumn("customer_segment", _segment("spend_quartile"))
            .select("customer_business_key", "total_spent", "spend_quartile", "customer_segment")
            .orderBy(*order))


def customer_segments_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return customer_segments(_star(spark, landing_dir))


CUSTOMER_SEGMENTS_SQL = STAR_SALES_SQL + """
SELECT customer_business_key, total_spent, CAST(q AS INTEGER) AS spend_quartile,
       CASE q WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver' ELSE 'Bronze' END AS customer_segment
FROM (SELECT customer_business_key, total_spent,
             ntile(4) OVER (ORDER BY total_spent DESC, customer_business_key) AS q
      FROM (SELECT customer_business_key, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_spent
            FROM star GROUP BY 1))
ORDER BY total_spent DESC, customer_business_key
"""


def customer_segments_approx(star: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Spend tiers for very many customers without sorting them all.

    The three tile boundaries of NTILE(4) sit at known positions; their spend
    values come from ``percentile_approx`` (a mergeable sketch, combined map
    side), whose rank error is at most N / ``accuracy``.  A customer whose
    spend differs from a cut value lands on its side; customers whose spend
    equals a cut value are placed exactly, by their key order inside that tie
    group, so a large tie group never moves the error past the sketch's.
    """
    spend = customer_spend(star)
    n = spend.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    q, r = divmod(n, 4)
    bounds = [sum((q + 1) if i < r else q for i in range(k)) for k in (1, 2, 3)]
    fractions = [min(max((n - b) / n, 0.0), 1.0) if n else 0.0 for b in bounds]
    cuts_row = spend.agg(F.percentile_approx("total_spent", fractions, accuracy).alias("c")).first()
    cuts = list(cuts_row["c"] or [None, None, None])
    # Exact count of customers above each cut, and each tied customer's index inside its tie group.
    above = spend.agg(*[F.sum(F.when(F.col("total_spent") > F.lit(c), 1).otherwise(0)).alias(f"a{k}")
                        for k, c in enumerate(cuts)]).first() if n else None
    ties = spend.filter(F.col("total_spent").isin([c for c in cuts if c is not None]))
    tie_pos = global_position(ties, [F.col("total_spent").desc(), F.col("customer_business_key").asc()], "_tp")
    starts = tie_pos.groupBy("total_spent").agg(F.min("_tp").alias("_ts"))
    tie_index = (tie_pos.join(F.broadcast(starts), "total_spent")
                 .select("customer_business_key", (F.col("_tp") - F.col("_ts")).alias("_ti")))
    t = spend.join(tie_index, "customer_business_key", "left")
    tile = F.lit(1)
    for k, c in enumerate(cuts):
        if c is None:
            continue
        after = (F.col("total_spent") < F.lit(c)) | (
            (F.col("total_spent") == F.lit(c)) & (F.lit(above[f"a{k}"]) + F.col("_ti") >= F.lit(bounds[k])))
        tile = tile + F.when(after, 1).otherwise(0)
    order = [F.col("total_spent").desc(), F.col("customer_business_key").asc()]
    return (t.withColumn("spend_quartile", tile.cast("int"))
            .withColumn("customer_segment", _segment("spend_quartile"))
            .select("customer_business_key", "total_spent", "spend_quartile", "customer_segment")
            .orderBy(*order))


def customer_segments_approx_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return customer_segments_approx(_star(spark, landing_dir))


# -- category_cube -----------------------------------------------------------

def category_cube(star: DataFrame) -> DataFrame:
    """Revenue and unweighted mean unit price for every grouping of category and subcategory.

    Lines are summed per (category, subcategory) first, carrying price sum
    and count so the mean stays exact; the cube then expands those few rows.
    The all-NULL grand total is present even without sales.
    """
    keys = ["category", "subcategory"]
    fine = star.groupBy(*keys).agg(F.sum("amount").alias("s"), F.sum("unit_price").alias("ps"),
                                   F.count("unit_price").alias("pn"))
    aggs = [_total("s"), F.sum("ps").alias("ps"), F.sum("pn").alias("pn")]
    parts = fine.groupingSets([keys, ["category"], ["subcategory"]], *keys).agg(*aggs)
    grand = fine.agg(*aggs).select(*[F.lit(None).cast("string").alias(k) for k in keys], "total_sales", "ps", "pn")
    # Decimal-to-double casts divide the unscaled value by a power of ten, which
    # can be one ulp off; parsing the decimal's text gives the nearest double.
    avg_price = (F.col("ps").cast("string").cast("double") / F.col("pn").cast("double"))
    return (parts.unionByName(grand)
            .select(*keys, "total_sales", F.when(F.col("pn") > 0, avg_price).alias("avg_price"))
            .orderBy(*_nl(*keys)))


def category_cube_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return category_cube(_star(spark, landing_dir))


CATEGORY_CUBE_SQL = STAR_SALES_SQL + """
SELECT category, subcategory, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales,
       CAST(AVG(unit_price) AS DOUBLE) AS avg_price
FROM star GROUP BY CUBE (category, subcategory)
ORDER BY category NULLS LAST, subcategory NULLS LAST
"""


# -- annual_growth -----------------------------------------------------------

def annual_growth(star: DataFrame) -> DataFrame:
    """Revenue per year, the previous year's revenue, and the percentage change.

    ``previous_year`` is the nearest earlier year with sales.  Growth is NULL
    for the first year or a zero base and is rounded half away from zero.
    The window orders one row per year, a set bounded by the calendar.
    """
    y = star.groupBy("year_number").agg(_total())
    prev = F.lag("total_sales").over(Window.orderBy("year_number"))
    return (y.withColumn("previous_year", prev)
            .withColumn("growth_percent", percent_change(F.col("total_sales"), F.col("previous_year"))))


def annual_growth_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return annual_growth(_star(spark, landing_dir))


ANNUAL_GROWTH_SQL = STAR_SALES_SQL + """,
y AS (SELECT year_number, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales FROM star GROUP BY 1),
l AS (SELECT year_number, total_sales, lag(total_sales) OVER (ORDER BY year_number) AS previous_year FROM y),
m AS (SELECT *, CAST((total_sales - previous_year) * 100 AS HUGEINT) * 10000 AS num,
             CAST(previous_year * 100 AS HUGEINT) AS den FROM l)
SELECT year_number, total_sales, previous_year,
       CASE WHEN den IS NULL OR den = 0 THEN NULL
            ELSE CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) / 100 AS DECIMAL(38,2))
       END AS growth_percent
FROM m
"""
