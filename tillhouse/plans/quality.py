"""Data-quality jobs over the landing tables: rejected lines, orphans, widths, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import exact_amount
from tillhouse.functions.text import title_case
from tillhouse.operators import checks
from tillhouse.operators.dedupe import asc_nulls_last, first_per_group
from tillhouse.operators.keys import dense_number
from tillhouse.operators.lookup import lookup, lookup_in_cells, row_bound
from tillhouse.plans.calendar import build_dim_date
from tillhouse.plans.star import (
    PRODUCT_ATTRS, SALE_COLUMNS, STAR_SALES_SQL, Feeds, product_attributes, star_sales,
)
from tillhouse.plans.written import computed_once
from tillhouse.schemas import TOTAL
from tillhouse.sources.landing import Landing

SALE_KEYS = ["customer_business_key", "store_business_key", "product_business_key"]
REQUIRED_SALE_COLUMNS = ["date_key", *SALE_KEYS, "transaction_id", "quantity", "unit_price"]

# Column widths of the warehouse tables, in characters.
WIDTH_LIMITS = {
    "stg_product": {"product_name": 300, "category": 100, "subcategory": 100},
    "stg_customer": {"first_name": 100, "last_name": 100, "country": 50},
    "stg_store": {"city_ascii": 100, "country": 50, "admin_name": 100},
}


def known_keys(feeds: Feeds) -> dict[str, tuple[DataFrame, int]]:
    """Distinct known keys per sale reference column, with a row bound for each."""
    return {
        "customer_business_key": (feeds.customers.select("customer_business_key").distinct(),
                                  row_bound(feeds.customers)),
        "product_business_key": (feeds.products.select("product_business_key").distinct(),
                                 row_bound(feeds.products)),
        "store_business_key": (feeds.stores.select(F.col("id").alias("store_business_key")).distinct(),
                               row_bound(feeds.stores)),
    }


def calendar_flag(lines: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Lines with ``_calendar_day`` true when ``date_key`` names a calendar day (NULL otherwise).

    A broadcast join against the calendar (one row per day, bounded by its
    date range) replaces date arithmetic on every line.
    """
    cal = calendar if calendar is not None else build_dim_date(lines.sparkSession)
    days = cal.select("date_key", F.lit(True).alias("_calendar_day"))
    return lines.join(F.broadcast(days), "date_key", "left")


def with_known_flags(feeds: Feeds, surrogates: dict[str, DataFrame] | None = None) -> DataFrame:
    """Staged lines flagged for validation.

    ``_known_<key>`` per reference column is NULL when the key is unknown to
    its feed, and ``_calendar_day`` is NULL when the date key is not a
    calendar day.  ``surrogates`` gives, for a reference column, its values with the surrogate
    keys that lines take along in the same join (NULL where there is none).  Lines are then
    arranged by their keys, so that a few files hold all lines of a customer or store.
    """
    dims = []
    for col, (keys, bound) in known_keys(feeds).items():
        keys = keys.filter(F.col(col).isNotNull()).withColumn("_known_" + col, F.lit(True))
        if surrogates:
            keys = keys.join(surrogates[col], col, "left")
        dims.append((keys, col, bound))
    return calendar_flag(lookup_in_cells(feeds.sales, dims, "left", arrange=surrogates is not None))


# -- validate_stg_sales ------------------------------------------------------

def rejection_reason() -> F.Column:
    """The first rule a flagged sale line fails, or NULL when it passes every rule."""
    null_key = None
    for k in SALE_KEYS:
        null_key = F.col(k).isNull() if null_key is None else null_key | F.col(k).isNull()
    return (F.when(null_key, "null_key")
            .when(F.col("_known_customer_business_key").isNull(), "unknown_customer")
            .when(F.col("_known_product_business_key").isNull(), "unknown_product")
            .when(F.col("_known_store_business_key").isNull(), "unknown_store")
            .when(F.col("_calendar_day").isNull(), "bad_date")
            .when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "missing_measure"))


def classify_sales(feeds: Feeds) -> DataFrame:
    """Every staged line with ``reason``: NULL for a valid line, else its first failing rule."""
    return with_known_flags(feeds).select(*SALE_COLUMNS, rejection_reason().alias("reason"))


def validate_stg_sales(feeds: Feeds) -> DataFrame:
    """Staged lines that cannot enter the sales fact, each with its first failing rule.

    Lines meet the keys that their feed doesn't know, which are few, instead of all known ones.
    """
    dims = []
    for col, (keys, _) in known_keys(feeds).items():
        used = feeds.sales.select(col).filter(F.col(col).isNotNull()).distinct()
        unknown = computed_once(used.join(keys, col, "left_anti"), "unknown-keys")
        dims.append((unknown.withColumn("_unknown_" + col, F.lit(True)), col, unknown.count()))
    lines = calendar_flag(lookup_in_cells(feeds.sales, dims, "left"))
    lines = lines.withColumns({"_known_" + col: F.when(F.col("_unknown_" + col).isNull(), True) for _, col, _ in dims})
    return lines.select(*SALE_COLUMNS, rejection_reason().alias("reason")).filter(F.col("reason").isNotNull())


def valid_sales(feeds: Feeds) -> DataFrame:
    """Staged lines that pass every rule, repeats kept."""
    return classify_sales(feeds).filter(F.col("reason").isNull()).drop("reason")


def validate_stg_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it."""
    return computed_once(validate_stg_sales(Feeds.from_landing(spark, landing_dir)), "quarantine-sales")


_CAL_DAY_SQL = ("(CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) BETWEEN DATE '2023-11-30' "
                "AND DATE '2025-11-30' AND {c} BETWEEN 10000101 AND 99991231)")

VALIDATE_STG_SALES_SQL = """
SELECT s.*, CASE
    WHEN customer_business_key IS NULL OR store_business_key IS NULL OR product_business_key IS NULL THEN 'null_key'
    WHEN customer_business_key NOT IN (SELECT customer_business_key FROM stg_customer WHERE customer_business_key IS NOT NULL) THEN 'unknown_customer'
    WHEN product_business_key NOT IN (SELECT product_business_key FROM stg_product WHERE product_business_key IS NOT NULL) THEN 'unknown_product'
    WHEN store_business_key NOT IN (SELECT id FROM stg_store WHERE id IS NOT NULL) THEN 'unknown_store'
    WHEN date_key IS NULL OR NOT coalesce(""" + _CAL_DAY_SQL.format(c="date_key") + """, false) THEN 'bad_date'
    WHEN quantity IS NULL OR unit_price IS NULL THEN 'missing_measure' END AS reason
FROM stg_sales s
"""
VALIDATE_STG_SALES_SQL = "SELECT * FROM (" + VALIDATE_STG_SALES_SQL + ") WHERE reason IS NOT NULL"


# -- check_not_null ------------------------------------------------------------

def check_not_null(stg_sales: DataFrame) -> DataFrame:
    """One row per (staged line, required column that is NULL in it)."""
    return checks.null_violations(stg_sales, REQUIRED_SALE_COLUMNS, SALE_COLUMNS)


def check_not_null_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_not_null(Landing(spark, landing_dir).stg_sales)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT *, '{c}' AS column_name FROM stg_sales WHERE {c} IS NULL" for c in REQUIRED_SALE_COLUMNS)


# -- check_unique --------------------------------------------------------------

def check_unique(stg_store: DataFrame) -> DataFrame:
    """City ids listed more than once, with their number of rows."""
    return checks.duplicate_keys(stg_store, "id")


def check_unique_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_unique(Landing(spark, landing_dir).stg_store)


CHECK_UNIQUE_SQL = ("SELECT id, COUNT(*) AS copies FROM stg_store WHERE id IS NOT NULL "
                    "GROUP BY id HAVING COUNT(*) > 1")


# -- check_foreign_keys ------------------------------------------------------

def check_foreign_keys(feeds: Feeds) -> DataFrame:
    """Sale-line references that no feed row resolves, with the number of lines carrying each."""
    parts = []
    for col, (keys, _) in known_keys(feeds).items():
        parts.append(checks.orphan_references(feeds.sales, col, keys, col)
                     .select(F.lit(col).alias("ref_column"), F.col(col).alias("key_value"), "lines"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_foreign_keys_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_foreign_keys(Feeds.from_landing(spark, landing_dir))


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS ref_column, {c} AS key_value, COUNT(*) AS lines FROM stg_sales "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL) GROUP BY {c}"
    for c, t, k in [("customer_business_key", "stg_customer", "customer_business_key"),
                    ("product_business_key", "stg_product", "product_business_key"),
                    ("store_business_key", "stg_store", "id")])


# -- check_widths ------------------------------------------------------------

def check_widths(land: Landing) -> DataFrame:
    """Staged text values longer than their warehouse column allows."""
    parts = [checks.too_long(getattr(land, table), table, limits) for table, limits in WIDTH_LIMITS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_widths_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_widths(Landing(spark, landing_dir))


CHECK_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS char_length, "
    f"COUNT(*) AS rows FROM {t} WHERE length({c}) > {n} GROUP BY {c}"
    for t, lim in WIDTH_LIMITS.items() for c, n in lim.items())


# -- duplicate_sale_lines ----------------------------------------------------

def duplicate_sale_lines(stg_sales: DataFrame) -> DataFrame:
    """Sale lines landed more than once, with copies and the number of batches.

    Counting per (line, batch) first keeps the distinct-batch count a plain
    sum and count, with map-side combining at both steps.
    """
    cols = SALE_COLUMNS[:-1]
    per_batch = stg_sales.groupBy(*cols, "load_timestamp").agg(F.count(F.lit(1)).alias("c"))
    return (per_batch.groupBy(*cols).agg(F.sum("c").alias("copies"), F.count(F.lit(1)).cast("int").alias("batches"))
            .filter(F.col("copies") > 1))


def duplicate_sale_lines_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return duplicate_sale_lines(Landing(spark, landing_dir).stg_sales)


DUPLICATE_SALE_LINES_SQL = """
SELECT date_key, customer_business_key, store_business_key, product_business_key, transaction_id,
       quantity, unit_price, COUNT(*) AS copies, CAST(COUNT(DISTINCT load_timestamp) AS INTEGER) AS batches
FROM stg_sales GROUP BY ALL HAVING COUNT(*) > 1
"""


# -- late_arriving_sales -----------------------------------------------------

def late_arriving_sales(stg_sales: DataFrame) -> DataFrame:
    """Lines per number of days between the sale day and the day they landed."""
    cal = build_dim_date(stg_sales.sparkSession).select("date_key", "full_date")
    s = stg_sales.join(F.broadcast(cal), "date_key")
    lag = F.datediff(F.to_date("load_timestamp"), F.col("full_date")).cast("int")
    return (s.groupBy(lag.alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(exact_amount("quantity", "unit_price")).cast(TOTAL).alias("total_amount")))


def late_arriving_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return late_arriving_sales(Landing(spark, landing_dir).stg_sales)


LATE_ARRIVING_SALES_SQL = """
SELECT CAST(date_diff('day', CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE),
                      CAST(load_timestamp AS DATE)) AS INTEGER) AS lag_days,
       COUNT(*) AS lines, CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(20,2)) AS total_amount
FROM stg_sales WHERE coalesce(""" + _CAL_DAY_SQL.format(c="date_key") + """, false)
GROUP BY 1
"""


# -- late_dimension_lines ----------------------------------------------------

def late_dimension_lines(feeds: Feeds) -> DataFrame:
    """Lines that landed before their customer or product first appeared in its feed."""
    parts = []
    for kind, col, feed in [("customer", "customer_business_key", feeds.customers),
                            ("product", "product_business_key", feeds.products)]:
        arrival = (feed.filter(F.col(col).isNotNull()).groupBy(col)
                   .agg(F.min("load_timestamp").alias("arrival")))
        lines = feeds.sales.filter(F.col(col).isNotNull()).select(col, "load_timestamp")
        parts.append(lookup(lines, arrival, col, bound=row_bound(feed))
                     .filter(F.col("arrival") > F.col("load_timestamp"))
                     .select(F.lit(kind).alias("kind"), F.col(col).alias("business_key"),
                             F.col("load_timestamp").alias("line_loaded"), "arrival"))
    return parts[0].unionByName(parts[1])


def late_dimension_lines_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return late_dimension_lines(Feeds.from_landing(spark, landing_dir))


LATE_DIMENSION_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS kind, s.{c} AS business_key, s.load_timestamp AS line_loaded, a.arrival "
    f"FROM stg_sales s JOIN (SELECT {c}, MIN(load_timestamp) AS arrival FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c}) a ON a.{c} = s.{c} WHERE a.arrival > s.load_timestamp"
    for kind, c, t in [("customer", "customer_business_key", "stg_customer"),
                       ("product", "product_business_key", "stg_product")])


# -- cross_border_revenue ----------------------------------------------------

def cross_border_revenue(star: DataFrame) -> DataFrame:
    """Star lines and revenue by the customer's country against the store's country."""
    return (star.groupBy("customer_country", "store_country")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("total_sales")))


def cross_border_revenue_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return cross_border_revenue(star_sales(Feeds.from_landing(spark, landing_dir)))


CROSS_BORDER_REVENUE_SQL = STAR_SALES_SQL + """
SELECT customer_country, store_country, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales
FROM star GROUP BY 1, 2
"""


# -- product catalogue diagnostics ---------------------------------------------

def detect_dimension_changes(stg_product: DataFrame) -> DataFrame:
    """Tracked attributes each restated product's newest load changed against its previous load.

    Names compare title-cased, so a case-only rename is no change.
    """
    p = stg_product.filter(F.col("product_business_key").isNotNull())
    per_load = first_per_group(p, ["product_business_key", "load_timestamp"], asc_nulls_last(PRODUCT_ATTRS))
    norm = per_load.select("product_business_key", "load_timestamp",
                           title_case("product_name").alias("product_name"), "category", "subcategory")
    w = Window.partitionBy("product_business_key").orderBy(F.col("load_timestamp").desc())
    tracked = sorted(PRODUCT_ATTRS)
    ranked = norm.withColumn("_rn", F.row_number().over(w))
    for c in tracked:
        ranked = ranked.withColumn("_prev_" + c, F.lead(c).over(w))
    ranked = ranked.withColumn("_has_prev", F.lead("load_timestamp").over(w).isNotNull())
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_prev_" + c)), F.lit(c)) for c in tracked]),
                       lambda x: x.isNotNull())
    return (ranked.filter((F.col("_rn") == 1) & F.col("_has_prev"))
            .select("product_business_key", changed.alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def detect_dimension_changes_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return detect_dimension_changes(Landing(spark, landing_dir).stg_product)


def dropped_products_by_dedupe(stg_product: DataFrame) -> DataFrame:
    """Product keys the raw attribute dedupe drops, with the key that kept their attributes."""
    newest = product_attributes(stg_product)
    w = Window.partitionBy(*PRODUCT_ATTRS).orderBy(F.col("load_timestamp").desc(), F.col("product_business_key").asc())
    return (newest.withColumn("kept_business_key", F.first("product_business_key").over(w))
            .filter(F.col("product_business_key") != F.col("kept_business_key"))
            .select("product_business_key", "kept_business_key"))


def dropped_products_by_dedupe_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dropped_products_by_dedupe(Landing(spark, landing_dir).stg_product)


DROPPED_PRODUCTS_BY_DEDUPE_SQL = """
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_business_key ORDER BY load_timestamp DESC NULLS LAST,
      product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST) AS rn
    FROM stg_product WHERE product_business_key IS NOT NULL) WHERE rn = 1),
k AS (SELECT product_business_key, first_value(product_business_key) OVER (
        PARTITION BY product_name, category, subcategory ORDER BY load_timestamp DESC, product_business_key) AS kept_business_key
      FROM newest)
SELECT product_business_key, kept_business_key FROM k WHERE product_business_key <> kept_business_key
"""


def sales_lost_to_dedupe(feeds: Feeds) -> DataFrame:
    """Valid sale lines whose product key the raw attribute dedupe drops, per key."""
    dropped = dropped_products_by_dedupe(feeds.products).select("product_business_key")
    lines = lookup(valid_sales(feeds), dropped, "product_business_key", "left_semi", bound=row_bound(feeds.products))
    return (lines.groupBy("product_business_key")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(exact_amount("quantity", "unit_price")).cast(TOTAL).alias("total_amount")))


def sales_lost_to_dedupe_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_lost_to_dedupe(Feeds.from_landing(spark, landing_dir))


def assign_surrogate_keys(stg_product: DataFrame, start: int = 0) -> DataFrame:
    """Number the distinct product keys ``start + 1`` to ``start + n``."""
    keys = stg_product.select("product_business_key").filter(F.col("product_business_key").isNotNull()).distinct()
    return dense_number(keys, [F.col("product_business_key").asc()], "product_key", start)


def assign_surrogate_keys_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return assign_surrogate_keys(Landing(spark, landing_dir).stg_product)


SALES_LOST_TO_DEDUPE_SQL = "WITH v AS (" + VALIDATE_STG_SALES_SQL.replace("WHERE reason IS NOT NULL", "WHERE reason IS NULL") + """),
d AS (""" + DROPPED_PRODUCTS_BY_DEDUPE_SQL + """)
SELECT product_business_key, COUNT(*) AS lines,
       CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(20,2)) AS total_amount
FROM v WHERE product_business_key IN (SELECT product_business_key FROM d) GROUP BY 1
"""
