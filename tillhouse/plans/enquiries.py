"""Enquiries to the written warehouse: the sale lines of a few customers or stores, and the state of its constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.facts import FACT_ROW_COLUMNS, LOAD_FACT_SALES_ROWS_SQL, with_business_keys
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.session import fresh_work_dir
from tillhouse.sources.store import TableStore

LOOKED_UP = ["lookup", *FACT_ROW_COLUMNS[1:]]


def lookup_sales(store: TableStore, customers: Sequence[int | None] = (), stores: Sequence[int | None] = ()) -> DataFrame:
    """Every sale line of the given customers and of the given stores, by business key.

    A line found through its customer and its store appears once for each.  Unknown and
    NULL keys find nothing.  The fact is filtered by equality with each surrogate key, so Parquet's statistics and
    Bloom filters skip the row groups that hold none of them.
    """
    dims = {name: store.read(f"dim_{name}") for name in ("customer", "store", "product")}
    found = []
    for name, keys in (("customer", customers), ("store", stores)):
        dim, wanted = dims[name], sorted({k for k in keys if k is not None})
        surrogates = [r[0] for r in dim.where(F.col(f"{name}_business_key").isin(wanted)).select(f"{name}_key").distinct().collect()]
        matches = reduce(or_, (F.col(f"{name}_key") == k for k in surrogates), F.lit(False))
        lines = with_business_keys(store.read("fact_sales").where(matches), dims)
        found.append(lines.select(F.lit(name).alias("lookup"), *FACT_ROW_COLUMNS[1:]))
    return found[0].union(found[1])


def highest_keys(store: TableStore) -> dict[str, list[int]]:
    """The highest customer and the highest store business key that have sale lines."""
    fact, keys = store.read("fact_sales"), {}
    for name in ("customer", "store"):
        used = store.read(f"dim_{name}").join(fact.select(f"{name}_key").distinct(), f"{name}_key", "left_semi")
        keys[f"{name}s"] = [used.agg(F.max(f"{name}_business_key")).first()[0]]
    return keys


def lookup_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"), stop_after="fact_sales")
    return lookup_sales(store, **highest_keys(store))


LOOKUP_SALES_SQL = """
WITH f AS (""" + LOAD_FACT_SALES_ROWS_SQL + """)
SELECT 'customer' AS lookup, * FROM f WHERE customer_business_key = (SELECT MAX(customer_business_key) FROM f)
UNION ALL
SELECT 'store', * FROM f WHERE store_business_key = (SELECT MAX(store_business_key) FROM f)
"""


# -- constraints -----------------------------------------------------------------------

#: table -> rule -> columns it holds for; a reference names the dimension whose key it is.
CONSTRAINTS = {
    "dim_date": {"unique": ["date_key"]},
    "dim_customer": {"unique": ["customer_key"], "one_current": ["customer_business_key"]},
    "dim_store": {"unique": ["store_key", "store_business_key"]},
    "dim_product": {"unique": ["product_key"], "one_current": ["product_business_key"]},
    "fact_sales": {"unique": ["sales_key"], "reference": ["date_key", "customer_key", "store_key", "product_key"],
                   "required": ["transaction_id", "quantity", "unit_price", "total_amount"]},
    "fact_reviews": {"unique": ["review_key"], "reference": ["date_key", "customer_key", "product_key"], "range": ["rating"]},
}

#: The dimension that each reference names a row of.
REFERENCED = {"date_key": "dim_date", "customer_key": "dim_customer", "store_key": "dim_store", "product_key": "dim_product"}


def _constraint(tables: dict[str, DataFrame], rule: str, table: str, column: str) -> DataFrame:
    """The row of one constraint: its column's values are counted under their own type, then judged by value."""
    rows = tables[table].where("is_current") if rule == "one_current" else tables[table]
    values = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col(column).isNull()
    if rule == "reference":
        known = tables[REFERENCED[column]].where(F.col(column).isNotNull()).select(column).distinct()
        values, broken = values.join(known.withColumn("known", F.lit(True)), column, "left"), F.col("known").isNull()
    elif rule == "range":
        broken = ~missing & ~F.col(column).between(1, 5)
    elif rule == "required":
        broken = missing
    else:
        broken = missing | (F.col("n") > 1)
    return values.agg(F.count(column).alias("distinct_values"), F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).alias("violations")).select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "distinct_values", "violations")


def check_warehouse_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with its distinct values and the number of rows that break it.

    Each constraint reads only its own column, and references meet their dimension as counted
    values, so no row is copied per constraint.  Of a value that must be unique, all rows
    that share it count.  A NULL breaks every rule but that of the rating.
    """
    return reduce(DataFrame.union, (_constraint(tables, rule, table, column) for table, rules in CONSTRAINTS.items()
                                    for rule, columns in rules.items() for column in columns))


def check_warehouse_constraints_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"), stop_after="fact_reviews")
    return check_warehouse_constraints({t: store.read(t) for t in CONSTRAINTS})
