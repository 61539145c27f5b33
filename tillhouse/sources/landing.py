"""Reading the landing tables.

Each landing table is one Parquet dataset named after the table inside a
landing folder.  Reads use the declared schema, so a file whose types drift
fails loudly instead of being silently re-typed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas

LANDING = {
    "stg_store": schemas.STG_STORE,
    "stg_product": schemas.STG_PRODUCT,
    "stg_customer": schemas.STG_CUSTOMER,
    "stg_sales": schemas.STG_SALES,
    "review_feed": schemas.REVIEW_FEED,
}


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table, with its declared schema."""
    return spark.read.schema(LANDING[name]).parquet(landing_path(root, name))


def arrival_column(name: str) -> str:
    """The column that says when a landing row arrived."""
    return "received_at" if name == "review_feed" else "load_timestamp"


class Landing:
    """The landing tables of one folder, read lazily; with ``before``, only the rows that had arrived by then."""

    def __init__(self, spark: SparkSession, root: str, before: dt.datetime | None = None):
        self.spark = spark
        self.root = root
        self.before = before

    def __getattr__(self, name: str) -> DataFrame:
        if name not in LANDING:
            raise AttributeError(name)
        rows = read_landing(self.spark, self.root, name)
        if self.before is None:
            return rows
        return rows.filter(F.col(arrival_column(name)) < F.lit(self.before).cast("timestamp_ntz"))
