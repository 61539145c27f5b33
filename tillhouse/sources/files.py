"""File formats at the warehouse's edges: the city CSV, review JSON and star CSV exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from tillhouse import schemas

# CSV dialect for every file the warehouse reads or writes: RFC 4180 quoting
# (a quote inside a value is doubled), values may span lines.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "multiLine": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
               "dateFormat": "yyyy-MM-dd", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

EMPTY_MARK = "\x01"

CITY_FILE_SCHEMA = StructType(schemas.STG_STORE.fields[:11])


def read_cities_csv(spark: SparkSession, path: str, load_ts: dt.datetime) -> DataFrame:
    """The world-city list read by column position into typed store staging rows.

    The header line is skipped, not matched by name; a line with the wrong
    number of fields fails the read.  Empty values become NULL; ``NA`` stays
    text.  Every row is stamped with ``load_ts``.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "true")
          .schema(CITY_FILE_SCHEMA).csv(path))
    cols = [F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name) for f in CITY_FILE_SCHEMA.fields]
    return df.select(*cols, F.lit(load_ts).cast("timestamp_ntz").alias("load_timestamp"))


def write_cities_csv(stg_store: DataFrame, path: str) -> None:
    """Write the first eleven city-list columns as a headed CSV dataset."""
    stg_store.select(*CITY_FILE_SCHEMA.fieldNames()).write.options(**CSV_OPTIONS).csv(path)


def write_reviews_json(staged: DataFrame, path: str) -> None:
    """Write the seven review fields as UTF-8 JSON objects, one per line, with ISO dates.

    NULL fields are written as JSON nulls so that every object carries all seven fields.
    """
    (staged.select(*schemas.REVIEW_OBJECT.fieldNames()).write
     .option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8")
     .json(path))


def read_review_objects(spark: SparkSession, path: str) -> DataFrame:
    """Review objects read back from JSON files with their declared types."""
    return spark.read.schema(schemas.REVIEW_OBJECT).option("dateFormat", "yyyy-MM-dd").json(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_table_csv(df: DataFrame, path: str) -> None:
    """One headed CSV dataset: True/False booleans, empty NULLs, microsecond timestamps."""
    _csv_ready(df).write.options(**CSV_OPTIONS).csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV export read back with its table's declared types."""
    text_schema = StructType([f if not isinstance(f.dataType, BooleanType) else
                              type(f)(f.name, StringType(), True) for f in schema.fields])
    # A quoted empty value is an empty string, an unquoted one is NULL; the marker keeps them apart.
    df = spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == EMPTY_MARK, F.lit("")).otherwise(c)
        if isinstance(f.dataType, BooleanType):
            c = F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))
        cols.append(c.alias(f.name))
    return df.select(*cols)


__all__ = ["CSV_OPTIONS", "read_cities_csv", "write_cities_csv", "write_reviews_json", "read_review_objects",
           "export_table_csv", "read_table_csv"]
