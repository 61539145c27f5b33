"""Reading the corpus tables, and writing intermediate tables to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import fresh_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared work folder.

    Later steps read the files, so a lost executor never costs more than the
    step at hand, and several readers see one result.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
