"""Streaming loads: review upsert, sales fact with held lines, daily store revenue, monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.numbers import exact_amount, line_amount
from tillhouse.operators.keys import dense_number
from tillhouse.plans.calendar import build_dim_date
from tillhouse.plans.facts import FACT_ROW_COLUMNS
from tillhouse.plans.quality import SALE_COLUMNS, rejection_reason, with_known_flags
from tillhouse.plans.star import Feeds
from tillhouse.schemas import TOTAL
from tillhouse.sources.reviews import UPSERT_COLUMNS, classify_reviews, latest_reviews, usable
from tillhouse.sources.store import TableStore


def file_stream(spark: SparkSession, path: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet landing files, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def _run(df: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(output_mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# -- batches: one finished load per micro-batch and table ---------------------------------

def all_rows(store: TableStore, table: str, schema) -> DataFrame:
    """The rows of every batch."""
    if not store.holds(table):
        return store.spark.createDataFrame([], schema)
    return store.read(table).select(*schema.fieldNames())


def _done(store: TableStore, batch_id: int, table: str) -> bool:
    return bool(store.loads(table, batch_id))


def _commit_batch(store: TableStore, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Add a batch's rows to its tables; a batch that Spark repeats after a stop is added once."""
    if not _done(store, batch_id, next(iter(tables))):
        store.write("batch", tables, append=list(tables), number=batch_id)


def _of_batch(store: TableStore, table: str, batch_id: int) -> DataFrame | None:
    """What one batch wrote, found without listing the others."""
    loads = store.loads(table, batch_id)
    return store.spark.read.parquet(loads[0].path) if loads else None


# -- stream_review_feed_upsert -------------------------------------------------------

UPSERTED = schemas.StructType([f for f in schemas.STG_REVIEWS.fields if f.name != "raw_source"]
                              + [schemas.StructField("received_at", schemas.TimestampNTZType())])
QUARANTINED = schemas.StructType([schemas.StructField("feed_offset", schemas.LongType()),
                                  schemas.StructField("received_at", schemas.TimestampNTZType()),
                                  schemas.StructField("reason", schemas.StringType()),
                                  schemas.StructField("body", schemas.StringType())])


def start_review_upsert(feed_stream: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Continuously upsert review messages by ``review_id`` and quarantine unusable ones.

    Each batch appends its own winners per review_id; because "latest
    received, then largest offset" is a maximum, the table (winner per
    review_id over all batches) does not depend on batch boundaries.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        c = classify_reviews(batch).cache()
        winners = latest_reviews(usable(c).select(*UPSERT_COLUMNS))
        bad = usable(c, ok=False).select("feed_offset", "received_at", "reason", "body")
        _commit_batch(store, batch_id, {"reviews": winners, "review_quarantine": bad})
        c.unpersist()
    return _run(feed_stream, sink, checkpoint)


def upserted_reviews(store: TableStore) -> DataFrame:
    rows = all_rows(store, "reviews", UPSERTED)
    return latest_reviews(rows).select("review_id", "feed_offset", "review_date", "customer_business_key",
                                       "product_business_key", "rating", "review_text", "sentiment_score",
                                       "received_at")


def quarantined_reviews(store: TableStore) -> DataFrame:
    return all_rows(store, "review_quarantine", QUARANTINED).dropDuplicates(["feed_offset"])


# -- stream_sales_to_fact ----------------------------------------------------------

HELD = schemas.STG_SALES
FACT_ROWS = schemas.StructType([
    schemas.StructField("sales_key", schemas.LongType()), *[f for f in schemas.STG_SALES.fields
                                                             if f.name != "load_timestamp"],
    schemas.StructField("total_amount", schemas.MONEY)])
_WAITING = ["unknown_customer", "unknown_product", "unknown_store"]


def _flagged(batch: DataFrame, feeds_reader, store: TableStore, batch_id: int) -> DataFrame:
    """The batch's lines and those the batch before held, each with the rule it fails (NULL when it passes)."""
    seen_through = batch.agg(F.max("load_timestamp")).first()[0]
    lines, held = batch.select(*SALE_COLUMNS), _of_batch(store, "held_now", batch_id - 1)
    if held is not None:
        lines = lines.unionByName(held.select(*SALE_COLUMNS))
    return with_known_flags(Feeds(lines, *feeds_reader(seen_through))).withColumn("reason", rejection_reason()).cache()


def _waiting(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("reason").isin(*_WAITING)).select(*SALE_COLUMNS)


def start_sales_to_fact(sales_stream: DataFrame, feeds_reader, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Continuously load sale lines into the fact, holding lines whose keys have not arrived.

    ``feeds_reader(seen_through)`` returns the customer, product and store
    feeds as they stand when a batch runs; ``seen_through`` is the latest
    line load time seen in the batch (None for a batch without lines).  Held lines are retried with every batch and
    load once their keys are known; lines with a NULL key, a bad date or a
    missing measure go to the quarantine.  ``sales_key`` goes on from the last
    key of the batch before.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if _done(store, batch_id, "fact"):
            return
        flagged = _flagged(batch, feeds_reader, store, batch_id)
        before = _of_batch(store, "last_key", batch_id - 1)
        last = before.first()["last_key"] if before is not None else 0
        ok = flagged.filter(F.col("reason").isNull()).withColumn(
            "total_amount", line_amount("quantity", "unit_price"))
        # Identical lines are interchangeable; a per-row id breaks their ties so
        # that many copies of one line spread over the range partitions.
        ok = ok.withColumn("_rid", F.monotonically_increasing_id())
        ok = dense_number(ok, [*[F.col(c).asc_nulls_last() for c in SALE_COLUMNS], F.col("_rid")], "sales_key", start=last)
        rejected = flagged.filter(F.col("reason").isNotNull() & ~F.col("reason").isin(*_WAITING)).select(
            *SALE_COLUMNS, "reason")
        _commit_batch(store, batch_id, {
            "fact": ok.select(*FACT_ROW_COLUMNS), "held_now": _waiting(flagged), "sales_quarantine": rejected,
            "last_key": ok.agg((F.lit(last) + F.count(F.lit(1))).alias("last_key"))})
        flagged.unpersist()
    return _run(sales_stream, sink, checkpoint)


def held_lines(store: TableStore) -> DataFrame:
    """Lines still waiting: those that the latest batch held."""
    loads = store.loads("held_now")
    if not loads:
        return store.spark.createDataFrame([], HELD)
    return store.spark.read.parquet(loads[-1].path).select(*SALE_COLUMNS)


def streamed_fact(store: TableStore) -> DataFrame:
    return all_rows(store, "fact", FACT_ROWS).select(*FACT_ROW_COLUMNS)


def held_lines_report(store: TableStore, seen_through) -> DataFrame:
    """Lines still held, with the days each has waited up to ``seen_through`` (the latest line time read)."""
    waited = F.datediff(F.lit(seen_through).cast("timestamp_ntz").cast("date"), F.to_date("load_timestamp"))
    return held_lines(store).withColumn("waited_days", waited.cast("int"))


# -- stream_daily_store_revenue and stream_sales_time_summary ------------------------

DAILY = schemas.StructType([schemas.StructField("store_business_key", schemas.LongType()),
                            schemas.StructField("full_date", schemas.DateType()),
                            schemas.StructField("lines", schemas.LongType()),
                            schemas.StructField("total_sales", TOTAL)])
DAILY_KEYS = ["store_business_key", "full_date"]
MONTHLY = schemas.MV_SALES_TIME_AGG
MONTHLY_KEYS = ["year_number", "quarter_number", "month_number"]


def _start_aggregate(sales_stream: DataFrame, feeds_reader, keys: list[str], aggs: list,
                     table: str, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Append each batch's sums over the lines that became valid in it; the others wait or are left out."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if _done(store, batch_id, table):
            return
        flagged = _flagged(batch, feeds_reader, store, batch_id)
        days = build_dim_date(store.spark).select("date_key", "full_date", *MONTHLY_KEYS)
        valid = (flagged.filter(F.col("reason").isNull()).join(F.broadcast(days), "date_key")
                 .withColumn("amount", exact_amount("quantity", "unit_price")))
        _commit_batch(store, batch_id, {table: valid.groupBy(*keys).agg(*aggs), "held_now": _waiting(flagged)})
        flagged.unpersist()
    return _run(sales_stream, sink, checkpoint)


def _sums(store: TableStore, table: str, keys: list[str], schema) -> DataFrame:
    """The batches' sums added up."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys]
    return all_rows(store, table, schema).groupBy(*keys).agg(*sums).select(*schema.fieldNames())


def start_daily_store_revenue(sales_stream: DataFrame, feeds_reader, store: TableStore,
                              checkpoint: str) -> StreamingQuery:
    """Keep revenue per (store, sale day) current as lines stream in.

    ``feeds_reader`` is that of :func:`start_sales_to_fact`.  A line counts from
    the batch on in which its customer, product and store are all known, and a
    late line adds to its day whatever its lag.
    """
    return _start_aggregate(sales_stream, feeds_reader, DAILY_KEYS,
                            [F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("total_sales")],
                            "daily_store_revenue", store, checkpoint)


def daily_store_revenue(store: TableStore) -> DataFrame:
    return _sums(store, "daily_store_revenue", DAILY_KEYS, DAILY)


def start_sales_time_summary(sales_stream: DataFrame, feeds_reader, store: TableStore,
                             checkpoint: str) -> StreamingQuery:
    """Maintain the monthly revenue summary incrementally, with lines held as for the daily revenue."""
    return _start_aggregate(sales_stream, feeds_reader, MONTHLY_KEYS,
                            [F.sum("amount").cast(TOTAL).alias("total_sales")],
                            "sales_time_summary", store, checkpoint)


def streamed_sales_time_summary(store: TableStore) -> DataFrame:
    return _sums(store, "sales_time_summary", MONTHLY_KEYS, MONTHLY)
