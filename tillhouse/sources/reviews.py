"""Raw review messages to typed review rows, with a quarantine for the rest.

Each message body is parsed once with ``try_parse_json`` into a VARIANT; the
seven fields are then read with ``variant_get`` / ``schema_of_variant``, all
inside the JVM.  A missing field (SQL NULL from ``variant_get``) is told
apart from a JSON ``null`` (a variant null), and every value is converted
strictly:

* ``review_id``, ``review_text``: JSON strings.
* ``review_date``: a string ``yyyy-MM-dd`` naming a real day.
* keys and ``rating``: JSON integers, or strings of ASCII digits.
* ``sentiment_score``: a JSON number, rounded half away from zero to two places.

The first problem of a message decides its quarantine reason:
``unparsable``, then ``missing_field``, then ``bad_value``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import first_per_group
from tillhouse.session import fresh_work_dir
from tillhouse.sources.landing import Landing
from tillhouse.sources.store import TableStore

REVIEW_FIELDS = ["review_id", "review_date", "customer_business_key", "product_business_key",
                 "rating", "review_text", "sentiment_score"]
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_TYPES = ("FLOAT", "DOUBLE")


def _convert(field: str) -> Column:
    """Typed value of ``field`` from its node ``_n_<field>``, type ``_t_<field>`` and text ``_s_<field>``.

    NULL when the field is missing, a JSON null, or does not convert.
    """
    n, t, txt = F.col("_n_" + field), F.col("_t_" + field), F.col("_s_" + field)
    if field in ("review_id", "review_text"):
        return txt
    if field == "review_date":
        return F.when(txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(txt, "yyyy-MM-dd"))
    if field == "sentiment_score":
        as_double = F.expr(f"try_variant_get(_n_{field}, '$', 'double')")
        as_decimal = F.expr(f"try_variant_get(_n_{field}, '$', 'decimal(38,18)')")
        return (F.when(t.isin(*_FLOAT_TYPES), F.round(as_double, 2).try_cast("decimal(3,2)"))
                .when(t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL"), F.round(as_decimal, 2).try_cast("decimal(3,2)")))
    sql_type = "int" if field == "rating" else "bigint"
    as_integer = F.expr(f"try_variant_get(_n_{field}, '$', 'decimal(38,0)')")
    return (F.when(t.isin(*_INTEGER_TYPES), as_integer.try_cast(sql_type))
            .when(txt.rlike(r"^[0-9]+\z"), txt.try_cast(sql_type)))


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def classify_reviews(feed: DataFrame) -> DataFrame:
    """Every message with its typed fields, ``raw_source`` and ``reason`` (NULL when usable).

    The body is parsed once; each field's node, type name and text are then
    taken once, and the conversions and checks read those columns.
    """
    # Parsing the body wrapped in brackets makes trailing text after the
    # object (a second object, junk) an error or a second element.
    w = feed.select("*", F.expr("try_parse_json(concat('[', body, ']'))").alias("_w"))
    single = F.when(F.col("_w").isNotNull() & F.expr("variant_get(_w, '$[1]')").isNull(),
                    F.expr("variant_get(_w, '$[0]')"))
    v = w.select("*", single.alias("_v")).drop("_w")
    nodes = v.select("*", *[F.expr(f"variant_get(_v, '$.{f}')").alias("_n_" + f) for f in REVIEW_FIELDS])
    typed = nodes.select("*", *[F.expr(f"schema_of_variant(_n_{f})").alias("_t_" + f) for f in REVIEW_FIELDS])
    texts = typed.select("*", *[F.when(F.col("_t_" + f) == "STRING", F.expr(f"variant_get(_n_{f}, '$', 'string')"))
                                .alias("_s_" + f) for f in REVIEW_FIELDS])
    parsed = texts.select("*", *[_convert(f).alias(f) for f in REVIEW_FIELDS])
    unparsable = F.col("_v").isNull() | ~F.expr("schema_of_variant(_v)").startswith("OBJECT")
    missing = _any([F.col("_n_" + f).isNull() for f in REVIEW_FIELDS])
    bad = _any([(F.col("_t_" + f) != "VOID") & F.col(f).isNull() for f in REVIEW_FIELDS])
    reason = F.when(unparsable, "unparsable").when(missing, "missing_field").when(bad, "bad_value")
    helpers = ["_v"] + [f"_{k}_{f}" for k in "nts" for f in REVIEW_FIELDS]
    return (parsed.select("*", reason.alias("reason"), F.col("body").alias("raw_source"),
                          F.spark_partition_id().alias("_part"))
            .drop(*helpers))


def usable(classified: DataFrame, ok: bool = True) -> DataFrame:
    """Keep the usable (or, with ``ok=False``, the rejected) messages of :func:`classify_reviews`.

    The filter also tests ``_part``, a nondeterministic partition id set in
    the projection that computes ``reason``.  That keeps the optimizer from
    pushing the filter below it, which would inline the parse and every
    conversion into the filter and compute them twice.
    """
    cond = F.col("reason").isNull() if ok else F.col("reason").isNotNull()
    return classified.filter(cond & (F.col("_part") >= 0)).drop("_part")


STAGED_COLUMNS = ["feed_offset", *REVIEW_FIELDS, "raw_source"]


def staged_reviews(classified: DataFrame) -> DataFrame:
    """The staging rows of already classified messages."""
    return usable(classified).select(*STAGED_COLUMNS)


def rejected_reviews(classified: DataFrame) -> DataFrame:
    """The quarantine rows of already classified messages."""
    return usable(classified, ok=False).select("feed_offset", "received_at", "reason", "body")


def read_reviews_json(feed: DataFrame) -> DataFrame:
    """Usable messages as typed review staging rows; the original object is kept in ``raw_source``.

    Repeated and revised messages each give a row; nothing is range checked.
    """
    return usable(classify_reviews(feed)).select(*STAGED_COLUMNS)


def stage_reviews(store: TableStore, feed: DataFrame) -> DataFrame:
    """Replace the review staging table and the quarantine with what ``feed`` holds; returns the staged reviews."""
    classified = classify_reviews(feed).persist(StorageLevel.MEMORY_AND_DISK)  # both tables share one parse
    store.write("stage reviews", {"stg_reviews": staged_reviews(classified), "quarantine_reviews": rejected_reviews(classified)})
    classified.unpersist()
    return store.read("stg_reviews")


def read_reviews_json_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return stage_reviews(TableStore(spark, fresh_work_dir(spark, "reviews")), Landing(spark, landing_dir).review_feed)


def quarantine_review_feed(feed: DataFrame) -> DataFrame:
    """Messages that cannot be staged, with the first reason that applies."""
    return usable(classify_reviews(feed), ok=False).select("feed_offset", "received_at", "reason", "body")


def quarantine_review_feed_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return quarantine_review_feed(Landing(spark, landing_dir).review_feed)


UPSERT_COLUMNS = ["feed_offset", *REVIEW_FIELDS, "received_at"]


def latest_reviews(rows: DataFrame) -> DataFrame:
    """One row per ``review_id``: its message with the latest ``received_at``, ties the largest offset.

    This is a maximum per key, so it is associative, commutative and
    idempotent: merging batches in any grouping, or a batch twice, gives the
    same table.
    """
    keyed = rows.filter(F.col("review_id").isNotNull()).select(*UPSERT_COLUMNS)
    return first_per_group(keyed, ["review_id"], [F.col("received_at").desc(), F.col("feed_offset").desc()])


def staged_with_arrival(feed: DataFrame) -> DataFrame:
    """Usable messages with their arrival time, the input of the review upsert."""
    return usable(classify_reviews(feed)).select(*UPSERT_COLUMNS)


def merge_reviews(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of parsed messages into a review table keyed by ``review_id``."""
    rows = batch.select(*UPSERT_COLUMNS)
    if table is not None:
        rows = table.select(*UPSERT_COLUMNS).unionByName(rows)
    return latest_reviews(rows)


def upsert_stg_reviews(feed: DataFrame) -> DataFrame:
    """The review table after upserting every usable message of the feed."""
    return merge_reviews(None, staged_with_arrival(feed))


def upsert_stg_reviews_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = TableStore(spark, fresh_work_dir(spark, "reviews"))
    upsert_reviews_into(store, Landing(spark, landing_dir).review_feed)
    return store.read("stg_reviews_upserted")


def check_rating(staged: DataFrame) -> DataFrame:
    """Parsed reviews whose non-NULL rating lies outside 1 to 5."""
    return (staged.filter(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5))
            .select("feed_offset", "review_id", "rating"))


def check_rating_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return check_rating(read_reviews_json(Landing(spark, landing_dir).review_feed))


# Reference SQL: DuckDB's JSON functions state the same parsing rules.
_DUCK_NODE = "json_extract(body, '$.{f}')"
_DUCK_TYPE = "json_type(body, '$.{f}')"


def _duck_field(f: str) -> str:
    t = _DUCK_TYPE.format(f=f)
    s = f"json_extract_string(body, '$.{f}')"
    if f in ("review_id", "review_text"):
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    if f == "review_date":
        return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END")
    if f in ("customer_business_key", "product_business_key", "rating"):
        typ = "INTEGER" if f == "rating" else "BIGINT"
        return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS {typ}) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS {typ}) END")
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(round(CAST({s} AS DECIMAL(38,18)), 2) AS DECIMAL(3,2)) END")


CLASSIFY_REVIEWS_SQL = (
    "SELECT feed_offset, received_at, body, "
    + ", ".join(f"{_duck_field(f)} AS {f}" for f in REVIEW_FIELDS)
    + ", CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unparsable' "
    + "WHEN " + " OR ".join(f"{_DUCK_NODE.format(f=f)} IS NULL" for f in REVIEW_FIELDS) + " THEN 'missing_field' "
    + "WHEN " + " OR ".join(f"({_DUCK_TYPE.format(f=f)} <> 'NULL' AND {_duck_field(f)} IS NULL)" for f in REVIEW_FIELDS)
    + " THEN 'bad_value' END AS reason FROM review_feed")

READ_REVIEWS_JSON_SQL = ("SELECT feed_offset, " + ", ".join(REVIEW_FIELDS)
                         + ", body AS raw_source FROM (" + CLASSIFY_REVIEWS_SQL + ") WHERE reason IS NULL")
QUARANTINE_REVIEW_FEED_SQL = ("SELECT feed_offset, received_at, reason, body FROM (" + CLASSIFY_REVIEWS_SQL
                              + ") WHERE reason IS NOT NULL")
UPSERT_STG_REVIEWS_SQL = ("SELECT " + ", ".join(UPSERT_COLUMNS) + " FROM (SELECT *, row_number() OVER ("
                          "PARTITION BY review_id ORDER BY received_at DESC, feed_offset DESC) AS rn FROM ("
                          + CLASSIFY_REVIEWS_SQL + ") WHERE reason IS NULL AND review_id IS NOT NULL) WHERE rn = 1")
CHECK_RATING_SQL = ("SELECT feed_offset, review_id, rating FROM (" + CLASSIFY_REVIEWS_SQL
                    + ") WHERE reason IS NULL AND rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5")


def review_messages_from_files(spark: SparkSession, path: str, json_array: bool = True) -> DataFrame:
    """Review files as feed messages, ready for :func:`classify_reviews`.

    With ``json_array`` each file holds one JSON array of review objects (a
    file cannot be split, so such input scales by file count); otherwise
    each line is one object (JSON Lines, splittable).  ``file_name`` is the
    file, ``received_at`` its modification time, and ``feed_offset`` a
    distinct number per message, ascending within each array.
    """
    if json_array:
        files = spark.read.text(path, wholetext=True).select(
            "value", F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("_mtime"))
        items = files.select("file_name", "_mtime", F.explode(F.from_json("value", "array<string>")).alias("body"))
    else:
        lines = spark.read.text(path).select(
            "value", F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("_mtime"))
        items = lines.filter(F.trim("value") != "").withColumnRenamed("value", "body")
    return items.select(F.monotonically_increasing_id().alias("feed_offset"), "file_name",
                        F.col("_mtime").cast("timestamp_ntz").alias("received_at"), "body")


def upsert_reviews_into(store, feed_batch: DataFrame, table: str = "stg_reviews_upserted") -> None:
    """Merge a batch of raw review messages into the written review table by ``review_id``.

    Unusable messages are appended to ``<table>_quarantine``.  Because the
    merge keeps, per review_id, the latest received message, reapplying a
    batch leaves the table unchanged.
    """
    classified = classify_reviews(feed_batch)
    current = store.read(table) if store.holds(table) else None
    merged = merge_reviews(current, usable(classified).select(*UPSERT_COLUMNS))
    store.write(f"{table}@{uuid.uuid4().hex[:12]}",
                {table: merged, f"{table}_quarantine": rejected_reviews(classified)},
                append=[f"{table}_quarantine"])
