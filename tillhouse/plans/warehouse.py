"""The warehouse build: every load in dependency order, checked, restartable, and repeated as new data lands.

``build_warehouse`` loads the calendar, store, product and customer
dimensions, the sales fact, the review fact and the monthly summary.  Each
load writes its tables, checks what it wrote, and only then marks it as finished
for readers.  Later loads read earlier loads' tables, which also cuts lineage
if executors are lost.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.operators import checks
from tillhouse.plans.calendar import build_dim_date
from tillhouse.plans.dimensions import load_dim_store
from tillhouse.operators.keys import row_identity
from tillhouse.operators.lookup import lookup_in_cells, row_bound
from tillhouse.operators.scd import DimensionSpec
from tillhouse.plans.facts import (
    FACT_ROW_COLUMNS, REVIEW_FACT_COLUMNS, keyed_sales, load_fact_reviews, load_fact_sales,
    load_fact_sales_all_versions, loaded_lines, sales_fact_checks, with_business_keys, with_version_keys,
)
from tillhouse.plans.history import CUSTOMER, DEFAULT_LOAD_TS, PRODUCT, continued_history, merged_batch
from tillhouse.plans.quality import validate_stg_sales
from tillhouse.plans.star import Feeds
from tillhouse.schemas import TOTAL
from tillhouse.session import fresh_work_dir
from tillhouse.sources import files
from tillhouse.sources.landing import LANDING, Landing, arrival_column
from tillhouse.sources.reviews import classify_reviews, read_reviews_json, rejected_reviews, staged_reviews
from tillhouse.sources.store import StagedStep, TableStore

def _sale_month_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("sale_year", F.floor(F.col("date_key") / 10000).cast("int"))
            .withColumn("sale_month", (F.floor(F.col("date_key") / 100) % 100).cast("int")))


def clustered_layout(df: DataFrame, range_cols: list[str], sort_cols: list[str]) -> DataFrame:
    """Rows arranged for a partitioned, sorted write.

    Range partitioning on ``range_cols`` gives each task a contiguous slice,
    so a write partitioned by a coarse function of the leading column opens
    few files per partition value; sorting by ``sort_cols`` inside each task
    (partition columns first) satisfies the writer and lets row-group
    statistics skip on the following columns.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in range_cols]).sortWithinPartitions(*sort_cols)


def write_clustered(df: DataFrame, path: str, partition_cols: list[str], range_cols: list[str],
                    sort_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols`` in the layout of :func:`clustered_layout`."""
    clustered_layout(df, range_cols, sort_cols).write.partitionBy(*partition_cols).parquet(path)


def clustered_sales_layout(fact: DataFrame, product_col: str = "product_key") -> DataFrame:
    """Sales rows arranged to prune by sale month (partitions) and product (row groups).

    The unique ``sales_key`` ends the range so that one very hot (day,
    product) pair still spreads over several tasks.
    """
    return clustered_layout(_sale_month_columns(fact), ["date_key", product_col, "sales_key"],
                            ["sale_year", "sale_month", "date_key", product_col])


def write_clustered_sales(fact_rows: DataFrame, path: str) -> DataFrame:
    """Write the sales fact partitioned by sale year and month, sorted by date and product; read it back."""
    write_clustered(_sale_month_columns(fact_rows), path, ["sale_year", "sale_month"],
                    ["date_key", "product_business_key", "sales_key"],
                    ["sale_year", "sale_month", "date_key", "product_business_key"])
    return read_clustered_sales(fact_rows.sparkSession, path)


def stage_rows(store: TableStore, df: DataFrame, table: str, load_ts: dt.datetime,
               step: str | None = None) -> None:
    """Replace a staging table with ``df``, stamping every row with one load time.

    A whole batch shares one ``load_timestamp``; rows that already carry one
    keep it.  The previous version stays readable until the commit.
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    rows = (df.withColumn("load_timestamp", F.coalesce(F.col("load_timestamp"), ts))
            if "load_timestamp" in df.columns else df.withColumn("load_timestamp", ts))
    store.write(step or f"stage at {load_ts.isoformat()}", {table: rows})


def read_clustered_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FACT_ROW_COLUMNS)


def write_clustered_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    rows = load_fact_sales(Feeds.from_landing(spark, landing_dir)).rows
    return write_clustered_sales(rows, fresh_work_dir(spark, "clustered-sales"))


# -- the build -----------------------------------------------------------------

def arrivals(land: Landing) -> dict[str, str]:
    """For each landing table, the number of its rows and the latest arrival: what tells new rows from known ones."""
    parts = [getattr(land, name).groupBy().agg(F.count(F.lit(1)).alias("rows"), F.max(arrival_column(name)).alias("latest"))
             .withColumn("feed", F.lit(name)) for name in LANDING]
    return {r.feed: f"{r.rows} rows to {r.latest}" for r in reduce(DataFrame.unionByName, parts).collect()}


@dataclass
class Build:
    """One run of the build: where it reads, where it writes, and how."""

    store: TableStore
    land: Landing
    load_ts: dt.datetime
    history: str
    versions: str
    seen: dict[str, str]

    @property
    def origin(self) -> str:
        """Names the landing folder and the options; tables of another origin are not continued but replaced."""
        return _digest(self.land.root.rstrip("/"), self.history, self.versions)

    def step(self, *feeds: str) -> str:
        """Names a step after its origin and the rows it reads, so that a step without new rows is known to be done."""
        batch = [self.load_ts.isoformat()] if self.history == "single_load" else []
        return f"{self.origin}.{_digest(*(self.seen[f] for f in feeds), *batch)}"

    def written(self, table: str) -> DataFrame | None:
        """The table as the last run of this origin left it."""
        loads = self.store.current(table)
        return self.store.read(table) if loads and loads[0].step.startswith(self.origin) else None


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:12]


def _dimension_checks(dim: DataFrame, key: str, business_key: str, what: str) -> dict[str, DataFrame]:
    return {f"{what} unique {key}": checks.duplicate_keys(dim, key),
            f"{what} NOT NULL": checks.null_violations(dim, [key, business_key], [key])}


def _load_dim_date(run: Build, step: str) -> None:
    staged = run.store.stage(step, {"dim_date": build_dim_date(run.store.spark)})
    checks.require_all_empty(_dimension_checks(staged.read("dim_date"), "date_key", "full_date", "dim_date"))
    run.store.commit(staged)


def _load_dim_store(run: Build, step: str) -> None:
    staged = run.store.stage(step, {"dim_store": load_dim_store(run.land.stg_store, run.written("dim_store"))})
    dim = staged.read("dim_store")
    found = _dimension_checks(dim, "store_key", "store_business_key", "dim_store")
    found["dim_store unique business key"] = checks.duplicate_keys(dim, "store_business_key")
    checks.require_all_empty(found)
    run.store.commit(staged)


def _load_history(name: str, feed: str, spec: DimensionSpec):
    def load(run: Build, step: str) -> None:
        rows, before = getattr(run.land, feed), run.written(name)
        after = (merged_batch(before, rows, spec, run.load_ts) if run.history == "single_load"
                 else continued_history(before, rows, spec))
        kind = name.removeprefix("dim_")
        staged = run.store.stage(step, {name: after.dimension, f"quarantine_{kind}": after.quarantine})
        dim = staged.read(name)
        found = _dimension_checks(dim, spec.surrogate_key, spec.business_key, name)
        found[f"{name} one current row"] = checks.extra_current_rows(dim, spec.business_key, kind)
        found[f"{name} history laws"] = checks.history_problems(dim, spec.business_key)
        checks.require_all_empty(found)
        run.store.commit(staged)
    return load


def _load_fact_sales(run: Build, step: str) -> None:
    store, land = run.store, run.land
    feeds = Feeds(land.stg_sales, land.stg_customer, land.stg_product, land.stg_store)
    dc, dp, ds = store.read("dim_customer"), store.read("dim_product"), store.read("dim_store")
    if run.versions == "all":
        fact = clustered_sales_layout(with_version_keys(load_fact_sales_all_versions(feeds, dc, dp), dc, dp, ds)
                                      .select(*schemas.FACT_SALES.fieldNames()))
    else:
        # Lines come arranged by their keys and go straight to the files.  They are numbered last, in the order of the
        # files; nothing reads the numbers before they are written, so a retried task may number its lines anew.
        lines = _sale_month_columns(loaded_lines(keyed_sales(feeds, dc, dp, ds)))
        fact = (row_identity(lines.sortWithinPartitions("sale_year", "sale_month", "date_key", "product_key"), "sales_key")
                .select(*schemas.FACT_SALES.fieldNames(), "sale_year", "sale_month"))
    staged = store.stage(step, {"fact_sales": fact, "quarantine_sales": validate_stg_sales(feeds)},
                         partition_by={"fact_sales": ["sale_year", "sale_month"]}, options={"fact_sales": LOOKUP_FILTERS})
    written = staged.read("fact_sales")
    checks.require_all_empty(sales_fact_checks(written, dc, dp, ds) | {
        "fact_sales foreign key date_key": checks.orphan_references(written, "date_key", store.read("dim_date"), "date_key")})
    store.commit(staged)


def _load_fact_reviews(run: Build, step: str) -> None:
    append_fact_reviews(run.store, run.land.review_feed, run.land.stg_customer, run.land.stg_product, run.load_ts, step,
                        replace=run.written("fact_reviews") is None, new_only=True)


def append_fact_reviews(store: TableStore, review_feed: DataFrame, customers: DataFrame, products: DataFrame,
                        load_ts: dt.datetime, step: str | None = None, replace: bool = False, new_only: bool = False) -> None:
    """Append one review load to the written review fact, with current dimension keys.

    Every message counts, so a later load of the same messages appends them again, unless
    ``new_only`` leaves out the messages already in the fact.  Then only messages
    not seen before are parsed, and those that waited for their customer or product are
    tried again.  Rerunning a finished load (same ``step``, by default named after
    ``load_ts``) is skipped, so a restart never appends twice.  The staged reviews and both
    quarantines are written beside the fact.  ``replace`` starts all of them afresh.
    """
    step = step or f"fact_reviews@{load_ts.isoformat()}"
    if store.done("fact_reviews", step):
        return
    continued = not replace and store.holds("fact_reviews")
    if continued and new_only:
        # What a stopped attempt of this step parsed is parsed again and takes its place.
        known = store.read("stg_reviews", without=step)
        seen = known.select("feed_offset").union(store.read("quarantine_reviews", without=step).select("feed_offset"))
        review_feed = review_feed.join(seen, "feed_offset", "left_anti")
    # Parsing review bodies is the costly part; the staged rows and the quarantine share one parse.
    classified = classify_reviews(review_feed).persist(StorageLevel.MEMORY_AND_DISK)
    parsed = store.stage(step, {"stg_reviews": staged_reviews(classified), "quarantine_reviews": rejected_reviews(classified)},
                         append=["stg_reviews", "quarantine_reviews"] if continued else [])
    classified.unpersist()
    staged = parsed.read("stg_reviews")
    if continued and new_only:
        staged = staged.unionByName(known)
    load = load_fact_reviews(staged, customers, products, load_ts)
    dc, dp = store.read("dim_customer"), store.read("dim_product")
    cur_c = dc.filter(F.col("is_current")).select("customer_business_key", "customer_key")
    cur_p = dp.filter(F.col("is_current")).select("product_business_key", "product_key")
    rows = load.rows
    if continued:
        earlier = store.read("fact_reviews")
        if new_only:
            rows = rows.join(earlier.select("feed_offset"), "feed_offset", "left_anti")
        # Review keys continue after the largest key already in the fact.
        start = earlier.agg(F.max("review_key")).first()[0] or 0
        rows = rows.withColumn("review_key", F.col("review_key") + F.lit(start))
    current = [(cur_p, "product_business_key", row_bound(cur_p)), (cur_c, "customer_business_key", row_bound(cur_c))]
    fact = lookup_in_cells(rows, current, counted=staged).select(*schemas.FACT_REVIEWS.fieldNames())
    appended = ["fact_reviews"] if new_only else ["fact_reviews", "quarantine_review_ratings"]
    staged_step = store.stage(step, {"fact_reviews": fact, "quarantine_review_ratings": load.quarantine},
                              append=appended if continued else [])
    written = staged_step.read("fact_reviews")
    found = {"fact_reviews unique review_key": checks.duplicate_keys(written, "review_key"),
             "fact_reviews rating 1 to 5": written.filter(F.col("rating").isNotNull()
                                                          & ~F.col("rating").between(1, 5))}
    if continued:
        found["fact_reviews keys continue"] = written.join(earlier.select("review_key"), "review_key", "left_semi")
    for fk, dim in [("customer_key", dc), ("product_key", dp), ("date_key", store.read("dim_date"))]:
        found[f"fact_reviews foreign key {fk}"] = checks.orphan_references(written, fk, dim, fk)
    checks.require_all_empty(found)
    store.commit(StagedStep(store, staged_step.paths | parsed.paths))


def _load_summary(run: Build, step: str) -> None:
    fact, cal = run.store.read("fact_sales"), run.store.read("dim_date")
    # Few days carry many lines, so lines are added up by day before they meet the calendar.
    days = fact.groupBy("date_key").agg(F.sum("total_amount").alias("total"))
    mv = (days.join(F.broadcast(cal.select("date_key", "year_number", "quarter_number", "month_number")), "date_key")
          .groupBy("year_number", "quarter_number", "month_number").agg(F.sum("total").cast(TOTAL).alias("total_sales")))
    staged = run.store.stage(step, {"mv_sales_time_agg": mv})
    written = staged.read("mv_sales_time_agg")
    checks.require_all_empty({
        "mv_sales_time_agg months": written.groupBy("year_number", "month_number").count().filter("count > 1"),
        "mv_sales_time_agg totals": written.filter("total_sales IS NULL")})
    run.store.commit(staged)


#: Bloom filters let a lookup by customer or store skip the row groups that don't hold its key.
#: They are sized by the keys they hold; otherwise each would take a megabyte.
LOOKUP_FILTERS = {"parquet.bloom.filter.adaptive.enabled": "true",
                  **{f"parquet.bloom.filter.enabled#{c}": "true" for c in ("customer_key", "store_key")}}

_SALES_FEEDS = ("stg_sales", "stg_customer", "stg_product", "stg_store")

#: Each table's load and the landing tables it depends on, in the order in which they run.
LOADS = {
    "dim_date": (_load_dim_date, ()),
    "dim_store": (_load_dim_store, ("stg_store",)),
    "dim_product": (_load_history("dim_product", "stg_product", PRODUCT), ("stg_product",)),
    "dim_customer": (_load_history("dim_customer", "stg_customer", CUSTOMER), ("stg_customer",)),
    "fact_sales": (_load_fact_sales, _SALES_FEEDS),
    "fact_reviews": (_load_fact_reviews, ("review_feed", "stg_customer", "stg_product")),
    "mv_sales_time_agg": (_load_summary, _SALES_FEEDS),
}
WAREHOUSE_TABLES = list(LOADS)


def build_warehouse(spark: SparkSession, landing_dir: str, root: str, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                    stop_after: str | None = None, history: str = "replay", versions: str = "current",
                    before: dt.datetime | None = None, tables: Sequence[str] = tuple(LOADS)) -> TableStore:
    """Load the warehouse under ``root`` from the landing folder, or bring it up to date.

    A first run loads everything.  Later runs merge what has landed since: new stores are
    added, histories go on from their last change, the sales fact and its summary
    are replaced, and new reviews appended, as are those whose customer or product was
    missing until now.  Dimension rows keep their surrogate keys.  A table without new
    rows is left as it is, so a run after a stop goes on with the first unfinished table.
    A feed counts as changed when its row count or latest arrival has changed; history
    rows that arrive with a time before the last change are not merged.

    ``before`` reads only rows that had arrived by then.  ``tables`` names the tables to load (a fact needs
    its dimensions); ``stop_after`` ends the run after the named one.  ``load_ts`` stamps
    appended reviews.  ``history="replay"`` applies every feed load to the product and customer dimensions in
    turn; ``"single_load"`` merges each whole feed as one batch at ``load_ts`` with
    the legacy raw-attribute dedupe.  ``versions="current"`` resolves sale
    lines to current dimension rows; ``"all"`` writes the legacy fact with
    one row per customer and product version.  Another landing folder or other options load every table anew.
    """
    if history not in ("replay", "single_load") or versions not in ("current", "all"):
        raise ValueError("history must be 'replay' or 'single_load', versions 'current' or 'all'")
    land = Landing(spark, landing_dir, before)
    run = Build(TableStore(spark, root), land, load_ts, history, versions, arrivals(land))
    for name, (load, feeds) in LOADS.items():
        step = run.step(*feeds)
        if name in tables and not run.store.done(name, step):
            load(run, step)
        if name == stop_after:
            break
    return run.store


def refresh_warehouse(spark: SparkSession, landing_dir: str, root: str, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Bring the warehouse under ``root`` up to date and say what changed.

    One row per table: its rows before and after, and how many rows of a history were
    current before and are expired now (0 for other tables).
    """
    store = TableStore(spark, root)
    before = {t: store.read(t) for t in WAREHOUSE_TABLES}
    build_warehouse(spark, landing_dir, root, load_ts)
    counted = []
    for table, old in before.items():
        new, closed = store.read(table), F.lit(0).cast("long")
        if "is_current" in old.columns:
            key = old.columns[0]
            ended = (old.filter("is_current").select(key).join(new.filter("NOT is_current"), key, "left_semi")
                     .groupBy().agg(F.count(F.lit(1)).alias("rows_closed")))
        else:
            ended = spark.range(1).select(closed.alias("rows_closed"))
        counted.append(old.groupBy().agg(F.count(F.lit(1)).alias("rows_before"))
                       .crossJoin(new.groupBy().agg(F.count(F.lit(1)).alias("rows_after"))).crossJoin(ended)
                       .select(F.lit(table).alias("table_name"), "rows_before", "rows_after", "rows_closed"))
    return reduce(DataFrame.unionByName, counted)


def refresh_warehouse_job(spark: SparkSession, landing_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Build a warehouse from what had landed by ``cutoff``, then refresh it with everything."""
    root = fresh_work_dir(spark, "warehouse")
    build_warehouse(spark, landing_dir, root, before=cutoff)
    return refresh_warehouse(spark, landing_dir, root)


# -- single tables, loaded and shown with business keys ----------------------------------

def _loaded(spark: SparkSession, landing_dir: str, *tables: str) -> TableStore:
    return build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"), tables=tables)


def _current(store: TableStore, *names: str) -> dict[str, DataFrame]:
    return {name: store.read(f"dim_{name}") for name in names}


def load_dim_store_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _loaded(spark, landing_dir, "dim_store").read("dim_store")


def scd2_product_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _loaded(spark, landing_dir, "dim_product").read("dim_product")


def scd2_customer_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _loaded(spark, landing_dir, "dim_customer").read("dim_customer")


def sales_rows(store: TableStore) -> DataFrame:
    """The written sales fact with business keys."""
    return with_business_keys(store.read("fact_sales"), _current(store, "product", "store", "customer")).select(*FACT_ROW_COLUMNS)


def load_fact_sales_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return sales_rows(_loaded(spark, landing_dir, "dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales"))


def load_fact_reviews_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = _loaded(spark, landing_dir, "dim_date", "dim_product", "dim_customer", "fact_reviews")
    return with_business_keys(store.read("fact_reviews"), _current(store, "product", "customer")).select(*REVIEW_FACT_COLUMNS)


def table_counts(store: TableStore, tables: Sequence[str] = tuple(LOADS)) -> DataFrame:
    """One row per written table with its row count."""
    return reduce(DataFrame.unionByName, (
        store.read(t).groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables))


def build_warehouse_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"))
    return table_counts(store)


def create_empty_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The staging and warehouse namespaces with their eleven empty, typed tables.

    The tables have the names that the build and :func:`stage_rows` write, so readers see
    them in place of any earlier ones under ``root``, whose files stay.  Returns one row per
    (namespace, table) with its column count.
    """
    store = TableStore(spark, root)
    spaces = {"staging": schemas.STAGING_TABLES, "dwh": schemas.WAREHOUSE_TABLES}
    store.write("empty", {name: spark.createDataFrame([], schema) for tables in spaces.values() for name, schema in tables.items()})
    rows = [(space, name, len(schema)) for space, tables in spaces.items() for name, schema in tables.items()]
    return spark.createDataFrame(rows, "namespace string, table_name string, column_count int")


def create_empty_warehouse_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage the landed products, then empty the warehouse: one row per table with the rows it holds now."""
    root = fresh_work_dir(spark, "warehouse")
    build_warehouse(spark, landing_dir, root, tables=["dim_date", "dim_store", "dim_product"])
    tables = create_empty_warehouse(spark, root)
    return tables.join(table_counts(TableStore(spark, root), [r.table_name for r in tables.collect()]), "table_name")


# -- star CSV exports --------------------------------------------------------------

EXPORTED = ["dim_date", "dim_customer", "dim_store", "dim_product", "fact_sales", "fact_reviews"]


def _export_schema(name: str):
    return schemas.WAREHOUSE_TABLES[name]


def export_star_csv(store: TableStore, out_dir: str) -> DataFrame:
    """Each warehouse table as a headed CSV dataset under ``out_dir``, with data-line counts."""
    spark = store.spark
    for name in EXPORTED:
        table = store.read(name).select(*_export_schema(name).fieldNames())
        files.export_table_csv(table, f"{out_dir}/{name}")
    parts = [files.read_table_csv(spark, f"{out_dir}/{n}", _export_schema(n))
             .select(F.lit(n).alias("table_name")).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
             for n in EXPORTED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star_csv(store: TableStore, out_dir: str) -> DataFrame:
    """The exports read back with declared types, compared with the written tables as multisets by their fingerprints."""
    spark = store.spark
    rows = []
    for name in EXPORTED:
        back = files.read_table_csv(spark, f"{out_dir}/{name}", _export_schema(name))
        orig = store.read(name).select(*_export_schema(name).fieldNames())
        found, written = checks.fingerprint(back).union(checks.fingerprint(orig)).collect()
        rows.append((name, found.row_count, found == written))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, matches boolean")


def export_star_csv_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"))
    return export_star_csv(store, fresh_work_dir(spark, "star-csv"))


def read_star_csv_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    store = build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"))
    out = fresh_work_dir(spark, "star-csv")
    export_star_csv(store, out)
    return read_star_csv(store, out)


# -- review JSON -----------------------------------------------------------------

def write_reviews_json_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    staged = read_reviews_json(Landing(spark, landing_dir).review_feed)
    path = fresh_work_dir(spark, "reviews-json")
    files.write_reviews_json(staged, path)
    return files.read_review_objects(spark, path)
