"""Lookups, constraint checks, period summaries and review sentiment over one small warehouse."""

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duck, rows_of, same_multiset
from tillhouse.plans import enquiries as E
from tillhouse.plans import period_kpis as K
from tillhouse.plans import sentiment as S
from tillhouse.plans.facts import LOAD_FACT_SALES_ROWS_SQL, SALES_TIME_SUMMARY_SQL
from tillhouse.plans.star import Feeds
from tillhouse.plans.warehouse import LOOKUP_FILTERS, build_warehouse, sales_rows
from tillhouse.session import fresh_work_dir
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def store(spark, data_root):
    return build_warehouse(spark, f"{data_root}/odd", fresh_work_dir(spark, "enquiries"))


def test_lookup_equals_a_filter_of_the_whole_fact(spark, store, odd):
    assert_matches(E.lookup_sales(store, **E.highest_keys(store)), odd, E.LOOKUP_SALES_SQL)
    rows = sales_rows(store).drop("sales_key").cache()
    customers = [r[0] for r in rows.select("customer_business_key").distinct().orderBy("customer_business_key").limit(12).collect()]
    found = E.lookup_sales(store, customers + [None, -5, customers[0]])
    assert same_multiset(rows_of(found.drop("lookup")), rows_of(rows.where(F.col("customer_business_key").isin(customers))))
    assert E.lookup_sales(store).count() == E.lookup_sales(store, [None], [-1]).count() == 0


def test_lookup_skips_row_groups_without_the_key(spark, scratch):
    # Scattered keys: the range of every row group covers nearly all of them, so only the filters can tell.
    rows = spark.range(400_000).select(F.xxhash64("id").alias("customer_key"), F.col("id").alias("store_key"))
    key = rows.first()[0]

    def rows_read(path, **options):
        rows.coalesce(1).write.options(**{"parquet.block.size": "200000", "parquet.page.row.count.limit": "5000"}, **options).parquet(path)
        found = spark.read.parquet(path).where(F.col("customer_key") == key)
        assert len(found.collect()) == 1
        plan = found._jdf.queryExecution().executedPlan()
        scan = plan.collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert rows_read(f"{scratch}/with", **LOOKUP_FILTERS) < 0.2 * rows_read(f"{scratch}/without")


def test_constraints_hold_and_planted_faults_are_counted(spark, store):
    tables = {t: store.read(t) for t in E.CONSTRAINTS}
    good = E.check_warehouse_constraints(tables).collect()
    assert len(good) == 21 and not sum(r.violations for r in good)
    assert {(r.rule, r.column_name): r.distinct_values for r in good}["unique", "date_key"] == 732

    fact, reviews, products = tables["fact_sales"], tables["fact_reviews"], tables["dim_product"]
    one = fact.limit(1).cache()
    tables["fact_sales"] = fact.unionByName(one).unionByName(one.withColumn("sales_key", F.lit(-1)).withColumn("date_key", F.lit(20240231))
                                                             .withColumn("quantity", F.lit(None).cast("int")))
    tables["fact_reviews"] = reviews.unionByName(reviews.limit(1).withColumn("review_key", F.lit(-1)).withColumn("rating", F.lit(6))
                                                 .withColumn("product_key", F.lit(None).cast("long")))
    current = products.where("is_current").limit(1).cache()
    tables["dim_product"] = products.unionByName(current.withColumn("product_key", F.lit(-1)))
    bad = {(r.rule, r.table_name, r.column_name): r.violations for r in E.check_warehouse_constraints(tables).collect() if r.violations}
    assert bad == {("unique", "fact_sales", "sales_key"): 2, ("reference", "fact_sales", "date_key"): 1, ("required", "fact_sales", "quantity"): 1,
                   ("range", "fact_reviews", "rating"): 1, ("reference", "fact_reviews", "product_key"): 1,
                   ("one_current", "dim_product", "product_business_key"): 2}


def test_period_summaries(spark, odd):
    got = K.refresh_period_kpis_job(spark, odd).collect()
    db = duck(odd)
    months = {(r.year_number, r.quarter_number, r.month_number): r for r in got if r.period == "month"}
    assert {k: r.total_sales for k, r in months.items()} == {tuple(r[:3]): r[3] for r in db.execute(SALES_TIME_SUMMARY_SQL).fetchall()}
    db.execute(f"CREATE TABLE f AS SELECT *, date_key // 100 AS m FROM ({LOAD_FACT_SALES_ROWS_SQL})")
    late = {r[0] for r in db.execute("SELECT DISTINCT date_key // 100 FROM (" + LOAD_FACT_SALES_ROWS_SQL.replace(
        "FROM stg_sales s", "FROM (SELECT * FROM stg_sales WHERE load_timestamp >= TIMESTAMP '2025-11-01') s") + ")").fetchall()}
    assert {y * 100 + m for (y, _, m), r in months.items() if r.rewritten} == late
    for r in got:
        where = " AND ".join(["true"] + [f"m // 100 = {r.year_number}"] * (r.year_number is not None)
                             + [f"(m % 100 + 2) // 3 = {r.quarter_number}"] * (r.quarter_number is not None)
                             + [f"m % 100 = {r.month_number}"] * (r.month_number is not None))
        buyers, total = db.execute(f"SELECT COUNT(DISTINCT customer_business_key), SUM(total_amount) FROM f WHERE {where}").fetchone()
        values = sorted(v for v, in db.execute(f"SELECT SUM(total_amount) FROM f WHERE {where} GROUP BY m, store_business_key, transaction_id").fetchall())
        assert r.total_sales == total and abs(r.buyers - buyers) <= 0.05 * buyers
        assert bisect.bisect_right(values, r.median_receipt) >= 0.48 * len(values)
        assert len(values) - bisect.bisect_left(values, r.median_receipt) >= 0.48 * len(values)
        assert r.rewritten is None or r.period == "month"


def test_a_rerun_without_new_lines_rewrites_no_month(spark, odd, scratch):
    kpis, feeds = TableStore(spark, f"{scratch}/kpis"), Feeds.from_landing(spark, odd)
    K.refresh_period_kpis(kpis, feeds)
    loads = kpis.loads("period_kpis")
    assert K.refresh_months(kpis, feeds) is None and kpis.loads("period_kpis") == loads


def test_sentiment_follows_ratings(spark, sf001):
    scored = S.score_review_sentiment_job(spark, sf001).cache()
    rated = scored.where(F.col("rating").isin(1, 2, 4, 5)).withColumn("praise", F.col("rating") >= 4)
    right = F.avg(((F.col("sentiment") == "positive") == F.col("praise")).cast("double"))
    assert rated.agg(right).first()[0] >= 0.9
    assert rated.where("not praise").agg(right).first()[0] >= 0.8
    assert scored.agg(F.min("review_date")).first()[0] >= dt.date(2024, 10, 1)


def test_sentiment_needs_praise_and_complaint(spark):
    rows = [("a", dt.date(2024, 1, 1), 5, "Made up: lovely"), ("b", dt.date(2025, 1, 1), 1, "Made up: awful"), ("c", None, 1, "x"),
            ("d", dt.date(2025, 1, 1), None, "")]
    reviews = spark.createDataFrame(rows, "review_id string, review_date date, rating int, review_text string")
    assert {(r.review_id, r.positive_score, r.sentiment) for r in S.score_review_sentiment(reviews).collect()} == {("b", None, None), ("d", None, None)}
    more = reviews.union(spark.createDataFrame([("e", dt.date(2024, 1, 1), 2, "Made up: bad")], reviews.schema))
    got = {r.review_id: r for r in S.score_review_sentiment(more).collect()}
    assert set(got) == {"b", "d"} and got["d"].positive_score == 0.5
