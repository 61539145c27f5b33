"""Plan-level properties: no Python in the hot path, and the large-dimension join path is exact."""

import pytest

from tillhouse.plans import reports as R
from tillhouse.plans.star import Feeds, star_sales
from tests.oracle import assert_matches


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [R.revenue_time_rollup_job, R.top_products_job, R.customer_segments_job,
                                 R.category_cube_job])
def test_reports_stay_in_the_jvm(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_large_dimension_path_salts_hot_keys_and_stays_exact(spark, odd):
    spark.conf.set("tillhouse.broadcast.maxRows", "0")
    spark.conf.set("tillhouse.skew.hotKeyRows", "200")
    try:
        star = star_sales(Feeds.from_landing(spark, odd))
        plan = _plan(star)
        assert "BroadcastExchange" in plan  # the calendar and the hot-key list only
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert_matches(R.revenue_time_rollup(star), odd, R.REVENUE_TIME_ROLLUP_SQL, ordered=True)
        assert_matches(R.customer_segments(star), odd, R.CUSTOMER_SEGMENTS_SQL, ordered=True)
    finally:
        spark.conf.unset("tillhouse.broadcast.maxRows")
        spark.conf.unset("tillhouse.skew.hotKeyRows")


def test_lines_are_shuffled_before_they_get_attributes(spark, odd):
    feeds = Feeds.from_landing(spark, odd)
    limit = max(feeds.products.count(), feeds.stores.count())
    while feeds.customers.count() <= limit:
        feeds.customers = feeds.customers.union(feeds.customers)
    spark.conf.set("tillhouse.broadcast.maxRows", str(limit))
    try:
        blocks = _formatted(star_sales(feeds)).split("\n\n")
    finally:
        spark.conf.unset("tillhouse.broadcast.maxRows")
    shuffled = [b for b in blocks if ") Exchange" in b and "unit_price" in b]
    assert shuffled and not any(c in b for b in shuffled for c in ("product_name", "city", "month_name"))


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_sales_scan_is_pruned_and_filtered(spark, odd):
    text = _formatted(R.revenue_time_rollup_job(spark, odd))
    scan = [block for block in text.split("\n\n") if "Scan parquet" in block and "stg_sales" in block][0]
    schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "load_timestamp" not in schema and "transaction_id" not in schema
    assert "IsNotNull(quantity)" in scan and "IsNotNull(unit_price)" in scan


def test_dimension_dedupe_limits_rows_before_the_shuffle(spark, odd):
    text = _formatted(R.revenue_time_rollup_job(spark, odd))
    assert "WindowGroupLimit" in text and "Partial" in text
