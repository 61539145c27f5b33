"""Loads write their table and its quarantine, and refuse tables that break a constraint."""

import pytest

from tests.oracle import rows_of, same_multiset
from tillhouse.operators.checks import IntegrityError
from tillhouse.plans import reports
from tillhouse.plans.history import scd1_upsert_product_job
from tillhouse.plans.warehouse import load_fact_sales_job
from tillhouse.plans.warehouse_reports import REPORTS, warehouse_reports_job
from tillhouse.plans.written import load_table
from tillhouse.sources.store import TableStore


def test_a_failed_check_leaves_the_previous_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    bad = spark.createDataFrame([(None, "c")], "k long, v string")
    assert load_table("t", rows, ["k"], "k", bad, store=store).count() == 2
    assert [tuple(r) for r in store.read("t_quarantine").collect()] == [(None, "c")]
    for wrong in (rows.union(rows), bad):
        with pytest.raises(IntegrityError):
            load_table("t", wrong, ["k"], "k", store=store)
    with pytest.raises(IntegrityError):
        load_table("t", rows, ["k"], references={"k": (rows.where("k = 1"), "k")}, store=store)
    assert rows_of(store.read("t").orderBy("k")) == rows_of(rows)


def test_written_loads_return_what_they_computed(spark, odd):
    assert scd1_upsert_product_job(spark, odd).count() > 0
    assert load_fact_sales_job(spark, odd).count() > 0


def test_reports_of_the_warehouse_equal_those_of_the_landing_tables(spark, odd):
    got = warehouse_reports_job(spark, odd).cache()
    for report in REPORTS:
        want = getattr(reports, f"{report.__name__}_job")(spark, odd)
        rows = got.where(got.report == report.__name__).select(*want.columns)
        assert same_multiset(rows_of(rows), rows_of(want)), report.__name__
