"""The revenue reports computed from a loaded warehouse instead of the landing feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import reports
from tillhouse.plans.star import warehouse_star
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.session import fresh_work_dir
from tillhouse.sources.store import TableStore

#: Each report with the dimensions it reads.
REPORTS = {
    reports.revenue_time_rollup: ("date",), reports.store_rank_by_country: ("store",), reports.revenue_by_geography: ("store",),
    reports.revenue_by_weekday: ("date",), reports.top_products: ("product",), reports.category_month_average: ("date", "product"),
    reports.customer_segments: ("customer",), reports.category_cube: ("product",), reports.annual_growth: ("date",)}

#: Reports that average over sale lines; the others only add up amounts.
LINE_AVERAGES = (reports.category_month_average, reports.category_cube)

COLUMNS = {
    "year_number": "int", "quarter_number": "int", "month_number": "int", "month_name": "string",
    "day_of_week_num": "int", "day_of_week": "string", "day_type": "string", "store_name": "string", "city": "string",
    "country": "string", "product_name": "string", "category": "string", "subcategory": "string",
    "customer_business_key": "bigint", "total_sales": "decimal(20,2)", "rank_in_country": "int", "sales_rank": "int",
    "avg_monthly_sales": "decimal(38,2)", "total_spent": "decimal(20,2)", "spend_quartile": "int",
    "customer_segment": "string", "avg_price": "double", "previous_year": "decimal(20,2)",
    "growth_percent": "decimal(38,2)"}


def warehouse_reports(store: TableStore) -> DataFrame:
    """The rows of all revenue reports, each with its report's name; columns a report lacks are NULL.

    The sales fact is joined to the dimension rows its surrogate keys name, for each report to
    the dimensions it reads.  Where a report only adds up amounts, these are summed by
    surrogate key before the join, so that no sale line is shuffled for it.
    """
    def labelled(report) -> DataFrame:
        rows = report(warehouse_star(store, REPORTS[report], summed=report not in LINE_AVERAGES))
        return rows.select(F.lit(report.__name__).alias("report"), *(
            (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()))

    return reduce(DataFrame.unionByName, map(labelled, REPORTS))


def warehouse_reports_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Load the warehouse as far as its sales fact, then report from it."""
    return warehouse_reports(build_warehouse(spark, landing_dir, fresh_work_dir(spark, "warehouse"), stop_after="fact_sales"))
