"""Command line: build the warehouse or write one report.

    python -m tillhouse build LANDING ROOT [--history replay|single_load] [--versions current|all]
    python -m tillhouse report NAME LANDING OUT

``report`` writes the named job's result as Parquet to OUT (a new folder).
Run through ``spark-submit`` on a cluster; set ``spark.checkpoint.dir`` to a
shared folder there.
"""

from __future__ import annotations

import argparse

from tillhouse.plans import baskets, dashboards, quality, reports, review_analytics, star, warehouse
from tillhouse.session import build_session

REPORTS = {
    "revenue_time_rollup": reports.revenue_time_rollup_job,
    "store_rank_by_country": reports.store_rank_by_country_job,
    "revenue_by_geography": reports.revenue_by_geography_job,
    "revenue_by_weekday": reports.revenue_by_weekday_job,
    "top_products": reports.top_products_job,
    "category_month_average": reports.category_month_average_job,
    "customer_segments": reports.customer_segments_job,
    "customer_segments_approx": reports.customer_segments_approx_job,
    "category_cube": reports.category_cube_job,
    "annual_growth": reports.annual_growth_job,
    "sales_star_view": star.sales_star_view_job,
    "sales_by_category_year": dashboards.sales_by_category_year_job,
    "sales_by_city": dashboards.sales_by_city_job,
    "sales_by_country": dashboards.sales_by_country_job,
    "population_vs_sales": dashboards.population_vs_sales_job,
    "sales_by_month": dashboards.sales_by_month_job,
    "validate_stg_sales": quality.validate_stg_sales_job,
    "check_foreign_keys": quality.check_foreign_keys_job,
    "duplicate_sale_lines": quality.duplicate_sale_lines_job,
    "late_arriving_sales": quality.late_arriving_sales_job,
    "cross_border_revenue": quality.cross_border_revenue_job,
    "product_rating_vs_revenue": review_analytics.product_rating_vs_revenue_job,
    "review_rating_by_category_month": review_analytics.review_rating_by_category_month_job,
    "returns_by_product": baskets.returns_by_product_job,
    "basket_summary_by_store": baskets.basket_summary_by_store_job,
    "customer_cohorts": baskets.customer_cohorts_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="load the whole warehouse")
    b.add_argument("landing")
    b.add_argument("root")
    b.add_argument("--history", choices=["replay", "single_load"], default="replay")
    b.add_argument("--versions", choices=["current", "all"], default="current")
    r = sub.add_parser("report", help="write one report as Parquet")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("landing")
    r.add_argument("out")
    args = parser.parse_args(argv)
    spark = build_session("tillhouse-" + args.command)
    if args.command == "build":
        store = warehouse.build_warehouse(spark, args.landing, args.root, history=args.history,
                                          versions=args.versions)
        warehouse.table_counts(store).show(truncate=False)
    else:
        REPORTS[args.name](spark, args.landing).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
