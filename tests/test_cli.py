from tillhouse.__main__ import main


def test_report_command_writes_parquet(spark, sf001, scratch):
    main(["report", "top_products", sf001, f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 10
