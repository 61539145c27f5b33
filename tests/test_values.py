"""Edge cases of single values; all names and amounts are made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_div
from tillhouse.functions.text import title_case
from tillhouse.operators.lookup import salted_join
from tillhouse.plans.dashboards import _select_points
from tillhouse.schemas import STG_PRODUCT
from tillhouse.sources.files import export_table_csv, read_table_csv
from tillhouse.sources.reviews import classify_reviews


def test_title_case_is_stable_and_ignores_case(spark):
    names = ["İZMİR", "ßa", "ΟΔΟΣ", "οδοσ", "οδος", "o'NEIL usb-c"]
    once = spark.createDataFrame([(n,) for n in names], "n string").select(title_case("n").alias("n"))
    got = [r[0] for r in once.collect()]
    assert got == [r[0] for r in once.select(title_case("n")).collect()]
    assert got[2] == got[3] == got[4] and got[1] == "ßa" and got[5] == "O'Neil Usb-C"


def test_large_quotients_and_zero_bases(spark):
    df = spark.createDataFrame([(Decimal(10) ** 20, Decimal(3)), (Decimal(5), Decimal(0)), (Decimal(-1), Decimal(2))],
                               "a decimal(24,0), b decimal(5,0)")
    got = [r[0] for r in df.select(round_div(F.col("a"), F.col("b"), 0, 0, 0)).collect()]
    assert got == [Decimal("33333333333333333333"), None, Decimal(-1)]


def test_keys_with_a_newline_are_rejected(spark):
    body = ('{"review_id":"REV-00000001","review_date":"2024-01-02","customer_business_key":"123%s",'
            '"product_business_key":5,"rating":4,"review_text":"x","sentiment_score":0.5}')
    feed = spark.createDataFrame([(1, body % "\\n"), (2, body % "")], "feed_offset long, body string")
    assert [r["reason"] for r in classify_reviews(feed).orderBy("feed_offset").collect()] == ["bad_value", None]


def test_empty_strings_survive_csv(spark, scratch):
    rows = spark.createDataFrame([(1, "", None, "a", None), (2, None, "", "b", None)], STG_PRODUCT)
    export_table_csv(rows, f"{scratch}/products")
    back = read_table_csv(spark, f"{scratch}/products", STG_PRODUCT).collect()
    assert {tuple(r) for r in back} == {tuple(r) for r in rows.collect()}


def test_picked_points_match_null_cities(spark):
    df = spark.createDataFrame([(None, Decimal(1), Decimal(2)), ("x", Decimal(1), Decimal(2))],
                               "city string, latitude decimal(9,6), longitude decimal(9,6)")
    assert _select_points(df, [(None, 1, 2)]).count() == 1


def test_null_keys_are_spread_and_kept(spark):
    fact = spark.createDataFrame([(None, i) for i in range(50)] + [(1, 99)], "k long, v long")
    dim = spark.createDataFrame([(1, "a")], "k long, name string")
    got = salted_join(fact, dim, ["k"], "left", hot_rows=1000, salts=8).collect()
    assert len(got) == 51 and [r["name"] for r in got if r["k"] == 1] == ["a"]
