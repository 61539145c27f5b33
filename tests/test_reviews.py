import pytest

from tillhouse.sources import reviews as V
from tests.oracle import assert_matches

JOBS = [
    (V.read_reviews_json_job, V.READ_REVIEWS_JSON_SQL, ["raw_source"]),
    (V.quarantine_review_feed_job, V.QUARANTINE_REVIEW_FEED_SQL, []),
    (V.upsert_stg_reviews_job, V.UPSERT_STG_REVIEWS_SQL, []),
    (V.check_rating_job, V.CHECK_RATING_SQL, []),
]


@pytest.mark.parametrize("job,sql,skip", JOBS, ids=[j.__name__ for j, _, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_parsing_matches_reference_sql(spark, request, which, job, sql, skip):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


from tillhouse.plans import facts as FA
from tillhouse.plans import review_analytics as RA

ANALYTICS = [
    (RA.review_resends_job, RA.REVIEW_RESENDS_SQL),
    (RA.product_rating_vs_revenue_job, RA.PRODUCT_RATING_VS_REVENUE_SQL),
    (RA.review_rating_by_category_month_job, RA.REVIEW_RATING_BY_CATEGORY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", ANALYTICS, ids=[j.__name__ for j, _ in ANALYTICS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_analytics_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), folder, sql)


def test_review_fact_drops_unknowns_and_quarantines_bad_ratings(spark, odd):
    from tillhouse.sources.landing import Landing
    land = Landing(spark, odd)
    staged = V.read_reviews_json(land.review_feed).cache()
    load = FA.load_fact_reviews(staged, land.stg_customer, land.stg_product)
    rows = load.rows.collect()
    assert len({r.review_key for r in rows}) == len(rows)
    assert all(r.rating is None or 1 <= r.rating <= 5 for r in rows)
    assert all(20231130 <= r.date_key <= 20251130 for r in rows)
    bad = load.quarantine.collect()
    assert all(not 1 <= r.rating <= 5 for r in bad)
    loaded_offsets = {r.feed_offset for r in rows} | {r.feed_offset for r in bad}
    assert len(loaded_offsets) == len(rows) + len(bad)


def test_review_files_become_messages(spark, scratch):
    import json
    # Made-up review objects for the test, one of them missing its rating.
    objs = [{"review_id": "REV-0000000a", "review_date": "2024-01-05", "customer_business_key": 1,
             "product_business_key": "2", "rating": 4, "review_text": "Gut ✓", "sentiment_score": 0.125},
            {"review_id": "REV-0000000b", "review_date": "2024-01-06", "customer_business_key": 1,
             "product_business_key": 3, "review_text": None, "sentiment_score": -1}]
    with open(f"{scratch}/day1.json", "w", encoding="utf-8") as fh:
        json.dump(objs, fh, indent=2, ensure_ascii=False)
    msgs = V.review_messages_from_files(spark, f"{scratch}/day1.json")
    rows = V.classify_reviews(msgs).collect()
    assert len(rows) == 2 and len({r.feed_offset for r in rows}) == 2
    by_id = {r.review_id: r for r in rows}
    good = by_id["REV-0000000a"]
    assert good.reason is None and good.product_business_key == 2 and good.review_text == "Gut ✓"
    assert str(good.sentiment_score) == "0.13"
    assert by_id["REV-0000000b"].reason == "missing_field"
    with open(f"{scratch}/day2.jsonl", "w", encoding="utf-8") as fh:
        for o in objs:
            fh.write(json.dumps(o) + "\n")
    lines = V.classify_reviews(V.review_messages_from_files(spark, f"{scratch}/day2.jsonl", json_array=False))
    assert sorted(r.reason or "" for r in lines.collect()) == ["", "missing_field"]


def test_odd_messages_get_the_first_reason(spark):
    # Made-up message bodies covering each rejection rule.
    bodies = {
        1: '{"review_id": "REV-1", "review_date": "2024-02-29", "customer_business_key": 5, '
           '"product_business_key": 6, "rating": null, "review_text": "ok", "sentiment_score": 0.5}',
        2: '{"review_id": "REV-2", "review_date": "2024-2-29", "customer_business_key": 5, '
           '"product_business_key": 6, "rating": 3, "review_text": "ok", "sentiment_score": 0.5}',
        3: '{"review_id": "REV-3", "review_date": "2024-02-30", "customer_business_key": 5, '
           '"product_business_key": 6, "rating": 3, "review_text": "ok", "sentiment_score": 0.5}',
        4: '{"review_id": "REV-4", "review_date": "2024-02-01", "customer_business_key": "-5", '
           '"product_business_key": 6, "rating": 3, "review_text": "ok", "sentiment_score": 0.5}',
        5: '{"review_id": "REV-5", "review_date": "2024-02-01", "customer_business_key": 5, '
           '"product_business_key": 6, "rating": 4.5, "review_text": "ok", "sentiment_score": 0.5}',
        6: '{"review_id": "REV-6", "review_date": "2024-02-01", "customer_business_key": 5, '
           '"product_business_key": 6, "rating": 3, "review_text": "ok", "sentiment_score": "0.5"}',
        7: '{"review_id": "REV-7", "review_date": "2024-02-01", "customer_business_key": 5, "product_business_key"',
        8: '[1, 2, 3]',
        9: '{"review_id": "REV-9", "review_date": "2024-02-01", "customer_business_key": 5, '
           '"product_business_key": 6, "rating": 6, "review_text": "ok", "channel": "app"}',
        10: '{"review_id": "REV-10", "review_date": "2024-02-01", "customer_business_key": "0077", '
            '"product_business_key": 6, "rating": 0, "review_text": "ok", "sentiment_score": 1}',
    }
    feed = spark.createDataFrame([(k, "f", None, b) for k, b in bodies.items()],
                                 "feed_offset long, file_name string, received_at timestamp_ntz, body string")
    got = {r.feed_offset: (r.reason, r.customer_business_key, r.rating) for r in V.classify_reviews(feed).collect()}
    assert got[1] == (None, 5, None)
    assert got[2][0] == "bad_value" and got[3][0] == "bad_value"
    assert got[4][0] == "bad_value" and got[5][0] == "bad_value" and got[6][0] == "bad_value"
    assert got[7][0] == "unparsable" and got[8][0] == "unparsable"
    assert got[9][0] == "missing_field"
    assert got[10] == (None, 77, 0)
    assert [r.feed_offset for r in V.check_rating(V.read_reviews_json(feed)).collect()] == [10]


def test_trailing_text_after_the_object_is_unparsable(spark):
    # Made-up bodies: one object followed by a second object, by junk, and a bare JSON null.
    good = ('{"review_id": "REV-1", "review_date": "2024-02-01", "customer_business_key": 5, '
            '"product_business_key": 6, "rating": 3, "review_text": "ok", "sentiment_score": 0.5}')
    bodies = {1: good, 2: good + " " + good, 3: good + " trailing", 4: "null", 5: "", 6: "  " + good + "\n"}
    feed = spark.createDataFrame([(k, "f", None, b) for k, b in bodies.items()],
                                 "feed_offset long, file_name string, received_at timestamp_ntz, body string")
    got = {r.feed_offset: r.reason for r in V.classify_reviews(feed).collect()}
    assert got == {1: None, 2: "unparsable", 3: "unparsable", 4: "unparsable", 5: "unparsable", 6: None}


def test_written_review_table_upserts_idempotently(spark, odd, scratch):
    from pyspark.sql import functions as F

    from tillhouse.sources.store import TableStore
    store = TableStore(spark, f"{scratch}/reviews")
    feed = spark.read.parquet(f"{odd}/review_feed.parquet")
    first = feed.filter(F.col("feed_offset") % 2 == 0)
    second = feed.filter(F.col("feed_offset") % 2 == 1)
    V.upsert_reviews_into(store, second)
    V.upsert_reviews_into(store, first)
    V.upsert_reviews_into(store, first)
    got = sorted(map(repr, (tuple(r) for r in store.read("stg_reviews_upserted").collect())))
    want = sorted(map(repr, (tuple(r) for r in V.upsert_stg_reviews(feed).collect())))
    assert got == want
    assert store.read("stg_reviews_upserted_quarantine").count() == 2 * first.transform(
        V.quarantine_review_feed).count() + second.transform(V.quarantine_review_feed).count()
