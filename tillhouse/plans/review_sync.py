"""A review fact that follows its feed: revisions replace a review, removals delete it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR_END, CALENDAR_START, date_key_of
from tillhouse.operators import checks
from tillhouse.operators.dedupe import first_per_group
from tillhouse.operators.lookup import lookup
from tillhouse.plans.facts import with_business_keys
from tillhouse.sources.reviews import UPSERT_COLUMNS
from tillhouse.sources.store import TableStore

SYNCED_COLUMNS = ["review_id", "feed_offset", "date_key", "customer_business_key", "product_business_key", "rating",
                  "review_text", "sentiment_score", "received_at"]


def latest_events(events: DataFrame) -> DataFrame:
    """The event that decides each review: the latest, a removal before messages, then the largest offset.

    This is a maximum per review, so events may be merged in any batches, and more than once.
    """
    return first_per_group(events, ["review_id"], [F.desc("received_at"), F.desc("removed"), F.desc_nulls_last("feed_offset")])


def sync_fact_reviews(store: TableStore, messages: DataFrame, removals: DataFrame) -> DataFrame:
    """Apply a batch of review messages and removals to the written review fact.

    ``messages`` are parsed reviews with their arrival (those without a review_id are left out),
    ``removals`` name a review_id and when they were received.  The deciding event of every
    review is kept in ``review_events``, removals too, so a late, older message can't bring a
    review back.  A review whose deciding message has no calendar day or an unknown key is
    absent from the fact; one with a rating outside 1 to 5 goes to the quarantine.  Applying a
    batch again changes nothing.  The store holds the calendar, customer and product dimensions.
    """
    events = (messages.where("review_id is not null").select(*UPSERT_COLUMNS).withColumn("removed", F.lit(False))
              .unionByName(removals.where("review_id is not null").select("review_id", "received_at").withColumn("removed", F.lit(True)),
                           allowMissingColumns=True))
    if store.holds("review_events"):
        events = events.unionByName(store.read("review_events"))
    step = f"reviews-{uuid.uuid4().hex[:12]}"
    decided = store.stage(step, {"review_events": latest_events(events)})

    dims = {name: store.read(f"dim_{name}") for name in ("customer", "product")}
    rows = (decided.read("review_events").where(~F.col("removed") & F.col("review_date").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
            .withColumn("date_key", date_key_of("review_date")))
    for name, dim in dims.items():
        rows = lookup(rows, dim.where("is_current").select(f"{name}_business_key", f"{name}_key"), f"{name}_business_key")
    rows = rows.select(*[c.replace("business_", "") for c in SYNCED_COLUMNS])
    good = F.col("rating").isNull() | F.col("rating").between(1, 5)
    loaded = store.stage(step, {"fact_reviews_synced": rows.where(good), "quarantine_review_ratings": rows.where(~good)})
    fact = loaded.read("fact_reviews_synced")
    checks.require_all_empty({"one row per review": checks.duplicate_keys(fact, "review_id"),
                              "calendar": checks.orphan_references(fact, "date_key", store.read("dim_date"), "date_key")})
    store.commit(decided)
    store.commit(loaded)
    return with_business_keys(store.read("fact_reviews_synced"), dims).select(*SYNCED_COLUMNS)
