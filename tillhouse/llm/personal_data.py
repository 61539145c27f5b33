"""Finding personal data by rules, and more of it by the words around what the rules found.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers.
Personal data that no rule describes, such as a phone number without its country
code, is found by bootstrapping: what the rules found teaches in which wording
each kind usually stands, and whatever else of a fitting form stands mostly
in such wordings is taken for personal data too.  It then teaches further wordings,
until nothing new turns up.  Wordings and finds are the two sides of a graph
whose edges are scored by joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import table, written

#: Each kind's pattern.  Possessive repeats need no stack, however long the match.  Where a match could begin anywhere
#: in a run of characters, only the run's start, or the end of the match before, is tried: a later start can't do better.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Whatever may be personal data by its form: grouped digits, or something at a host.
CANDIDATE = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
             r"|(?<![A-Za-z0-9+])\+?[0-9](?:[\x20().-]{0,2}[0-9])++")

LEAST_DIGITS, MOST_DIGITS = 7, 19
DOUBT = 3      # unknown finds that every wording is charged with, so that a few seeds prove nothing
TRUSTED = 0.7  # share of a kind among a wording's finds from which the wording tells the kind
MOSTLY = 0.5   # share of a find's places that must lie in trusted wordings

SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _sound(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return value.isNotNull()


def _matches(text: Column, pattern: str, sound: Callable[[Column], Column]) -> Column:
    """The sound ones among the leftmost matches, with their places in code points and the text next to them."""
    def walk(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        steps = F.zip_with(F.zip_with(gaps, found, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))),
                           F.slice(gaps, 2, F.size(gaps)), lambda s, g: F.struct(s["gap"].alias("gap"), s["value"].alias("value"), g.alias("next")))

        def step(done: Column, s: Column) -> Column:
            start = done["at"] + F.length(s["gap"])
            end = start + F.coalesce(F.length(s["value"]), F.lit(0))
            span = F.struct(start.alias("start"), end.alias("end"), s["value"].alias("value"),
                            F.substring(s["gap"], -40, 40).alias("before"), F.substring(s["next"], 1, 20).alias("after"))
            return F.struct(end.alias("at"), F.when(sound(s["value"]), F.concat(done["spans"], F.array(span)))
                            .otherwise(done["spans"]).alias("spans"))
        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step, lambda d: d["spans"])

    return F.when(text.rlike(pattern), _let(F.split(text, pattern, -1), walk)).otherwise(F.array().cast(SPANS))


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, the spans of each kind, and the candidates that no rule took, per document."""
    text = F.coalesce("text", F.lit(""))

    def candidate(value: Column) -> Column:
        return value.contains("@") | F.length(_digits(value)).between(LEAST_DIGITS, MOST_DIGITS)

    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                       *(_matches(text, pattern, lambda v, k=kind: _sound(k, v)).alias(kind) for kind, pattern in PATTERNS.items()),
                       _matches(text, CANDIDATE, candidate).alias("candidates"))


def _name(value: Column) -> Column:
    """What makes two finds the same: an address in small letters, a number's digits."""
    return F.when(value.contains("@"), F.lower(value)).otherwise(_digits(value))


def _wordings(span: Column) -> Column:
    """The wordings around a span: the word before it, the two words before it, the words on both sides."""
    before = F.split(F.btrim(F.lower(span["before"])), r"\s+")
    last, after = F.element_at(before, -1), F.regexp_extract(F.lower(span["after"]), r"^\W*(\w*)", 1)
    return F.array(last, F.concat_ws(" ", F.slice(before, -F.least(F.size(before), F.lit(2)), 2)), F.concat_ws(" _ ", last, after))


def learned_finds(scanned: DataFrame) -> DataFrame:
    """(name, kind) of the finds that bootstrapping adds to what the rules found.

    A wording is trusted for a kind if at least ``TRUSTED`` of the different finds in it are of
    that kind.  A find is new if at least ``MOSTLY`` of the places where it stands have a trusted
    wording for a kind that its form allows.  Copies of a text count once.
    Known finds only grow, so the turns end by themselves.
    """
    seeds = None
    for kind in PATTERNS:
        some = scanned.select(F.explode(F.transform(kind, lambda s: _name(s["value"]))).alias("name"), F.lit(kind).alias("kind"))
        seeds = some if seeds is None else seeds.union(some)
    known = written(seeds.distinct(), "known-finds")
    places = (scanned.select(F.explode("candidates").alias("s"))
              .select(_name(F.col("s.value")).alias("name"), _wordings(F.col("s")).alias("wordings")).distinct())
    edges = places.select("name", F.col("wordings")[2].alias("place"), F.explode("wordings").alias("wording")).distinct()
    # A wording with fewer finds than this can't be trusted, whatever they are.
    enough = int(TRUSTED * DOUBT / (1 - TRUSTED))
    counts = edges.groupBy("wording", "name").agg(F.lit(1)).groupBy("wording").agg(F.count(F.lit(1)).alias("finds")).where(F.col("finds") >= enough)
    edges = written(edges.join(counts, "wording"), "wordings")
    all_places = written(places.groupBy("name").agg(F.count(F.lit(1)).alias("places")), "places")

    fits = (F.when(F.col("name").contains("@"), F.col("kind") == "email")
            .otherwise(((F.col("kind") == "phone") & F.length("name").between(LEAST_DIGITS, 15))
                       | ((F.col("kind") == "card") & F.length("name").between(12, MOST_DIGITS))))
    learned = known.limit(0)
    while True:
        finds = edges.select("wording", "finds", "name").distinct().join(known, "name")
        trusted = (finds.groupBy("wording", "kind").agg((F.count(F.lit(1)) / (F.first("finds") + DOUBT)).alias("trust"))
                   .where(F.col("trust") >= TRUSTED).select("wording", "kind"))
        new = (edges.join(trusted, "wording").where(fits).select("name", "kind", "place").distinct()
               .groupBy("name", "kind").agg(F.count(F.lit(1)).alias("trusted")).join(all_places, "name")
               .where(F.col("trusted") >= MOSTLY * F.col("places")).select("name", "kind")
               .join(known.select("name"), "name", "left_anti"))
        new = written(new, "new-finds")
        if new.isEmpty():
            return learned
        learned, known = learned.union(new), known.union(new)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the spans that rules found, and those added by their wording.

    ``ruled`` and ``added`` are arrays of (kind, start, end), by kind and start, in code points
    with the end exclusive.  An added span never overlaps a ruled one.  Null texts count
    as empty; other columns are ignored.
    """
    scanned = written(scan(docs), "personal-data")
    order = {kind: i for i, kind in enumerate(PATTERNS)}

    def ruled(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(order[kind]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                                                    F.lit(kind).alias("kind")))

    rank = F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), F.col("kind"))
    added = (scanned.select("doc_id", "text_hash", F.explode("candidates").alias("s"))
             .withColumn("name", _name(F.col("s.value"))).join(learned_finds(scanned), "name")
             .select("doc_id", "text_hash", F.struct(rank.alias("rank"), F.col("s.start").alias("start"), F.col("s.end").alias("end"), "kind").alias("span"))
             .groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("more"))
             .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "more"))
    base = scanned.select("doc_id", "text_hash", F.concat(*(ruled(kind) for kind in PATTERNS)).alias("ruled"))
    apart = F.filter(F.coalesce("more", F.array()), lambda s: ~F.exists("ruled", lambda r: (r["start"] < s["end"]) & (s["start"] < r["end"])))
    return (base.join(added, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select("doc_id", "ruled", F.array_sort(apart).alias("added")))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of ruled spans of each kind, a digest of them, and all spans as text."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("ruled", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(docs).select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(listed(F.col("ruled")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("ruled", "added"))).alias("spans"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_report(table(spark, sf_dir, "documents"))
