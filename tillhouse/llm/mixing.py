"""Mixing a corpus to target weights per domain, where documents belong to domains only softly.

A classifier learned from a labelled table gives each document its chances of
belonging to each domain.  A document's rate says how often it enters the mix;
the rates are the nonnegative least-squares solution that brings each domain's
expected tokens to its target, found by projected gradient steps over all
documents.  Everything runs as DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.outliers import SPACE
from tillhouse.llm.tables import table, written

MAX_LABELLED, MAX_WORDS = 20_000, 5_000
LEAST_LABELLED = 50  # so many documents are learned from in each domain that has them, however many domains there are
FLATTEN = 0.7


def _words(text: str = "text") -> Column:
    return F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))), "[ \t-\r]+")


def fit_domains(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED,
                max_words: int = MAX_WORDS) -> tuple[dict[str, float], DataFrame]:
    """Learn a naive Bayes classifier from ``labelled`` (doc_id, domain): domain shares, and evidence per word.

    Shares are counted over all labelled documents.  Words are learned from about
    ``max_labelled`` of them, chosen by hashes of their ids: each domain gives an equal
    part, or all it has.  The ``max_words`` words that are most frequent
    on average over the domains are used, so small domains keep theirs.
    A word's evidence is the log of its frequency in each domain against its
    frequency overall.  Rows without id or domain are left out.
    """
    present = written(labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain")
                      .join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    # One row per domain of the labelled table.
    sizes = {r["domain"]: r["count"] for r in present.groupBy("domain").count().orderBy("domain").collect()}
    if not sizes:
        return {}, written(docs.sparkSession.createDataFrame([], "word string"), "word-evidence")
    part, left = 0.0, max_labelled
    for k, n in enumerate(sorted(sizes.values())):
        part = max(left / (len(sizes) - k), LEAST_LABELLED)
        left -= min(n, part)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) / 2 ** 30
    chances = present.groupBy("domain").agg((F.lit(float(part)) / F.count(F.lit(1))).alias("chance"))
    sample = present.join(F.broadcast(chances), "domain").where(draw < F.col("chance")).select("doc_id", "domain")
    known = written(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", "text"), "labelled")
    counts = written(known.select("domain", F.explode(_words()).alias("word")).where("word <> ''").groupBy("word")
                     .agg(F.count(F.lit(1)).alias("n"),
                          *(F.count_if(F.col("domain") == d).alias(f"n_{k}") for k, d in enumerate(sizes))), "all-word-counts")
    spoken = counts.agg(*(F.sum(f"n_{k}") for k in range(len(sizes)))).first()
    frequency = sum((F.col(f"n_{k}") / float(t or 1) for k, t in enumerate(spoken)), F.lit(0.0))
    counts = written(counts.orderBy(frequency.desc(), "word").limit(max_words), "word-counts")
    totals = counts.agg(*(F.sum(c) for c in counts.columns[1:])).first()
    everything = float(totals[0] or 1)
    # Counts are smoothed by one word that is spread over the domains as all words are.
    evidence = [F.log((F.col(f"n_{k}") + (totals[k + 1] or 0.5) / everything) / float(totals[k + 1] or 0.5))
                - F.log((F.col("n") + 1) / everything) for k in range(len(sizes))]
    weights = counts.select("word", *(e.alias(f"e_{k}") for k, e in enumerate(evidence)))
    return {d: n / sum(sizes.values()) for d, n in sizes.items()}, written(weights, "word-evidence")


def memberships(docs: DataFrame, shares: dict[str, float], evidence: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, p_0, p_1, ...): every document's words and its chance of belonging to each domain.

    Texts are read whole; one without words gets the shares.  The evidence table is
    bounded by the classifier's vocabulary and broadcast; each task adds up
    its documents' evidence before anything is shuffled.
    """
    words = docs.select("doc_id", F.explode(_words()).alias("word"))
    added = words.join(F.broadcast(evidence), "word", "left").groupBy("doc_id").agg(
        F.count_if(F.col("word") != "").alias("n_tokens"), *(F.sum(f"e_{k}").alias(f"e_{k}") for k in range(len(shares))))
    scores = [F.coalesce(f"e_{k}", F.lit(0.0)) + F.log(F.lit(s)) for k, s in enumerate(shares.values())]
    top = F.greatest(*scores) if len(scores) > 1 else F.lit(0.0)
    scaled = added.select("doc_id", "n_tokens", *(F.exp(s - top).alias(f"s_{k}") for k, s in enumerate(scores)))
    total = sum((F.col(f"s_{k}") for k in range(len(shares))), F.lit(0.0))
    return scaled.select("doc_id", "n_tokens", *((F.col(f"s_{k}") / total).alias(f"p_{k}") for k in range(len(shares))))


def _totals(members: DataFrame, rate: Column, n: int) -> list[float]:
    """Expected tokens per domain at the given rates."""
    return [float(x or 0) for x in members.agg(*(F.sum(F.col("n_tokens") * rate * F.col(f"p_{k}")) for k in range(n))).first()]


def flattened_targets(totals: list[float], flatten: float = FLATTEN) -> list[float]:
    """Target tokens that lift small domains: shares to the power ``flatten``, in the smallest mix that repeats documents but drops none."""
    powered = [t ** flatten for t in totals]
    weights = [p / sum(powered) for p in powered] if sum(powered) else powered
    size = max((t / w for t, w in zip(totals, weights) if w), default=0.0)
    return [w * size for w in weights]


def fit_rates(members: DataFrame, domains: int, weights: list[float] | None = None, tolerance: float = 1e-5,
              max_steps: int = 100) -> DataFrame:
    """Add ``rate``: nonnegative, and such that expected domain tokens match the targets as well as they can.

    ``weights`` are the target shares of a mix as large as the corpus; without
    them the targets are ``flattened_targets``.  Each domain's squared miss is
    divided by its tokens, which makes steps of length one converge; a step
    needs one pass of sums over the documents.
    """
    if not domains:
        return members.withColumn("rate", F.lit(1.0))
    start = _totals(members, F.lit(1.0), domains)
    whole = sum(start)
    targets = [w * whole / sum(weights) for w in weights] if weights else flattened_targets(start)
    rate, totals, members = F.lit(1.0), start, members.withColumn("rate", F.lit(1.0))
    for step in range(1, max_steps + 1):
        pull = [(t - goal) / size if size else 0.0 for t, goal, size in zip(totals, targets, start)]
        if max(map(abs, (t - goal for t, goal in zip(totals, targets))), default=0.0) <= tolerance * whole:
            break
        change = sum((F.col(f"p_{k}") * p for k, p in enumerate(pull)), F.lit(0.0))
        members = members.withColumn("rate", F.greatest(F.col("rate") - change, F.lit(0.0)))
        if step % 10 == 0:
            members = written(members, "rates")
        before, totals = totals, _totals(members, F.col("rate"), domains)
        if max(abs(a - b) for a, b in zip(before, totals)) <= tolerance * whole / 100:
            break  # the targets can't be reached more closely
    return members


def mix_documents(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """doc_id, n_tokens, domains (map of chances), rate and copies for every doc_id of ``docs``.

    ``labelled`` has doc_id and domain.  ``weights`` are target shares by domain;
    domains left out get none, and one without labelled documents is refused.  ``copies`` is the rate rounded up or down
    by a hash of the id, so that copies add up to the rates.  Without labelled rows
    every document has rate 1.  Tokens are white-space words.  Rows that
    repeat a doc_id are taken together.
    """
    shares, evidence = fit_domains(docs, labelled)
    if shares and (unknown := sorted(d for d, w in (weights or {}).items() if w and d not in shares)):
        raise ValueError(f"no labelled documents for the target domains {unknown}")
    members = written(memberships(docs, shares, evidence), "memberships")
    rated = fit_rates(members, len(shares), [weights.get(d, 0.0) for d in shares] if weights else None)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 20)) / 2 ** 20
    domains = F.map_from_arrays(F.array(*map(F.lit, shares)).cast("array<string>"),
                                F.array(*(F.col(f"p_{k}") for k in range(len(shares)))).cast("array<double>"))
    return rated.select("doc_id", "n_tokens", domains.alias("domains"), "rate",
                        F.floor(F.round("rate", 3) + draw).cast("int").alias("copies"))


def language_domains(docs: DataFrame) -> DataFrame:
    """The labelled table of the language domains: the documents whose language is given."""
    return docs.where("lang is not null").select("doc_id", F.col("lang").alias("domain"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that lift the smaller languages, for all documents."""
    docs = table(spark, sf_dir, "documents")
    return mix_documents(docs, language_domains(docs))
