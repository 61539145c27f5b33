"""Rejecting documents whose statistics are outliers for their language and source.

Every document is a vector of statistics of its whole text.  For each language
and source, the minimum-covariance-determinant method finds the three quarters
of the documents that lie closest together, so that junk can't stretch the
estimate it is judged by, and documents far from them by Mahalanobis distance
are rejected.  Everything runs as DataFrame expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import table, written

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

#: Statistics in the vector, and the smallest standard deviation that each is given: shares of characters or
#: words are square roots, and a statistic that hardly varies among good texts must not reject for a trifle.
VECTOR = {"word_length": 0.12, "symbols": 0.03, "capitals": 0.05, "repeats": 0.1, "equal_lines": 0.05}
PRIOR_WORDS = 50  # so many words of the group's average are added to a text, since short texts vary more
CORE = 0.75
TURNS = 4
LEAST_ROWS = 200  # a smaller group is judged with its whole language, or with all documents
CUT = 40.0
MEDIAN = 4.35  # of the chi-squared distribution with one degree of freedom per statistic


def _let(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first occurrence included."""
    def covered(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), lambda i: F.struct(
            F.concat_ws(" ", *(F.get(words, i + k) for k in range(REPEAT_WINDOW))).alias("w"), i.alias("i")))
        return _let(F.array_sort(windows), lambda s: F.aggregate(
            F.array_sort(F.filter(
                F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (
                    F.coalesce(x["w"] == F.get(s, k - 1)["w"], F.lit(False))
                    | F.coalesce(x["w"] == F.get(s, k + 1)["w"], F.lit(False))).alias("again"))),
                lambda x: x["again"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, x: F.struct((a["n"] + REPEAT_WINDOW - F.greatest(a["end"] - x["i"], F.lit(0))).alias("n"),
                                  (x["i"] + REPEAT_WINDOW).alias("end")),
            lambda a: a["n"]))

    # Most texts repeat no window; hashes show that without sorting.
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WINDOW))))
    repeats = F.size(F.array_distinct(hashes)) < F.size(words) - REPEAT_WINDOW + 1
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).when(repeats, covered(words)).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return docs.select(
        "doc_id", "lang", "source",
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                       F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                       _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    ).select("doc_id", "lang", "source", "w.*", "n_symbols", "n_dup_lines", "n_capitals")


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _with_groups(counts: DataFrame) -> DataFrame:
    """Add the group each document is judged with, and that group's average word.

    Where a language, or the whole corpus, stands in for small groups, all its
    other sound documents are added to that group once more, with ``judged`` false:
    they count for its estimates only.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_repeat_words", "n_dup_lines"]
    sound = counts.where(~F.col("base_failed"))
    fine = (counts.select("language", "site").distinct()
            .join(sound.groupBy("language", "site").agg(F.count(F.lit(1)).alias("n")), ["language", "site"], "left"))
    coarse = fine.groupBy("language").agg(F.sum("n").alias("n_language"))
    whole, everything = F.to_json(F.array("language")), F.lit("[]")
    group = (F.when(F.col("n") >= LEAST_ROWS, F.to_json(F.array("language", "site")))
             .when(F.col("n_language") >= LEAST_ROWS, whole).otherwise(everything))
    fine = written(fine.join(coarse, "language").select("language", "site", group.alias("own")), "groups")
    stand_in = fine.groupBy("language").agg(F.max(F.col("own") == whole).alias("by_language"))
    last = fine.agg(F.coalesce(F.max(F.col("own") == everything), F.lit(False)).alias("by_corpus"))
    places = fine.join(stand_in, "language").crossJoin(F.broadcast(last))

    def also(name: Column, used: str) -> Column:
        return F.when(F.col(used) & ~F.col("base_failed") & (F.col("own") != name), name)

    groups = F.array_compact(F.array("own", also(whole, "by_language"), also(everything, "by_corpus")))
    grouped = (counts.join(places, ["language", "site"]).withColumn("group", F.explode(groups))
               .withColumn("judged", F.col("group") == F.col("own")).drop("own", "by_language", "by_corpus"))
    averages = written(grouped.where(~F.col("base_failed")).groupBy("group")
                       .agg(*((F.sum(c) / F.sum("n_words")).alias(f"average_{c}") for c in names[1:])), "averages")
    return grouped.join(averages, "group", "left")


def _vector() -> list[Column]:
    """The statistics of VECTOR, each drawn towards the group's average."""
    def total(name: str) -> Column:
        return F.col(name) + PRIOR_WORDS * F.coalesce(f"average_{name}", F.lit(0.0))

    words = F.col("n_words") + F.lit(float(PRIOR_WORDS))
    chars = F.greatest(total("word_chars"), F.lit(1.0))
    return [total("word_chars") / words, F.sqrt(total("n_symbols") / chars), F.sqrt(total("n_capitals") / chars),
            F.sqrt(total("n_repeat_words") / words), F.sqrt(total("n_dup_lines") / words)]


def _settled(df: DataFrame) -> DataFrame:
    """The same rows; later expressions refer to the columns' values, not to copies of their formulas."""
    return df.select(F.explode(F.array(F.struct(*df.columns))).alias("v")).select("v.*")


def _whitened(estimates: DataFrame, keys: list[str]) -> DataFrame:
    """From means m_i and covariances c_i_j to the factors w_i_j that turn a vector into independent parts.

    The factors are the inverse of the covariance's Cholesky root; ``spread`` is
    the logarithm of its determinant.
    """
    d, floors = len(VECTOR), list(VECTOR.values())
    df = estimates
    for i in range(d):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            root = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 100))) if i == j else rest / F.col(f"l_{j}_{j}")
            df = df.withColumn(f"l_{i}_{j}", root)
        df = _settled(df)
    for i in range(d):
        for j in range(i + 1):
            part = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                part = part - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            df = df.withColumn(f"w_{i}_{j}", part / F.col(f"l_{i}_{i}"))
        df = _settled(df)
    spread = 2 * sum((F.log(f"l_{i}_{i}") for i in range(d)), F.lit(0.0))
    return df.select(*keys, spread.alias("spread"), *(f"m_{i}" for i in range(d)),
                     *(f"w_{i}_{j}" for i in range(d) for j in range(i + 1)))


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's vector from the estimate beside it."""
    parts = [sum((F.col(f"w_{i}_{j}") * (F.col(f"x_{j}") - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0))
             for i in range(len(VECTOR))]
    return sum((p * p for p in parts), F.lit(0.0))


def fit_core(vectors: DataFrame) -> DataFrame:
    """Centre and whitening factors per group of (group, x_0, x_1, ...), by minimum covariance determinant.

    Two starts, one from the medians and quartiles and one from all rows, are
    improved in turns: the nearest three quarters of the rows give the next
    estimate, whose determinant never grows.  The start that ends with the smaller
    determinant stays.  Only one row per group and start passes between turns.
    """
    d, keys = len(VECTOR), ["group", "start"]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    moments = [*(F.avg(f"x_{i}").alias(f"m_{i}") for i in range(d)),
               *(F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i, j in pairs)]
    quartiles = vectors.groupBy("group").agg(*(F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000).alias(f"q_{i}")
                                               for i in range(d)))
    middle = quartiles.select("group", F.lit(0).alias("start"), *(F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(d)), *(
        (F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, 2) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, j in pairs))
    everything = vectors.groupBy("group").agg(F.lit(1).alias("start"), *moments)
    estimate = written(_whitened(middle.unionByName(everything), keys), "core")
    for _ in range(TURNS):
        placed = vectors.join(estimate, "group").select(*keys, *(f"x_{i}" for i in range(d)), _distance().alias("distance"))
        reach = placed.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
        core = placed.join(reach, keys).where("distance <= reach").groupBy(*keys).agg(*moments)
        estimate = written(_whitened(core, keys), "core")
    best = estimate.groupBy("group").agg(F.min_by("start", F.struct("spread", "start")).alias("start"))
    return estimate.join(best, keys).drop("start", "spread")


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its counts, base_failed, distance and kept.

    A document fails the base rules with fewer than 10 words, or with over a
    fifth of them in repeated five-word windows; it is kept if it passes them and
    its squared distance is at most ``CUT``.  A null language or source is taken
    as a language or source of its own.  Columns other than doc_id, text, lang
    and source are ignored.
    """
    counts = text_counts(docs).withColumn("base_failed", _base_failed())
    named = counts.withColumn("language", F.coalesce("lang", F.lit(""))).withColumn("site", F.coalesce("source", F.lit("")))
    counts = written(named, "text-counts")
    vectors = written(_with_groups(counts).select(
        "group", "judged", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        *(x.alias(f"x_{i}") for i, x in enumerate(_vector()))), "vectors")
    sound = vectors.where(~F.col("base_failed"))
    core = fit_core(sound)
    middle = sound.join(core, "group").groupBy("group").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("middle"))
    judged = vectors.where("judged").join(core.join(middle, "group"), "group", "left").withColumn(
        "distance", _distance() / F.greatest(F.col("middle") / MEDIAN, F.lit(1.0)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.col("distance") <= CUT)).alias("kept"), "distance")


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_documents(table(spark, sf_dir, "documents"))
