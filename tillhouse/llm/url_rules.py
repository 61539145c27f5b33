"""Allowing or blocking pages by their URLs, with rules indexed by their rarest literal token.

Every rule is a regular expression plus the literal tokens that any URL it fits
must hold.  A rule is filed under the one of its tokens that fewest URLs hold;
a URL's own tokens then fetch the few rules that can fit, and only those run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import table

TOKEN = r"[A-Za-z0-9]+"
URL = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """``name`` is reported where the rule decides; ``pattern`` must match the start of host + path."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0  # among the rules that fit, the highest decides


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains, and the paths that start as given: ``example.org/en/``.

    Of several that fit, the longest decides.  The last piece of the path may
    go on in the URL, so it is no token to look for.
    """
    host, slash, path = site.partition("/")
    tokens = re.findall(TOKEN, host) + re.findall(rf"{TOKEN}(?![A-Za-z0-9]|$)", path)
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(tokens), len(site))


def word_rule(verdict: str, *words: str) -> Rule:
    """A rule for hosts with the words joined by hyphens in a label; it decides where no site rule fits."""
    return Rule(None, verdict, rf"(?:[^/]*[.-])?{'-'.join(map(re.escape, words))}(?=[./-]|$)", words, -1)


SITE_RULES = (site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
              site_rule("allow", "com/fr/"), site_rule("block", "com/de/"))

#: Words in host names that mark advertising, gambling, adult and spam sites.
UNWANTED = (word_rule("block", "ads"), word_rule("block", "adult"), word_rule("block", "casino"),
            word_rule("block", "cheap", "pills"), word_rule("block", "free", "bets"), word_rule("block", "spam"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty where the URL is null or has no ``://``."""
    found = URL.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def token_counts(urls: DataFrame, wanted: set[str], url: str = "url") -> dict[str, int]:
    """How many URLs hold each wanted token; at most one row per wanted token reaches the driver."""
    tokens = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({TOKEN})")))).alias("t"))
    return {r["t"]: r["count"] for r in tokens.where(F.col("t").isin(sorted(wanted))).groupBy("t").count().collect()}


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (*SITE_RULES, *UNWANTED), default: str = "allow",
               url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``, replacing columns of these names.

    ``rule`` names the site rule that decides, or is null where a word rule or
    ``default`` does.  Null URLs and URLs without ``://`` have an empty host and
    path and get the default.  The rules are held in each task's memory.
    """
    counts = token_counts(pages, {t.lower() for r in rules for t in r.tokens}, url) if rules else {}
    index: dict[str, list[int]] = {}
    for n, rule in enumerate(rules):
        index.setdefault(min((t.lower() for t in rule.tokens), key=lambda t: (counts.get(t, 0), t), default=""), []).append(n)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        patterns = [re.compile(r.pattern, re.DOTALL) for r in rules]
        token = re.compile(TOKEN)
        for urls in batches:
            out = []
            for value in urls:
                host, path = split_url(value)
                best = None
                if host or path:
                    candidates = {n for t in ("", *token.findall((host + path).lower())) for n in index.get(t, ())}
                    fits = [rules[n] for n in sorted(candidates) if patterns[n].match(host + path)]
                    best = max(fits, key=lambda r: r.rank, default=None)
                out.append((host, path, best and best.name, best.verdict if best else default))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept, judged(F.col(url)).alias("_judged")).select(*kept, "_judged.*")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(table(spark, sf_dir, "pages").select("page_id", "url")).drop("url")
