from tillhouse.llm.url_rules import SITE_RULES, UNWANTED, judge_urls, split_url

CASES = {  # made-up addresses: host, path, rule, verdict
    None: ("", "", None, "allow"), "": ("", "", None, "allow"), "example.org/es/": ("", "", None, "allow"),
    "http://WWW.Example.ORG/es/A?b": ("www.example.org", "/es/A", "example.org/es/", "block"),
    "http://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.org": ("a.org", "", None, "allow"), "http://b.com/de/x": ("b.com", "/de/x", "com/de/", "block"),
    "http://m.cheap-pills.net/x": ("m.cheap-pills.net", "/x", None, "block"),
    "http://uploads.net/x": ("uploads.net", "/x", None, "allow"),
}


def test_verdicts_equal_those_of_trying_every_rule(spark):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(CASES)], "page_id long, url string, host string")
    got = [tuple(r)[2:] for r in judge_urls(df).orderBy("page_id").collect()]
    assert got == list(CASES.values())
    import re
    for url, (*_, verdict) in CASES.items():
        place = "".join(split_url(url))
        fits = [r for r in (*SITE_RULES, *UNWANTED) if place and re.match(r.pattern, place, re.DOTALL)]
        assert verdict == (max(fits, key=lambda r: r.rank).verdict if fits else "allow")
    assert judge_urls(df.limit(0)).count() == 0
