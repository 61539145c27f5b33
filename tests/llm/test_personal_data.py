"""Personal data against plain regular expressions, and finds learned from their wording. All persons' data are made up."""

import hashlib
import random
import re

from tillhouse.llm.personal_data import personal_data_report

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def sound(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def ruled(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, rule in RULES.items()
            for m in re.finditer(rule, text or "") if sound(kind, m.group())]


def report(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    return {x["doc_id"]: x for x in personal_data_report(docs).collect()}


def test_rules_match_plain_expressions(spark):
    r = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", ".", "-", " ", " ", "+", "(", ")", "1", "23", "456", "4111 1111 1111 1111", "4111111111111111",
             "+1 (212) 555-0100", "10.0.0.255", "10.0.0.256", "007.1.2.3", "é", "😀", "\n", "word", "%", "4111-1111-1111-1112"]
    texts = ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", " ", "9" * 50_000, "1 " * 40_000, "a" * 50_000 + "@", "a.b@c.de%d@e.fr", "x@y.z" + ".w" * 30_000, "+" + "1" * 30_000]
    got = report(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = ruled(text)
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert [got[i][f"n_{kind}"] for kind in RULES] == [sum(x.startswith(kind) for x in want) for kind in RULES]
        assert set(want) <= set(got[i]["spans"].split(",")) | {""}


def test_wording_finds_numbers_without_a_country_code(spark):
    r = random.Random(1)
    number = lambda: f"{r.randint(200, 999)} 555 {r.randint(1000, 9999)}"
    texts = [f"{r.choice(['Please', 'Do', 'Or'])} call me at +1 {number()} today" for _ in range(40)]
    texts += [f"Order no. {number()} was sent" for _ in range(40)]
    hidden = number()
    texts += [f"Now call me at {hidden} thanks", f"My cell is {hidden} by day", "It holds 555 2368 110 items"]
    got = report(spark, texts)
    assert got[80]["spans"] == f"phone:15:{15 + len(hidden)}" and got[80]["n_phone"] == 0
    assert got[81]["spans"] == f"phone:11:{11 + len(hidden)}"
    assert not any(got[i]["spans"] for i in [*range(40, 80), 82])
    assert all(got[i]["spans"].count(",") == 0 and got[i]["n_phone"] == 1 for i in range(40))


def test_an_empty_table_gives_no_rows(spark):
    assert report(spark, []) == {}
