"""Conversation repair against a search through all edits, over made-up turns."""

import random
import re

from tillhouse.llm.conversation_repair import apply_edits, cheapest_edits, faults_of, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns, budget):
    """(cost, edits) of all repairs up to a cost, by trying each edit at each place."""
    open_, found = [(0, "", "", 0)], []
    while open_:
        cost, edits, roles, at = open_.pop()
        if at == len(turns) and SOUND.fullmatch(roles):
            found.append((cost, edits))
        steps = [("I", r, 3, 0) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append(("D", "", 4, 1))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps += [("K", role or "?", more, 1)] + [("R", r, 3 + more, 1) for r in "ua"]
        open_ += [(cost + c, edits + e, roles + r, at + step) for e, r, c, step in steps
                  if cost + c <= budget and re.fullmatch(r"s?(ua)*u?", roles + r)]
    return found


def test_cheapest_edits_match_a_full_search():
    r = random.Random(2)
    for _ in range(400):
        turns = [(r.choice(["s", "u", "u", "a", "a", "t", ""]), r.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(r.randint(0, 6))]
        cost, edits = cheapest_edits(turns)
        assert (cost, edits) == min(every_repair(turns, cost))


def test_long_conversations_are_repaired():
    said = [("user" if i % 2 else "assistant", f"Turn {i}.") for i in range(20_001)]
    cost, edits = cheapest_edits([(role[0], fault) for (role, _), fault in zip(said, faults_of(said))])
    assert (cost, len(edits)) == (3, 20_002)
    assert [role for role, _ in apply_edits(said, edits)] == ["user", "assistant"] * 10_001


def test_faults_and_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "user", "It breaks"),
            (2, None, None, None), (2, None, "assistant", " \n"), (3, 5, "user", "One. " * 50_000), (3, 6, "assistant", "Two!"),
            (None, 0, "user", "Nobody's.")]
    turns = spark.createDataFrame([(*x, "x") for x in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {x["conv_id"]: x.asDict(recursive=True) for x in repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3}
    first = got[1]
    assert [first[x] for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 0, 1, 1, 2, 10, "KKDR"]
    assert first["repaired"] == [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hello?"},
                                 {"role": "assistant", "text": "It breaks"}]
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["repaired"]) == (0, 2, "DD", [])
    assert (got[3]["cost"], got[3]["audit"]) == (0, "KK")

    report = {x["conv_id"]: x for x in repair_report(turns, turns.where("conv_id = 3")).collect()}
    assert set(report) == {1, 2, 3}
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (report[1]["cost"], report[1]["audit"], report[1]["repaired_sha256"]) == (0, "", empty)
    assert repair_report(turns.limit(0), turns.limit(0)).collect() == []
