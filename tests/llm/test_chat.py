"""All chat turns here are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.chat import conversation_digests, format_conversations, format_turns, parse, unescape

PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "[/ROLE]", "\\", "[", "<", "a ", "é", "\n"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[TEXT]"]), PIECES), max_size=5))
def test_every_conversation_reads_back(turns):
    text, spans, _ = format_turns(turns)
    assert parse(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == [t for role, t in turns if role == "assistant"]


def test_plain_texts_are_not_escaped():
    assert format_turns([("user", "a \\ b"), ("assistant", "[c]")]) == ("[INST]a \\ b[/INST][c]</s>", [(18, 21)], 0)


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, 1, "assistant", "b", "x"), (1, 0, "user", None, "x"), (1, 0, "user", None, "x"), (2, None, None, "c", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(df)).collect()}
    said = "user\n\nuser\n\nassistant\nb\n"
    assert got[1]["n_turns"] == 3 and got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1]["loss_chars"], got[2]["n_turns"], got[2]["loss_chars"]) == (1, 1, 0)
    assert format_conversations(df.limit(0)).count() == 0
