"""Conversations as one training text each, with a mask for the assistant's words.

Grammar of a formatted conversation (texts are escaped where needed)::

    conversation = turn*
    turn         = "[INST]" text "[/INST]"                      user
                 | text "</s>"                                  assistant
                 | "[ROLE]" role "[TEXT]" text "[/ROLE]"        any other role

A text may itself hold such control strings.  Escaping puts one more backslash
behind the first character of every control string (``[INST]`` becomes
``[\\INST]``, ``[\\INST]`` becomes ``[\\\\INST]``), and reading takes one away, so it
is reversible for every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?ROLE\]|TEXT\]|/s>)")
ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/?ROLE\]|TEXT\]|/s>)")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[Turn], escaped: list[bool]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for (role, text), guard in zip(turns, escaped, strict=True):
        if guard:
            role, text = (role if role in ("user", "assistant") else escape(role)), escape(text)
        if role == "user":
            part = f"[INST]{text}[/INST]"
        elif role == "assistant":
            part = f"{text}</s>"
            spans.append((at, at + len(text)))
        else:
            part = f"[ROLE]{role}[TEXT]{text}[/ROLE]"
        parts.append(part)
        at += len(part)
    return "".join(parts), spans


def parse(formatted: str) -> list[Turn]:
    """Read the turns back; raises ValueError where the text doesn't follow the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("[INST]", at):
            end = formatted.index("[/INST]", at)
            turns.append(("user", unescape(formatted[at + 6:end])))
            at = end + 7
        elif formatted.startswith("[ROLE]", at):
            middle = formatted.index("[TEXT]", at)
            end = formatted.index("[/ROLE]", middle)
            turns.append((unescape(formatted[at + 6:middle]), unescape(formatted[middle + 6:end])))
            at = end + 7
        else:
            end = formatted.index("</s>", at)
            turns.append(("assistant", unescape(formatted[at:end])))
            at = end + 4
    return turns


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]], int]:
    """Render, read back and compare, escaping conflicting turns until both are identical.

    Returns the text, the assistant spans and the number of escaped turns.
    """
    escaped = [False] * len(turns)
    while True:
        formatted, spans = render(turns, escaped)
        try:
            back = parse(formatted)
        except ValueError:
            back = []
        if back == turns:
            return formatted, spans, sum(escaped)
        conflicts = [not done and bool(CONTROL.search(f"{role}\n{text}"))
                     for done, (role, text) in zip(escaped, turns, strict=True)]
        if not any(conflicts):
            raise ValueError("the turns can't be told apart even when escaped")
        # A text that changed on its own is guarded first; one that only upset its neighbours comes next.
        alone = [c and not _survives(t) for c, t in zip(conflicts, turns, strict=True)]
        escaped = [e or c for e, c in zip(escaped, alone if any(alone) else conflicts, strict=True)]


def _survives(turn: Turn) -> bool:
    try:
        return parse(render([turn], [False])[0]) == [turn]
    except ValueError:
        return False


FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>, n_escaped long"


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation of ``turns`` (conv_id, turn, role, text).

    Turns follow ``turn``; ties and repeated rows all stay, in the order of role
    and text.  A null role or text counts as empty, a null ``turn`` comes first,
    and rows without ``conv_id`` form one conversation.  Other columns are
    ignored.  A conversation is one training example, so it is held in one row.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, listed in zip(batch["conv_id"], batch["turns"], strict=True):
                text, spans, n = format_turns([(t["role"], t["text"]) for t in listed.as_py()])
                out.append({"conv_id": conv_id.as_py(), "formatted": text, "n_escaped": n,
                            "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            yield pa.RecordBatch.from_pylist(out, schema=_FORMATTED_ARROW)

    return gathered.mapInArrow(formatted, FORMATTED)


_FORMATTED_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("n_escaped", pa.int64())])

_DIGEST_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_escaped", pa.int64())])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and report what they hold.

    turns_sha256 covers role, newline, text, newline of every turn; loss_chars
    and loss_sha256 cover the unescaped text under the loss mask.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss_spans"])
                out.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                    "loss_chars": len(loss), "loss_sha256": _sha256(loss),
                    "formatted_chars": len(text), "n_escaped": row["n_escaped"]})
            yield pa.RecordBatch.from_pylist(out, schema=_DIGEST_ARROW)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, n_escaped long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
