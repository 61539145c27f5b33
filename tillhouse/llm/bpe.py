"""Byte-pair encoding by an automaton that is compiled from a tokenizer's merges.

The automaton reads token sequences and accepts exactly those that encoding can
produce.  It starts as one state that every symbol leads back to, and grows by
one gadget per merge (u, v), in the order of the merges:

* u now leads to a copy of its target state that lacks the arc v, since a v that
  follows u would have been merged;
* wherever u can be read, the merged token can be read too, and leads to where
  u and then v led before.

So each token has one target state, and copies differ from their originals by
single arcs.  Compiling therefore keeps, per merge, the arc it cuts and the
token it adds; a state's arcs follow from these when they are first used and
are then held in a transition table.  A word is encoded from left to right: at
each character ends one token that the automaton can read after the tokens
before it.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chunks import ChunkEncoder, Known, text_slices
from tillhouse.llm.tables import table

def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class MergeAutomaton:
    """Gadgets of all merges, and the transition table that they give."""

    TABLE_LIMIT = 4_000_000  # arcs held at a time; beyond, the table is filled afresh

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        self.ids = {t: i for t, i in vocab.items() if not word_end or not t.endswith(word_end)}
        self.end_ids = {t[: len(t) - len(word_end)]: i for t, i in vocab.items() if t.endswith(word_end)}
        self.size = max(vocab.values(), default=-1) + 1
        self.parts = [(-1, -1)] * self.size
        self.born = [-1] * self.size  # the merge that adds the token; symbols are there from the start
        self.cut: dict[tuple[int, int], int] = {}  # (u, v): the merge that cuts the arc v behind u
        self.table: dict[int, bool] = {}
        self.length = [0] * self.size
        for text, i in self.ids.items():
            self.length[i] = len(text)
        self.end_length = {i: len(text) for text, i in self.end_ids.items()}
        self.reach = self._longest_by_ending(self.ids)
        self.end_reach = self._longest_by_ending(self.end_ids)
        for number, (u, v) in enumerate(merges):
            merged = vocab[u + v]
            self.cut[vocab[u], vocab[v]] = number
            self.parts[merged], self.born[merged] = (vocab[u], vocab[v]), number

    @staticmethod
    def _longest_by_ending(texts: Iterable[str]) -> dict[str, int]:
        longest: dict[str, int] = {}
        for text in texts:
            longest[text[-3:]] = max(len(text), longest.get(text[-3:], 0))
        return longest

    def derive_arc(self, last: int, token: int) -> bool:
        """Whether the state behind ``last`` has an arc for ``token``, from the gadgets."""
        born, parts, cut = self.born, self.parts, self.cut
        now = len(cut)  # gadgets from this one on don't count
        while True:
            while born[token] >= now:
                token = parts[token][0]
            until = now - 1
            while True:
                # The arc stands for its left part from the merge on that adds its token.
                if cut.get((last, token), now) <= until:
                    return False
                if born[token] <= born[last]:
                    break
                until, token = born[token], parts[token][0]
            if born[last] < 0:
                return True
            now, last = born[last], parts[last][1]  # the state was copied from the right part's

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each word (in byte symbols); sorted words share the work on common beginnings."""
        length, end_length, before = self.length, self.end_length, ""
        last = [-1]  # the token that ends at each position of the word, taken as a beginning
        for word in words:
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del last[same + 1:]
            for i in range(len(last), len(word)):
                last.append(self._token_before(word, i, last, self.ids, self.reach))
            token = self._token_before(word, len(word), last, self.end_ids, self.end_reach)
            found, at = [token], len(word) - end_length[token]
            while at:
                found.append(last[at])
                at -= length[last[at]]
            found.reverse()
            yield found
            before = word

    def _token_before(self, word: str, end: int, last: list[int], ids: dict[str, int], reach: dict[str, int]) -> int:
        """The one token that ends at ``end`` and can be read after the tokens before it."""
        table, size = self.table, self.size
        most = max(reach.get(word[max(0, end - 3):end], 0), 2)
        for start in range(max(0, end - most), end):
            token = ids.get(word[start:end])
            if token is None:
                continue
            if not start:
                return token
            arc = last[start] * size + token
            known = table.get(arc)
            if known is None:
                if len(table) >= self.TABLE_LIMIT:
                    table.clear()
                known = table[arc] = self.derive_arc(last[start], token)
            if known:
                return token
        raise ValueError(f"no token can end at character {end} of {word!r}")


class BpeTokenizer:
    """A tokenizer file (JSON) of the lower-casing, word-splitting BPE kind: text to ids and back."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.automaton = MergeAutomaton(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        labels = {i: t for t, i in [*model["vocab"].items(), *special.items()]}
        self.labels = np.array([labels.get(i, "") for i in range(max(labels) + 1)], dtype=object)
        self.decimals = np.array([str(i) for i in range(len(self.labels))], dtype=object)
        self.symbols = dict(enumerate(byte_symbols()))
        self.coded_words = Known(lambda words: (_packed(x) for x in self.automaton.encode_words(words)))
        self.encode = ChunkEncoder(self._encode_chunks)

    def _split(self, chunk: str) -> list[str | int]:
        """Byte-symbol words and special ids of a chunk."""
        parts = self.special_split.split(chunk) if self.special_split and "<" in chunk else [chunk]
        out: list[str | int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            # Lower-case by character: a sigma at a word's end stays the common one.
            part = "".join(map(str.lower, part)) if "Σ" in part else part.lower()
            out += [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.symbols)
                    for w in self.words.findall(part)]
        return out

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        split = [self._split(c) for c in chunks]
        coded = self.coded_words.of({w for parts in split for w in parts if isinstance(w, str)})
        return [coded[parts[0]] if len(parts) == 1 and isinstance(parts[0], str) else
                b"".join(coded[w] if isinstance(w, str) else _packed([w]) for w in parts) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(self.labels[ids].tolist())


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> BpeTokenizer:
    """One compiled tokenizer per Python worker, kept between tasks."""
    return BpeTokenizer(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_lists(batches: Iterable[pa.Array], encode: Callable[[list[str]], list[bytes]],
                chars: int = 1_000_000) -> Iterator[pa.Array]:
    """Token ids of each text, handed on after about ``chars`` characters, so that no worker holds those of a whole batch."""
    for _, texts in text_slices((pa.record_batch({"text": b}) for b in batches), chars=chars):
        coded = encode(texts)
        ends = np.cumsum([0, *(len(x) // 4 for x in coded)])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4"), pa.int32()))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, text: str = "text") -> DataFrame:
    """Replace the text column by ``token_ids`` (array of int), on every row; a null text has no tokens.

    Other columns stay as they are, whatever their names; an existing
    ``token_ids`` column is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from token_lists(batches, tokenizer(spec.value).encode)

    return docs.withColumn("token_ids", token_ids(F.col(text))).drop(text)


_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                      ("decoded_sha256", pa.string())])


def token_digests(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every whole text and report digests of both directions, one row per row of ``docs``.

    ids_sha256 is over the decimal ids joined by one space, decoded_sha256 over
    the decoded text.  Null and empty texts have no tokens.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(spec.value)
        for rows, texts in text_slices(batches):
            ids_digest, text_digest, counts = [], [], []
            for coded in known.encode(texts):
                ids = np.frombuffer(coded, "<u4")
                counts.append(len(ids))
                ids_digest.append(hashlib.sha256(" ".join(known.decimals[ids].tolist()).encode()).hexdigest())
                text_digest.append(hashlib.sha256(known.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digest), pa.array(text_digest)],
                schema=_DIGESTS)

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens and decoded text."""
    return token_digests(table(spark, sf_dir, "documents"))
