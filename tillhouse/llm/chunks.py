"""Encoding texts through their distinct space-free chunks, which repeat far more than texts do."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# str.split() also splits at these four control characters, which tokenizers count as symbols.
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
_NO_SPACE = re.compile("[^ \t-\r]+")


def split_chunks(text: str) -> list[str]:
    """The maximal runs of a text without white space."""
    return _NO_SPACE.findall(text) if _SEPARATOR_CONTROLS.search(text) else text.split()


class Known:
    """Results that ``make`` has given for distinct strings; past ``limit`` of them it starts afresh.

    ``make`` maps a sorted list of strings to one result each.
    """

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]], limit: int = 250_000):
        self.make, self.limit, self.results = make, limit, {}

    def of(self, wanted: set[str]) -> dict[str, bytes]:
        """A mapping that holds at least the wanted strings."""
        new = wanted.difference(self.results)
        if len(self.results) + len(new) > self.limit:
            self.results, new = {}, wanted
        new = sorted(new)
        self.results.update(zip(new, self.make(new), strict=True))
        return self.results


class ChunkEncoder:
    """Encodes whole texts by looking up each chunk's bytes, which ``encode`` makes once per distinct chunk."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 250_000):
        self.known = Known(encode, limit)

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [split_chunks(t) for t in texts]
        coded = self.known.of(set().union(*split)).__getitem__
        return [b"".join(map(coded, chunks)) for chunks in split]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                chars: int = 8_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of at most about ``chars`` characters, null texts as empty."""
    for batch in batches:
        start, texts, size = 0, [], 0
        for i, value in enumerate(batch[column]):
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield batch.slice(start, len(texts)), texts
                start, texts, size = i + 1, [], 0
        if texts:
            yield batch.slice(start, len(texts)), texts
