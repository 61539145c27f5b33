"""Token files for training: flat unsigned integers plus 64-bit document offsets.

A folder of token files holds, for each range of document ids,

* ``part-N.tokens``: the ids of all documents, one after another, as little-endian
  unsigned integers of 16 bits where the vocabulary allows it, else 32;
* ``part-N.offsets``: where each document starts in it, and the end, as 64-bit integers;
* ``part-N.docs``: the document ids, as 64-bit integers.

Parts follow ascending document ids.  A part's base, the number of ids in all
earlier parts, is the prefix sum of the parts' sizes, so every task writes its
part alone and a document's global position is its part's base plus its offset.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.bpe import tokenizer_definition
from tillhouse.llm.chunks import ChunkEncoder, text_slices
from tillhouse.llm.tables import table, written
from tillhouse.session import fresh_work_dir

NO_ID = -(2 ** 63)  # stands for a null doc_id in the files
JOINED_CHUNKS = 300


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> tuple[ChunkEncoder, int]:
    """Texts to 32-bit ids by the tokenizers library, and the number of ids; kept between a worker's tasks.

    White space only separates words for these tokenizers, so each distinct
    chunk is encoded once, and many chunks go as one text.  The last token of
    each word is marked as such, so the number of words in a chunk, by the
    tokenizer's own pattern, shows where its ids end.  Where the numbers don't
    add up (special tokens, odd characters), each chunk goes alone.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition)
    model.no_truncation()
    model.no_padding()
    spec = json.loads(definition)
    word_end = spec["model"]["end_of_word_suffix"]
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    words = regex.compile(pattern)
    vocab = model.get_vocab()
    ends_word = np.zeros(max(vocab.values()) + 1, bool)
    ends_word[[i for token, i in vocab.items() if token.endswith(word_end)]] = True

    def encode(chunks: list[str]) -> Iterator[bytes]:
        for start in range(0, len(chunks), JOINED_CHUNKS):
            some = chunks[start:start + JOINED_CHUNKS]
            text = " ".join(some)
            ids = np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.concatenate([[0], np.flatnonzero(ends_word[ids]) + 1])
            counts = [len(words.findall(c)) for c in unicodedata.normalize("NFC", text).lower().split(" ")]
            if len(counts) == len(some) and sum(counts) == len(ends) - 1 and ends[-1] == len(ids):
                bounds = ends[np.cumsum([0, *counts])].tolist()
                yield from (ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))
            else:
                yield from (np.array(x.ids, "<u4").tobytes() for x in model.encode_batch_fast(some, add_special_tokens=False))

    return ChunkEncoder(encode, limit=1_000_000), model.get_vocab_size()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a folder that Spark names as a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", uri))


def write_token_files(docs: DataFrame, folder: str, end_id: int = 1, tokenizer_path: str | None = None,
                      parts: int | None = None) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them to ``folder`` in ascending doc_id order.

    Returns the manifest: part, n_docs, n_tokens, width (bytes per id) and
    base.  Null texts hold the end id alone; null ids come first; rows that
    repeat a doc_id all stay.  ``folder`` must be reachable from every executor.
    A task writes under a name of its own and renames at the end, so a repeated
    task leaves the same files.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = library_encoder(spec.value)
        width = 2 if max(size, end_id + 1) <= 2 ** 16 else 4
        context = TaskContext.get()
        store, path = file_system(folder)
        part = context.partitionId()
        mine = f"{path}/.part-{part}-{context.taskAttemptId()}"
        doc_ids, lengths, end = [], [0], np.array([end_id], f"<u{width}").tobytes()
        slices = text_slices(batches)
        first = next(slices, None)
        if first is None:
            return
        store.create_dir(path)
        with store.open_output_stream(f"{mine}.tokens") as out:
            while first is not None:
                rows, texts = first
                doc_ids += [NO_ID if x is None else x for x in rows["doc_id"].to_pylist()]
                for coded in encode(texts):
                    out.write(np.frombuffer(coded, "<u4").astype(f"<u{width}").tobytes())
                    out.write(end)
                    lengths.append(len(coded) // 4 + 1)
                first = next(slices, None)
        offsets = np.cumsum(np.array(lengths, "<i8"))
        for kind, values in (("offsets", offsets), ("docs", np.array(doc_ids, "<i8"))):
            with store.open_output_stream(f"{mine}.{kind}") as out:
                out.write(values.tobytes())
        for kind in ("tokens", "offsets", "docs"):
            store.move(f"{mine}.{kind}", f"{path}/part-{part}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [len(doc_ids)], "n_tokens": [int(offsets[-1])],
                                          "width": [width]})

    rows = docs.select("doc_id", "text")
    ranges = rows.repartitionByRange(parts, "doc_id") if parts else rows.repartitionByRange("doc_id")
    sizes = written(ranges.sortWithinPartitions("doc_id").mapInArrow(
        write, "part long, n_docs long, n_tokens long, width long"), "token-parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    return sizes.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped on a mounted file system, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document as the files hold it: doc_id, start, n_tokens and the checksum of its ids.

    start counts the ids of all documents before it; ids_crc32 is the checksum
    of the ids as little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{path}/part-{row['part']}"
                ids = _mapped(store, f"{name}.tokens", f"<u{row['width']}")
                offsets, doc_ids = _mapped(store, f"{name}.offsets", "<i8"), _mapped(store, f"{name}.docs", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(offsets[:-1] + row["base"]),
                    pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], schema=schema)

    spread = manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's tokens to the shared work folder and report what the files hold."""
    folder = fresh_work_dir(spark, "token-files")
    manifest = write_token_files(table(spark, sf_dir, "documents"), folder)
    return read_token_files(spark, manifest, folder)
