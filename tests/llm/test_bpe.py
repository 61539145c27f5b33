import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillhouse.llm.bpe import encode_documents, token_digests, token_lists, tokenizer, tokenizer_definition
from tillhouse.llm.token_files import library_encoder, read_token_files, write_token_files
from tillhouse.session import fresh_work_dir

TEXTS = [None, "", " \n", "Hello World's 12 tests!", "ΣΑΣ İ é\x1c\xa0x", "a<|endoftext|>b", "aaaa" * 5000, "same", "same"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abcdeghilnorst  'TH1½é́Σ日🎉\n\x1d.,<|>"), max_size=40))
def test_automaton_encodes_and_decodes_like_the_library(library, text):
    own = tokenizer(tokenizer_definition())
    ids = np.frombuffer(own.encode([text])[0], "<u4")
    want = library.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == want
    assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("abcdeST 'H1½é\u0301İΣ日🎉\n\x1d\xa0.,</w|>"), max_size=20), max_size=8))
def test_joined_chunks_encode_like_whole_texts(library, texts):
    texts = [*texts, "a<|endoftext|>b"] if len(texts) == 5 else texts
    encode, _ = library_encoder(tokenizer_definition())
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents_with_odd_texts(spark, library):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids int")
    want = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [r["token_ids"] for r in encode_documents(df).orderBy("doc_id").collect()] == want
    assert [r["n_tokens"] for r in token_digests(df).orderBy("doc_id").collect()] == [len(x) for x in want]
    assert token_digests(df.limit(0)).count() == 0


def test_tokens_are_handed_on_before_a_batch_ends(library):
    batches = [pa.array(["some words " * 20, None, "more", "words " * 50]), pa.array([], pa.string()), pa.array(["last"])]
    lists = list(token_lists(batches, tokenizer(tokenizer_definition()).encode, chars=200))
    assert [len(x) for x in lists] == [1, 3, 1]
    want = [library.encode(t or "", add_special_tokens=False).ids for b in batches for t in b.to_pylist()]
    assert [ids for x in lists for ids in x.to_pylist()] == want


def test_token_files_read_back(spark, library):
    df = spark.createDataFrame([(100 - i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    folder = fresh_work_dir(spark, "token-files")
    got = read_token_files(spark, write_token_files(df, folder, parts=4), folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, reversed(TEXTS), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = fresh_work_dir(spark, "token-files")
    assert read_token_files(spark, write_token_files(df.limit(0), empty), empty).count() == 0
