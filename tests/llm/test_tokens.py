"""Token files and the byte-level codec, against the tokenizer libraries themselves."""

import base64
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplytics.llm import byte_bpe, token_files
from shoplytics.llm.queries import tokenizer_file

# Made up for the test: white space of all kinds, letters that normalising changes, special-token strings.
TEXTS = ["Hello world, it's  2.0!", "", None, " leading and trailing ", "\n\n\ttabs\r\nlines \n", "éèÉ Straße İΣΑΣ á", "漢字 かな 😀👩‍👩‍👧", "a b c　",
         "<|endoftext|> <|startoftext|>", "don't we'll 'S x'RE", "\x1c\x1d \x85", "word " * 5000, "x" * 20000, "½²٣ 12345"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**32 - 1)), max_size=700), st.sampled_from([0.5, 0.95, 1.0]))
def test_packed_blocks_give_back_every_id(ids, share):
    ids = np.array(ids, np.uint32)
    assert token_files.unpack(token_files.pack(ids, share), len(ids)).tolist() == ids.tolist()


def test_token_files_hold_what_the_library_encodes(spark, tmp_path):
    source = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    token_files.write_tokens(_docs(spark, TEXTS).repartition(3), str(tmp_path / "tokens"), source, end_id=1)
    start = 0
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect())
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.digest) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_token_files_of_nothing_and_of_repeated_ids(spark, tmp_path):
    source = tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(_docs(spark, []), str(tmp_path / "none"), source)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
    docs = spark.createDataFrame([(7, "b"), (7, "b"), (None, "a a"), (1, "c")], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "odd"), source)
    rows = [(r.doc_id, r.start, r.n_tokens) for r in token_files.read_tokens(spark, str(tmp_path / "odd")).orderBy("start").collect()]
    assert rows == [(None, 0, 2), (1, 2, 1), (7, 3, 1), (7, 4, 1)]


@pytest.fixture(scope="module")
def reference():
    lines = tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_codec_encodes_like_tiktoken_and_decodes_back(spark, reference):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode(byte_bpe.encode(_docs(spark, TEXTS), ranks, with_offsets=True), ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, TEXTS):
        assert row.token_ids == reference.encode_ordinary(text or ""), text
        assert bytes(row.decoded) == (text or "").encode()
        assert row.n_tokens == "n"
        starts = np.cumsum([0] + [len(reference.decode_single_token_bytes(i)) for i in row.token_ids])[:-1]
        whole = (text or "").encode()
        assert row.token_offsets == [sum(b & 0xC0 != 0x80 for b in whole[:s]) for s in starts[:50]] + row.token_offsets[50:]


def test_byte_codec_on_corpus_texts(spark, reference, odd):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).select("text")
    for row in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_decoding_null_ids_gives_null(spark):
    ids = spark.createDataFrame([([1, 2],), (None,), ([],)], "token_ids array<int>")
    decoded = [r.decoded for r in byte_bpe.decode(ids, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()]
    assert decoded[1] is None and bytes(decoded[2]) == b"" and len(decoded[0]) > 0


def test_one_pass_gives_the_same_ids_and_bytes(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    texts = ["", None, " a  b", "naïve 日本語 😀\n\n x", "long " * 300_000, " tail "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string").repartition(2)
    apart = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    together = {r.doc_id: r for r in byte_bpe.round_trip(docs, ranks, lambda data: str(zlib.crc32(data))).collect()}
    for r in apart:
        got = together[r.doc_id]
        assert (got.token_ids, bytes(got.decoded), got.text) == (r.token_ids, bytes(r.decoded), r.text)
        assert got.ids_digest == str(zlib.crc32(np.array(r.token_ids, "<u4").tobytes()))
