"""Byte-level BPE from a rank file: texts to token ids with offsets, and ids back to bytes.

The rank file lists byte strings in the order of their ids. The ``tokenizers`` library
works on characters, so each byte is written as the character that stands for it. Two
neighbouring pieces merge when their bytes together are in the rank file, lowest rank
first. Decoding joins the bytes of the ids; a character that was split over several
tokens becomes whole again, since only complete byte strings are turned into text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType
from tokenizers.models import BPE

from shoplytics.llm.token_files import byte_characters
from shoplytics.llm.words import TokenTable, chunks, flat, sums

# The split pattern published with the rank files of this kind of tokenizer.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECES = regex.compile(PATTERN)
CHUNK_BYTES = 512 << 10  # of text that are encoded at once


def read_ranks(text: str) -> list[bytes]:
    """The byte string of each id, from lines of a base64 string and its rank."""
    ranked = {int(rank): base64.b64decode(token) for token, rank in map(str.split, text.splitlines()) if token}
    return [ranked[i] for i in range(len(ranked))]


def build_model(tokens: list[bytes]) -> BPE:
    """The library's BPE model that merges by the ranks of ``tokens``."""
    names = byte_characters()
    written = {token: "".join(names[b] for b in token) for token in tokens}
    merges = [(written[token[:i]], written[token[i:]]) for token in tokens for i in range(1, len(token)) if token[:i] in written and token[i:] in written]
    return BPE(vocab={written[token]: i for i, token in enumerate(tokens)}, merges=merges, ignore_merges=True)


class Codec:
    """Encodes and decodes Arrow arrays with one rank file."""

    def __init__(self, ranks: str):
        tokens = read_ranks(ranks)
        self._model, self._names = build_model(tokens), byte_characters()
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self._table = TokenTable(self._units, max_ids=1_000_000)

    def forget(self) -> None:
        """Give back the memory of pieces encoded so far, which a worker would hold through later stages."""
        self._table.clear()
        pa.default_memory_pool().release_unused()

    def _units(self, text: str) -> list[int]:
        tokenize, names = self._model.tokenize, self._names
        return [t.id for piece in _PIECES.findall(text) for t in tokenize(piece.encode().decode("latin-1").translate(names))]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; none for a null or empty one.

        A text is cut before each single space between visible characters. The split
        pattern always cuts there, so the parts are encoded alone, each distinct one once.
        Texts with longer runs of white space, or with some at an end, are encoded whole.
        """
        texts = pc.fill_null(texts, "")
        units, offsets = flat(pc.split_pattern(texts, " "))
        first = np.zeros(len(units), bool)
        first[offsets[:-1]] = True
        coded = units.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()
        open_ended = np.fromiter((not u or u[0].isspace() or u[-1].isspace() for u in distinct), bool, len(distinct))
        whole = sums(open_ended[codes].astype(np.int64), offsets) > 0
        keep = ~np.repeat(whole, np.diff(offsets))
        # Each unit has two spellings: at the start of a text, and after a space.
        spelled, codes = np.unique(codes[keep] * 2 + ~first[keep], return_inverse=True)
        pieces = [" " * (s & 1) + distinct[s >> 1] for s in spelled.tolist()]
        ids, lengths = self._table.encode(codes, pieces)
        counts = np.zeros(len(keep), np.int64)
        counts[keep] = lengths
        ends = np.concatenate([[0], np.cumsum(sums(counts, offsets))])
        if not whole.any():
            return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
        rows = [np.array(self._units(texts[i].as_py()), np.uint32) if odd else ids[ends[i]:ends[i + 1]] for i, odd in enumerate(whole)]
        ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(rows).astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null for a null list."""
        values, offsets = flat(pc.fill_null(ids, pa.scalar([], ids.type)))
        values = values.to_numpy(zero_copy_only=False)
        lengths = self._ends[values + 1] - self._ends[values]
        done = np.cumsum(lengths)
        data = self._bytes[np.repeat(self._ends[values] - (done - lengths), lengths) + np.arange(lengths.sum())]
        ends = np.concatenate([[0], done])[offsets].astype(np.int32)
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return pc.if_else(ids.is_null(), pa.scalar(None, pa.binary()), joined) if ids.null_count else joined

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """For each id, the number of characters that begin before it in its text.

        A token that starts inside a character counts that character.
        """
        values, bounds = flat(ids)
        values = values.to_numpy(zero_copy_only=False)
        begins = np.concatenate([[0], np.cumsum((self._bytes & 0xC0) != 0x80)])
        n = begins[self._ends[values + 1]] - begins[self._ends[values]]
        total = np.concatenate([[0], np.cumsum(n)])
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array((total[:-1] - np.repeat(total[bounds[:-1]], np.diff(bounds))).astype(np.int32)))


@lru_cache(maxsize=2)
def codec(ranks: str) -> Codec:
    return Codec(ranks)


def encode(docs: DataFrame, ranks: str, with_offsets: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` of the column ``text``, and ``token_offsets`` if asked for.

    ``ranks`` is the text of the rank file. A null or empty text has an empty list.
    Columns of these names are replaced; all others stay as they are, repeated rows too.
    """
    source = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [codec(source.value).encode(c["text"]) for c in chunks([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=CHUNK_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def offsets(lists: pa.Array) -> pa.Array:
        return codec(source.value).offsets(lists)

    # Spark would encode again for every function of the ids; what isn't deterministic is computed once.
    out = docs.withColumn("token_ids", ids.asNondeterministic()("text"))
    return out.withColumn("token_offsets", offsets("token_ids")) if with_offsets else out


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``token_ids`` stands for (null for null)."""
    source = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        return codec(source.value).decode(lists)

    return encoded.withColumn("decoded", data("token_ids"))


def round_trip(docs: DataFrame, ranks: str, digest: Callable[[bytes], str]) -> DataFrame:
    """``docs`` with ``token_ids``, ``ids_digest`` and ``decoded``, all from one pass over each text.

    As :func:`encode` and then :func:`decode`, with one worker a task instead of two.
    ``digest`` is taken of the ids as little-endian 32-bit numbers.
    """
    source = docs.sparkSession.sparkContext.broadcast(ranks)
    new = [StructField("token_ids", ArrayType(IntegerType())), StructField("ids_digest", StringType()), StructField("decoded", BinaryType())]
    docs = docs.drop(*(f.name for f in new))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = codec(source.value)
        for chunk in chunks(batches, max_bytes=CHUNK_BYTES):
            ids = known.encode(chunk["text"])
            values, offsets = flat(ids)
            data = memoryview(values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            digests = pa.array([digest(data[4 * a:4 * b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*chunk.columns, ids, digests, known.decode(ids)], [*chunk.schema.names, *(f.name for f in new)])
        known.forget()

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, *new]))
