"""Token ids of a corpus in packed files, in the order of document ids.

Every text is encoded with a ``tokenizers`` file. Ids are written as *patched
frame-of-reference* blocks: each block stores its smallest id and the distances to it,
packed at the width that fits a given share of them; the few larger distances keep
their upper bits in an exception list. Blocks can be read alone, since the byte where
each starts is stored too.

A token table is a Parquet folder, so Spark's own writer commits it and any reader of
Parquet finds the blocks. Each row is a *segment* of whole documents:

``shard, first``           the segment's shard (shards follow each other in order of document
                           id) and the position of its first id in that shard
``doc_ids, doc_ends``      its documents, and where each one's ids end within the segment
``block_low, block_width, block_start``  per block: smallest id, bits per distance, first byte
``packed``                 the packed distances
``patch_at, patch_high``   positions in the segment of larger distances, and their upper bits
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplytics.llm.words import TokenTable, Words, chunks, sums

BLOCK = 256
SEGMENT = (
    "shard int, first long, n_ids long, doc_ids array<long>, doc_ends array<long>, block_low array<long>, "
    "block_width array<int>, block_start array<long>, packed binary, patch_at array<long>, patch_high array<long>"
)
_WIDTHS = np.uint64(1) << np.arange(33, dtype=np.uint64)


def pack(ids: np.ndarray, share: float = 0.95) -> dict:
    """Ids (unsigned, 32 bits) as blocks; ``share`` of a block's distances fit its width."""
    n = len(ids)
    rows = np.pad(ids.astype(np.uint32), (0, -n % BLOCK), mode="edge").reshape(-1, BLOCK) if n else np.empty((0, BLOCK), np.uint32)
    low = rows.min(axis=1) if n else np.empty(0, np.uint32)
    far = rows - low[:, None]
    at = max(0, int(np.ceil(share * BLOCK)) - 1)
    width = np.searchsorted(_WIDTHS, np.partition(far, at, axis=1)[:, at], side="right").astype(np.int64)
    high = (far.astype(np.uint64) >> width[:, None].astype(np.uint64)).ravel()[:n]
    patched = np.flatnonzero(high)
    size = width * BLOCK // 8
    start = np.cumsum(size) - size
    packed = np.empty(size.sum(), np.uint8)
    for w in np.unique(width[width > 0]):
        which = np.flatnonzero(width == w)
        for part in np.array_split(which, len(which) // 4096 + 1):
            bits = np.unpackbits(far[part].view(np.uint8).reshape(len(part), BLOCK, 4), axis=2, count=int(w), bitorder="little")
            packed[start[part][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(part), -1), axis=1, bitorder="little")
    return {"block_low": low.astype(np.int64), "block_width": width.astype(np.int32), "block_start": start,
            "packed": packed.tobytes(), "patch_at": patched, "patch_high": high[patched].astype(np.int64)}


def unpack(segment: dict, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` stored."""
    width, start = np.asarray(segment["block_width"], np.int64), np.asarray(segment["block_start"], np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    far = np.zeros((len(width), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        which = np.flatnonzero(width == w)
        for part in np.array_split(which, len(which) // 4096 + 1):
            bits = np.unpackbits(packed[start[part][:, None] + np.arange(w * BLOCK // 8)], axis=1, bitorder="little")
            wide = np.zeros((len(part), BLOCK, 32), np.uint8)
            wide[:, :, :w] = bits.reshape(len(part), BLOCK, w)
            far[part] = np.packbits(wide, axis=2, bitorder="little").reshape(len(part), -1).view(np.uint32)
    at = np.asarray(segment["patch_at"], np.int64)
    ids = far.ravel()
    ids[at] += (np.asarray(segment["patch_high"], np.uint64) << width[at // BLOCK].astype(np.uint64)).astype(np.uint32)
    return (far + np.asarray(segment["block_low"], np.uint32)[:, None]).ravel()[:n]


# The split pattern and the byte characters of lower-casing word tokenizers with byte-level pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_LATIN = re.compile("[\x21-\x7e\xa1-ɏ]*")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the rest follow from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _word_table(tokenizer_json: str) -> TokenTable:
    """Ids of words without white space, for a tokenizer that drops white space.

    Latin words are split here and go to the library's BPE model piece by piece, which
    gives the same ids several times faster than its whole chain of steps; all others
    go through that chain.
    """
    whole = Tokenizer.from_str(tokenizer_json)
    whole.encode_special_tokens = True
    model, table, pieces = whole.model, byte_characters(), {}

    def piece_ids(piece: str) -> list[int]:
        if len(piece) > 3:
            return [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(table))]
        if piece not in pieces:
            pieces[piece] = [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(table))]
        return pieces[piece]

    def ids(word: str) -> list[int]:
        if not _LATIN.fullmatch(word):
            return whole.encode(word, add_special_tokens=False).ids
        return [i for piece in _PIECES.findall(unicodedata.normalize("NFC", word).lower()) for i in piece_ids(piece)]

    return TokenTable(ids)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None, share: float = 0.95) -> None:
    """Encode ``doc_id, text`` and write the token table ``path``, in ascending order of ``doc_id``.

    The tokenizer must drop white space between words. ``end_id`` follows every document.
    Null and empty texts give no ids but the end id. A null ``doc_id`` comes first; rows
    with the same id are ordered by their text's hash and stay separate documents. Other
    columns are ignored. An empty input writes an empty table.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, first = _word_table(source.value), TaskContext.get().partitionId(), 0
        for chunk in chunks(batches):
            words = Words(chunk["text"])
            ids, lengths = table.encode(words.codes, words.distinct.to_pylist())
            ends = np.cumsum(sums(lengths, words.offsets))
            if end_id is not None:
                ids = np.insert(ids, ends, np.uint32(end_id))
                ends = ends + np.arange(1, len(ends) + 1)
            row = {"shard": shard, "first": first, "n_ids": len(ids), "doc_ids": chunk["doc_id"].to_pylist(), "doc_ends": ends, **pack(ids, share)}
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)
            first += len(ids)

    order = ["doc_id", "text_hash"]
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("doc_id", "text").mapInArrow(segments, SEGMENT).write.parquet(path)


_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", _LONGS), ("doc_ends", _LONGS), ("block_low", _LONGS),
    ("block_width", pa.list_(pa.int32())), ("block_start", _LONGS), ("packed", pa.binary()), ("patch_at", _LONGS), ("patch_high", _LONGS),
])


def read_tokens(spark: SparkSession, path: str, digest: Callable[[bytes], int] = zlib.crc32) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids before it in the whole table),
    ``n_tokens`` and ``digest``, an integer computed from its ids as little-endian 32-bit numbers.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].values.to_numpy(zero_copy_only=False) if pa.types.is_list(batch[name].type) else batch[name][i].as_py()
                       for name in batch.schema.names if name != "doc_ids"}
                data = memoryview(unpack(row, row["n_ids"]).astype("<u4")).cast("B")
                ends = row["doc_ends"]
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_ids"][i].values, "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "start": starts + row["first"], "n_tokens": ends - starts,
                    "digest": pa.array([digest(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    # One row per shard: small enough to send to every task, however large the corpus is.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).selectExpr(
        "shard", "coalesce(sum(n) over (order by shard rows between unbounded preceding and 1 preceding), 0) as before")
    found = stored.mapInArrow(documents, "doc_id long, shard int, start long, n_tokens long, digest long")
    return found.join(F.broadcast(shards), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "digest")
