"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Benchmark items and documents are normalised alike: A-Z in lower case, words made of
digits, letters and everything outside ASCII, all else a gap. Every run of ``window``
item words (or the whole item, if shorter) goes into one automaton, which reads each
document once. Normalising keeps each byte in its place, so matches map back to
characters of the original text.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import chunks

_KEPT = set(range(48, 58)) | set(range(97, 123)) | set(range(128, 256))
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b in _KEPT else 32 for b in range(256))
_SPACE = 32

FOUND = (
    "struct<n_words: long, item_ids: array<long>, "
    "spans: array<struct<start: int, end: int, first_word: int, last_word: int>>>"
)


def normalised(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, as compared."""
    return text.translate(_NORMAL).split()


class Scanner:
    """The automaton over the windows of some items."""

    def __init__(self, items: list[tuple[int | None, bytes]], window: int):
        owners: dict[bytes, set] = defaultdict(set)
        sizes: dict[bytes, int] = {}
        for item, text in items:
            words = normalised(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                run = words[i:i + window]
                key = b" " + b" ".join(run) + b" "
                owners[key].add(item)
                sizes[key] = len(run)
        self._automaton = ahocorasick.Automaton()
        for key, found in owners.items():
            self._automaton.add_word(key.decode("latin-1"), (sizes[key], found))
        if owners:
            self._automaton.make_automaton()
        self._empty = not owners

    def scan(self, text: bytes) -> tuple[int, list[int], list[dict]]:
        """Number of words, the items met, and the stretches inside windows, in words and original characters."""
        words = normalised(text)
        if self._empty or not words:
            return len(words), [], []
        line = f" {b' '.join(words).decode('latin-1')} "
        matches = list(self._automaton.iter(line))
        if not matches:
            return len(words), [], []
        gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == _SPACE)
        ends = np.searchsorted(gaps, [end for end, _ in matches])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, ends - [size for _, (size, _) in matches], 1)
        np.add.at(change, ends, -1)
        hit = np.cumsum(change)[:-1] > 0
        # Where each word lies in the text, in characters.
        kept = np.frombuffer(text.translate(_NORMAL), np.uint8) != _SPACE
        edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8))).reshape(-1, 2)
        characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
        spans = [{"start": int(characters[edges[a, 0]]), "end": int(characters[edges[b - 1, 1]]), "first_word": int(a), "last_word": int(b - 1)}
                 for a, b in runs]
        items = sorted({item for _, (_, found) in matches for item in found if item is not None})
        return len(words), items, spans


@lru_cache(maxsize=1)
def _scanner(items: bytes, window: int) -> Scanner:
    return Scanner(pickle.loads(items), window)


def _scan(docs: DataFrame, items: list, window: int) -> Column:
    """What one automaton finds in the column ``text``."""
    source = docs.sparkSession.sparkContext.broadcast(pickle.dumps([tuple(i) for i in items]))

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(source.value, window)
        parts = [_found([scanner.scan(text or b"") for text in chunk["text"].to_pylist()])
                 for chunk in chunks([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=2 << 20)]
        return pa.concat_arrays(parts) if parts else _found([])

    return scan(F.col("text").cast("binary"))


def _found(rows: list[tuple]) -> pa.Array:
    return pa.array([dict(zip(("n_words", "item_ids", "spans"), row)) for row in rows], pa.struct([
        ("n_words", pa.int64()), ("item_ids", pa.list_(pa.int64())),
        ("spans", pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "end", "first_word", "last_word")])))]))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` words inside benchmark windows, the ``item_ids`` and ``spans``.

    Spans are stretches of hit words, as characters of the original text (``start`` to
    ``end``) and as words. ``benchmark`` (``item_id, text``) is sent to every task. Above
    ``max_bytes`` of text it is cut into parts by item; the documents are read once for
    each part, and what the parts find is put together.

    Null texts have no words, and neither has a text of gaps only. An empty benchmark
    finds nothing. Items with equal ids count as one item; an item without id marks words
    but isn't listed. Repeated rows and all other columns stay; columns with the names of
    results are replaced.
    """
    texts = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    parts = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // max_bytes) or 1
    if parts == 1:
        out = docs.withColumn("_found", _scan(docs, texts.collect(), window))
    else:
        keyed = docs.withColumn("_text", F.xxhash64("text"))
        once = keyed.select("_text", "text").dropDuplicates(["_text"])
        scans = [once.select("_text", _scan(docs, texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect(), window).alias("one"))
                 for part in range(parts)]
        merged = reduce(DataFrame.unionByName, scans).groupBy("_text").agg(F.struct(
            F.max("one.n_words").alias("n_words"),
            *(F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"one.{c}")))).alias(c) for c in ("item_ids", "spans"))).alias("_found"))
        out = keyed.join(merged, "_text").drop("_text")
    hit = F.size(F.array_distinct(F.flatten(F.transform("_found.spans", lambda s: F.sequence(s.first_word, s.last_word)))))
    return out.withColumns({"n_words": F.col("_found.n_words"), "n_hit": hit.cast("long"), "item_ids": F.col("_found.item_ids"),
                            "spans": F.col("_found.spans")}).drop("_found")


def is_contaminated(min_share: float = 0.05):
    """Whether at least ``min_share`` of a document's words, and one at all, are inside benchmark windows."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share) * F.col("n_words"))
