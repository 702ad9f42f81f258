"""Rules for text quality, and a hashed n-gram model that compares documents with trusted text.

The model holds two multinomials over hashed words and word pairs: one of trusted
documents, one of the whole corpus. A document's score is the mean, over its words and
pairs, of the logarithm of their ratio: below zero for text that trusted documents don't
contain. The same threshold decides every document, so a run repeats exactly.

The more words and pairs share a bucket, the closer all ratios come to zero. The number of
buckets therefore follows the number of distinct words and pairs, and one threshold suits a
corpus of any size. The ratios of common buckets are held in memory. All others meet the
documents' buckets stretch by stretch, packed, and return one sum for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import Words, chunks, flat, mix, sums

PER_BUCKET = 16
MIN_BUCKETS = 1 << 10
STRETCH = 1 << 16
SKETCH = 1024
UNIT = 2.0 ** -32  # log ratios are whole multiples of this, so their sums don't depend on the order
WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _hashes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words, of all pairs, and the text of each pair."""
    hashed = words.hashed(xxhash.xxh3_64_intdigest)
    owner = words.owner()
    inside = owner[1:] == owner[:-1]
    return mix(hashed), mix(hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:])[inside], owner[1:][inside]


def _lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``SKETCH`` lowest distinct hashes, halved to fit a long."""
    lowest = np.empty(0, np.int64)
    for chunk in chunks(batches):
        found = np.concatenate(_hashes(Words(chunk["text"]))[:2]) >> np.uint64(1)
        found = found.astype(np.int64)
        lowest = np.unique(np.concatenate([lowest, found[found < lowest[-1]] if len(lowest) == SKETCH else found]))[:SKETCH]
    yield pa.RecordBatch.from_arrays([pa.array(lowest)], ["hash"])


def count_buckets(docs: DataFrame) -> int:
    """One bucket for ``PER_BUCKET`` distinct words and pairs, whose number the lowest hashes tell to a few percent."""
    lowest = [r.hash for r in docs.select("text").mapInArrow(_lowest, "hash long").distinct().orderBy("hash").limit(SKETCH).collect()]
    distinct = len(lowest) if len(lowest) < SKETCH else (SKETCH - 1) * 2 ** 63 // lowest[-1]
    return max(distinct // PER_BUCKET, MIN_BUCKETS)


def _pack(numbers: np.ndarray, kind: str) -> bytes:
    return zlib.compress(numbers.astype(kind).tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def _stretches(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each stretch of ``STRETCH`` buckets, and where its own are among ``bucket``, in their order."""
    stretch = bucket // STRETCH
    order = np.argsort(stretch, kind="stable")
    found, starts = np.unique(stretch[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]))


def _counts(n_buckets: int) -> Callable:
    """Counts of each chunk of texts, packed by stretches of ``STRETCH`` buckets: gaps between places in the stretch, and how often each was met."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words(chunk["text"])
            single, pairs, owner = _hashes(words)
            trusted = chunk["trusted"].to_numpy(zero_copy_only=False)[np.concatenate([words.owner(), owner])]
            bucket = (np.concatenate([single, pairs]) % np.uint64(n_buckets)).astype(np.int64)
            for kind in (False, True):
                found, n = np.unique(bucket[trusted == kind], return_counts=True)
                out = [(stretch, kind, _pack(np.diff(found[at] % STRETCH, prepend=0), "<u2"), _pack(n[at], "<u4")) for stretch, at in _stretches(found)] if len(found) else []
                yield _batch(out, _COUNTS)

    return rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)


_COUNTS = pa.schema([("stretch", pa.int64()), ("trusted", pa.bool_()), ("places", pa.binary()), ("times", pa.binary())])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of packed counts that come in order of their stretch; one stretch is held at a time."""
    def filled(stretch: int, total: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(total.sum(axis=0))
        return pa.RecordBatch.from_arrays([pa.array(stretch * STRETCH + at), pa.array(total[:, at].sum(axis=0)), pa.array(total[1, at])], ["bucket", "corpus", "trusted"])

    current, total = None, np.zeros((2, STRETCH), np.int64)
    for batch in batches:
        for stretch, trusted, places, times in zip(*(batch[c].to_pylist() for c in ("stretch", "trusted", "places", "times"))):
            if current not in (None, stretch):
                yield filled(current, total)
                total[:] = 0
            current = stretch
            total[int(trusted), np.cumsum(_unpack(places, "<u2"), dtype=np.int64)] += _unpack(times, "<u4")
    if current is not None:
        yield filled(current, total)


@dataclass
class Ratios:
    """The log ratio of a bucket's share in trusted documents and in all: ``base``, plus its own part in ``UNIT``.

    ``buckets`` (in order) and ``values`` hold the own parts of common buckets, and the table
    ``others`` has ``bucket, value`` of all others (None: there are none). A bucket without
    text has no own part.
    """

    n_buckets: int
    base: float
    buckets: np.ndarray
    values: np.ndarray
    others: DataFrame | None


def fit_ratios(docs: DataFrame, trusted: DataFrame, keep: Callable[[DataFrame, str], DataFrame], smoothing: float = 1.0, max_common: int = 1 << 20,
               max_trusted: int = 1 << 20) -> Ratios:
    """For each bucket, the log ratio of its share in trusted documents and in all documents.

    ``trusted`` holds the ``doc_id`` of trusted documents; ids it repeats count once, null
    ones not at all. Of more than ``max_trusted`` those with the lowest hash count as trusted. All
    documents are counted. Without trusted text every ratio is 0.
    Up to ``max_common`` ratios are held in memory, which changes no score. ``keep`` stores
    intermediate tables.
    """
    # Their number is bounded, so the ids can go to the texts, which then needn't be shuffled.
    ids = trusted.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("trusted", F.lit(True))), "doc_id", "left").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    n_buckets = count_buckets(docs)
    packed = marked.mapInArrow(_counts(n_buckets), "stretch long, trusted boolean, places binary, times binary")
    counts = packed.repartition("stretch").sortWithinPartitions("stretch").mapInArrow(_merge, "bucket long, corpus long, trusted long")
    counts = keep(counts, "bucket-counts")
    # How many buckets have 1, 2 to 3, 4 to 7 and so on words and pairs.
    sizes = counts.groupBy(F.length(F.bin("corpus")).alias("digits")).agg(
        F.count("*").alias("n"), F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).orderBy(F.desc("digits")).collect()
    everything, good = sum(r.corpus for r in sizes), sum(r.trusted for r in sizes)
    if not good:
        return Ratios(n_buckets, 0.0, np.empty(0, np.int64), np.empty(0, np.int64), None)
    held = np.cumsum([r.n for r in sizes]) <= max_common
    least = 2 ** (min((r.digits for r, h in zip(sizes, held) if h), default=63) - 1)
    value = F.round(F.log((F.col("trusted") + smoothing) / (F.col("corpus") + smoothing)) / UNIT).cast("long").alias("value")
    common = counts.where(F.col("corpus") >= least).select("bucket", value).toArrow().sort_by("bucket")
    base = float(np.log((everything + smoothing * n_buckets) / (good + smoothing * n_buckets)))
    others = None if held.all() else counts.where(F.col("corpus") < least).select("bucket", value)
    return Ratios(n_buckets, base, common["bucket"].to_numpy(), common["value"].to_numpy(), others)


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside runs of ``WINDOW`` words that occur in it twice or more."""
    n, owner = len(words.codes), words.owner()
    if n < WINDOW:
        return np.zeros(len(words.counts), np.int64)
    key = owner[:n - WINDOW + 1].astype(np.uint64)
    for i in range(WINDOW):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + words.codes[i:n - WINDOW + 1 + i].astype(np.uint64))
    at = np.flatnonzero(owner[:n - WINDOW + 1] == owner[WINDOW - 1:])
    order = at[np.argsort(key[at], kind="stable")]
    same = key[order][1:] == key[order][:-1]
    starts = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return sums((np.cumsum(change)[:n] > 0).astype(np.int64), words.offsets)


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier one."""
    lines, offsets = flat(pc.split_pattern(texts, "\n"))
    coded = lines.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = (pc.binary_length(pc.ascii_trim_whitespace(coded.dictionary)).to_numpy(zero_copy_only=False) > 0)[codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[filled]
    distinct = np.unique(owner * (len(coded.dictionary) + 1) + codes[filled]) // (len(coded.dictionary) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _packed_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``bucket, value`` packed by stretch, as :func:`_look_up` takes them."""
    for batch in batches:
        bucket, value = (batch[c].to_numpy() for c in ("bucket", "value"))
        if len(bucket):
            yield _batch([(stretch, None, _pack(bucket[at] % STRETCH, "<u2"), _pack(value[at], "<i8")) for stretch, at in _stretches(bucket)], _PACKED)


_PACKED = pa.schema([("stretch", pa.int64()), ("row", pa.int64()), ("places", pa.binary()), ("numbers", pa.binary())])
_PACKED_DDL = "stretch long, row long, places binary, numbers binary"


def _filled(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """``batch`` with all columns of ``schema``; those it lacks are null."""
    return pa.RecordBatch.from_arrays([batch[f.name] if f.name in batch.schema.names else pa.nulls(batch.num_rows, f.type) for f in schema], schema=schema)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, the sum of its ratios in a stretch.

    Rows come in order of their stretch; one stretch is held at a time. First come its ratios,
    which have no ``row``, then places in texts, whose ``numbers`` are the gaps between the
    rows they belong to, from ``row`` on.
    """
    current, values = None, np.zeros(STRETCH, np.int64)
    for batch in batches:
        for stretch, row, places, numbers in zip(*(batch[c] for c in _PACKED.names)):
            if current != stretch.as_py():
                current = stretch.as_py()
                values[:] = 0
            at = _unpack(places.as_py(), "<u2")
            if not row.is_valid:
                values[at] = _unpack(numbers.as_py(), "<i8")
                continue
            gaps = _unpack(numbers.as_py(), "<u4").astype(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], gaps[1:] > 0]))
            yield pa.RecordBatch.from_arrays([pa.array(row.as_py() + np.cumsum(gaps)[starts]), pa.array(np.add.reduceat(values[at], starts))], ["row", "rest"])


def score(docs: DataFrame, ratios: Ratios, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``doc_id``, the statistics of each text, and ``score``, its mean log ratio (0 without words).

    Statistics: ``n_words`` (split at ASCII white space), ``word_chars``, ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines that equal an earlier one) and
    ``n_repeat_words`` (words in five-word runs that occur twice or more). A null text
    counts as empty; repeated rows stay; other columns are ignored. ``keep`` stores
    intermediate tables.
    """
    model = docs.sparkSession.sparkContext.broadcast((ratios.buckets, ratios.values))
    n_buckets, joins = ratios.n_buckets, ratios.others is not None
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", *STATISTICS, "parts", "total")] + list(_PACKED))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = model.value
        for chunk in chunks(batches):
            texts = pc.fill_null(chunk["text"], "")
            words = Words(texts)
            single, pairs, owner = _hashes(words)
            owner = np.concatenate([words.owner(), owner])
            order = np.argsort(owner, kind="stable")
            bucket = (np.concatenate([single, pairs]) % np.uint64(n_buckets)).astype(np.int64)[order]
            parts = 2 * words.counts - (words.counts > 0)
            bounds = np.concatenate([[0], np.cumsum(parts)])
            at = np.minimum(np.searchsorted(known, bucket), max(len(known) - 1, 0))
            held = known[at] == bucket if len(known) else np.zeros(len(bucket), bool)
            value = np.where(held, values[at], 0) if len(known) else np.zeros(len(bucket), np.int64)
            missing = ~held & joins
            lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
            statistics = pa.RecordBatch.from_arrays(
                [chunk["row"], chunk["doc_id"], *(pa.array(x, pa.int64()) for x in (
                    words.counts, sums(lengths[words.codes], words.offsets), pc.count_substring_regex(texts, r"[#*$%&|<>]"),
                    _duplicate_lines(texts), _repeated_words(words), parts, sums(value, bounds)))],
                ["row", "doc_id", *STATISTICS, "parts", "total"])
            yield _filled(statistics, schema)
            if missing.any():
                row, bucket = chunk["row"].to_numpy()[owner[order][missing]], bucket[missing]
                yield _filled(_batch([(stretch, int(row[at[0]]), _pack(bucket[at] % STRETCH, "<u2"), _pack(np.diff(row[at], prepend=row[at[0]]), "<u4"))
                                      for stretch, at in _stretches(bucket)], _PACKED), schema)

    # A row has either the statistics of a text or, with a stretch, places of several texts.
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        rows, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS) + f", parts long, total long, {_PACKED_DDL}")
    total = F.col("total")
    if joins:
        found = keep(found, "scored")
        asked = found.where("stretch is not null").select(*_PACKED.names)
        met = ratios.others.mapInArrow(_packed_ratios, _PACKED_DDL).unionByName(asked).repartition("stretch")
        rest = met.sortWithinPartitions("stretch", F.asc_nulls_first("row")).mapInArrow(_look_up, "row long, rest long").groupBy("row").agg(F.sum("rest").alias("rest"))
        found, total = found.where("stretch is null").join(rest, "row", "left"), total + F.coalesce("rest", F.lit(0))
    mean = F.when(F.col("parts") > 0, total * F.lit(UNIT) / F.col("parts") + F.lit(ratios.base)).otherwise(0.0)
    return found.select("doc_id", *STATISTICS, mean.alias("score"))


def fails_rules(min_words: int = 10, max_repeat_percent: int = 20):
    """Whether a text is too short or repeats itself too much."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
