"""Joining documents whose sets of word n-grams are similar.

The n-grams of all documents have one global order, that of their hashes, which is cut into
fragments. Every set falls into the same fragments, and the sets are joined by them:

1. *Candidates.* Sets with a Jaccard similarity of at least ``t`` differ in at most
   ``(1 - t) / (1 + t)`` of their summed sizes. Cut into more fragments than that, they
   agree in one fragment at least, so sets with a common fragment are the candidates.
   Hashes spread the differences of large sets evenly, which leaves many more fragments
   equal. These sets are cut into fewer and larger ones, which unrelated texts don't share.
2. *Overlap.* For each pair of candidates the common n-grams are counted in each fragment
   apart, and the partial counts are summed.

No pair is lost, and each link is a full count. For large sets, the chance that no fragment
agrees is under ``exp(-CERTAIN)``, about that of two n-grams with one hash. Copies share one set.
Documents in a large group of near copies aren't all compared with each other. Each first
meets one member of every fragment it shares; what that links is one component, and only
pairs from different components are compared after that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplytics.llm.components import connected_components
from shoplytics.llm.words import Words, chunks, mix

SKETCH = 16  # 64-bit words of the bitmap that rules out most pairs at once; larger sets have a longer one too
SPARE = 2
CERTAIN = 45  # how many fragments similar large sets are expected to share, at least
FILLED = 3  # n-grams in a fragment of a large set; with fewer it isn't compared
FRAGMENTS = 4  # in which overlaps are counted
SAMPLE, COMMON = 4096, 8  # sets looked at for very common fragments, and how many of them share one
PLACES, PIECE = 1 << 26, 1 << 15  # bits that tell which texts are needed (8 MB), and how many of them bitmap_construct_agg packs into one value


def _shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` words, and where each text's begin; a shorter text is one run."""
    words = Words(pc.ascii_lower(texts))
    hashed, counts = words.hashed(xxhash.xxh3_64_intdigest), words.counts
    value = np.zeros(len(hashed), np.uint64)
    for i in range(n):
        ahead = np.zeros(len(hashed), np.uint64)
        ahead[:max(len(hashed) - i, 0)] = hashed[i:]
        # Past the end of its text a run has no more words.
        inside = np.arange(len(hashed)) + i < np.repeat(words.offsets[1:], counts)
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, ahead, np.uint64(1)) + np.uint64(i))
    place = np.arange(len(hashed)) - np.repeat(words.offsets[:-1], counts)
    whole = place < np.repeat(np.where(counts > 0, np.maximum(counts - n + 1, 1), 0), counts)
    return value[whole], np.concatenate([[0], np.cumsum(whole)])[words.offsets]


def _size_class(n: int, percent: int) -> int:
    """Sizes in classes whose limits are the similarity apart: similar sets are in the same or the next."""
    return int(np.floor(np.log(n) / np.log(100 / percent) + 1e-9))


@lru_cache(maxsize=1024)
def _cut(size_class: int, percent: int) -> tuple[np.ndarray, bool]:
    """Where the fragments of sets of ``size_class`` and the one below part, and whether the sets are large."""
    largest = (100 / percent) ** (size_class + 1) + 1
    differ = int(2 * largest * (100 - percent) / (100 + percent))
    # By the number of differences for each fragment: how many fragments have none, and enough common n-grams.
    each = np.arange(1, 16, 0.05)
    common = largest * (percent / 100) ** 2 * each / max(differ, 1)
    equal = differ / each * np.exp(-each) * (1 - np.exp(-common) * (1 + common + common ** 2 / 2))
    large = bool((equal >= CERTAIN).any())
    n = int(np.ceil(differ / each[equal >= CERTAIN][-1])) if large else differ + 1 + SPARE
    return (np.arange(1, n, dtype=np.float64) * (2.0 ** 64 / n)).astype(np.uint64), large


def _fragment_keys(grams: np.ndarray, size_class: int, percent: int) -> np.ndarray:
    """A hash for each fragment of a sorted set, among sets of ``size_class`` and the one below."""
    pivots, large = _cut(size_class, percent)
    at = np.concatenate([[0], np.searchsorted(grams, pivots), [len(grams)]])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    filled = np.diff(at) >= (FILLED if large else 1)
    # Two sets may also agree in empty fragments; these only count where there are more than the spare ones.
    use = filled if large or (~filled).sum() <= SPARE else np.ones(len(filled), bool)
    number = np.arange(len(filled), dtype=np.uint64) + np.uint64(size_class << 32)
    return mix((total[at[1:]] - total[at[:-1]]) ^ mix(number + np.uint64(1)))[use]


def _bitmap(grams: np.ndarray, bits: int) -> np.ndarray:
    """Bytes with one bit for each of ``bits`` groups of n-grams: whether their number is odd."""
    return np.packbits((np.bincount((grams >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits) & 1).astype(np.uint8))


def _sets(n: int, percent: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=2 << 20):
            grams, offsets = _shingles(chunk["text"], n)
            out = []
            for doc, doc_id, a, b in zip(chunk["doc"].to_pylist(), chunk["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
                own = np.unique(grams[a:b])
                if not len(own):
                    out.append((doc, doc_id, 0, None, None, None, None))
                    continue
                long = _bitmap(own, 1 << (len(own) - 1).bit_length()).tobytes() if len(own) > 64 * SKETCH else None
                level = _size_class(len(own), percent)
                # Small sets have no room for a difference: only equal ones are similar.
                alone = (100 - percent) * (len(own) + len(own) * 100 / percent) < 100 + percent
                keys = np.empty(0, np.uint64) if alone else np.concatenate([_fragment_keys(own, c, percent) for c in (level, level + 1)])
                name = mix(mix(own).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(own)))
                out.append((doc, doc_id, len(own), int(name.view(np.int64)[0]), _bitmap(own, 64 * SKETCH).view(np.int64), long, keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), _SETS.types)], schema=_SETS)

    return rows


_SETS = pa.schema([("doc", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("sketch", pa.list_(pa.int64())),
                   ("long_sketch", pa.binary()), ("keys", pa.list_(pa.int64()))])


def _may_link(a: Column, b: Column, percent: int) -> Column:
    """Whether two sets can be similar by their sizes and bitmaps.

    Sets that differ in ``d`` n-grams have bitmaps that differ in at most ``d`` bits.
    """
    bits = sum((F.bit_count(F.get(a.sketch, F.lit(i)).bitwiseXOR(F.get(b.sketch, F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return (100 * F.least(a.n, b.n) >= percent * F.greatest(a.n, b.n)) & ((100 + percent) * bits <= (100 - percent) * (a.n + b.n))


@F.arrow_udf(LongType())
def _long_sketches_differ(a: pa.Array, b: pa.Array) -> pa.Array:
    """In how many bits two long bitmaps differ; 0 where a set has none. A longer one is folded to the other's length."""
    out = np.zeros(len(a), np.int64)
    for i, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist())):
        if x and y:
            size = min(len(x), len(y))
            x, y = (np.bitwise_xor.reduce(np.frombuffer(z, np.uint8).reshape(-1, size), axis=0) for z in (x, y))
            out[i] = np.bitwise_count(x ^ y).sum()
    return pa.array(out)


def _fragments(n: int) -> Callable:
    """The n-grams of each text, cut into fragments of the global order."""
    pivots = (np.arange(1, FRAGMENTS, dtype=np.float64) * (2.0 ** 64 / FRAGMENTS)).astype(np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=2 << 20):
            grams, offsets = _shingles(chunk["text"], n)
            parts = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                own = np.unique(grams[a:b])
                parts += np.split(own.view(np.int64), np.searchsorted(own, pivots))
            nodes = np.repeat(chunk["node"].to_numpy(zero_copy_only=False), FRAGMENTS)
            numbers = np.tile(np.arange(FRAGMENTS, dtype=np.int32), chunk.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(numbers), pa.array(parts, pa.list_(pa.int64()))], ["node", "fragment", "grams"])

    return rows


def _links(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar, by the sum of their overlaps in all fragments."""
    own, other = (grams.select(F.col("node").alias(side), "fragment", F.col("grams").alias(f"grams_{side}")) for side in "ab")
    partial = pairs.join(own, "a").join(other, ["b", "fragment"]).select("a", "b", "n_sum", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    total = partial.groupBy("a", "b", "n_sum").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= percent * (F.col("n_sum") - F.col("common"))).select("a", "b")


def _common_keys(sets: DataFrame) -> DataFrame:
    """``key, common``: fragments that ``COMMON`` of about ``SAMPLE`` distinct sets share.

    So many sets may have such a fragment that one task couldn't take them all. There are at
    most as many of these keys as the sample has fragments.
    """
    nodes = sets.where("node is not null")
    one_in = max(nodes.count() // SAMPLE, 1)
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(one_in)) == 0).select("node", "keys").dropDuplicates(["node"])
    return sample.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON).select("key", F.lit(True).alias("common"))


def _only_needed(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``doc`` isn't in ``needed``, so that few texts go through the join that follows.

    Every task gets one bit for each of ``PLACES`` remainders of ``doc``. The more documents are
    needed, the more others stay, but none that is needed goes.
    """
    place = F.pmod("doc", F.lit(PLACES))
    piece, bit = F.floor(place / PIECE).alias("piece"), place % PIECE
    bits = needed.groupBy(piece).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return texts.withColumn("piece", piece).join(F.broadcast(bits), "piece").where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(texts.columns)


def similar_documents(docs: DataFrame, keep: Callable[[DataFrame, str], DataFrame], n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Texts are compared in lower case (A-Z) by their distinct runs of ``n`` words; a shorter
    text counts as one run. Two documents are linked if their sets have at least ``percent``
    of their union in common. ``component_id`` is the smallest ``doc_id`` that links reach,
    the document's own included.

    Null and empty texts have no shingles and no links. Repeated rows stay, and are copies of
    each other. A null ``doc_id`` takes part, but names a component only where there is no other.
    Other columns are ignored. ``keep`` stores intermediate tables.
    """
    named = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    sets = keep(named.mapInArrow(_sets(n, percent), "doc long, doc_id long, n_shingles long, node long, sketch array<long>, long_sketch binary, keys array<long>"), "sets")

    # Members of each fragment that different sets share. Exclusive or with the fragment's
    # key puts its members in an order of its own, so fragments have different hubs.
    # Copies are merged first, and lowest and highest combine before the shuffle, so no task takes a whole group.
    turned, fragment = F.col("node").bitwiseXOR(F.col("key")), Window.partitionBy("key")
    placed = sets.select("node", "keys").dropDuplicates(["node"]).select("node", F.explode("keys").alias("key"))
    placed = placed.join(F.broadcast(_common_keys(sets)), "key", "left")
    # Most fragments are in one set only. They are told apart where the keys meet, in one shuffle; common keys are known already.
    rare = placed.where("common is null").select("node", "key", F.count("*").over(fragment).alias("n"))
    shared = rare.where("n > 1").select("node", "key")
    shared = keep(shared.unionByName(placed.where("common").select("node", "key")), "shared")
    hubs = shared.groupBy("key").agg(F.min(turned).alias("low"))
    members = keep(shared.join(hubs, "key").select("node", "key", F.col("low").bitwiseXOR(F.col("key")).alias("hub")), "members")
    live = members.select("node").distinct()
    facts = keep(sets.join(live, "node", "left_semi").select("node", F.col("n_shingles").alias("n"), "sketch", "long_sketch", "doc").dropDuplicates(["node"]), "facts")

    def with_facts(pairs: DataFrame) -> DataFrame:
        a, b = (facts.select(F.col("node").alias(side), F.struct("n", "sketch").alias(f"of_{side}")) for side in "ab")
        return pairs.join(a, "a").join(b, "b").where(_may_link(F.col("of_a"), F.col("of_b"), percent)).select(
            "a", "b", (F.col("of_a.n") + F.col("of_b.n")).alias("n_sum"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """Those of ``pairs`` that are similar. Only texts of sets that may be are read for their n-grams."""
        a, b = (facts.where("long_sketch is not null").select(F.col("node").alias(side), F.col("long_sketch").alias(f"of_{side}")) for side in "ab")
        near = (100 + percent) * _long_sketches_differ("of_a", "of_b") <= (100 - percent) * F.col("n_sum")
        pairs = keep(pairs.join(a, "a", "left").join(b, "b", "left").where(near).select("a", "b", "n_sum"), f"{name}-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        # Repeated rows have one set, which counts once.
        needed = facts.select("doc", "node").join(nodes, "node", "left_semi")
        texts = _only_needed(named.select("doc", "text"), needed).join(needed, "doc").dropDuplicates(["doc", "node"])
        grams = keep(texts.select("node", "text").mapInArrow(_fragments(n), "node long, fragment int, grams array<long>"), f"{name}-grams")
        return keep(_links(pairs, grams, percent), f"{name}-links")

    with_hub = members.where("node != hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    groups = connected_components(linked(with_facts(with_hub), "hub"), keep, "hub-groups")

    # What remains: pairs of one fragment that no chain of links joins yet.
    grouped = members.where("node != hub").join(groups, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    mixed = grouped.withColumns({"low": F.min("component").over(fragment), "high": F.max("component").over(fragment)}).where("low != high")
    side = mixed.join(facts.select("node", "n", "sketch"), "node").select("key", F.struct("node", "component", "n", "sketch").alias("it"))
    left, right = side.withColumnRenamed("it", "x"), side.withColumnRenamed("it", "y")
    apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & _may_link(F.col("x"), F.col("y"), percent)
    rest = left.join(right, "key").where(apart).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), (F.col("x.n") + F.col("y.n")).alias("n_sum")).distinct()
    more = linked(rest, "other")
    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), keep, "groups")

    firsts = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")).join(groups, "node", "left")
    grouped = firsts.select("node", "first", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    names = grouped.join(least, "component").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
