"""Approximate nearest neighbours by low-dimensional projections and a kd-tree.

Vectors are projected to ``DIMENSIONS`` numbers, each a sum of their components with normal
weights. The squared distance of two projections, divided by that of the vectors, has a
chi-square distribution. This tells when a search may stop: once all that is left lies so far
away in the projection that a nearer vector would be there with a chance of under
``1 - certainty`` only.

A kd-tree over the projections of a bounded sample cuts space into cells. All vectors are dealt
to these, and each cell has a kd-tree of its own vectors. A search goes by distance in the
projection, cell by cell and leaf by leaf, and measures the vectors it meets exactly:

1. A query's own cell gives a first distance that its ``k`` nearest don't exceed.
2. With it, the test leaves out far cells before anything is sent there, and then far leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import flat
from shoplytics.operators.ranking import top_within

DIMENSIONS = 8
SAMPLE = 1 << 14
IN_CELL = 16  # sampled vectors in a cell, at least
BLOCK = 2048  # vectors that one search holds; larger cells are dealt into several blocks
LEAF = 128
QUERIES = 512  # searched for at once


def chi_square_limit(certainty: float, dimensions: int = DIMENSIONS) -> float:
    """What a chi-square variable with an even number of ``dimensions`` doesn't exceed with this ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 4
        terms = np.cumprod([1.0, *(x / i for i in range(1, dimensions // 2))])
        low, high = (2 * x, high) if 1 - np.exp(-x) * terms.sum() < certainty else (low, 2 * x)
    return high


def _split(points: np.ndarray, at_most: int) -> list[tuple[np.ndarray, list[tuple[int, float, bool]]]]:
    """The leaves of a kd-tree: rows of ``points``, and the cuts ``(dimension, value, above)`` that lead there."""
    done, open_parts = [], [(np.arange(len(points)), [])]
    while open_parts:
        rows, cuts = open_parts.pop()
        spread = np.ptp(points[rows], axis=0) if len(rows) > at_most else np.zeros(1)
        if not spread.max() > 0:
            done.append((rows, cuts))
            continue
        dimension = int(spread.argmax())
        values = points[rows, dimension]
        # The cut is one of the values above the lowest one, so neither side is empty.
        middle = np.partition(values, len(values) // 2)[len(values) // 2]
        cut = float(middle if middle > values.min() else values[values > middle].min())
        for above in (False, True):
            open_parts.append((rows[(values >= cut) == above], [*cuts, (dimension, cut, above)]))
    return done


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance of each point from each box."""
    out = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        out += np.maximum(np.maximum(low[:, i] - points[:, i, None], points[:, i, None] - high[:, i]), 0) ** 2
    return out


@dataclass
class Cells:
    """The projection, the box of each cell in it, and the number of blocks that each cell is dealt into."""

    weights: np.ndarray
    low: np.ndarray
    high: np.ndarray
    blocks: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights

    def of(self, projected: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        inside = np.ones((len(projected), len(self.low)), bool)
        for i in range(projected.shape[1]):
            inside &= (projected[:, i, None] >= self.low[:, i]) & (projected[:, i, None] < self.high[:, i])
        return inside.argmax(axis=1)


def fit_cells(vectors: DataFrame, seed: int = 0) -> Cells | None:
    """Cells for ``id, vector``, from the ``SAMPLE`` vectors whose ids have the lowest hashes; None without vectors."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return None
    points = _matrix(sample)
    weights = np.random.default_rng(seed).standard_normal((points.shape[1], DIMENSIONS))
    n = vectors.count()
    leaves = _split(points @ weights, max(IN_CELL, BLOCK * len(points) // n))
    low, high = np.full((len(leaves), DIMENSIONS), -np.inf), np.full((len(leaves), DIMENSIONS), np.inf)
    for cell, (_, cuts) in enumerate(leaves):
        for dimension, cut, above in cuts:
            side, nearer = (low, max) if above else (high, min)
            side[cell, dimension] = nearer(side[cell, dimension], cut)
    return Cells(weights, low, high, np.array([-(-len(rows) * n // (len(points) * BLOCK)) for rows, _ in leaves]))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    values, _ = flat(vectors)
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


class Block:
    """Vectors in the leaves of a kd-tree over their projections."""

    def __init__(self, cells: Cells, ids: np.ndarray, vectors: np.ndarray, k: int):
        # Of equal vectors, only those with the k + 1 lowest ids can be among the nearest.
        order = np.lexsort([ids])
        _, equal = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vector = np.argsort(equal.ravel(), kind="stable")
        size = np.bincount(equal.ravel())
        place = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
        order = order[by_vector[place <= k]]
        projected = cells.project(vectors[order])
        leaves = [rows for rows, _ in _split(projected, LEAF)]
        self.k, self.ids, self.vectors = k, [ids[order[rows]] for rows in leaves], [vectors[order[rows]] for rows in leaves]
        self.low, self.high = (np.array([edge(projected[rows], axis=0) for rows in leaves]) for edge in (np.min, np.max))

    def search(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, within: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to ``k`` nearest vectors of each query: its number, their distance (``within`` at most) and id."""
        square, length = within ** 2, (vectors ** 2).sum(axis=1)
        gaps = _gaps(projected, self.low, self.high)
        query, distance, found = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        for leaf in np.argsort(gaps.min(axis=0), kind="stable"):
            going_on = np.flatnonzero(gaps[:, leaf] <= limit * square)
            if not len(going_on):
                continue
            there = self.vectors[leaf]
            there_length = (there ** 2).sum(axis=1)
            rough = length[going_on, None] + there_length - 2 * vectors[going_on] @ there.T
            rough[self.ids[leaf] == ids[going_on, None]] = np.inf
            # The quick formula is only near the true distance, so what it may have misplaced is measured too.
            error = 1e-12 * (length[going_on] + there_length.max())
            least = np.partition(rough, self.k - 1, axis=1)[:, self.k - 1] if len(there) > self.k else np.full(len(going_on), np.inf)
            row, column = np.nonzero((rough <= (np.minimum(least, square[going_on]) + error)[:, None]) & (rough < np.inf))
            exact = np.sqrt(((vectors[going_on[row]] - there[column]) ** 2).sum(axis=1))
            query, distance, found = (np.concatenate(x) for x in ((query, going_on[row]), (distance, exact), (found, self.ids[leaf][column])))
            order = np.lexsort([found, distance, query])
            query, distance, found = query[order], distance[order], found[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            full = place == self.k - 1
            square[query[full]] = np.minimum(square[query[full]], distance[full] ** 2)
            query, distance, found = (x[place < self.k] for x in (query, distance, found))
        return query, distance, found


_ROUTED = "cell int, block int, is_query boolean, within double, id long, vector {}"


def _route(cells: Callable[[], Cells], limit: float | None, is_query: bool) -> Callable:
    """Where each row of ``id, vector, within`` goes: to its own cell, or to all that the ``limit`` leaves."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cells()
        for batch in batches:
            for part in (batch.slice(at, QUERIES) for at in range(0, batch.num_rows, QUERIES)):
                projected, ids = known.project(_matrix(part["vector"])), part["id"].to_numpy()
                if limit is None:
                    row, cell = np.arange(len(ids)), known.of(projected)
                    block = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % known.blocks[cell]
                else:
                    reach = part["within"].to_numpy()[:, None] ** 2 * limit
                    row, cell = np.nonzero(_gaps(projected, known.low, known.high) <= reach)
                    times = known.blocks[cell]
                    row, cell, block = np.repeat(row, times), np.repeat(cell, times), np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                out = part.take(pa.array(row))
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array(cell, pa.int32()), "block": pa.array(block, pa.int32()), "is_query": pa.repeat(is_query, len(row)),
                    "within": out["within"], "id": out["id"], "vector": out["vector"]})

    return rows


def _search(cells: Callable[[], Cells], k: int, limit: float) -> Callable:
    """Search rows in order of cell and block, each block's vectors before its queries."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, key, waiting, block = cells(), None, [], None
        for batch in batches:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("cell", "block", "is_query")], axis=1)
            starts = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
            for start, end in zip(starts[:-1], starts[1:]):
                if start == end:
                    continue
                if key != tuple(keys[start, :2]):
                    key, waiting, block = tuple(keys[start, :2]), [], None
                if not keys[start, 2]:
                    part = batch.slice(start, end - start)
                    waiting.append((part["id"].to_numpy(), _matrix(part["vector"])))
                    continue
                if block is None and waiting:
                    block, waiting = Block(known, *(np.concatenate(x) for x in zip(*waiting)), k), []
                for at in range(start, end if block else start, QUERIES):
                    part = batch.slice(at, min(QUERIES, end - at))
                    ids, vectors = part["id"].to_numpy(), _matrix(part["vector"])
                    query, distance, found = block.search(ids, vectors, known.project(vectors), part["within"].to_numpy(), limit)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(distance)], ["query_id", "id", "distance"])

    return rows


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = 0.98) -> DataFrame:
    """``query_id, rank, id, distance``: the ``k`` nearest vectors found for each query, nearest first.

    Both tables have ``id`` and ``vector``, an array of numbers. Distances are Euclidean and
    exact; equal ones are ranked by id. Each true neighbour is found with a chance of at least
    ``certainty``. A query doesn't find vectors of its own id, and finds all others if there are
    fewer than ``k``.

    Null and zero vectors, those with null or non-finite components or of another length than
    the first of the sample, and rows without an id take no part. A query id that occurs more
    than once counts with one of its vectors; repeated vectors can all be found. Other columns
    are ignored.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors, queries = (t.select(F.col("id").cast("long").alias("id"), "vector").where(usable) for t in (vectors, queries))
    first = vectors.orderBy(F.xxhash64("id"), "id").select(F.size("vector")).first()
    vectors, queries = (t.where(F.size("vector") == (first[0] if first else 0)) for t in (vectors, queries))
    fitted = fit_cells(vectors)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)
    cells, limit = lambda: shared.value, chi_square_limit(certainty)
    schema = _ROUTED.format(vectors.schema["vector"].dataType.simpleString())
    anywhere = F.lit(float("inf")).alias("within")
    dealt = vectors.select("id", "vector", anywhere).mapInArrow(_route(cells, None, False), schema)

    def search(routed: DataFrame) -> DataFrame:
        together = dealt.unionByName(routed).repartition("cell", "block").sortWithinPartitions("cell", "block", "is_query")
        return together.mapInArrow(_search(cells, k, limit), "query_id long, id long, distance double")

    queries = queries.dropDuplicates(["id"])
    at_home = search(queries.select("id", "vector", anywhere).mapInArrow(_route(cells, None, True), schema))
    within = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("within"))
    bounded = queries.join(within, F.col("id") == F.col("query_id"), "left").select("id", "vector", F.coalesce("within", F.lit(float("inf"))).alias("within"))
    found = search(bounded.mapInArrow(_route(cells, limit, True), schema))
    return top_within(found, ["query_id"], [F.asc("distance"), F.asc("id")], k, "rank").select("query_id", "rank", "id", "distance")
