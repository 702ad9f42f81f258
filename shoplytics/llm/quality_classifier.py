"""Document quality by votes of the nearest labelled documents.

A text becomes a row of a term matrix: its character pairs by class (letters, capitals,
digits, each mark, white space), and how evenly it uses its words. A truncated singular
value decomposition of labelled rows gives latent-semantic vectors. Every document is
compared with all labelled vectors by exact cosine products, block by block, and the
nearest ones vote with the weight of their similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import Words, chunks, give_back_memory

# Character classes: 0 white space, 1 control, 2 digits, 3 capitals, 4 letters, 5 outside ASCII, then each mark.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.array([
    0 if b in (9, 10, 11, 12, 13, 32) else 6 + _MARKS.index(b) if b in _MARKS else 1 if b < 32 or b == 127 else
    5 if b > 127 else 2 if chr(b).isdigit() else 3 if chr(b).isupper() else 4 for b in range(256)], np.int64)
_N = 6 + len(_MARKS)
_SHAPE = 8
TERMS = _N * _N + _SHAPE


def terms(texts: pa.Array) -> np.ndarray:
    """One row of term weights for each text; all zero for a null or empty one."""
    out = np.zeros((len(texts), TERMS), np.float32)
    words = Words(texts)
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if not text:
            continue
        kinds = _CLASS[np.frombuffer(text, np.uint8)]
        out[i, :_N * _N] = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) / len(text)
        own = words.codes[words.offsets[i]:words.offsets[i + 1]]
        if len(own):
            again = np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0.0
            common = np.bincount(own - own.min()).max() / len(own) if len(own) > 20 else 0.0
            for j, share in enumerate((again, common)):
                out[i, _N * _N + j * 2 + (share > 0.2)] = share
    return np.sqrt(out, out=out)


@dataclass
class Model:
    """Term weights, the projection to latent vectors, and the labelled vectors with their votes."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    def latent(self, rows: np.ndarray) -> np.ndarray:
        """Latent vectors of length one (zero for rows without terms)."""
        out = (rows * self.weights) @ self.projection
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2048, dimensions: int = 32) -> Model | None:
    """A model of up to ``sample`` labelled documents of each class, those with the lowest hash of their id.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1); rows with a null in either are
    left out, and an id with both labels counts for each. None without labelled texts.
    """
    clean = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label").distinct()
    chosen = None
    for label in (0, 1):
        part = clean.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            packed = [zlib.compress(row.tobytes(), 1) for row in terms(chunk["text"])]  # most terms are zero
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["label"].cast(pa.int32()), pa.array(packed, pa.binary())], ["doc_id", "label", "terms"])

    # The chosen labels are at most two samples, so they can go to every task.
    labelled = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = labelled.mapInArrow(rows, "doc_id long, label int, terms binary").orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * sample).toArrow()
    if not found.num_rows:
        return None
    x = np.empty((found.num_rows, TERMS), np.float32)
    for i, packed in enumerate(found["terms"].to_pylist()):
        x[i] = np.frombuffer(zlib.decompress(packed), np.float32)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    own, directions = np.linalg.eigh((x * weights).T @ (x * weights))
    projection = directions[:, np.argsort(own)[::-1][:dimensions]].astype(np.float32)
    model = Model(weights, projection, np.empty(0), np.array(found["label"], np.float32))
    model.vectors = model.latent(x)
    del x, own, directions
    give_back_memory()  # else the program that plans the job holds it through all later steps
    return model


def vote(latent: np.ndarray, model: Model, neighbours: int = 15, sharpness: int = 8) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, by a power of their cosine."""
    similarity = latent @ model.vectors.T
    k = min(neighbours, similarity.shape[1])
    near = np.empty((len(similarity), k), np.intp)
    for at in range(0, len(near), 64):  # the order of all labelled vectors takes more memory than their similarity
        near[at:at + 64] = np.argpartition(-similarity[at:at + 64], k - 1, axis=1)[:, :k]
    weight = np.clip(np.take_along_axis(similarity, near, axis=1), 1e-6, 1) ** sharpness
    return (weight * model.votes[near]).sum(axis=1) / weight.sum(axis=1)


def classify(docs: DataFrame, model: Model | None, neighbours: int = 15, block: int = 1024) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely label 1 is for the text.

    Null and empty texts score 0, and every text does without a model. Repeated rows stay; a
    column named ``score`` is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m, out = shared.value, [np.empty(0)]
        for chunk in chunks([pa.RecordBatch.from_arrays([texts], ["text"])], max_bytes=4 << 20):
            for at in range(0, chunk.num_rows, block):
                values = terms(chunk["text"].slice(at, block))
                votes = vote(m.latent(values), m, neighbours) if m else np.zeros(len(values))
                out.append(np.where(values.any(axis=1), votes, 0.0))
        return pa.array(np.concatenate(out), pa.float64())

    return docs.withColumn("score", score("text"))
