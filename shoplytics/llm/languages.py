"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. Within a context that was
seen ``n`` times before ``d`` different bytes, a byte seen ``c`` times costs
``log2((n + d) / c)`` bits; any other costs ``log2((n + d) / d)`` bits to escape and
then what the context without its first byte asks. A text belongs to the language whose
frozen statistics encode it in the fewest bits.

Letters A-Z count as lower case, and everything else in ASCII as a space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import chunks

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_LETTER = re.compile(r"[^\W\d_]")
ORDER = 3


def _stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The normalised bytes of texts, each after ``ORDER`` spaces, and where each text starts."""
    pad = b" " * ORDER
    data = [pad + text.translate(_PLAIN) for text in texts]
    starts = np.cumsum([0, *map(len, data)])
    return np.frombuffer(b"".join(data) or pad, np.uint8), starts


def _grams(data: np.ndarray) -> np.ndarray:
    """Every four bytes in a row, as one number."""
    wide = data.astype(np.int64)
    return (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, max_bytes=32 << 20):
        texts, langs = chunk["text"].to_pylist(), np.array(chunk["lang"].to_pylist(), object)
        for lang in sorted(set(langs)):
            data, starts = _stream([texts[i] for i in np.flatnonzero(langs == lang)])
            inside = np.ones(len(data), bool)
            for i in range(ORDER):
                inside[np.minimum(starts[:-1] + i, len(data) - 1)] = False
            found = pd.Series(_grams(data)[inside[ORDER:]]).value_counts(sort=False)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.index.to_numpy()), pa.array(found.to_numpy())], ["lang", "gram", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number lies among the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Model:
    """The code lengths of every language, by length of context.

    ``orders[k]`` has four arrays: the bytes seen after contexts of ``k`` bytes, in order, and
    their bits; these contexts, in order, and the bits to escape from them. A byte with its
    context, or a context, is one number, above it the number of its language.
    """

    languages: list[str]
    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def bits(self, grams: np.ndarray, lang: int) -> np.ndarray:
        """For each four bytes in a row, what the last one costs after the others."""
        cost = np.full(len(grams), 8.0)  # before any statistics, every byte costs eight bits
        for order, (seen, seen_bits, contexts, escape_bits) in enumerate(self.orders):
            gram = grams & ((1 << 8 * (order + 1)) - 1)
            at, known = _find(contexts, (lang << 32) | (gram >> 8))
            cost = np.where(known, escape_bits[at] + cost, cost)
            at, known = _find(seen, (lang << 32) | gram)
            cost = np.where(known, seen_bits[at], cost)
        return cost


def build_model(counts: pd.DataFrame) -> Model:
    """The code lengths for counts ``lang, gram, n`` of four bytes in a row."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return Model([], [])
    lang = pd.Categorical(counts["lang"], categories=languages).codes.astype(np.int64) << 32
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    orders = []
    for order in range(ORDER + 1):
        seen, row = np.unique(lang | (gram & ((1 << 8 * (order + 1)) - 1)), return_inverse=True)
        times = np.bincount(row, n)
        contexts, row = np.unique((seen >> 32 << 32) | ((seen & 0xFFFFFFFF) >> 8), return_inverse=True)
        kinds = np.bincount(row)
        total = np.bincount(row, times) + kinds
        orders.append((seen, np.log2(total[row] / times), contexts, np.log2(total / kinds)))
    return Model(languages, orders)


def fit(docs: DataFrame) -> Model:
    """Statistics of all documents with a text and a ``lang``.

    Counts are summed by Spark, and the model keeps all of them (four bytes in a row, by
    language). Its size follows the languages and their scripts, not the number of documents.
    """
    known = docs.where("text is not null and lang is not null").select(F.col("text").cast("binary").alias("text"), "lang")
    counts = known.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return build_model(counts.toArrow().to_pandas())


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the language's probability if all were equally likely before.

    ``und`` with score 0 for a null text, one without any letter, and without statistics.
    Equal code lengths go to the first language in order of name. Repeated rows stay;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for chunk in chunks(batches, max_bytes=4 << 20):
            texts = chunk["text"].to_pylist()
            data, starts = _stream([(t or "").encode() for t in texts])
            codes, distinct = pd.factorize(_grams(data))
            total = np.empty((len(texts), len(m.languages)))
            for lang in range(len(m.languages)):
                cost = np.concatenate([[0], np.cumsum(m.bits(distinct, lang)[codes])])
                total[:, lang] = cost[starts[1:] - ORDER] - cost[starts[:-1]]
            known = np.array([bool(t and m.languages and _LETTER.search(t)) for t in texts])
            best = total.argmin(axis=1) if m.languages else np.zeros(len(texts), int)
            odds = np.exp2(total.min(axis=1, keepdims=True, initial=np.inf) - total).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array([m.languages[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, 1 / np.maximum(odds, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double")
