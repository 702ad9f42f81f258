"""How the vocabulary of each source differs from that of other sources in its language.

Arrow's own text functions lower, split, encode and count the terms of each batch, so only
distinct terms with partial counts leave a task. Spark merges them into one row a term with
its count in every source: a column of the matrix of terms and sources. These columns are
dealt into shards, each shard sums the divergences of all pairs of sources over its own
terms, and the sums of all shards are added up.

Shares are whole numbers of a billionth, and every step is exact, so results don't depend on
how the work was divided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import chunks
from shoplytics.operators.ranking import number_within, top_within

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARE = 10 ** 9
SHARD = 1 << 14  # terms in a shard of the matrix
_CELLS = 1 << 20  # of the matrix that one step compares


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and texts that hold it. A null term stands for the source itself."""
    for chunk in chunks(batches):
        group = pa.table({"lang": chunk["lang"], "source": chunk["source"]})
        split = pc.split_pattern_regex(pc.ascii_lower(chunk["text"]), BETWEEN_TERMS)
        terms = pc.list_flatten(split).dictionary_encode()
        found = pa.table({"doc": pc.list_parent_indices(split), "term": terms.indices, "n": pa.repeat(1, len(terms))})
        in_doc = found.group_by(["doc", "term"]).aggregate([("n", "sum")])
        known = group.group_by(["lang", "source"]).aggregate([])
        number = known.append_column("group", pa.array(range(len(known))))
        groups = group.append_column("doc", pa.array(range(len(group)))).join(number, ["lang", "source"]).sort_by("doc")["group"]
        merged = pa.table({"group": groups.take(in_doc["doc"]), "term": in_doc["term"], "n": in_doc["n_sum"]}).group_by(["group", "term"]).aggregate(
            [("n", "sum"), ("n", "count")])
        merged = merged.select(["group", "term", "n_sum", "n_count"]).combine_chunks()
        out = pa.table({"lang": known["lang"].take(merged["group"]), "source": known["source"].take(merged["group"]),
                        "term": terms.dictionary.take(merged["term"]), "n": merged["n_sum"], "docs": merged["n_count"]})
        yield from out.filter(pc.not_equal(out["term"], "")).to_batches()
        nothing = pa.repeat(0, len(known))
        yield from pa.table({"lang": known["lang"], "source": known["source"], "term": pa.nulls(len(known), pa.string()), "n": nothing, "docs": nothing}).to_batches()


def _share(n: Column, total: Column, size: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``total`` occurrences among ``size`` terms, rounded down, plus 1."""
    wide = F.lit(SHARE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.call_function("div", wide, (total + size).cast("decimal(19,0)")) + 1


def shares(n: np.ndarray, total: np.ndarray, size: int) -> np.ndarray:
    """As :func:`_share`; three digits at a time, so that no step leaves 64 bits."""
    all_terms = total + size
    out, rest = np.divmod(n + 1, all_terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, all_terms)
        out = out * 1000 + digits
    return out + 1


def _compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """The divergence of each source from each other one, over the terms of one shard."""
    names = sources["source"].combine_chunks()
    n_sources, total, size = len(names), sources["total"].to_numpy()[:, None], sources["size"][0].as_py()
    counts = terms["counts"].combine_chunks()
    value = np.zeros((n_sources, n_sources), np.int64)
    step = max(1, _CELLS // n_sources)
    for at in range(0, len(counts), step):
        part = counts.slice(at, step)
        cells = pc.list_flatten(part)
        n = np.zeros((n_sources, len(part)), np.int64)
        n[pc.index_in(cells.field("source"), names).to_numpy(), pc.list_parent_indices(part).to_numpy()] = cells.field("n").to_numpy()
        share = shares(n, total, size)
        for i in range(n_sources):
            value[i] += ((share[i] - share) ** 2 // share).sum(axis=1)
    one, other = np.nonzero(~np.eye(n_sources, dtype=bool))
    lang = sources["lang"].combine_chunks()
    return pa.table({"lang": lang.take(pa.array(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": value[one, other]})


def compare_vocabularies(docs: DataFrame, keep: Callable[[DataFrame, str], DataFrame], min_docs: int = 3, n_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Part ``pair`` ranks all other sources of the language by their chi-square divergence, part
    ``term`` the up to ``n_terms`` terms that the source uses more than its language does, by
    their share in that divergence. Terms are runs of letters A-Z, in lower case, and of
    characters outside ASCII. Those in fewer than ``min_docs`` documents of a language don't count.

    A null text, language or source counts as empty text. Repeated rows are documents of their
    own. Sources without any term are compared too. Ties are ranked by item. Other columns of
    ``docs`` are ignored, and an empty table gives none. ``keep`` stores intermediate tables.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = filled.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    merged = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    columns = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
    columns = keep(columns.where(F.col("term").isNull() | (F.col("docs") >= min_docs)), "terms")

    cells = columns.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))
    langs = columns.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("term").alias("size"))
    totals = keep(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"), "totals")

    p, q = F.col("p"), F.col("q")
    used = cells.where("term is not null and n > 0").join(totals, ["lang", "source"])
    used = used.withColumns({"p": _share(F.col("n"), F.col("total"), F.col("size")), "q": _share(F.col("lang_n"), F.col("lang_total"), F.col("size"))})
    terms = used.where(p > q).select("lang", "source", F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value"))

    shards = F.call_function("div", F.col("size"), F.lit(SHARD)) + 1
    dealt = columns.where("term is not null").join(langs, "lang").select("lang", F.pmod(F.xxhash64("term"), shards).alias("shard"), "counts")
    sources = totals.select("lang", "source", "total", "size", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"))
    partial = dealt.groupBy("lang", "shard").cogroup(sources.groupBy("lang", "shard")).applyInArrow(
        _compare_sources, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = [F.desc("value"), F.asc("item")]
    ranked = number_within(pairs.withColumn("part", F.lit("pair")), ["lang", "source"], order, "rank").unionByName(
        top_within(terms.withColumn("part", F.lit("term")), ["lang", "source"], order, n_terms, "rank"))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
