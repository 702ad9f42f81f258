"""Removing passages that repeat across documents, line by line.

Each document is a sequence of line ids. A suffix array over these sequences, built by
distributed prefix doubling, sorts all places by the lines that follow them: the sorted
length grows from one line to 4, 16 and so on, and places that agree in it have the same
rank. Places that share their first ``m`` lines lie side by side, an interval of common
prefixes, which is named by the ranks of the stretches that cover those lines. In each
interval the first place in order of document id keeps its lines and all later ones lose them.

The stretches compared are, for each line, the fewest lines that start there and the fewest
that end there and hold ``min_words`` words. Every longer repeat consists of such stretches,
so its whole length goes. Lines and stretches that occur once drop out at once, which
leaves little to sort in each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shoplytics.llm.words import chunks, flat


PLACES = "doc long, doc_id long, lines array<long>, stretches array<array<int>>"


def _lines(min_words: int) -> Callable:
    """For each text, its lines with words: a hash, and the lengths of the stretches that start there.

    A stretch has ``min_words`` words or more, and fewer without its first or without its last line.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, max_bytes=2 << 20):
            lines, offsets = flat(pc.split_pattern(pc.fill_null(chunk["text"], ""), "\n"))
            lines = pc.ascii_trim_whitespace(lines)
            filled = pc.binary_length(lines).to_numpy(zero_copy_only=False) > 0
            offsets = np.concatenate([[0], np.cumsum(filled)])[offsets]
            lines = lines.filter(pa.array(filled))
            words = pc.list_value_length(pc.ascii_split_whitespace(lines)).to_numpy(zero_copy_only=False)
            hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, lines.cast(pa.binary()).to_pylist()), np.uint64, len(lines)).view(np.int64)
            total = np.concatenate([[0], np.cumsum(words)])
            at = np.arange(len(lines))
            end = np.searchsorted(total, total[:-1] + min_words)
            start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
            forward, back = end <= np.repeat(offsets[1:], np.diff(offsets)), start >= np.repeat(offsets[:-1], np.diff(offsets))
            # Start and length as one number; a stretch has min_words lines at most.
            found = np.unique(np.concatenate([
                at[forward] * (min_words + 1) + (end - at)[forward], start[back] * (min_words + 1) + (at + 1 - start)[back]]))
            own = np.searchsorted(found, np.arange(len(lines) + 1) * (min_words + 1)).astype(np.int32)
            stretches = pa.ListArray.from_arrays(pa.array(own), pa.array((found % (min_words + 1)).astype(np.int32)))
            bounds = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [chunk["doc"], chunk["doc_id"], *(pa.ListArray.from_arrays(bounds, x) for x in (pa.array(hashed), stretches))],
                ["doc", "doc_id", "lines", "stretches"])

    return rows


def _repeated_stretches(places: DataFrame, keep: Callable[[DataFrame, str], DataFrame], min_words: int) -> DataFrame:
    """``doc, pos, stretch`` of every stretch that an earlier place has too.

    ``places`` has ``doc, doc_id, pos, rank, stretches``; at first, a line's hash is its rank.
    Each round doubles the sorted length twice.
    """
    repeated = places.groupBy("rank").count().where("count > 1").select("rank")
    places, length, due = places.join(repeated, "rank", "left_semi"), 1, []
    lines = Window.partitionBy("doc").orderBy("pos")
    ranks = ["rank", "rank_1", "rank_2", "rank_3"]
    while True:
        # The ranks one, two and three lengths further on; null where nothing repeated lies.
        ahead = {f"rank_{i}": F.first("rank").over(lines.rangeBetween(i * length, i * length)) for i in (1, 2, 3)}
        places = keep(places.withColumns(ahead), f"ranks-{length}")
        # The interval of a stretch of m lines, from length to four times that: the ranks that cover it, the last of them ending with it.
        ends = places.select("doc", F.col("pos").alias("end"), F.col("rank").alias("end_rank"))
        own = places.withColumn("stretch", F.explode("stretches")).where((F.col("stretch") >= length) & (F.col("stretch") < 4 * length))
        # Without one of these ranks, a part of the stretch occurs once, and so does the stretch.
        for i in (1, 2):
            own = own.where((F.col("stretch") < (i + 1) * length) | F.col(f"rank_{i}").isNotNull())
        covers = [F.when(F.col("stretch") >= (i + 1) * length, F.col(f"rank_{i}")).alias(f"rank_{i}") for i in (1, 2)]
        due.append(own.withColumn("end", F.col("pos") + F.col("stretch") - length).join(ends, ["doc", "end"]).select(
            "doc", "doc_id", "pos", "stretch", "rank", *covers, "end_rank"))
        if 4 * length > min_words or places.where(F.array_max("stretches") >= 4 * length).isEmpty():
            break
        # Sorting all runs of four ranks gives the ranks of four times the length.
        runs = places.where("rank_1 is not null and rank_2 is not null and rank_3 is not null").select("doc", "doc_id", "pos", "stretches", *ranks)
        order = runs.groupBy(*ranks).count().where("count > 1").select(*ranks).repartitionByRange(*ranks).sortWithinPartitions(*ranks)
        order = keep(order.withColumn("new_rank", F.monotonically_increasing_id()), f"order-{4 * length}")
        length *= 4
        places = runs.join(order, ranks).select("doc", "doc_id", "pos", "stretches", F.col("new_rank").alias("rank"))
    # Of each interval the first place stays.
    stretches = reduce(DataFrame.unionByName, due).withColumn("interval", F.xxhash64("stretch", "rank", "rank_1", "rank_2", "end_rank"))
    first = stretches.groupBy("interval").agg(F.min(F.struct("doc_id", "doc", "pos")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return stretches.join(first, "interval").where("doc != first.doc or pos != first.pos").select("doc", "pos", "stretch")


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed", IntegerType())]))
def _cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Texts without the lines in ``cuts``, nor the blank lines after those."""
    out = []
    for text, own in zip(texts.to_pylist(), cuts.to_pylist()):
        if text is None:
            out.append(None)
            continue
        gone = {line for cut in own for line in range(cut["pos"], cut["pos"] + cut["stretch"])}
        kept, at, last = [], 0, False
        for line in text.split("\n"):
            if line.strip(" \t\r\v\f"):
                last = at in gone
                at += 1
            if not last:
                kept.append(line)
        out.append({"text": "\n".join(kept), "removed": len(gone)})
    return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.int32())]))


def remove_repeated_lines(docs: DataFrame, keep: Callable[[DataFrame, str], DataFrame], min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text``, and ``removed_lines``, how many lines went.

    A passage is a run of whole lines with ``min_words`` words or more. Its first copy stays:
    the one with the lowest ``doc_id`` (null first), and within a document the first. Blank
    lines don't part a run; white space around a line doesn't matter. A document may lose all
    its lines; its text is then empty. Null texts stay null. Rows that repeat id and text are
    one document and get the same text. Other columns stay; ``removed_lines`` is replaced.
    ``keep`` stores intermediate tables.
    """
    key = F.xxhash64("doc_id", F.xxhash64("text"))
    lines = docs.select(key.alias("doc"), "doc_id", "text").mapInArrow(_lines(min_words), PLACES)
    placed = lines.select("doc", "doc_id", F.posexplode(F.arrays_zip("lines", "stretches")).alias("pos", "line"))
    places = keep(placed.select("doc", "doc_id", "pos", F.col("line.lines").alias("rank"), "line.stretches"), "lines")
    cuts = _repeated_stretches(places, keep, min_words).groupBy("doc").agg(F.collect_set(F.struct("pos", "stretch")).alias("_cuts"))
    joined = docs.withColumn("_doc", key).join(cuts.withColumnRenamed("doc", "_doc"), "_doc", "left")
    # Only texts that lose lines go through Python. Spark would cut them again for a filter on the
    # result, in a second worker of the same task; what isn't deterministic is computed once.
    cut = joined.withColumn("_cut", _cut.asNondeterministic()(F.when(F.col("_cuts").isNotNull(), F.col("text")), "_cuts"))
    changed = F.col("_cut").isNotNull()
    return cut.withColumns({
        "text": F.when(changed, F.col("_cut.text")).otherwise(F.col("text")),
        "removed_lines": F.coalesce("_cut.removed", F.lit(0)),
    }).drop("_doc", "_cuts", "_cut")
