"""Groups spelling variants: words one edit away from a far more frequent word.

Two words are one inserted, deleted or replaced letter apart exactly when their common
prefix and suffix together reach the longer one's length minus one. So they agree outside
one of ``PARTS`` equal parts of the longer word, and only words that agree there are compared.
They lie next to each other in padded matrices of code points, and whole blocks of rows are
compared at once. Where very many words agree, they are dealt into tiles, and each pair of
tiles is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.words import chunks

BETWEEN_WORDS = r"[^A-Za-z\x{C0}-\x{FF}]+"
PARTS = 3
TILE = 1 << 16  # letters of words that agree, which are compared with as many others
BLOCK = 32  # rows of a matrix
_CELLS = 1 << 22  # compared in one step


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z in lower case, of at least ``min_length`` letters and ``min_count`` occurrences."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(pc.drop_null(chunk["text"])), BETWEEN_WORDS))
            found = words.value_counts()
            out = pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
            yield out.filter(pc.greater_equal(pc.utf8_length(out["word"]), min_length))

    return docs.select("text").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _whole_groups(batches: Iterator[pa.RecordBatch], letters: int) -> Iterator[pa.RecordBatch]:
    """Rows in the same order, cut between groups into batches of about that many ``letters``, one group at least."""
    rest = None
    for batch in batches:
        rest = pa.concat_batches([rest, batch]) if rest else batch
        group, total = rest["group"].to_numpy(), np.cumsum(rest["longer"].to_numpy())
        ends = np.flatnonzero(group[1:] != group[:-1]) + 1
        at = 0
        while len(ends) and at < ends[-1]:
            most = np.searchsorted(total[ends - 1], letters + (total[at - 1] if at else 0), side="right") - 1
            end = int(ends[max(most, np.searchsorted(ends, at, side="right"))])
            yield rest.slice(at, end - at)
            at = end
        rest = rest.slice(at)
    if rest:
        yield rest


def _matrices(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words, filled up with 0, read from the front and from the back."""
    ahead = np.array(words.to_pylist()).view(np.uint32).reshape(len(words), -1)
    place = (ahead > 0).sum(axis=1, keepdims=True) - 1 - np.arange(ahead.shape[1])
    return ahead, np.where(place >= 0, np.take_along_axis(ahead, np.maximum(place, 0), axis=1), 0)


def _near_rows(rows: pa.RecordBatch, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of rows of one group, and of those tiles that it compares, whose words are one edit apart."""
    n = len(rows)
    ahead, back = _matrices(rows["word"])
    group, tile, longer, length, end = (rows[c].to_numpy() for c in ("group", "tile", "longer", "length", "end"))
    tiles_differ = rows["tiles_differ"].to_numpy(zero_copy_only=False)
    # Each block is compared with itself and all later ones that its last group reaches.
    last_of_group = np.concatenate([np.flatnonzero(group[1:] != group[:-1]), [n - 1]])
    last = np.minimum(np.arange(block - 1, n + block - 1, block), n - 1)
    times = last_of_group[np.searchsorted(last_of_group, last)] // block - last // block + 1
    left = np.repeat(np.arange(len(times)), times)
    right = left + np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    step = max(1, _CELLS // (block * block * ahead.shape[1]))
    for at in range(0, len(left), step):
        i, j = ((side[at:at + step, None] * block + np.arange(block)) for side in (left, right))
        inside = (i < n)[:, :, None] & (j < n)[:, None]
        i, j = np.minimum(i, n - 1)[:, :, None], np.minimum(j, n - 1)[:, None]
        prefix, suffix = ((side[i] == side[j]).argmin(axis=3) for side in (ahead, back))
        found = inside & (i < j) & (group[i] == group[j]) & (tiles_differ[i] == (tile[i] != tile[j]))
        # Equal letters in a row let a pair agree outside several parts; the one where the prefix ends counts.
        found &= (np.maximum(length[i], length[j]) == longer[i]) & (prefix + suffix >= longer[i] - 1) & (prefix < end[i])
        pair, a, b = np.nonzero(found)
        yield i[pair, a, 0], j[pair, 0, b]


def _compare(tile: int, block: int) -> Callable:
    """Near words among rows in order of ``group``: ``word, other, other_n``, in both directions."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, 2 * tile):
            for i, j in _near_rows(part, block):
                one, other = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
                yield pa.RecordBatch.from_arrays([part["word"].take(one), part["word"].take(other), part["n"].take(other)], ["word", "other", "other_n"])

    return rows


def near_words(words: DataFrame, tile: int = TILE, block: int = BLOCK) -> DataFrame:
    """``word, other, other_n`` for all pairs of distinct ``words`` (``word, n``) that are one edit apart.

    ``tile`` and ``block`` bound what one task and one comparison hold, and change no result.
    """
    length = F.length("word")

    def outside(part: int, more: int):
        """What a word has in common with one that differs in this part; the longer one has ``more`` letters."""
        start, end = (F.floor((length + more) * i / PARTS).cast("int") for i in (part, part + 1))
        same = F.concat(F.left("word", start), F.lit(" "), F.right("word", length + more - end))
        return F.struct((length + more).alias("longer"), end.alias("end"), same.alias("same"))

    placed = words.select("word", "n", length.alias("length"), F.inline(F.array(*(outside(part, more) for part in range(PARTS) for more in (0, 1)))))
    key = ["longer", "end", "same"]
    large = placed.groupBy(*key).agg(F.ceil(F.count("*") * F.col("longer") / tile).alias("tiles")).where("tiles > 1")
    dealt = placed.join(large, key, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    group = F.xxhash64(*key, F.least("tile", "with"), F.greatest("tile", "with")).alias("group")
    rows = pairs.select("word", "n", "length", "longer", "end", "tile", (F.col("tile") != F.col("with")).alias("tiles_differ"), group)
    return rows.repartition("group").sortWithinPartitions("longer", "group").mapInArrow(_compare(tile, block), "word string, other string, other_n long")


def _follow(forms: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``word, root``: where the chain of each ``word, form`` ends. Each round doubles the steps taken."""
    reached, step = keep(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while not reached.join(reached.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        step += 1
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = keep(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{step}")
    return reached


def spelling_variants(docs: DataFrame, keep: Callable[[DataFrame, str], DataFrame], min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the column ``text``.

    ``form`` is the most frequent word one edit away (the first in order of code points, if
    several are), if it is at least ``times`` as frequent as the word; else null. ``root`` is
    where the forms of forms end, the word itself if it has none. ``n_near`` counts all words
    one edit away. See :func:`count_words` for what counts as a word.

    Null and empty texts have no words, repeated rows count again, and other columns are
    ignored. ``keep`` stores intermediate tables.
    """
    words = keep(count_words(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = keep(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = _follow(found.where("form is not null"), keep)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
