"""Spelling variants, against an edit distance of one by definition."""

import random
import re
from collections import Counter

import pytest

from shoplytics.llm import spelling
from shoplytics.llm.storage import keeper

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(texts, min_length, min_count, times):
    counts = Counter(w for t in texts for w in WORD.findall((t or "").translate(LOWER)) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit_apart(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= times * n else None for w, n in counts.items()}
    root = lambda w: root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _docs(spark, texts):
    return spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)


def _random_words(choose, n):
    # Made-up words over few letters, so that many lie one edit apart.
    return ["".join(choose.choices("abÉé", [5, 3, 1, 1], k=choose.randint(1, 8))) for _ in range(n)]


@pytest.mark.parametrize("tile, block", [(1 << 16, 32), (100, 7), (20, 2), (5, 1)])
def test_words_that_agree_in_tiles(spark, tile, block):
    words = sorted(set(_random_words(random.Random(1), 300)))
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(3)
    got = spelling.near_words(table, tile, block).collect()
    assert sorted(map(tuple, got)) == [(w, o, i) for w in words for i, o in enumerate(words) if one_edit_apart(w, o)]


@pytest.mark.parametrize("min_length", [1, 4])
def test_variants_of_random_words(spark, min_length):
    choose = random.Random(min_length)
    words = _random_words(choose, 150)
    texts = [" ".join(choose.choices(words, [1 / (i + 1) for i in range(150)], k=30)) + choose.choice(["9", "-Ab\n", "日"]) for _ in range(60)] + [None, "", "-"]
    got = spelling.spelling_variants(_docs(spark, texts), keeper(spark, "t"), min_length, 2, 3).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == variants_by_hand(texts, min_length, 2, 3)


def test_variants_of_very_long_words_and_chains(spark):
    texts = ["w" * 30_000 + " " + "w" * 30_001] * 2 + ["greeting " * 100, "greetinx " * 10, "greetixx greetixx ", "Greetings " * 100]
    got = {r.word: r for r in spelling.spelling_variants(_docs(spark, texts), keeper(spark, "t")).collect()}
    assert set(map(tuple, got.values())) == variants_by_hand(texts, 7, 2, 10)
    assert got["greetinx"].root == "greeting" and got["w" * 30_000].n_near == 1


def test_no_words(spark):
    assert spelling.spelling_variants(_docs(spark, []), keeper(spark, "t")).collect() == []
