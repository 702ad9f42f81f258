"""Components of similar documents, against a comparison of all pairs."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.llm.similar_documents import _only_needed, similar_documents
from shoplytics.llm.storage import keeper

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, n):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = [(i, shingles(t, n)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for x in range(len(sets)):
        for y in range(x):
            a, b = sets[x][1], sets[y][1]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(x)] = find(y)
    least = {}
    for x, (i, _) in enumerate(sets):
        least[find(x)] = min(least.get(find(x), i), i)
    return sorted((i, len(s), least[find(x)]) for x, (i, s) in enumerate(sets))


def edited(words, share, source):
    return [source.choice("abcdefgh") + w if source.random() < share else w for w in words]


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_planted_near_copies(spark, n, percent):
    source = random.Random(n)
    rows = []
    for length in (2, 4, 8, 12, 20, 45, 130, 700, 4000):
        for _ in range(3):
            base = [f"w{source.randrange(5000)}" for _ in range(length)]
            rows += [(" ".join(edited(base, share, source))) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05) for _ in range(4)]
    rows += ["", None, "  \n ", "One", "one", "one two"]
    source.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(4)
    assert sorted(map(tuple, similar_documents(docs, keeper(spark, "t"), n, percent).collect())) == brute_force(rows, n, percent)


def test_corpus_tables(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_documents(docs, keeper(spark, "t"), 3, 90).collect())) == brute_force(rows, 3, 90)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, None), (9, "")], "doc_id long, text string")
    got = sorted(map(repr, map(tuple, similar_documents(docs, keeper(spark, "t"), 3, 90).collect())))
    assert got == sorted(map(repr, [(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None), (9, 0, 9)]))
    assert similar_documents(docs.limit(0), keeper(spark, "t")).collect() == []


def test_repeated_and_nameless_rows_of_long_texts(spark):
    source = random.Random(8)
    base = [f"w{source.randrange(90000)}" for _ in range(6000)]
    near, half = edited(base, 0.01, source), base[:4500] + [f"v{i}" for i in range(1500)]
    other = [f"u{i}" for i in range(2004)]
    rows = [(3, " ".join(base)), (None, " ".join(near)), (7, " ".join(half)), (7, " ".join(half)), (8, " ".join(other)), (9, " ".join(other + base[:400]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = similar_documents(docs, keeper(spark, "t"), 5, 80)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [
        (3, 5996, 3), (None, len(shingles(rows[1][1], 5)), 3), (7, 5996, 7), (7, 5996, 7), (8, 2000, 8), (9, 2400, 8)]))


def test_copies_are_merged_before_their_groups_are_formed(spark):
    plans, stored = {}, keeper(spark, "t")

    def keep(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, name)

    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(i, text + " end" * (i % 2)) for i in range(20)], "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs, keep).collect()} == {0}
    assert "Window" not in plans["members"]


def test_components_of_chains_and_stars(spark):
    source = random.Random(5)
    names = source.sample(range(1000), 400)
    edges = [(names[i], names[i + 1]) for i in range(0, 150)] + [(names[200], names[i]) for i in range(201, 300)] + [(1, 1), (None, 2)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges + edges[:9], "a long, b long"), keeper(spark, "t")).collect()))
    chain, star = names[:151], names[200:300]
    assert got == {x: min(chain) for x in chain} | {x: min(star) for x in star}


def test_no_needed_text_is_left_out_and_most_others_are(spark):
    texts = spark.range(-20_000, 20_000).select(F.xxhash64("id").alias("doc"), F.col("id").cast("string").alias("text"))
    needed = texts.where("text % 40 = 0").select("doc")
    found = {r.text for r in _only_needed(texts, needed).collect()}
    assert {str(i) for i in range(-20_000, 20_000, 40)} <= found
    assert len(found) < 1_100
    assert _only_needed(texts, needed.limit(0)).isEmpty()
