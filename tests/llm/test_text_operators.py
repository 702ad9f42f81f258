"""Line dedup, decontamination, rules, license and page filters, and the two learned models."""

import os
import random
import re
import subprocess
import sys
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm import decontamination, languages, licenses, line_dedup, quality_classifier, quality_rules, url_filters
from shoplytics.llm.storage import keeper

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_memory_freed_between_chunks_goes_back_to_the_system():
    code = """
import re
import subprocess
import sys
import numpy as np
import pyarrow as pa
from shoplytics.llm.words import chunks

def held():
    return int(re.search(r"RssAnon:\\s+(\\d+)", open("/proc/self/status").read())[1]) >> 10

texts = pa.RecordBatch.from_pydict({"text": ["a text", None]})
before = held()
for chunk in chunks(iter([texts, texts])):
    work = np.ones(30 << 17)
    del work
    work, after = np.ones(28 << 17), [bytes(2000) for _ in range(100)]
    del work
print(held() - before)
"""
    grown = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[2]).stdout
    assert int(grown.split()[-1]) < 10


# ---- line dedup

def cut_by_hand(rows, min_words):
    """Documents in order: every run of lines with enough words, however long, goes if an earlier place has it."""
    split = [(i, [x.strip() for x in (t or "").split("\n") if x.strip()]) for i, t in rows]
    seen, gone = set(), {}
    for i, lines in split:
        own = set()
        for at in range(len(lines)):
            words = 0
            for end in range(at, len(lines)):
                words += len(lines[end].split())
                if words >= min_words:
                    key = tuple(lines[at:end + 1])
                    if key in seen:
                        own |= set(range(at, end + 1))
                    seen.add(key)
        gone[i] = len(own)
    return gone


@pytest.mark.parametrize("min_words", [6, 20])
def test_repeated_passages_lose_their_later_copies(spark, min_words):
    source = random.Random(min_words)
    line = lambda: " ".join(source.choice("abcdefghijklmnop") * source.randint(1, 3) for _ in range(source.randint(1, 4)))
    passages = [[line() for _ in range(source.randint(1, 25))] for _ in range(8)]
    texts = ["\n".join(x for part in range(source.randint(0, 5)) for x in (source.choice(passages) if source.random() < 0.6 else [line()] + [""] * source.randint(0, 1)))
             for _ in range(60)] + [None, "", "\n\n"]
    got = line_dedup.remove_repeated_lines(_docs(spark, texts).repartition(3), keeper(spark, "t"), min_words).collect()
    assert {r.doc_id: r.removed_lines for r in got} == cut_by_hand(enumerate(texts), min_words)
    for r in got:
        if not r.removed_lines:
            assert r.text == texts[r.doc_id]
        else:
            assert len([x for x in r.text.split("\n") if x.strip()]) == len([x for x in texts[r.doc_id].split("\n") if x.strip()]) - r.removed_lines


def test_a_filter_on_cut_texts_does_not_cut_them_again(spark):
    cut = line_dedup.remove_repeated_lines(_docs(spark, ["a b\nc d", "a b\ne f"]), keeper(spark, "t"), min_words=2)
    left = cut.where("removed_lines > 0 and text like 'e%'")
    assert left._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.text, r.removed_lines) for r in left.collect()] == [(1, "e f", 1)]


@pytest.mark.parametrize("outer", [1, 4])
def test_unique_lines_between_repeated_ones_stay(spark, outer):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    header, footer = [line(f"h{i}x", 1) for i in range(outer)], [line(f"f{i}x", 40 // outer) for i in range(outer)]
    texts = ["\n".join([*header, line(own, 10), *footer]) for own in "abc"]
    got = line_dedup.remove_repeated_lines(_docs(spark, texts), keeper(spark, "t")).collect()
    assert {r.doc_id: (r.removed_lines, r.text) for r in got} == {i: (0, t) for i, t in enumerate(texts)}


def test_short_lines_at_either_end_of_a_repeated_run_go(spark):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    runs = ["\n".join(line(f"{words}x{i}x", n) for i, n in enumerate(words)) for words in ([60, 10, 10], [10, 10, 60], [5, 60, 5], [30, 10, 30])]
    got = line_dedup.remove_repeated_lines(_docs(spark, runs + [f"{run}\nown" for run in runs]), keeper(spark, "t")).collect()
    assert {r.doc_id: (r.removed_lines, r.text) for r in got} == {**{i: (0, run) for i, run in enumerate(runs)}, **{i: (3, "own") for i in range(4, 8)}}


def test_lines_of_nothing(spark):
    assert line_dedup.remove_repeated_lines(_docs(spark, []), keeper(spark, "t")).collect() == []


# ---- benchmark passages

NORMAL = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def hits_by_hand(text, items, window):
    words = NORMAL.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, other in items:
        own = NORMAL.findall((other or "").translate(LOWER))
        for i in range(max(1, len(own) - window + 1) if own else 0):
            run = own[i:i + window]
            for at in range(len(words) - len(run) + 1):
                if words[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("max_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, max_bytes):
    source = random.Random(1)
    words = ["alpha", "Beta", "é", "x1", "gamma", "Δ"]
    items = [(i, source.choice([" ", ", ", "--"]).join(source.choice(words) for _ in range(source.randint(0, 9)))) for i in range(25)] + [(3, "alpha x1"), (77, None)]
    texts = ["! ".join(source.choice(words + [items[5][1], items[9][1].upper()]) for _ in range(source.randint(0, 40))) for _ in range(80)] + [None, "", "--- ..."]
    found = decontamination.find_passages(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 4, max_bytes)
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r.item_ids) == hits_by_hand(texts[r.doc_id], items, 4)
        if max_bytes > 300:
            assert sum(len(NORMAL.findall(texts[r.doc_id].translate(LOWER)[s.start:s.end])) for s in r.spans) == r.n_hit
    assert found.where(decontamination.is_contaminated()).count() == sum(r.n_hit > 0 and 20 * r.n_hit >= r.n_words for r in rows)


def test_empty_benchmark_finds_nothing(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_passages(_docs(spark, ["a b", None]), none).collect()] == [0, 0]


# ---- quality rules

def statistics_by_hand(text):
    words, lines = WORD.findall(text or ""), (text or "").split("\n")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
    filled = [x for x in lines if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(covered)


def test_quality_statistics(spark, odd):
    source = random.Random(2)
    texts = ["".join(source.choice(["a ", "b ", "é#", "\n", "c|\t", " d", "\x0b", " "]) for _ in range(source.randint(0, 80))) for _ in range(150)] + [None, "", "a"]
    texts += [r.text for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("text").limit(300).collect()]
    docs = _docs(spark, texts)
    keep = keeper(spark, "t")
    ratios = quality_rules.fit_ratios(docs, docs.where("doc_id < 50"), keep)
    for r in quality_rules.score(docs, ratios, keep).collect():
        assert tuple(r[s] for s in quality_rules.STATISTICS) == statistics_by_hand(texts[r.doc_id]), texts[r.doc_id]


def test_text_unlike_trusted_text_scores_lower(spark):
    texts = ["the cat sat on the mat and slept"] * 20 + ["BUY!! NOW!! CHEAP!! PILLS!! BUY!! NOW!!"] * 20
    docs = _docs(spark, texts)
    keep = keeper(spark, "t")
    scores = {r.doc_id: r.score for r in quality_rules.score(docs, quality_rules.fit_ratios(docs, docs.where("doc_id < 5"), keep), keep).collect()}
    assert scores[19] > scores[20]
    keep = keeper(spark, "t")
    assert not any(r.score for r in quality_rules.score(docs, quality_rules.fit_ratios(docs, docs.limit(0), keep), keep).collect())


def test_bad_text_scores_low_in_a_corpus_with_many_words(spark):
    source = random.Random(3)
    text = lambda kind: " ".join(f"{kind}{source.randrange(10 ** 6)}" for _ in range(1000))
    docs = _docs(spark, [text("good") for _ in range(900)] + [text("bad") for _ in range(5)] * 4 + ["", None])
    results = []
    for max_common in (1 << 20, 20_000, 0):
        keep = keeper(spark, "t")
        ratios = quality_rules.fit_ratios(docs, docs.where("doc_id < 900"), keep, max_common=max_common)
        assert len(ratios.buckets) <= max_common
        results.append({r.doc_id: r.score for r in quality_rules.score(docs, ratios, keep).collect()})
    assert results[0] == results[1] == results[2]
    assert all(results[0][i] < -0.15 for i in range(900, 920)) and all(results[0][i] >= -0.15 for i in range(900))


def test_rare_words_travel_packed_not_as_one_row_each(spark):
    docs = _docs(spark, [" ".join(f"word{i}x{j}" for j in range(200)) for i in range(20)] + [None])
    keep = keeper(spark, "t")
    scored = quality_rules.score(docs, quality_rules.fit_ratios(docs, docs.where("doc_id < 5"), keep, max_common=0), keep)
    assert "Generate" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 21


def test_trusted_ids_beyond_the_bound_count_as_other_text(spark):
    docs = _docs(spark, [f"word{i} thing{i}" for i in range(40)])
    first = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(7).select("doc_id")
    keep = keeper(spark, "t")
    bounded = quality_rules.fit_ratios(docs, docs.unionByName(docs), keep, max_trusted=7)
    keep = keeper(spark, "t")
    chosen = quality_rules.fit_ratios(docs, first, keep)
    assert bounded.base == chosen.base and (bounded.values == chosen.values).all() and (bounded.buckets == chosen.buckets).all()


# ---- licenses

def test_license_statements(spark):
    filler = "lorem ipsum the of a " * 400
    cases = {filler + statement + " " + filler: name for name, statement in licenses.TEMPLATES}
    texts = [*cases, filler, None, "", "License", "PERMISSION is hereby granted free of charge to any human obtaining a copy of this software and associated documentation files"]
    got = {(r.doc_id, r.license): r for r in licenses.find_licenses(_docs(spark, texts)).collect()}
    for i, name in enumerate(cases.values()):
        assert got[i, name].containment == 1 and got[i, name].first_word == 2001
    assert 0.8 <= got[len(texts) - 1, "MIT"].containment < 1
    assert {i for i, _ in got} == {*range(len(cases)), len(texts) - 1}


# ---- pages

def test_page_rules_and_aliases(spark):
    link = lambda url: f"<html><LINK rel='canonical' href=\"{url}\"></html>"
    move = lambda url: f'<meta http-equiv="refresh" content="0; URL={url}">'
    pages = [
        (1, "http://A.Example.NET/en/x?q#f", "", "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "https://example.net/fr/", None, "example.net", "/fr/", "net/", "block"),
        (3, "http://shop.com/a", move("http://shop.com/b"), "shop.com", "/a", None, "block"),
        (4, "http://shop.com/b", link("https://bad.net/"), "shop.com", "/b", None, "block"),
        (5, "http://x.org/fr/1", link("http://shop.com/b"), "x.org", "/fr/1", "org/fr/", "allow"),
        (6, "http://internet/a", "", "internet", "/a", None, "allow"),
        (7, None, link("http://bad.net/"), "", "", None, "allow"),
        (8, "nothing", "", "", "", None, "allow"),
        (9, "http://example.com/de/a", link("/elsewhere"), "example.com", "/de/a", "example.com/de/", "block"),
        (10, "http://example.com/elsewhere", "", "example.com", "/elsewhere", None, "block"),
        (11, "http://net", "", "net", "", None, "allow"),
        (11, "http://net", "", "net", "", None, "allow"),
        (12, "http://example.com/", move("de/index.html"), "example.com", "/", None, "block"),
        (13, "http://example.com/fr/a/b?x", link("../../de/./"), "example.com", "/fr/a/b", None, "block"),
        (14, "http://example.com/fr/c", move("../../../de/.."), "example.com", "/fr/c", None, "block"),
        (15, "http://example.com/q", move("?p=2&amp;q=/../"), "example.com", "/q", None, "block"),
        (16, "http://example.com/q?p=2&q=/../", link("http://bad.net/?a=1&amp;b=2"), "example.com", "/q", None, "block"),
        (17, "http://example.com", link("login?next=http://bad.net/"), "example.com", "", None, "block"),
        (18, "http://example.com/login?next=http://bad.net/", link("de/"), "example.com", "/login", None, "block"),
        (19, "http://fine.com/a", link("#top"), "fine.com", "/a", None, "allow"),
        (20, "http://fine.com/b", link("mailto:a@bad.net"), "fine.com", "/b", None, "allow"),
    ]
    table = spark.createDataFrame([(*p[:3], "x") for p in pages], "page_id long, url string, html string, host string")
    assert sorted(map(tuple, url_filters.judge(table, keeper(spark, "t")).collect())) == sorted((p[0], *p[3:]) for p in pages)
    assert url_filters.judge(table.limit(0), keeper(spark, "t")).collect() == []


# ---- learned models, on documents held out

def test_languages_of_documents_held_out(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    model = languages.fit(docs.where("doc_id % 4 != 2"))
    rows = languages.predict(docs.where("doc_id % 4 = 2"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    odd = [(r.lang_pred, r.score) for r in languages.predict(_docs(spark, [None, "", "12 !?"]), model).collect()]
    assert odd == [("und", 0.0)] * 3
    nothing = languages.fit(docs.limit(0))
    assert [r.lang_pred for r in languages.predict(_docs(spark, ["some words", None]), nothing).collect()] == ["und", "und"]


def test_code_lengths_follow_the_escape_rule():
    import numpy as np
    import pandas as pd

    # Made up: after "aaa" came "b" three times and "c" once.
    gram = lambda text: int.from_bytes(text.encode(), "big")
    model = languages.build_model(pd.DataFrame({"lang": ["x", "x"], "gram": [gram("aaab"), gram("aaac")], "n": [3, 1]}))
    bits = model.bits(np.array([gram("aaab"), gram("aaac"), gram("aaaa")]), 0)
    assert bits == pytest.approx([np.log2(6 / 3), np.log2(6 / 1), 4 * np.log2(6 / 2) + 8])


def test_a_small_language_beside_large_ones(spark):
    # Made up: two languages of random letters, with over a million different runs of four, and a few words of a third.
    source = random.Random(4)
    text = lambda letters: "".join(source.choices(letters, k=100_000))
    rows = [(text(letters), lang) for lang, letters in (("x", "abcdefghijklmnopqrstuvwxyz "), ("y", "abcdefghijklmnopqrstuvwxyzé")) for _ in range(50)]
    model = languages.fit(spark.createDataFrame([*rows, ("øre åre ære", "z")], "text string, lang string"))
    assert model.languages == ["x", "y", "z"]
    assert [r.lang_pred for r in languages.predict(_docs(spark, ["øre åre", "qwxk jvbz"]), model).collect()] == ["z", "x"]


def test_votes_take_little_more_memory_than_the_similarities():
    rng = np.random.default_rng(5)
    latent, vectors = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (rng.random((n, 32), np.float32) for n in (1024, 4096)))
    model = quality_classifier.Model(np.empty(0), np.empty(0), vectors, rng.integers(0, 2, 4096).astype(np.float32))
    tracemalloc.start()
    votes = quality_classifier.vote(latent, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * 1024 * 4096 * 4
    similarity = latent @ vectors.T
    near = np.argsort(-similarity, axis=1)[:, :15]
    weight = np.take_along_axis(similarity, near, axis=1) ** 8
    assert np.allclose(votes, (weight * model.votes[near]).sum(axis=1) / weight.sum(axis=1), atol=1e-3)


def test_quality_of_documents_held_out(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).selectExpr("doc_id", "quality as label")
    model = quality_classifier.fit(docs, labels.where("doc_id % 5 != 0"))
    rows = quality_classifier.classify(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert sum((r.score >= 0.3) == r.label for r in rows) > 0.95 * len(rows)
    assert [r.score for r in quality_classifier.classify(_docs(spark, [None, ""]), model).collect()] == [0, 0]
    assert quality_classifier.fit(docs.limit(0), labels) is None
    assert [r.score for r in quality_classifier.classify(_docs(spark, ["a b"]), None).collect()] == [0]
