"""How vocabularies of sources differ, against plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from shoplytics.llm.source_vocabulary import compare_vocabularies, shares
from shoplytics.llm.storage import keeper

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "text string, lang string, source string, value string, part string"


def compared_by_hand(rows, min_docs, n_terms):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        share = lambda count: {t: 1 + 10 ** 9 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept)) for t in kept}
        own = {source: share(count) for (where, source), count in counts.items() if where == lang}
        all_of_it = share(sum((count for (where, _), count in counts.items() if where == lang), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for source, p in own.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-far(p[t], all_of_it[t]), t) for t in kept if counts[lang, source][t] and p[t] > all_of_it[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:n_terms])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_sources_are_compared_exactly(spark):
    choose = random.Random(5)
    terms = ["Apple", "pear", "ÉTÉ", "été", "x", "naïve", "日本", "kiwi", "fig", "plum"]
    rows = [("".join(choose.choice(terms[:choose.randint(1, 10)]) + choose.choice([" ", "-", "9", "\n", "@"]) for _ in range(choose.randint(0, 30))),
             choose.choice(["en", "en", "fr", None]), choose.choice(["a", "b", "c", "é", None])) for _ in range(120)]
    rows += [(None, "en", "nothing"), ("", "xx", "only"), ("  ", "yy", "one"), ("9", "yy", "two"), *rows[:5]]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5)
    for min_docs, n_terms in ((3, 200), (20, 2)):
        got = compare_vocabularies(table, keeper(spark, "t"), min_docs, n_terms).collect()
        assert len(got) == len(set(got))
        assert set(map(tuple, got)) == compared_by_hand(rows, min_docs, n_terms)


def test_no_documents(spark):
    assert compare_vocabularies(spark.createDataFrame([], SCHEMA), keeper(spark, "t")).collect() == []


def test_shares_of_large_counts_stay_exact():
    n, total, size = np.array([0, 1, 10 ** 13, 5 * 10 ** 14]), np.full(4, 5 * 10 ** 14 + 7), 10 ** 9
    assert shares(n, total, size).tolist() == [1 + 10 ** 9 * (int(c) + 1) // (5 * 10 ** 14 + 7 + size) for c in n]
