"""The reversed search against scores computed pair by pair. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(docs, items, top):
    found = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    sizes = [sum(counts.values()) for _, counts in found]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    rows = []
    for item_id, text in items:
        scored = []
        for (doc_id, counts), size in zip(found, sizes, strict=True):
            score = 0
            for term in plain_terms(text):
                if counts[term]:
                    holding = sum(term in other for _, other in found)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * (75 + 25 * size * n_docs // n_terms)))
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def search(spark, docs, items, top):
    docs = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS item_id", "1 AS score").repartition(5)
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()))


def test_ranks_equal_plain_scores(spark, monkeypatch):
    random.seed(7)
    words = ["a", "B", "ß", "Über", "x1", "don't", "e-mail", "漢字", "café", "THE", "of", "b\x00c"] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(random.choices(words, k=random.choice([0, 1, 5, 40])))) for i in range(120)]
    docs += [(200 + i, docs[3][1]) for i in range(9)] + [(300, None), (301, " ,. "), (302, "w1 " * 4000)]
    items = [(i, " ".join(random.choices(words, k=8))) for i in range(12)] + [(50, ""), (51, None), (52, "unknown")]
    want = plain_search(docs, items, 5)
    assert search(spark, docs, items, 5) == want
    monkeypatch.setattr(lexical_search, "INDEX_BYTES", 60)
    assert search(spark, docs, [*items, items[0]], 5) == want


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")], 5) == search(spark, [(1, "a")], [], 5) == search(spark, [(1, None)], [(1, "a")], 5) == []
