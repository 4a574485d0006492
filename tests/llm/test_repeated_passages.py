"""Repeated passages against a search of every stretch of bytes. All texts are made up."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm import repeated_passages


def plain_removal(docs, length):
    """Mark each stretch that was seen before, document by document."""
    seen, result = set(), []
    for doc_id, text in sorted(docs, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for at in range(len(data) - length + 1):
            stretch = data[at : at + length]
            if stretch in seen:
                gone[at : at + length] = [True] * length
            seen.add(stretch)
        n_spans = sum(here and not before for before, here in zip([False, *gone], gone, strict=False))
        result.append((doc_id, len(data), sum(gone), n_spans, bytes(b for b, g in zip(data, gone, strict=False) if not g)))
    return result


def removal(spark, docs, length):
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "'x' AS marks").repartition(6)
    got = repeated_passages.without_repeated_passages(table, length).collect()
    for row in got:
        assert sum(span["end"] - span["first"] for span in row.removed) == row.n_removed
    rows = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def made_up_docs():
    random.seed(11)
    words = [random.choice(["", "é", "漢"]) + "".join(random.choices("abcdefg", k=random.randrange(1, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(random.choices(words, k=n))

    passages = [prose(25) for _ in range(6)]
    docs = [(i, prose(random.randrange(0, 60)) + random.choice(passages) + prose(random.randrange(0, 60))) for i in range(150)]
    docs += [(200 + i, docs[i][1]) for i in range(20)]
    near = [text.split(" ") for _, text in docs[:30]]
    for i, text in enumerate(near):
        text[len(text) // 2] = "edited"
        docs.append((300 + i, " ".join(text)))
    odd = [None, "", "a" * 99, "a" * 1000, "ab" * 700, "line that repeats\n" * 60, prose(30) * 3, "short"]
    return docs + [(1000 + i, text) for i, text in enumerate(odd)] + [(None, docs[0][1])]


@pytest.mark.parametrize("length", [100, 30])
def test_removal_equals_search_of_every_stretch(spark, monkeypatch, length):
    docs = made_up_docs()
    monkeypatch.setattr(repeated_passages, "SHARED_PER_SORT", 5)
    monkeypatch.setattr(repeated_passages, "PART", 700)
    assert removal(spark, docs, length) == plain_removal(docs, length)


@pytest.mark.parametrize("runs", [20, 20_000])
def test_token_of_most_documents_crosses_ranges(spark, monkeypatch, runs):
    monkeypatch.setattr(repeated_passages, "SHARED_PER_RANGE", runs)
    random.seed(2)
    hot = "this made up notice stands in every single document of the set"
    docs = [(i, "".join(random.choices("abcdef ", k=45)) + hot + "".join(random.choices("ab", k=45))) for i in range(400)]
    docs += [(500 + i, docs[i % 7][1]) for i in range(300)]
    assert removal(spark, docs, 100) == plain_removal(docs, 100)


def test_rows_that_share_an_id(spark):
    text = "".join(random.choices("abcdefgh", k=150))
    got = removal(spark, [(1, text), (1, text), (2, text + "x")], 100)
    assert [row[:4] for row in got] == [(1, 150, 0, 0), (1, 150, 0, 0), (2, 151, 150, 1)]


def test_empty_table(spark):
    assert removal(spark, [], 100) == []
