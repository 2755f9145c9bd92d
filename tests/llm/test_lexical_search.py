"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from orderstar.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(FOLD)))


def every_score(docs, items, k):
    counts = [(key, terms(text)) for key, text in docs]
    total, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = []
    for item, text in items:
        scores = []
        for key, held in counts:
            m = 100 - 25 + (25 * held.total() * total) // max(length, 1)
            score = 0
            for term, repeats in terms(text).items():
                df = sum(1 for _, c in counts if term in c)
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += repeats * w * ((1_000_000_000 * held[term]) // (1000 * held[term] + 12 * m))
            scores.append((-score, key))
        found += [(item, n + 1, key, -score) for n, (score, key) in enumerate(sorted(scores)[:k]) if score < 0]
    return sorted(found)


def made_texts(count):
    """Texts invented for the test: words of a few stems, in varied lengths."""
    stems = ["Alfa", "beta", "gamma", "délta", "x1", "梦", "rho", "tau", "SIGMA", "pi"]
    return [" ".join(stems[(i * j + j * j) % 10] + str((i + j) % (3 + i % 17)) for j in range(1 + i % 23)) for i in range(count)]


@pytest.mark.parametrize("cells", [200, lexical_search.CELLS])
def test_best_documents_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    texts = made_texts(300)
    docs = list(enumerate(texts)) + [(1000, None), (1001, ""), (1002, "..."), (1003, texts[7]), (1004, texts[7].upper()), (1005, "beta " * 3000)]
    items = [(i, texts[i * 9][:60]) for i in range(25)] + [(90, "nowhere"), (91, None), (92, "beta beta, BETA!")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    wanted = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = lexical_search.best_documents(table, wanted, 20)
    assert sorted(map(tuple, found.collect())) == every_score(docs, items, 20)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    texts = made_texts(40)
    docs, items = list(enumerate(texts)), [(i, texts[i]) for i in range(5, 15)]
    found = lexical_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3
    )
    assert sorted(map(tuple, found.collect())) == every_score(docs, items, 3)


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "beta", 5, 0.5), (None, "beta", 1, 1.0)], "doc_id long, text string, rank int, score double")
    items = spark.createDataFrame([(1, "beta", "x")], "item_id long, text string, doc_id string")
    assert [r.doc_id for r in lexical_search.best_documents(docs, items).collect()] == [1]
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
