import math
import random
import re
from collections import Counter

import pytest

from meteolake.llm import lexical

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k=20):
    """Every item scored against every document, in plain Python."""
    counts = [Counter(terms(text)) for _, text in docs]
    lengths = [c.total() for c in counts]
    with_terms, total = sum(n > 0 for n in lengths), sum(lengths)
    held = Counter(term for c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for t, n in held.items()}
    found = []
    for item, text in items:
        scores = []
        for place, ((doc, _), count, n) in enumerate(zip(docs, counts, lengths)):
            relative = 75 + 25 * n * with_terms // total if total else 0
            score = sum(weight[t] * (10**9 * count[t] // (1000 * count[t] + 12 * relative)) for t in terms(text) if count[t])
            if score:
                scores.append((-score, doc is None, doc or 0, place))
        found += [(item, rank, None if null else doc, -s) for rank, (s, null, doc, _) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=repr)


def answers(spark, docs, items, k=20):
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "'x' as term").repartition(3)
    found = lexical.ranked_documents(table, spark.createDataFrame(items, "item_id long, text string"), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted([tuple(row) for row in found.collect()], key=repr)


@pytest.mark.parametrize("small", [False, True])
def test_equals_scoring_every_document(spark, monkeypatch, small):
    if small:  # several segments, groups of items and slices of a segment
        for name, value in {"SEGMENT": 70, "TERMS": 60, "CELLS": 1500, "BLOCK": 8, "PIVOTS": 5}.items():
            monkeypatch.setattr(lexical, name, value)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    text = lambda n: " ".join(words[min(149, int(rng.expovariate(0.04)))] for _ in range(n))
    docs = [(i, text(rng.choice([3, 20, 60]))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)]
    items = [(i, text(12)) for i in range(20)] + [(20, docs[7][1]), (21, "w1 " * 30)]
    assert answers(spark, docs, items, 5) == expected(docs, items, 5)


def test_odd_rows(spark):
    docs = [
        (1, "Über-Größe, ÜBER x9!"), (1, "über x9"), (None, "über x9"), (2, None), (3, ""), (4, "-- \x00 --"), (5, "naïve\xa0café"),
        (6, "x9 " * 50_000), (7, "K k K"),
    ]
    items = [(1, "über X9"), (1, "über X9"), (2, None), (3, "?"), (None, "naïve\xa0café k"), (4, "unseen"), (5, "Ü" * 5000)]
    assert answers(spark, docs, items) == expected(docs, items)


def test_empty_tables(spark):
    assert answers(spark, [], [(1, "a")]) == []
    assert answers(spark, [(1, "a")], []) == []
    assert answers(spark, [(1, None)], [(1, "a")]) == []
