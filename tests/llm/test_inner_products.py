import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import inner_products


def expected(rows, k=3):
    """Every query's best rows from all products, in plain Python."""
    usable = [
        (place, key, [math.floor(64 * x) for x in vector])
        for place, (key, vector) in enumerate(rows)
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    found = []
    for place, key, query in usable:
        if key is None or key % 5:
            continue
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), other is None, other or 0, at)
            for at, other, vector in usable
            if at != place
        ]
        best = sorted(scores)[:k]
        found += [(key, rank, None if null else other, -score) for rank, (score, null, other, _) in enumerate(best, 1)]
    return sorted(found, key=repr)


def answers(spark, rows, k=3):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("taken"))
    found = inner_products.top_products(table.repartition(3), F.col("vec_id") % 5 == 0, k=k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted([tuple(row) for row in found.collect()], key=repr)


def made_vectors():
    """Vectors of very unequal lengths, some of them near copies or exact copies."""
    random = np.random.default_rng(3)
    vectors = random.normal(size=(400, 16)) * random.choice([0.1, 1, 1, 8], size=(400, 1))
    vectors[100:160] = vectors[0] * 1.5 + random.normal(size=(60, 16)) * 0.01
    vectors[200:260] = vectors[5]
    return [(i, [float(x) for x in row]) for i, row in enumerate(vectors.astype(np.float32))]


@pytest.mark.parametrize("components", [1 << 20, 16 * 40])
def test_equals_all_products(spark, monkeypatch, components):
    monkeypatch.setattr(inner_products, "COMPONENTS", components)
    rows = made_vectors()
    assert answers(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.5]), (0, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
        (None, [1.0, 0.5]), (5, [0.0, 0.0]), (6, [2.0]), (7, [-1.0, -0.001]), (10, []),
    ]
    assert answers(spark, rows) == expected(rows)
    assert answers(spark, rows, k=50) == expected(rows, k=50)


def test_huge_components_and_empty_table(spark):
    rows = [(0, [3e38, 1.0]), (1, [3e38, 1.0]), (2, [-3e38, 1.0]), (3, [1.0, 1.0])]
    scores = {row[2]: row[3] for row in answers(spark, rows)}
    assert (scores[1], scores[2]) == (2**63 - 1, -(2**63))
    assert answers(spark, []) == []
