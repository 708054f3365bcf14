"""Near-duplicates, repeated strings and chunks against brute-force versions. All texts are made up."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import chunks, repeats, simhash
from meteolake.llm.components import connected_components

ODD = [None, "", "   ", "one", "é 中 😀 ▁", "A b C d e", "a B c D e"]


def texts(seed=3, n=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    out = [" ".join(word() for _ in range(rng.randrange(5, 300))) for _ in range(n)]
    for k in range(n // 2):  # near copies, and passages moved into other texts
        words = out[k].split()
        words[rng.randrange(len(words))] = word()
        out.append(" ".join(words))
        out.append(word() + " " + out[k][: rng.randrange(100, 900)] + " " + word())
    return [*out, *out[:5], *ODD]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "other") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(5)


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("radius", [1, 4])
def test_every_pair_within_the_radius_shares_a_bucket(radius):
    rng = random.Random(1)
    masks = simhash.covering_masks(radius)
    for _ in range(2000):
        changed = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(changed & mask == 0 for mask in masks)


def test_groups_equal_brute_force(spark, docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: simhash.fingerprint(t) for k, t in enumerate(texts())}
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {k: r.component_id for k, r in got.items()} == expected
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints


def test_large_buckets_are_dealt_into_blocks(spark):
    rng = random.Random(2)
    values = sorted({sum(1 << b for b in rng.sample(range(0, 62, 2), rng.randrange(5))) for _ in range(300)})
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    found = connected_components(simhash.near_links(prints, 4, block=10)).collect()
    expected = groups(values, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {r.node: r.root for r in found} == {k: v for k, v in expected.items() if list(expected.values()).count(v) > 1}


def test_components_of_a_long_path(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(k, 0) for k in range(201)}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(rows).collect()] == [4, 4, 4]
    empty = rows.limit(0)
    for operator in (simhash.near_duplicates, repeats.remove_repeats, chunks.deduplicated_chunks):
        assert operator(empty).collect() == []


def plain_repeats(data, length, keep_first):
    """Every window compared with all others."""
    places = {}
    for row, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((row, at))
    gone = [np.zeros(len(text), bool) for text in data]
    for found in places.values():
        for row, at in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[row][at : at + length] = True
    return [bytes(b for b, g in zip(text, marks) if not g) for text, marks in zip(data, gone)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("at_once", [1, 3 << 20])
def test_repeats_equal_brute_force(docs, monkeypatch, keep_first, at_once):
    monkeypatch.setattr(repeats, "SORTED", at_once)
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length=100, keep_first=keep_first).collect()}
    expected = plain_repeats([(t or "").encode() for t in texts()], 100, keep_first)
    assert [got[k] for k in range(len(expected))] == expected


def test_chunks_keep_first_copies_only(docs):
    sizes, seen, expected = (32, 64, 512), set(), {}
    for k, text in enumerate(texts()):
        data, parts = chunks.spans(text, *sizes)
        assert b"".join(data[i:j] for i, j in parts) == data
        left = []
        for i, j in parts:
            if data[i:j] not in seen:
                left.append(data[i:j])
            seen.add(data[i:j])
        expected[k] = None if text is None else b"".join(left).decode()
    got = chunks.deduplicated_chunks(docs, smallest=32, mean=64, largest=512, shortest_run=0).collect()
    assert {r.doc_id: r.text for r in got} == expected
    assert sum(r.n_removed for r in got) > 50


def test_insertions_leave_most_chunks_alone():
    text = texts()[0] * 20
    cut = lambda t: {d[i:j] for d, parts in [chunks.spans(t, 32, 64, 512)] for i, j in parts}
    assert len(cut("moved " + text) - cut(text)) <= 2
