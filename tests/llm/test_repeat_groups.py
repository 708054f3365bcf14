"""Groups of copies that share a passage. All texts are made up."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest

from meteolake.llm import queries, repeats
from tests.llm.test_duplicates import plain_repeats


@pytest.mark.parametrize("keep_first", [True, False])
def test_groups_of_copies_that_share_a_passage(spark, keep_first):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    shared = [letters(100), letters(400)]
    first, second = (letters(300) + shared[0] + letters(300) + shared[1] + letters(300) for _ in range(2))
    texts = [first, first, second, second]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length=100, keep_first=keep_first).collect()}
    assert [got[k] for k in range(4)] == plain_repeats([t.encode() for t in texts], 100, keep_first)


def test_previous_factors_come_from_the_nearest_smaller_positions():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 40):
        positions, ranks = rng.permutation(size), np.sort(rng.integers(0, 9, size))
        smaller = [max((j for j in range(i) if positions[j] < positions[i]), default=-1) for i in range(size)]
        assert repeats.nearest_smaller(positions).tolist() == smaller
        earlier = [any(r == ranks[i] and p < positions[i] for p, r in zip(positions, ranks)) for i in range(size)]
        assert repeats.has_previous_factor(positions, ranks).tolist() == earlier


def test_texts_are_shuffled_once(spark, tmp_path):
    rng = random.Random(8)
    letters = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(n))
    passage = letters(200)
    texts = [letters(10_000) + passage + letters(10_000) for _ in range(100)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {f: f.stat().st_size for d in folders for f in Path(str(d)).rglob("shuffle_*.data")}
    before, joins = shuffled(), "spark.sql.autoBroadcastJoinThreshold"
    broadcast = spark.conf.get(joins)
    spark.conf.set(joins, "-1")  # as with tables too large to broadcast
    try:
        removed = repeats.remove_repeats(docs, length=400).select("n_removed").collect()
    finally:
        spark.conf.set(joins, broadcast)
    removed = sorted(r.n_removed for r in removed)
    assert removed[0] == 0 and 600 <= removed[1] <= removed[-1] < 610  # by chance, bytes beside the passage are equal, too
    written = sum(size for file, size in shuffled().items() if file not in before)
    assert written < 1.5 * sum(len(t.encode()) for t in texts)


def test_the_remaining_text_is_returned(spark, tmp_path):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    passage, alone = letters(450), letters(900) + "é"
    # The second bytes of é and ĩ are equal, so the repeated string begins within these characters.
    texts = [f"one é{passage}", f"two ĩ{passage}", alone, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.repeated_bytes(spark, str(tmp_path)).collect()}
    assert [rows[k].text for k in range(4)] == ["one \ufffd", "two \ufffd", alone, ""]
    assert [rows[k].n_removed for k in range(4)] == [451, 451, 0, 0]
    assert rows[0].kept_sha256 == hashlib.sha256(b"one \xc3").hexdigest()
