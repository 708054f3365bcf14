"""Pieces, benchmark overlap, personal data, quality rules, languages, pages and shards. All texts are made up."""

import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from meteolake.llm import decontamination, language, personal_data, pieces, quality, sharding, web_pages
from meteolake.llm.queries import piece_model

ODD = [None, "", " ", "\n", "  two  spaces ", "line\n\nfeeds \n", "▁ x▁", "é 中文 😀", "a" * 3000, "ab " * 500]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return piece_model()


def cut(model, texts, **options):
    ids, ends = pieces.PieceModel(model, **options).encode(texts)
    return [part.tolist() for part in np.split(ids, ends[:-1])]


def test_pieces_without_dropout_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t for t in ODD if t and "▁" not in t]
    assert cut(model, texts) == [library.encode(t) for t in texts]


def test_dropout_varies_with_the_seed_and_decodes(spark, model, monkeypatch):
    texts = ["several reasonable sentences about merging characters " * 3, *ODD]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    first, again, other = (
        pieces.decode_pieces(pieces.encode_pieces(df, model, dropout=0.3, seed=s), model, text_col="back").orderBy("doc_id").collect()
        for s in (1, 1, 2)
    )
    assert first == again and first[0].piece_ids != other[0].piece_ids
    assert [r.back for r in first] == texts and first[1].piece_ids is None and first[2].piece_ids == []
    side_by_side = cut(model, texts[:1], dropout=0.3, seed=1)
    monkeypatch.setattr(pieces, "SHORT", 1)
    assert cut(model, texts[:1], dropout=0.3, seed=1) == side_by_side


def test_large_batches_are_encoded_and_decoded_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(pieces, "AT_ONCE", 10)
    texts = ["abcd", None, "efgh", "", "ééé", "x" * 50, "y", None]
    batch = pa.RecordBatch.from_pydict({"n": range(8), "text": texts, "ids": [None if t is None else list(t.encode()) for t in texts]})
    for source in (1, 2):
        parts = list(pieces._parts(batch, source))
        assert [part.num_rows for part in parts] == [4, 1, 1, 2]
        assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()


@pytest.mark.parametrize("block_bytes", [40, 2_000_000])
def test_benchmark_windows_equal_brute_force(spark, block_bytes):
    rng = random.Random(4)
    vocabulary = ["ab", "cd", "ef", "É", "7"]
    items = [(str(k), " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([4, 4, 3, 6, 1, 9])] + [("n", None), ("e", "?!")]
    docs = [(k, ", ".join(rng.choices([*vocabulary, "AB", "x"], k=n))) for k, n in enumerate([0, 3, 8, 30, 60])] + [(9, None)]
    got = decontamination.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"),
        window_words=4, shingle_words=2, block_bytes=block_bytes,
    ).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in got:
        words, hit, named = split(dict(docs)[row.doc_id]), set(), set()
        for item, text in items:
            wanted = split(text)
            size = min(4, len(wanted))
            for i in range(len(wanted) - size + 1 if wanted else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == wanted[i : i + size]:
                        hit |= set(range(j, j + size))
                        named.add(item)
        assert (row.n_words, {p for s in row.spans for p in range(s.start, s.end)}, row.items) == (len(words), hit, sorted(named))


def test_strict_spans_equal_plain_patterns(spark):
    texts = ["a@b.com_x@c.de a@b@c.de", "1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1", "😀 4539 1488 0343 6467 é 4539-1488-0343-6468",
             "+1 (234) 555-1234 +12 +1", "1.2.3.4 " * 700, "9" * 9000, *ODD]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    base = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+",
            "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub(r"\D", "", value)
        check = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p or 0) < 256 for p in value.split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and check % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    for row in personal_data.find_personal_data(rows).collect():
        expected = [(k, m.start(), m.end()) for k, p in base.items() for m in re.finditer(p, row.text or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.personal_data if s.strict] == expected


def test_redaction(spark):
    df = spark.createDataFrame([("é mail x.y@z.org, call +1 (234) 555-1234.",), ("nothing",)], "text string")
    found = personal_data.find_personal_data(df).select(personal_data.redacted(F.col("text"), F.col("personal_data")))
    assert [r[0] for r in found.collect()] == ["é mail [EMAIL], call [PHONE].", "nothing"]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 40), (3, 100), (37, 900)]
    df = spark.createDataFrame(cases, "k int, n int").select(quality.binomial_tail(F.col("k"), F.col("n"), 0.05))
    for (k, n), (tail,) in zip(cases, df.collect()):
        assert math.isclose(tail, sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)), rel_tol=1e-8)


def test_quality_rules_need_evidence(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    good = lambda: " ".join(word() for _ in range(60))
    rows = [(k, good() if k % 3 else good().replace(" ", "## "), "en") for k in range(900)]
    rows += [(1000, good().replace(" ", "## "), "xx"), (1001, None, None), (1002, "a b c " * 40, "en"), (1003, good(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, 1).otherwise(0).alias("quality"))
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality.judged(docs, labels).collect()}
    assert all(kept[k] == (False, k % 3 > 0) for k in range(900))
    assert kept[1000] == (False, True) and kept[1001] == kept[1002] == (True, False) and kept[1003] == (False, True)
    unlabelled = quality.judged(docs, labels.limit(0)).filter("NOT kept").select("doc_id").collect()
    assert sorted(r[0] for r in unlabelled) == [1001, 1002]


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    alphabets = {"aa": ["the", "ing", "and", "th"], "bb": ["ung", "sch", "ein", "ö"], "cc": ["que", "ció", "os", "ñ"]}
    rows = [(k, lang, " ".join("".join(rng.choices(parts, k=3)) for _ in range(12))) for k in range(300) for lang, parts in [rng.choice(list(alphabets.items()))]]
    docs = spark.createDataFrame([*rows, (300, "aa", None), (301, "aa", "12 ?"), (302, None, "theing andth")], "doc_id long, lang string, text string")
    got = {r.doc_id: r for r in language.identify_language(docs, F.col("doc_id") % 4 != 2).collect()}
    held_out = [k for k, _, _ in rows if k % 4 == 2]
    assert sum(got[k].lang_pred == got[k].lang for k in held_out) >= 0.95 * len(held_out)
    assert [got[k].lang_pred for k in (300, 301, 302)] == ["und", "und", "aa"]
    assert {r.lang_pred for r in language.identify_language(docs, F.lit(False)).collect()} == {"und"}


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><div class="top"><p>Daily site</p></div>
<nav><ul><li>x<li>y</ul></nav><div class="main"><h1>Title {0}</h1><p>First &amp; <b>bold {0}</b><br>part<p>Second&nbsp; {1}
<script>var a = "</p>";</script></p><div class="comments"><p>nice</p></div></div><form>f</form><div class="bottom"><p>Since 1999</p></div>"""


def test_wrappers_leave_the_article(spark):
    rows = [(k, "http://a.example/x", PAGE.format(k, "word " * 30 + str(k))) for k in range(8)]
    rows += [(8, None, None), (9, "http://b.example", ""), (10, "nowhere", "plain < text"), (11, "http://c.example", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text for r in web_pages.extract_main_text(pages).collect()}
    for k in range(8):
        assert got[k] == f"Title {k}\nFirst & bold {k} part\nSecond {'word ' * 30}{k}"
    assert [got[k] for k in (8, 9, 10, 11)] == ["", "", "plain < text", "deep"]


def test_shards_fit_and_hold_every_row(spark):
    rows = [(7 if k % 3 == 0 else k, "x" * (k % 50)) for k in range(2000)] + [(None, "y"), (5000, None), (5001, "z" * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.shard(df, limit_bytes=2000).collect()
    held = {}
    for r in got:
        held.setdefault(r.shard, []).append(len(r.text or ""))
    assert len(got) == len(rows) and all(sum(v) <= 2000 or len(v) == 1 for v in held.values())
    assert all(sum(held[r.shard]) == r.shard_bytes for r in got)
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert {r.shard for r in sharding.shard(df).collect()} == {""} and sharding.shard(df.limit(0)).collect() == []


def test_shards_of_a_hot_key_after_a_shuffle(spark):
    hot = spark.range(6000).selectExpr("if(id % 3 = 0, id, 7) as doc_id", "repeat('x', 50) as text", "id as shard_address")
    got = sharding.shard(hot.repartition(7), limit_bytes=4000).collect()
    held = {}
    for r in got:
        held[r.shard] = held.get(r.shard, 0) + len(r.text)
    assert len(got) == 6000 and max(held.values()) <= 4000 and all(held[r.shard] == r.shard_bytes for r in got)
    assert sorted(r.shard_address for r in got) == list(range(6000))
