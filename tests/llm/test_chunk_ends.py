"""Copies of short texts and of short ends. All texts are made up."""

from meteolake.llm import chunks


def test_later_copies_become_empty_whatever_their_length(spark):
    texts = ["Yes.", *(" ".join(str(k * k) for k in range(n)) for n in range(20, 60))]
    rows = [(k, t) for k, t in enumerate(texts)] + [(100 + k, t) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in chunks.deduplicated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == "Yes." and {got[100 + k].text for k in range(len(texts))} == {""}
    assert all(j - i >= 32 for t in texts[1:] for i, j in chunks.spans(t, 32, 64, 512)[1])


def test_a_single_shared_sentence_stays():
    parts = [(0, 40), (40, 90), (90, 170), (170, 240), (240, 300)]
    assert chunks.copied_runs(parts, {0, 2, 3}, 128) == {2, 3}
    assert chunks.copied_runs(parts, {0, 1, 4}, 128) == set()
    assert chunks.copied_runs(parts[:1], {0}, 128) == {0}
    assert chunks.copied_runs([], set(), 128) == set()
