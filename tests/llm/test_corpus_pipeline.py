"""Documents with null and repeated ids in the corpus pipeline. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_ids_do_not_decide_what_stays(spark, tmp_path):
    rng = random.Random(7)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80))
    leak, copied, *others = (text() for _ in range(7))
    rows = [(1, leak), (1, others[0]), (1, others[1]), (None, others[2]), (None, others[3]), (2, others[4]), (3, copied), (3, copied), (None, copied)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in rows], "doc_id long, text string, lang string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    assert sorted(r.text for r in docs.collect()) == sorted([*others, copied])
    assert docs.columns == [*columns, "_row"]


def test_columns_of_any_name_stay_and_hold_no_findings(spark, tmp_path):
    words = " ".join(f"word{i}" for i in range(80))
    names = ["personal_data", "n_lines", "n_words", "kept", "_row", "_row_", "document", "key", "spans", "fingerprint", "items"]
    docs = spark.createDataFrame([(1, f"{words} a.person@example.org", "en"), (2, None, None)], "doc_id long, text string, lang string")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in names})
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    assert docs.columns == [*columns, "_row__"]
    [row] = docs.collect()
    assert row.text == f"{words} [EMAIL]"
    assert all(row[name] == f"own {name}" for name in names)
    empty = docs.select(columns).limit(0)
    for name, stage in corpus_pipeline.STAGES[:4]:
        empty = corpus_pipeline.stored(stage(spark, empty, str(tmp_path)), name.replace(" ", "-"))
    assert empty.count() == 0
