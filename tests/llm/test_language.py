"""Choice of the texts that languages are learned from. All texts are made up."""

from pyspark.sql import functions as F

from meteolake.llm import language


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    learned = []
    fit = language.fit
    monkeypatch.setattr(language, "fit", lambda rows, names, *rest: learned.append(names) or fit(rows, names, *rest))
    copies = spark.range(5000).select(F.lit("aa").alias("lang"), F.lit("the same thing").alias("text"))
    others = [("aa", f"thing and the {'ing ' * k}{k}") for k in range(30)] + [("bb", f"schein ung {'ein ' * k}{k}") for k in range(30)]
    docs = copies.union(spark.createDataFrame(others, "lang string, text string"))
    got = language.identify_language(docs, F.lit(True), per_language=20).distinct().collect()
    assert learned == [["aa"] * 20 + ["bb"] * 20]
    assert all(r.lang_pred == r.lang for r in got)


def test_digits_of_any_kind_are_no_letters(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "\u00b2 \u00bd \u2460 _", None), (4, "\u4e2d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_language(docs, F.lit(True)).collect()}
    assert found[1] == "en" and found[2] == "de" and found[3] == "und" and found[4] != "und"
