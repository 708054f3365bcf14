"""Turn a table of documents into piece ids that a language model can train on.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet before the next stage reads it. Stages hand every column of
the documents on, whatever its name, and change only ``text`` and ``n_chars``.

The first stage numbers the rows in a column of its own (see ``row_column``),
which the last one drops. Stages tell documents apart by it, so rows with a null
or repeated ``doc_id`` are documents like any other. Null, empty and blank texts
have too few words for the first stage and go there; an empty table stays empty.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import decontamination, personal_data, pieces, quality, simhash
from meteolake.llm.common import stored
from meteolake.llm.queries import piece_model


def row_column(docs: DataFrame) -> str | None:
    """The column that numbers the rows: the longest named ``_row``, with any number of underscores after it."""
    return max((c for c in docs.columns if re.fullmatch("_row_*", c)), key=len, default=None)


def packed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """The documents as one column, ``document``, and only those others that an operator
    reads, so that nothing it adds can meet a column of the same name."""
    return docs.select(F.struct(*docs.columns).alias("document"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    kept = quality.judged(packed(docs, "doc_id", "text", "lang"), labels).filter("kept").select("document.*")
    taken = row_column(docs)
    return kept.withColumn(f"{taken}_" if taken else "_row", F.monotonically_increasing_id())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with nearly the same words, the one with the smallest id, and of equal ids the first row."""
    row = row_column(docs)
    named = docs.select(F.struct("doc_id", F.col(row).alias("row")).alias("key"), "text")
    groups = simhash.near_duplicates(named, id_col="key", shingle_words=4, max_distance=4)
    first = groups.filter("key = component_id").select(F.col("key.row").alias(row))
    return docs.join(first, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    row = row_column(docs)
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    leaks = decontamination.contamination(docs.select(row, "text"), benchmark, id_col=row).filter(F.size("spans") > 0).select(row)
    return docs.join(leaks, row, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets. What was found is not handed on."""
    found = personal_data.find_personal_data(packed(docs, "text"))
    clean = found.select("document", personal_data.redacted(F.col("text"), F.col("personal_data")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their piece ids under merge-dropout, in a new column ``piece_ids``."""
    return pieces.encode_pieces(docs.drop(row_column(docs) or ""), piece_model(), dropout=0.1)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
