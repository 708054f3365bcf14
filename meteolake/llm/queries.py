"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns one row per document or page.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    chunks, decontamination, inner_products, language, lexical, personal_data, pieces, quality, repeats, sharding, simhash, web_pages
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and whose."""
    found = decontamination.contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window_words=10
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def piece_model(path: str | None = None) -> bytes:
    """The content of a SentencePiece model file, by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids under merge-dropout, and whether they decode to its text."""
    model = piece_model()
    encoded = pieces.encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), model, dropout=0.1)
    decoded = pieces.decode_pieces(encoded, model, text_col="decoded")
    return decoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.expr("text <=> decoded").alias("restored")
    )


def chunk_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the chunks that an earlier document or passage has."""
    return chunks.deduplicated_chunks(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, each of at most 16 MiB of text."""
    return sharding.shard(_table(spark, tables_dir, "documents")).select("doc_id", "shard", "shard_bytes")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    found = quality.judged(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    strict = F.filter("personal_data", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["strict"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.STRICT],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify_language(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = web_pages.extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice.

    In ``text``, a character that a removed string cuts apart is replaced by U+FFFD; the hash is of the exact bytes.
    """
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=400, keep_first=False)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return inner_products.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents whose words match each benchmark item best."""
    return lexical.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=20)
