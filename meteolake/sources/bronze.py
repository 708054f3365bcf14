"""The bronze archive: envelopes as JSON Lines, one folder per batch.

Each line keeps the envelope text byte for byte in ``raw`` (so even a
truncated or non-object envelope survives the round trip) next to its
``record_seq``, ``file_name`` and ``arrived_at``. JSON Lines splits across
tasks, unlike one JSON array per file. Rewriting a batch replaces its folder.
"""

from pyspark.sql import DataFrame, SparkSession

from meteolake.functions.json import accept_repeated_keys
from meteolake.schemas import BRONZE
from meteolake.sources.lake import replace_partitions
from meteolake.sources.tables import path_exists


#: Instants with all their digits.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_bronze(rows: DataFrame, root: str) -> None:
    """Archive bronze rows under ``root/batch_id=...``, replacing those batches."""
    replace_partitions(rows.select(*BRONZE.fieldNames()), root, ["batch_id"], fmt="json", **JSON_OPTIONS)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive back with the declared bronze schema."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], BRONZE)
    return spark.read.schema(BRONZE).options(**JSON_OPTIONS).json(root).select(*BRONZE.fieldNames())


def read_bronze_arrays(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Read archives stored as one JSON array of envelopes per file.

    Each file is one record of the text source (``wholetext``), so files
    are spread over tasks but a single file is never split. Its elements are
    parsed one by one, so the size limit of a variant holds for each of them
    and not for the file. Elements keep
    their order as ``record_seq`` (0-based) and are re-serialised as JSON
    text in ``raw``; ``file_name`` is the file's base name. A file that is
    not a JSON array yields one row with NULL ``record_seq`` and the file's
    text in ``raw``, so it can be reported instead of vanishing.
    """
    from pyspark.sql import functions as F

    files = (
        spark.read.option("pathGlobFilter", pattern)
        .text(path, wholetext=True)
        .select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"), "value")
    )
    accept_repeated_keys(spark)
    one_value = F.json_array_length(F.concat(F.lit("["), "value", F.lit(",0]"))) == 2
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # An outer explode reads each file once for both kinds; a filter on the array would parse it again.
    parsed = files.withColumn("_arr", F.when(one_value, F.from_json("value", "array<variant>", strict)))
    marked = parsed.select("file_name", "_arr", F.when(F.col("_arr").isNull(), F.col("value")).alias("_broken"))
    elements = marked.select("file_name", "_broken", F.posexplode_outer("_arr").alias("record_seq", "_elem"))
    return elements.where("record_seq IS NOT NULL OR _broken IS NOT NULL").select(
        F.col("record_seq").cast("bigint").alias("record_seq"),
        "file_name",
        F.coalesce("_broken", F.to_json("_elem")).alias("raw"),
    )


def newest_file(spark: SparkSession, path: str, pattern: str = "*.json"):
    """Path of the most recently modified file matching ``pattern`` under
    ``path`` (ties broken by path), or None when there is none. Only file
    metadata is read."""
    from pyspark.sql import functions as F

    if not path_exists(spark, path):
        return None
    listing = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path", "modificationTime")
    row = listing.agg(F.max_by("path", F.struct("modificationTime", "path")).alias("p")).first()
    return None if row is None else row["p"]
