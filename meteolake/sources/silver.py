"""Silver as header CSV partitioned by local date and batch.

Layout: ``year=YYYY/month=MM/day=DD/batch_id=.../part-*.csv``. Month and day
are written zero-padded and read back as integers. Timestamps keep
microseconds, quotes are escaped by doubling, and records may span lines, so
free text survives the round trip. An empty string is written quoted and
reads back as an empty string; NULL reads back as NULL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.schemas import SILVER, SILVER_COLUMNS, SILVER_WITH_KEYS
from meteolake.sources.lake import clear_partition, replace_partitions, staged
from meteolake.sources.tables import path_exists

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# NULL is written as an unquoted empty field and '' as a quoted one. The
# reader would fold both into NULL while its null token is the empty string,
# so on read the token is moved to a character that text never holds.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}
PARTITIONS = ["year", "month", "day", "batch_id"]


def write_silver(rows: DataFrame, root: str) -> None:
    """Write silver rows, replacing the partitions of the batches present."""
    padded = rows.withColumns(
        {"month": F.lpad(F.col("month").cast("string"), 2, "0"), "day": F.lpad(F.col("day").cast("string"), 2, "0")}
    )
    replace_partitions(padded.select(*SILVER_COLUMNS, "record_seq", *PARTITIONS), root, PARTITIONS, fmt="csv", **CSV_OPTIONS)


def read_silver(spark: SparkSession, root, base: str | None = None) -> DataFrame:
    """Read silver from ``root`` (or a list of partition folders below
    ``base``) with the declared schema."""
    paths = [root] if isinstance(root, str) else list(root)
    if not paths or (base is None and not path_exists(spark, paths[0])):
        return spark.createDataFrame([], SILVER_WITH_KEYS)
    reader = spark.read.schema(SILVER_WITH_KEYS).options(**READ_OPTIONS)
    if base is not None:
        reader = reader.option("basePath", base)
    return reader.csv(paths).select(*SILVER_WITH_KEYS.fieldNames())


def publish(bronze: DataFrame, silver_root: str, quarantine_root: str, zone: str | None = None) -> None:
    """Clean ``bronze`` into silver under ``silver_root`` and its rejected
    envelopes, with their reason, under ``quarantine_root``; both replace
    the partitions of the batches present, also of those that have no silver
    row or no rejected envelope any more.
    """
    from meteolake.functions.time import LOCAL_ZONE
    from meteolake.operators.silver import quarantine_from_split, silver_from_flat, split_bronze, with_date_keys

    zone = zone or LOCAL_ZONE
    spark = bronze.sparkSession
    with staged(split_bronze(bronze, zone), "flattened") as split:
        silver = silver_from_flat(split.where(F.col("accepted")), zone)
        rejected = quarantine_from_split(split)
        if path_exists(spark, silver_root):
            dated = with_date_keys(_without(split, silver), zone).where(F.col("year").isNotNull())
            for row in dated.collect():
                clear_batch(spark, silver_root, (row["year"], row["month"], row["day"]), row["batch_id"])
        if path_exists(spark, quarantine_root):
            for row in _without(split, rejected).collect():
                clear_partition(spark, f"{quarantine_root}/batch_id={row['batch_id']}", rejected.drop("batch_id").schema, "json")
        write_silver(silver, silver_root)
        replace_partitions(rejected, quarantine_root, ["batch_id"], fmt="json")


def _without(all_rows: DataFrame, some: DataFrame) -> DataFrame:
    """The batch ids (one per hourly run) that only ``all_rows`` has."""
    return all_rows.select("batch_id").distinct().join(some.select("batch_id").distinct(), "batch_id", "left_anti")


def clear_batch(spark: SparkSession, root: str, date, batch_id: str) -> None:
    """Leave a batch that has lost all its rows with an empty folder."""
    clear_partition(spark, _batch_folder(root, date, batch_id), SILVER, "csv", **CSV_OPTIONS)


def _batch_folder(root: str, date, batch_id: str) -> str:
    return "%s/year=%d/month=%02d/day=%02d/batch_id=%s" % (root, *date, batch_id)


def read_day(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Silver rows of the newest batch with rows of one local date ``(year,
    month, day)``, by default the newest date present. Only that day's folder
    is listed, and its batch folders are read from the newest until one has
    rows; a missing date gives no rows."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def children(path: str, prefix: str):
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n[len(prefix):] for n in names if n.startswith(prefix))

    if date is None:
        years = children(root, "year=")
        if not years:
            return spark.createDataFrame([], SILVER_WITH_KEYS)
        year = max(years, key=int)
        month = max(children(f"{root}/year={year}", "month="), key=int)
        day = max(children(f"{root}/year={year}/month={month}", "day="), key=int)
        date = (int(year), int(month), int(day))
    year, month, day = date
    batches = children(f"{root}/year={year}/month={month:02d}/day={day:02d}", "batch_id=")
    for batch_id in reversed(batches):
        rows = read_batch(spark, root, date, batch_id)
        if not rows.isEmpty():
            return rows
    return spark.createDataFrame([], SILVER_WITH_KEYS)


def read_batch(spark: SparkSession, root: str, date, batch_id: str) -> DataFrame:
    """Silver rows of one batch of a local date, reading only its folder."""
    path = _batch_folder(root, date, batch_id)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SILVER_WITH_KEYS)
    return read_silver(spark, [path], base=root)
