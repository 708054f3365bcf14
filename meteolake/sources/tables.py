"""Readers for the stored tables, always with a declared schema.

Every table lives as ``<tables_dir>/<name>.parquet`` (a file or a folder of
part files). Reading with a declared schema means a drifted file fails loudly
instead of silently changing types.
"""

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas

TABLE_SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "weather_responses": schemas.RESPONSES,
    "pollution_responses": schemas.RESPONSES,
    "bronze_records": schemas.BRONZE,
    "observations": schemas.OBSERVATIONS,
    "load_log": schemas.LOAD_LOG,
    "location_countries": schemas.LOCATION_COUNTRIES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places to poll, exactly as listed; a missing source gives no rows."""
    path = table_path(tables_dir, "locations")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.LOCATIONS)
    return spark.read.schema(schemas.LOCATIONS).parquet(path)


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_records")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_log")


def weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def pollution_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pollution_responses")


def read_locations_yaml(spark: SparkSession, path: str) -> DataFrame:
    """Places to poll from YAML files holding ``cities: [{name, lat, lon}]``.

    Files are read whole (one row each) and decoded on the executors. A
    missing path, a file that is not valid YAML, or one without a ``cities``
    list gives no rows. ``location_id`` numbers the entries 1, 2, ... in
    file path order, then list order.
    """
    from pyspark.sql import functions as F

    from meteolake.operators.responses import dense_position

    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.LOCATIONS)
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value")
    )
    entry_schema = "file string, pos long, name string, lat double, lon double"

    def decode(batches):
        import pandas as pd

        try:
            import yaml
        except ImportError as exc:
            raise RuntimeError("reading YAML location lists needs PyYAML on the executors") from exc

        def _text(value):
            return None if value is None else str(value)

        def _number(value):
            if isinstance(value, bool) or value is None:
                return None
            try:
                return float(value)
            except (TypeError, ValueError):
                return None

        for pdf in batches:
            out = []
            for file_name, text in zip(pdf["file"], pdf["value"]):
                try:
                    doc = yaml.safe_load(text)
                except yaml.YAMLError:
                    continue
                cities = doc.get("cities") if isinstance(doc, dict) else None
                if not isinstance(cities, list):
                    continue
                for pos, city in enumerate(cities):
                    if isinstance(city, dict):
                        out.append((file_name, pos, _text(city.get("name")), _number(city.get("lat")), _number(city.get("lon"))))
            yield pd.DataFrame(out, columns=["file", "pos", "name", "lat", "lon"])

    entries = files.mapInPandas(decode, entry_schema)
    numbered = dense_position(entries, F.col("file"), "pos", name="location_id")
    return numbered.select(*schemas.LOCATIONS.fieldNames())

