import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "locations",
    "weather_responses",
    "pollution_responses",
    "bronze_records",
    "observations",
    "load_log",
    "location_countries",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A tables folder below TEST_DATA_DIR; tests skip when it is absent."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meteolake-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("meteolake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(sql: str, tdir: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tdir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()

    return run


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v + 0.0, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canon(rows, digits=3):
    """Rows sorted on a coarse key (floats rounded), for order-free comparison."""
    return sorted(rows, key=lambda r: _sort_key(tuple(_norm(v, digits) for v in r)))


def _same(a, b, rel, cents=False):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if cents:
            # Means rounded to two places: summation order may flip a tie.
            return abs(a - b) <= 0.0100001
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return _norm(a, 0) == _norm(b, 0)
    return a == b


def assert_same_rows(got, expected, rel=1e-9, cents=False):
    """Equal multisets of rows; floats equal within ``rel`` (or one cent for
    values rounded to two places)."""
    digits = 1 if cents else 3
    got, expected = canon(got, digits), canon(expected, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_same(x, y, rel, cents) for x, y in zip(g, e)), (g, e)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
