"""Bronze and endpoint jobs against plain SQL run in DuckDB."""

import pytest

from meteolake.plans import bronze as B
from meteolake.plans import ingest as I
from tests.conftest import assert_same_rows, spark_rows, tables_dir

CASES = [
    (B.read_bronze, B.READ_BRONZE_SQL),
    (B.latest_batch, B.LATEST_BATCH_SQL),
    (B.time_keys, B.TIME_KEYS_SQL),
    (B.late_batch_report, B.LATE_BATCH_REPORT_SQL),
    (I.fetch_weather, I.FETCH_WEATHER_SQL),
    (I.fetch_pollution, I.FETCH_POLLUTION_SQL),
    (I.pair_responses, I.PAIR_RESPONSES_SQL),
    (I.endpoint_failure_summary, I.ENDPOINT_FAILURE_SUMMARY_SQL),
    (I.run_coverage, I.RUN_COVERAGE_SQL),
    (I.stale_locations, I.STALE_LOCATIONS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql, dataset):
    tdir = tables_dir(dataset)
    got = job(spark, tdir)
    cols, expected = duck(sql, tdir)
    assert got.columns == cols
    assert_same_rows(spark_rows(got), expected)
