"""History jobs against plain SQL run in DuckDB over the same tables."""

import pytest

from meteolake.plans import history as P
from tests.conftest import assert_same_rows, spark_rows, tables_dir

CASES = [
    (P.mean_by_group, P.MEAN_BY_GROUP_SQL),
    (P.batch_row_count, P.BATCH_ROW_COUNT_SQL),
    (P.top_k_readings, P.TOP_K_READINGS_SQL),
    (P.means_with_index, P.MEANS_WITH_INDEX_SQL),
    (P.daily_country_summary, P.DAILY_COUNTRY_SUMMARY_SQL),
    (P.city_latest_reading, P.CITY_LATEST_READING_SQL),
    (P.pollution_label_counts, P.POLLUTION_LABEL_COUNTS_SQL),
    (P.exceedance_hours, P.EXCEEDANCE_HOURS_SQL),
    (P.daily_pollution_ranking, P.DAILY_POLLUTION_RANKING_SQL),
    (P.rolling_24h_pm25, P.ROLLING_24H_PM25_SQL),
    (P.pollution_episodes, P.POLLUTION_EPISODES_SQL),
    (P.city_temperature_extremes, P.CITY_TEMPERATURE_EXTREMES_SQL),
    (P.country_month_trend, P.COUNTRY_MONTH_TREND_SQL),
    (P.duplicate_load_audit, P.DUPLICATE_LOAD_AUDIT_SQL),
    (P.city_run_gaps, P.CITY_RUN_GAPS_SQL),
    (P.daily_aqi_distribution, P.DAILY_AQI_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql, dataset):
    tdir = tables_dir(dataset)
    got = job(spark, tdir)
    cols, expected = duck(sql, tdir)
    assert got.columns == cols
    assert_same_rows(spark_rows(got), expected)
