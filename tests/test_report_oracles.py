"""Daily reports, labels and loads against plain SQL run in DuckDB."""

import pytest

from meteolake.plans import history as H
from meteolake.plans import reports as P
from tests.conftest import assert_same_rows, spark_rows, tables_dir

CASES = [
    (H.round_means, H.ROUND_MEANS_SQL),
    (P.pollution_ranking, P.POLLUTION_RANKING_SQL),
    (P.country_summary, P.COUNTRY_SUMMARY_SQL),
    (P.summary_preview, P.SUMMARY_PREVIEW_SQL),
    (P.read_silver_day, P.READ_SILVER_DAY_SQL),
    (P.ranking_columns, P.RANKING_COLUMNS_SQL),
    (P.backfill_daily_reports, P.BACKFILL_DAILY_REPORTS_SQL),
    (P.pm25_label, P.PM25_LABEL_SQL),
    (P.weather_label, P.WEATHER_LABEL_SQL),
    (P.co_label, P.CO_LABEL_SQL),
    (P.no2_label, P.NO2_LABEL_SQL),
    (P.o3_label, P.O3_LABEL_SQL),
    (P.enrich_labels_job, P.ENRICH_LABELS_SQL),
    (P.null_tokens, P.NULL_TOKENS_SQL),
    (P.load_history, P.LOAD_HISTORY_SQL),
    (P.resume_loads, P.RESUME_LOADS_SQL),
    (P.merge_history, P.MERGE_HISTORY_SQL),
    (P.append_history, P.APPEND_HISTORY_SQL),
    (P.write_ranking, P.WRITE_RANKING_SQL),
    (P.write_summary, P.WRITE_SUMMARY_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, job, sql, dataset):
    tdir = tables_dir(dataset)
    got = job(spark, tdir)
    cols, expected = duck(sql, tdir)
    assert got.columns == cols
    rounded = job in (H.round_means, P.country_summary, P.summary_preview, P.backfill_daily_reports, P.write_summary)
    assert_same_rows(spark_rows(got), expected, cents=rounded)
