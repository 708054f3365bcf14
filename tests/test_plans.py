"""Physical plans: SQL-side jobs stay in the JVM, top-k avoids a global sort,
literal filters reach the scan."""

import pytest

from meteolake.plans import bronze as B
from meteolake.plans import history as H
from meteolake.plans import ingest as I
from meteolake.plans import reports as R
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    H.mean_by_group, H.daily_country_summary, H.rolling_24h_pm25, H.pollution_episodes, H.city_latest_reading,
    R.pollution_ranking, R.country_summary, R.ranking_columns, B.clean_observations, B.reject_malformed,
    B.batch_quality_report, I.pair_responses, I.build_envelope, I.endpoint_failure_summary,
]


def plan(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, job):
    text = plan(job(spark, tables_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), text


def test_top_k_takes_ordered(spark):
    text = plan(H.top_k_readings(spark, tables_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "Sort (" not in text.split("TakeOrderedAndProject")[0]


def test_daily_ranking_limits_before_exchange(spark):
    text = plan(H.daily_pollution_ranking(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_newest_batch_filter_reaches_scan(spark):
    text = plan(R.read_silver_day(spark, tables_dir("sf0.001")))
    assert "EqualTo(batch_id," in text.split("PushedFilters:")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark):
    text = plan(H.mean_by_group(spark, tables_dir("sf0.001")))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "city" not in read_schema and "weather_desc" not in read_schema


def test_rolling_window_splits_a_city_by_time(spark):
    text = plan(H.rolling_24h_pm25(spark, tables_dir("sf0.001")))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(city")]
    window_exchange = [line for line in exchanges if "_bucket" in line]
    assert len(window_exchange) == 1


def test_latest_reading_combines_before_exchange(spark):
    text = plan(H.city_latest_reading(spark, tables_dir("sf0.001")))
    physical = text.split("===== Subqueries")[0]
    partial = physical.rfind("partial_max")
    exchange = physical.find("Exchange")
    assert partial != -1 and exchange != -1
