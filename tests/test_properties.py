"""Properties of cleaning on generated rows: agreement with the plain-Python
model, independence from partitioning, and idempotence."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteolake.operators.quality import type_and_normalise
from meteolake.operators.silver import bronze_to_silver_rows
from meteolake.schemas import BRONZE
from tests import bronze_model as M

_space = st.sampled_from(["", " ", "\t", " ", "　", "\n"])
_city = st.one_of(st.none(), st.builds(lambda a, n, b: a + n + b, _space, st.sampled_from(["Lima", "LIMA", "La Paz", "Cusco"]), _space))
_temp = st.one_of(
    st.none(),
    st.sampled_from(["bad", "NaN", "", " 15.5 ", "-90", "60", "59.99", "-89.99", "1e1", "inf"]),
    st.floats(min_value=-120, max_value=120, allow_nan=False).map(lambda x: round(x, 2)),
)
_stamp = st.sampled_from(["2026-01-20T09:00:00", "2026-01-20T09:00:00.5", "2026-01-20 09:00:00", "junk", None])
_row = st.tuples(_city, _temp, _stamp, st.sampled_from(["20260120T120000Z", "20260120T130000Z"]))


def _bronze(spark, rows, partitions):
    # Envelopes made up for the test from the generated fields.
    data = []
    for seq, (city, temp, stamp, batch) in enumerate(rows, start=1):
        env = {"city_metadata": {"name": city}, "weather_raw_data": {"main": {"temp": temp}, "sys": {"country": None}}}
        if stamp is not None:
            env["ingestion_timestamp"] = stamp
        data.append((seq, batch, "f.json", None, json.dumps(env)))
    return spark.createDataFrame(data, BRONZE).repartition(partitions)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(_row, min_size=1, max_size=25), partitions=st.integers(min_value=1, max_value=5))
def test_cleaning_matches_model_on_any_partitioning(spark, rows, partitions):
    bronze = _bronze(spark, rows, partitions)
    got = sorted(r["record_seq"] for r in bronze_to_silver_rows(bronze).collect())
    _, _, kept = M.silver([(s, b, r) for s, b, _, _, r in bronze.collect()])
    assert got == sorted(r["record_seq"] for r in kept)
    again = sorted(r["record_seq"] for r in bronze_to_silver_rows(bronze.repartition(1)).collect())
    assert again == got


def test_cleaning_is_idempotent(spark):
    rows = [(1, "b", " Lima ", " 15.5", "\\tHEAVY RAIN ", None), (2, "b", "Cusco", "20", "Clear", "  ")]
    df = spark.createDataFrame(rows, "record_seq long, batch_id string, city string, temperature_c string, weather_desc string, country string")
    once = type_and_normalise(df)
    twice = type_and_normalise(once.withColumn("temperature_c", once["temperature_c"].cast("string")))
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]
