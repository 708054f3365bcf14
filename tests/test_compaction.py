"""Merging a streamed bronze archive. All envelopes are made up."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from meteolake.schemas import BRONZE
from meteolake.sources.bronze import JSON_OPTIONS
from meteolake.sources.compaction import compact, read_archive


@pytest.fixture
def lake(spark, tmp_path):
    archive, merged = f"{tmp_path}/archive", f"{tmp_path}/merged"

    def arrive(*rows):
        rows = [(seq, f"b{batch}", "f.json", datetime(2026, 1, 1, 0, 0, 0, seq), raw) for seq, batch, raw in rows]
        table = spark.createDataFrame(rows, BRONZE).coalesce(1)
        table.write.mode("append").options(**JSON_OPTIONS).partitionBy("batch_id").json(archive)

    def content():
        rows = read_archive(spark, archive, merged).collect()
        files = {batch: len({r["file"] for r in rows if r["batch_id"] == batch}) for batch in {r["batch_id"] for r in rows}}
        return sorted((r["record_seq"], r["batch_id"], r["arrived_at"].microsecond, r["raw"]) for r in rows), files

    return arrive, lambda: compact(spark, archive, merged), content


def test_files_are_merged_once_and_late_rows_join_them(lake):
    arrive, merge, content = lake
    merge()
    assert content() == ([], {})
    first = [(1, 1, '{"a": 1}'), (2, 1, "cut { off"), (3, 2, " 1 ")]
    arrive(*first[:1])
    arrive(*first[1:])
    expected = [(seq, f"b{batch}", seq, raw) for seq, batch, raw in first]
    assert content() == (expected, {"b1": 2, "b2": 1})
    for _ in range(2):
        merge()
        assert content() == (expected, {"b1": 1, "b2": 1})
    arrive((4, 1, "ñ\n "))
    late = (4, "b1", 4, "ñ\n ")
    assert content() == ([*expected, late], {"b1": 2, "b2": 1})
    merge()
    assert content() == ([*expected, late], {"b1": 1, "b2": 1})


@pytest.mark.parametrize("written", [0, 1])
def test_a_stopped_run_loses_and_doubles_nothing(lake, monkeypatch, written):
    arrive, merge, content = lake
    arrive((1, 1, "x"))
    merge()
    arrive((2, 1, "y"), (3, 2, "z"))
    before, parquet, calls = content()[0], DataFrameWriter.parquet, []

    def stop(writer, path, *args, **kwargs):
        if len(calls) == written:
            raise KeyboardInterrupt
        calls.append(path)
        return parquet(writer, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            merge()
    assert content()[0] == before
    arrive((4, 2, "late"))
    merge()
    assert content() == ([*before, (4, "b2", 4, "late")], {"b1": 1, "b2": 1})
