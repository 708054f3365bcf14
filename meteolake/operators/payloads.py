"""Which fields the archived envelopes have, to notice when an endpoint changes its format."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.json import is_object
from meteolake.operators.envelope import ENV, parse_envelopes

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
#: Fields that a task counts before it hands them on.
HELD = 100_000
FIELDS = "path string, kind string, envelopes bigint, first_batch_id string, last_batch_id string"


def fields_of(value: dict) -> set[tuple[str, str]]:
    """Path and kind of every value inside an object, at any depth. Elements of an array share one path."""
    found, open_values = set(), [(name, inner) for name, inner in value.items()]
    while open_values:
        path, value = open_values.pop()
        found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return found


def payload_fields(bronze: DataFrame) -> DataFrame:
    """Every field of the valid envelopes, by path and kind of value: how many
    have it, and the first and last batch in which it was seen.

    Spark checks that a line is one JSON object. Walking down to any depth needs
    Python, which counts as it reads, so only a row per field leaves a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for batch_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for field in fields_of(json.loads(raw)):
                    n, first, last = counts.get(field, (0, batch_id, batch_id))
                    counts[field] = n + 1, min(first, batch_id), max(last, batch_id)
            if len(counts) > HELD:
                yield listed(counts)
                counts = {}
        yield listed(counts)

    def listed(counts: dict) -> pa.RecordBatch:
        rows = [(*field, *count) for field, count in counts.items()]
        types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows) if rows else [()] * 5
        names = ["path", "kind", "envelopes", "first_batch_id", "last_batch_id"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    objects = parse_envelopes(bronze.select("batch_id", "raw")).where(is_object(ENV)).select("batch_id", "raw")
    return objects.mapInArrow(count, FIELDS).groupBy("path", "kind").agg(
        F.sum("envelopes").alias("envelopes"), F.min("first_batch_id").alias("first_batch_id"), F.max("last_batch_id").alias("last_batch_id")
    )
