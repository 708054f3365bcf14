"""Exact search for the largest inner products, over buckets of vectors of like length.

The product of a query q and a vector p is |q| |p| cos(q, p). Vectors are
bucketed by length, so a bucket of lengths up to m can only matter to q if
some cosine of at least t = least / (|q| m) occurs in it, where ``least`` is a
score that q's k-th best is known to reach. That local threshold decides how q
treats the bucket:

- above 1 it skips the bucket, which is then not even sent to it;
- if high, a vector with so large a cosine must agree with q in each single
  coordinate up to a small tolerance. Vectors that differ more in one of q's
  strongest coordinates are left out;
- if low, only vectors too short to reach ``least`` are left out.

What is left is verified by exact products. The longest buckets are searched
first, by all queries; they give every query its ``least`` for the others.
"""

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import best, stored

#: Components that a bucket, or a group of queries, holds in all.
COMPONENTS = 1 << 20
#: Lengths within a band differ by at most this factor.
BAND = 1.1
#: Local cosine thresholds from here on prune by coordinates.
HIGH_COSINE = 0.9
#: Coordinates compared before a product is computed.
FOCUS = 4
SLICE = 256
LONGS = np.iinfo(np.int64)
CELL = ["band", "block", "part"]


def _packed(vector: np.ndarray) -> bytes:
    """Whole-number components in the narrowest type that holds them, whose code comes first."""
    size = np.abs(vector).max(initial=0)
    code = "b" if size < 1 << 7 else "h" if size < 1 << 15 else "i" if size < 1 << 31 else "d"
    return code.encode() + vector.astype(code).tobytes()


def _matrix(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as rows; missing components are zero."""
    rows = np.zeros((len(packed), width))
    for row, data in zip(rows, packed.to_pylist()):
        vector = np.frombuffer(data, data[:1].decode(), offset=1)
        row[: len(vector)] = vector
    return rows


def quantised(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, scale: float) -> DataFrame:
    """Vectors as ``floor(scale * component)``, packed, with their length; those
    that are null or hold a null or non-finite component are left out."""
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, data, sizes, lengths = [], [], [], []
            for i, vector in enumerate(batch.column(3)):
                if not vector.is_valid or vector.values.null_count:
                    continue
                with np.errstate(over="ignore"):
                    whole = np.floor(scale * vector.values.to_numpy(zero_copy_only=False))
                if np.isfinite(whole).all():
                    kept.append(i)
                    data.append(_packed(whole))
                    sizes.append(len(whole))
                    lengths.append(math.hypot(*whole.tolist()))
            columns = [column.take(pa.array(kept, pa.int64())) for column in batch.columns[:3]]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(data, pa.binary()), pa.array(sizes, pa.int32()), pa.array(lengths, pa.float64())],
                [*batch.schema.names[:3], "data", "width", "length"],
            )

    added = T.StructType().add("data", "binary").add("width", "integer").add("length", "double")
    return rows.mapInArrow(run, T.StructType(rows.schema.fields[:3] + added.fields))


def _products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products. ``bound``, the product of the greatest lengths, bounds every partial sum."""
    if bound < 1 << 53:
        exact = np.float32 if bound < 1 << 24 else np.float64
        return queries.astype(exact) @ vectors.astype(exact).T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries) @ whole(vectors).T, LONGS.min, LONGS.max).astype(np.int64)


def _alike(query: np.ndarray, unit: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors that may have at least this cosine with a query, judged by its strongest coordinates.

    If cos(q, p) >= c then p deviates from c q in any coordinate f by at most
    (1 - c) |q_f| + sqrt(1 - q_f^2) sqrt(1 - c^2).
    """
    query = query / np.linalg.norm(query)
    left = np.arange(len(unit))
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        slack = (1 - cosine) * abs(query[f]) + math.sqrt(max(0.0, 1 - query[f] ** 2) * (1 - cosine**2)) + 1e-9
        left = left[np.abs(unit[left, f] - cosine * query[f]) <= slack]
    return left


def _search(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one bucket for each of a group of queries."""
    vectors = vectors.take(pc.sort_indices(vectors, [("length", "descending")]))
    order = np.empty(len(vectors), np.int64)
    order[pc.sort_indices(vectors, [("id", "ascending"), ("row", "ascending")]).to_numpy()] = np.arange(len(vectors))
    width = max([0, *queries["width"].to_pylist(), *vectors["width"].to_pylist()])
    q, p = _matrix(queries["data"], width), _matrix(vectors["data"], width)
    q_length, p_length = queries["length"].to_numpy(), vectors["length"].to_numpy()
    least = pc.fill_null(queries["least"], float("-inf")).to_numpy()
    own = {row: i for i, row in enumerate(vectors["row"].to_pylist())}
    own = [own.get(row) for row in queries["row"].to_pylist()]
    found = []

    def keep(query: int, places: np.ndarray, scores: np.ndarray) -> None:
        right = (scores >= least[query]) & (places != (-1 if own[query] is None else own[query]))
        places, scores = places[right], scores[right]
        top = best(scores, order[places], k)
        found.append((np.full(len(top), query), places[top], scores[top].astype(np.int64)))

    longest = p_length.max(initial=0)
    bound = q_length.max(initial=0) * longest
    positive = (least > 0) & (q_length > 0)
    shortest = np.divide(least, q_length, out=np.zeros(len(q)), where=positive) * (1 - 1e-9)
    cosine = np.divide(shortest, longest, out=np.zeros(len(q)), where=longest > 0)
    close = (cosine >= HIGH_COSINE) & (cosine <= 1)
    unit = p / np.maximum(p_length, 1)[:, None] if close.any() else p
    for i in np.flatnonzero(close):
        places = _alike(q[i], unit, cosine[i])
        keep(i, places, _products(q[i : i + 1], p[places], bound)[0])
    rest = np.flatnonzero(cosine < HIGH_COSINE)
    reach = np.searchsorted(-p_length, -shortest[rest], side="right")
    rest, reach = rest[np.argsort(reach)], np.sort(reach)
    for at in range(0, len(rest), SLICE):
        some, most = rest[at : at + SLICE], reach[at : at + SLICE].max()
        scores = _products(q[some], p[:most], bound)
        hits = scores >= least[some, None]
        for i, row, hit in zip(some, scores, hits):
            places = np.flatnonzero(hit)
            if len(places):
                keep(i, places, row[places])
    at, places, scores = (np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found) if found else [()] * 3))
    return pa.table(
        {
            "query": queries["row"].take(at),
            "query_id": queries["id"].take(at),
            "row": vectors["row"].take(places),
            "id": vectors["id"].take(places),
            "score": pa.array(scores, pa.int64()),
        }
    )


def _first(found: DataFrame, k: int) -> DataFrame:
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 64.0,
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Components x count as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``; equal scores go to the smaller id. A
    query with fewer than ``k`` other rows gets them all.

    Null vectors and those with a null or non-finite component take no part.
    Of vectors of unequal width the shorter one counts as filled with zeros.
    Rows are told apart by their place, not their id: repeated rows find each
    other, and a repeated query has an answer for every repetition. Null ids
    rank last among equal scores. Scores beyond the range of a long are
    returned as its nearest end. An empty table gives an empty result.
    """
    packed = stored(quantised(vectors, id_col, vector_col, is_query, scale), "vectors").withColumn(
        "band", F.when(F.col("length") > 0, F.floor(F.log("length") / math.log(BAND))).otherwise(F.lit(-1))
    )
    # Doubles have fewer than 16,000 bands, however many vectors there are.
    bands = packed.groupBy("band").agg(
        F.count("*").alias("rows"), F.count_if("is_query").alias("queries"), F.max("length").alias("longest"), F.max("width").alias("width")
    )
    bands = [row.asDict() for row in bands.orderBy(F.desc("longest")).collect()]
    size = max(1, COMPONENTS // max([1, *(b["width"] for b in bands)]))
    parts = max(1, math.ceil(sum(b["queries"] for b in bands) / size))
    held = 0
    for band in bands:
        band["blocks"] = math.ceil(band["rows"] / size)
        band["first"] = min(1, band["blocks"]) if held < size else 0
        held += band["first"] * band["rows"] // band["blocks"]
    known = F.from_json(
        F.lit(json.dumps(bands)), "array<struct<band: bigint, longest: double, blocks: bigint, first: bigint>>"
    )
    place = F.xxhash64("row")
    blocks = F.element_at(F.map_from_entries(F.transform(known, lambda b: F.struct(b["band"], b["blocks"]))), F.col("band"))
    dealt = packed.withColumn("block", F.pmod(place, blocks)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = packed.filter("is_query").withColumn("part", F.pmod(place, F.lit(parts)).cast("int")).drop("band")
    fields = [T.StructField("query", T.LongType()), T.StructField("query_id", packed.schema["id"].dataType)]
    fields += [T.StructField("row", T.LongType()), packed.schema["id"], T.StructField("score", T.LongType())]

    def searched(asked: DataFrame, start: Callable[[Column], Column], stop: str) -> DataFrame:
        """The best of each band's buckets from ``start`` up to ``stop``, where they can matter."""
        reached = lambda b: F.col("least").isNull() | (F.col("least") <= F.col("length") * b["longest"] * (1 + 1e-9))
        wanted = F.filter(known, lambda b: reached(b) & (b[stop] > start(b)))
        cells = F.transform(
            wanted,
            lambda b: F.transform(
                F.sequence(start(b), b[stop] - 1), lambda n: F.struct(b["band"].alias("band"), n.alias("block"))
            ),
        )
        sent = asked.withColumn("cell", F.explode(F.flatten(cells))).select(
            *[F.col(c).alias(c) for c in ("row", "id", "data", "width", "length", "least", "part")], "cell.band", "cell.block"
        )
        return sent.groupBy(*CELL).cogroup(dealt.groupBy(*CELL)).applyInArrow(
            lambda some, bucket: _search(some, bucket, k), T.StructType(fields)
        )

    all_ask = queries.withColumn("least", F.lit(None).cast("double"))
    found = stored(_first(searched(all_ask, lambda b: F.lit(0).cast("bigint"), "first"), k), "products")
    if any(b["blocks"] > b["first"] for b in bands):
        least = found.filter(F.col("rank") == k).select(F.col("query").alias("row"), F.col("score").cast("double").alias("least"))
        others = searched(queries.join(least, "row", "left"), lambda b: b["first"], "blocks")
        found = _first(found.drop("rank").union(others), k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
