"""Exact ranked word search, over posting lists cut into blocks of similar documents.

Documents are dealt into segments. In a segment every posting list, the
documents that hold one term, is clustered by similarity and cut into blocks.
A block stores the coordinatewise maximum of its documents' term scores, so the
product of an item with that summary is an upper bound for each of them. An
item visits its lists from the rarest term to the most frequent and scores a
block's documents unless the bound is below the scores that it already has. It
stops where the terms left can't lift a new document there.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import best, stored

#: Bytes to terms: A-Z in lower case, other ASCII characters that are no letter or digit part terms.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Documents of a segment, and terms that a group of items searches for.
SEGMENT = 4096
TERMS = 8192
#: Term scores of a segment held at once.
CELLS = 1 << 25
#: Documents of a block, and those to which all are compared to cluster them.
BLOCK = 64
PIVOTS = 64
#: Summaries keep term scores in steps of this size, rounded up; the highest, 1,000,000, takes 245.
STEP = 4096
#: The term under which a text's number of terms is kept.
LENGTH = b""


def term_counts(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per text and distinct term: ``row``, ``id``, ``term``, its ``times``
    and the text's ``terms`` in all. One row more, for ``LENGTH``, holds their
    number as ``times``; only that one has the id."""
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, sizes, terms, times = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                counts = Counter((text.as_py() or b"").translate(FOLDED).split())
                if counts:
                    place.append(i)
                    sizes.append(len(counts) + 1)
                    terms += [LENGTH, *counts]
                    times += [counts.total(), *counts.values()]
                if len(terms) > TERMS * 16 or terms and i == len(batch) - 1:
                    yield counted(batch, np.array(place), np.array(sizes), terms, np.array(times))
                    place, sizes, terms, times = [], [], [], []
            if terms:
                yield counted(batch, np.array(place), np.array(sizes), terms, np.array(times))

    def counted(batch, place, sizes, terms, times) -> pa.RecordBatch:
        first = np.cumsum(sizes) - sizes
        other = np.ones(len(terms), bool)
        other[first] = False
        at = np.repeat(place, sizes)
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(at)),
                batch.column(1).take(pa.array(at, mask=other)),
                pa.array(terms, pa.binary()),
                pa.array(times, pa.int64()),
                pa.array(np.repeat(times[first], sizes), pa.int64()),
            ],
            ["row", "id", "term", "times", "terms"],
        )

    added = T.StructType().add("term", "binary").add("times", "long").add("terms", "long")
    return rows.mapInArrow(run, T.StructType(rows.schema.fields[:2] + added.fields))


def _clusters(scores: np.ndarray) -> np.ndarray:
    """For each document the most similar one of some documents, as a number."""
    pivots = scores[:: max(1, len(scores) // PIVOTS)]
    lengths = np.linalg.norm(pivots, axis=1)
    return np.argmax(scores @ (pivots / np.maximum(lengths, 1)[:, None]).T, axis=1)


class _Item:
    """An item's terms in a segment, from the rarest on, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, highest: np.ndarray, documents: int):
        self.terms, self.weights = terms, weights
        self.left = np.cumsum((weights * highest[terms])[::-1])[::-1]
        self.seen = np.zeros(documents, bool)
        self.places, self.scores, self.least = np.empty(0, np.int64), np.empty(0, np.int64), 1

    def visit(self, places: np.ndarray, scores: np.ndarray, order: np.ndarray, k: int) -> None:
        """Score documents exactly and keep the ``k`` best."""
        places = places[~self.seen[places]]
        self.seen[places] = True
        found = scores[places[:, None], self.terms].astype(np.int64) @ self.weights
        places, found = np.concatenate([self.places, places[found > 0]]), np.concatenate([self.scores, found[found > 0]])
        top = best(found, order[places], k)
        self.places, self.scores = places[top], found[top]
        if len(top) == k:
            self.least = self.scores.min()


def _search_segment(items: dict, scores: np.ndarray, order: np.ndarray, k: int) -> Iterator[tuple]:
    """The best documents of every item, given the scores of documents (rows) for terms (columns).

    ``items`` maps an item to its terms, ordered from the rarest on, and their weights.
    """
    highest = scores.max(axis=0).astype(np.int64)
    states = {item: _Item(terms, weights, highest, len(scores)) for item, (terms, weights) in items.items()}
    asking = {}
    for item, state in states.items():
        for at, term in enumerate(state.terms):
            asking.setdefault(term, []).append((state, at))
    cluster = _clusters(scores)
    steps = np.ceil(scores / STEP).astype(np.uint8)
    rarest = np.argsort(np.count_nonzero(scores, axis=0), kind="stable")
    for term in rarest:
        asked = [state for state, at in asking.get(term, []) if state.left[at] >= state.least]
        listed = np.flatnonzero(scores[:, term]) if asked else ()
        if not len(listed):
            continue
        listed = listed[np.argsort(cluster[listed], kind="stable")]
        changes = np.flatnonzero(np.diff(cluster[listed])) + 1
        starts = np.union1d(np.arange(0, len(listed), BLOCK), changes)
        summaries = np.maximum.reduceat(steps[listed], starts, axis=0)
        block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(listed))))
        for state in asked:
            bounds = summaries[:, state.terms].astype(np.int64) @ state.weights * STEP
            if state.least == 1 and len(starts) > 1:
                state.visit(listed[block == bounds.argmax()], scores, order, k)
            state.visit(listed[(bounds >= state.least)[block]], scores, order, k)
    for item, state in states.items():
        yield item, state.places, state.scores


def _search(wanted: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of a segment for each item of a group."""
    column = lambda table, name: table[name].to_numpy()
    terms, at = np.unique(column(wanted, "term"), return_inverse=True)
    # Rare terms have high weights, so that order serves all segments.
    rows, items = wanted["row"].to_pylist(), {}
    for i in np.argsort(-column(wanted, "weight"), kind="stable"):
        items.setdefault(rows[i], []).append(i)
    weights = column(wanted, "weight") * column(wanted, "times")
    items = {item: (at[places], weights[places]) for item, places in items.items()}
    first = {row: i for i, row in enumerate(rows)}

    named = postings.filter(pc.less(postings["term"], 0))
    named = named.take(pc.sort_indices(named, [("id", "ascending"), ("row", "ascending")]))
    by_row = np.argsort(column(named, "row"))
    document = by_row[np.searchsorted(column(named, "row")[by_row], column(postings, "row"))]
    asked = np.isin(column(postings, "term"), terms)
    document, score = document[asked], column(postings, "score")[asked]
    place = np.searchsorted(terms, column(postings, "term")[asked])
    found = []
    size = max(1, CELLS // max(1, len(terms)))
    for start in range(0, len(named), size):
        scores = np.zeros((min(size, len(named) - start), len(terms)), np.float32)
        here = (document >= start) & (document < start + size)
        scores[document[here] - start, place[here]] = score[here]
        for item, places, totals in _search_segment(items, scores, np.arange(len(scores)), k):
            found.append((np.full(len(places), first[item]), places + start, totals))
    i, j, totals = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    return pa.table(
        {
            "item": wanted["row"].take(i),
            "item_id": wanted["id"].take(i),
            "row": named["row"].take(j),
            "id": named["id"].take(j),
            "score": pa.array(totals, pa.int64()),
        }
    )


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", item_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``id_col``, ``score``.

    Terms are runs of ASCII letters and digits and of any other characters
    beyond ASCII; only A-Z are lower-cased. A term weighs more the fewer
    documents hold it. A document scores with its repeats of a term, less if it
    is longer than others. Equal scores go to the smaller id.

    Only scores above 0 count, so an item may have fewer documents, or none if
    its text is null or has no known term. Rows are told apart by their place:
    repeated documents are ranked one by one, and a repeated item has an answer
    for every repetition. Null ids rank last among equal scores. Other columns
    are not read. Empty tables give an empty result.
    """
    asked = stored(term_counts(items, item_id, text_col), "item-terms")
    names = asked.filter(F.col("term") == F.lit(LENGTH)).select("row", "id")
    asked = asked.filter(F.col("term") != F.lit(LENGTH)).select("row", "term", "times")
    numbers = asked.select("term").distinct().select("term", F.monotonically_increasing_id().alias("number"))
    length = numbers.sparkSession.range(1).select(F.lit(LENGTH).alias("term"), F.lit(-1).cast("bigint").alias("number"))
    numbers = stored(numbers.union(length), "terms")
    postings = stored(
        term_counts(docs, id_col, text_col).join(numbers, "term").select("row", "id", "number", "times", "terms"), "postings"
    )
    lengths = postings.filter("number = -1").agg(F.count("*"), F.sum("times"))
    documents, total = lengths.first()
    documents, total = documents or 1, total or 1
    held = postings.filter("number >= 0").groupBy("number").agg(F.count("*").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("held") + 1)))
    groups = max(1, math.ceil(asked.count() / TERMS))
    segments = math.ceil(documents / SEGMENT)
    wanted = (
        asked.join(numbers, "term").join(held, "number").join(names, "row")
        .select("row", "id", F.col("number").alias("term"), "times", weight.alias("weight"))
        .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
        .withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))))
    )
    relative = F.expr(f"75 + (25 * terms * {documents}L) div {total}L")
    scored = (
        postings.withColumn("relative", relative)
        .select("row", "id", F.col("number").alias("term"), F.expr("(1000000000 * times) div (1000 * times + 12 * relative)").alias("score"))
        .withColumn("segment", F.pmod(F.xxhash64("row"), F.lit(segments)).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    fields = T.StructType(
        [
            T.StructField("item", T.LongType()), T.StructField("item_id", wanted.schema["id"].dataType),
            T.StructField("row", T.LongType()), scored.schema["id"], T.StructField("score", T.LongType()),
        ]
    )
    found = wanted.groupBy("segment", "part").cogroup(scored.groupBy("segment", "part")).applyInArrow(
        lambda some, segment: _search(some, segment, k), fields
    )
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"), "row")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select(
        F.col("item_id").alias(item_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score"
    )
