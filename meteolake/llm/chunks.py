"""Substring deduplication with content-defined chunks.

A gear rolling hash runs over a text's bytes; a chunk ends where the hash
matches a mask. Boundaries depend only on the bytes just before them, so text
inserted in front of a passage moves its chunks along without changing them,
and a passage that several documents share is cut into the same chunks
everywhere. Chunks with equal digests are copies; all but the first go, unless
they stand alone: one sentence that also occurs elsewhere is no copied passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import keyed

#: Bytes that the rolling hash looks back on: each shift moves one of 32 bits out.
REACH = 32
BLOCK = 1 << 20
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def boundaries(data: bytes, smallest: int, mean: int, largest: int) -> list[int]:
    """Ends of the chunks of ``data``, never inside a UTF-8 character.

    Chunks hold ``smallest`` to about ``largest`` bytes. Where no boundary comes
    in time, one is set at ``largest``. A rest of fewer than ``smallest`` bytes
    belongs to the chunk before it; a text that short is one chunk.
    """
    octets = np.frombuffer(data, np.uint8)
    shift = np.uint32(32 - max(1, (mean - smallest).bit_length() - 1))
    found = []
    for start in range(0, octets.size, BLOCK):
        begin = max(0, start - REACH)
        part = octets[begin : start + BLOCK]
        rolled, width = GEAR[part], 1
        while width < REACH:
            rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
            width *= 2
        cuts = np.flatnonzero(rolled >> shift == 0) + begin + 1
        found.append(cuts[cuts > start])
    cuts = np.concatenate(found) if found else np.empty(0, int)
    cuts = cuts[(cuts < octets.size) & ((octets[np.minimum(cuts, octets.size - 1)] & 0xC0) != 0x80)]
    ends, last = [], 0
    for cut in [*cuts.tolist(), octets.size]:
        while cut - last > largest:
            last += largest
            while last < octets.size and data[last] & 0xC0 == 0x80:
                last += 1
            ends.append(last)
        if cut - last >= smallest:
            ends.append(last := cut)
    if last < octets.size:
        ends[-1:] = [octets.size]
    return ends


def spans(text: str | None, smallest: int, mean: int, largest: int) -> tuple[bytes, list[tuple[int, int]]]:
    """A text's bytes and the start and end of its chunks."""
    data = (text or "").encode("utf-8", "surrogatepass")
    ends = boundaries(data, smallest, mean, largest)
    return data, list(zip([0, *ends], ends))


def copied_runs(parts: list[tuple[int, int]], copies: set[int], shortest: int) -> set[int]:
    """Those of the places in ``copies`` that are part of an unbroken run of at least ``shortest`` bytes, or of a whole text."""
    found, run = set(), []
    for place in range(len(parts) + 1):
        if place in copies:
            run.append(place)
        elif run:
            if parts[run[-1]][1] - parts[run[0]][0] >= shortest or len(run) == len(parts):
                found.update(run)
            run = []
    return found


def deduplicated_chunks(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    smallest: int = 32,
    mean: int = 64,
    largest: int = 512,
    shortest_run: int = 128,
) -> DataFrame:
    """Remove every chunk that occurred before, in id order and within texts,
    where such chunks follow each other for at least ``shortest_run`` bytes or
    make up the whole text.

    Returns one row per input row: ``id_col``, ``n_chunks``, ``n_removed``
    (chunks), ``n_bytes``, ``removed_bytes`` and ``text``, the chunks that stay
    put together.

    A null text stays null and an empty one empty, without chunks. Rows that
    are equal in id and text count as one document and get the same result.
    Rows that share only the id are ordered by a hash of their texts; a null id
    comes first. A text shorter than ``smallest`` is one chunk, so its later
    copies become empty like those of any other text. Columns besides the two
    named ones are neither read nor returned.

    Only digests are grouped: a very frequent chunk is reduced to its first
    place and a count before the shuffle, and adaptive execution can split its
    rows in the join that follows.
    """
    sizes = (smallest, mean, largest)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, text in enumerate(batch.column(2)):
                data, parts = spans(text.as_py(), *sizes)
                rows += [row] * len(parts)
                places += range(len(parts))
                digests += [xxhash.xxh3_128_digest(data[i:j]) for i, j in parts]
            ids = [batch.column(k).take(pa.array(rows, pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(places, pa.int32()), pa.array(digests, pa.binary())], ["id", "content", "place", "digest"]
            )

    fields = [texts.schema["content"], T.StructField("place", T.IntegerType()), T.StructField("digest", T.BinaryType())]
    chunks = texts.mapInArrow(cut, keyed(texts, "id", fields)).withColumn("at", F.struct("id", "content", "place"))
    repeated = (
        chunks.groupBy("digest").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .filter("first != last").select("digest", "first")
    )
    copies = (
        chunks.join(repeated, "digest").filter("at != first")
        .groupBy("id", "content").agg(F.collect_set("place").alias("removed"))
        .withColumnsRenamed({"id": "copy_id", "content": "copy_content"})
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, removed in zip(batch.column(1), batch.column(2)):
                data, parts = spans(text.as_py(), *sizes)
                gone = copied_runs(parts, set(removed.as_py() or ()), shortest_run)
                rest = b"".join(data[i:j] for place, (i, j) in enumerate(parts) if place not in gone)
                left = rest.decode("utf-8", "surrogatepass") if text.is_valid else None
                out.append((len(parts), len(gone), len(data), len(data) - len(rest), left))
            columns = [pa.array([row[k] for row in out], pa.string() if k == 4 else pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *(f.name for f in results)])

    results = [T.StructField(c, T.LongType()) for c in ("n_chunks", "n_removed", "n_bytes", "removed_bytes")]
    results.append(T.StructField("text", T.StringType()))
    marked = texts.join(copies, F.col("id").eqNullSafe(F.col("copy_id")) & (F.col("content") == F.col("copy_content")), "left")
    kept = marked.select("id", "text", "removed").mapInArrow(keep, keyed(texts, "id", results))
    return kept.withColumnRenamed("id", id_col)
