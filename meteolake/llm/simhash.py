"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Documents whose fingerprints differ in at most
``max_distance`` bits are linked.

Links are found without comparing all pairs. With radius r, every fingerprint
bit gets a nonzero label of r + 1 bits. Table v, one for each nonzero v of
r + 1 bits, compares only the fingerprint bits whose label has an odd number
of ones in common with v. The labels of up to r differing bits span at most r
dimensions, so some v is orthogonal to them all and its table ignores every
difference: each pair within the radius meets in at least one table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import keyed, stored
from meteolake.llm.components import connected_components

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist(), len(joined)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    stops = ends[shingle_words - 1 :] or ends[-1:]
    ones, total = np.zeros(64, np.int64), len(stops)
    for k in range(0, total, CHUNK):
        hashes = [xxhash.xxh64_digest(joined[i:j], SEED) for i, j in zip(starts[k : k + CHUNK], stops[k : k + CHUNK])]
        octets = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8)[:, ::-1]
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4) -> DataFrame:
    """``id_col`` and the ``fingerprint`` (bigint holding the 64 bits) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], "u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("i8"))], [id_col, "fingerprint"])

    schema = keyed(docs, id_col, [T.StructField("fingerprint", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def covering_masks(radius: int) -> list[int]:
    """One mask of fingerprint bits per table; see the module's description."""
    tables = (1 << (radius + 1)) - 1
    labels = [1 + bit % tables for bit in range(64)]
    return [sum(1 << bit for bit, m in enumerate(labels) if (m & v).bit_count() % 2) for v in range(1, tables + 1)]


def near_links(prints: DataFrame, radius: int, block: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints within ``radius``.

    ``prints`` has one bigint column of distinct values. Within a table's
    bucket only a spanning forest of the true links is returned, not every
    pair. A bucket of more than ``block`` fingerprints is dealt into blocks,
    and each two blocks meet in a task of their own, so no task holds more
    than two blocks of one bucket and none of its pairs is skipped.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    entries = prints.toDF("fp").select("fp", F.posexplode(masks).alias("tab", "mask")).select(
        "tab", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp"
    )
    large = (
        entries.groupBy("tab", "key").count().filter(F.col("count") > block)
        .select("tab", "key", F.ceil(F.col("count") / block).alias("blocks"))
    )
    own, other = F.pmod(F.xxhash64("fp"), F.col("n")), F.col("other")
    dealt = (
        entries.join(large, ["tab", "key"], "left").withColumn("n", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)))
        .select("tab", "key", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "fp")
    )
    bucket = ["tab", "key", "i", "j"]
    ordered = dealt.repartition(*bucket).sortWithinPartitions(*bucket, "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.array([c.to_numpy(False).astype("i8") for c in batch.columns])], axis=1)
            changes = np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(0)) + 1
            if changes.size:
                yield _links(held[:, : changes[-1]], radius)
                held = held[:, changes[-1] :]
        yield _links(held, radius)

    return ordered.mapInArrow(run, "a long, b long").distinct()


def _links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Spanning links of whole buckets; a bucket is a run of equal first four values."""
    starts = np.flatnonzero(np.r_[True, (rows[:4, 1:] != rows[:4, :-1]).any(0)]) if rows.shape[1] else np.empty(0, int)
    sizes = np.diff(np.r_[starts, rows.shape[1]])
    values = rows[4]
    twos = starts[sizes == 2]
    near = np.bitwise_count((values[twos] ^ values[twos + 1]).view("u8")) <= radius
    a, b = [values[twos + 1][near]], [values[twos][near]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        rest = values[start : start + size]
        while rest.size > 1:
            root, rest = rest[0], rest[1:]
            reached = [root]
            while reached and rest.size:
                near = np.bitwise_count((rest ^ reached.pop()).view("u8")) <= radius
                if near.any():
                    found, rest = rest[near], rest[~near]
                    a.append(found)
                    b.append(np.full(found.size, root))
                    reached.extend(found)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest id of the group.

    A null, empty or blank text has fingerprint zero and is grouped like any
    other. Repeated rows each get a row. A row with a null id belongs to its
    group but never names it; a group without any id has a null component.
    Columns besides the two named ones are neither read nor returned.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = stored(connected_components(near_links(least.select("fingerprint"), max_distance)), "roots")
    rooted = least.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = rooted.select("fingerprint", "root").join(groups, "root").drop("root")
    return prints.join(labelled, "fingerprint").select(
        F.col(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
