"""Long repeated strings, found in suffix order and removed byte by byte.

Every ``length``-byte window of a text is filed under one anchor: of the
64-byte strings in it, the leftmost with the smallest hash. Equal windows have
equal anchors, so each anchor's surroundings can be searched on their own:

1. Surroundings that are equal as a whole repeat in every window.
2. Of different ones under one anchor, one copy each is fetched and their
   suffixes are sorted. The longest string at a position that also starts
   earlier, its longest previous factor, starts at the previous or the next
   smaller position in suffix order. A position whose factor reaches ``length``
   begins a later copy. The same with larger positions finds the first copies.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import keyed, stored

#: Bytes of an anchor.
GRAM = 64
BLOCK = 1 << 19
OCTETS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15 | 1
#: Bytes of surroundings sorted at once; an anchor with more is compared by window digests.
SORTED = 3 << 20


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a text with the first and last start of their windows."""
    octets, width = np.frombuffer(data, np.uint8), length - GRAM + 1
    hashes, firsts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for begin in range(0, max(0, octets.size - length + 1), BLOCK):
        rolled, span, factor = OCTETS[octets[begin : begin + BLOCK + length - 1]], 1, FACTOR
        while span < GRAM:
            rolled = rolled[:-span] * np.uint64(factor) + rolled[span:]
            span, factor = 2 * span, factor * factor & (1 << 64) - 1
        rolled ^= rolled >> np.uint64(32)
        rolled *= np.uint64(FACTOR)
        placed = rolled >> np.uint64(20) << np.uint64(20) | np.arange(rolled.size, dtype=np.uint64)
        windows = rolled.size - width + 1
        grid = np.full(-(-rolled.size // width) * width, np.iinfo(np.uint64).max)
        grid[: rolled.size] = placed
        grid = grid.reshape(-1, width)
        ahead = np.minimum.accumulate(grid, 1).ravel()[width - 1 : width - 1 + windows]
        behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()[:windows]
        at = (np.minimum(ahead, behind) & np.uint64((1 << 20) - 1)).astype(np.int64)
        change = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        hashes.append(rolled[at[change]])
        firsts.append(change + begin)
    first = np.concatenate(firsts)
    last = np.r_[first[1:] - 1, octets.size - length] if first.size else first
    return np.concatenate(hashes), first, last


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1.

    All places between a place and its candidate have larger values, so a
    candidate that is too large hands on its own one.
    """
    found = np.arange(-1, values.size - 1)
    open_at = np.arange(values.size)
    while open_at.size:
        open_at = open_at[found[open_at] >= 0]
        open_at = open_at[values[found[open_at]] > values[open_at]]
        found[open_at] = found[found[open_at]]
    return found


def has_previous_factor(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor at each position reaches the length that ``ranks`` compare.

    ``positions`` are in suffix order; equal ``ranks`` mean equal strings of that length.
    """
    before = nearest_smaller(positions)
    after = positions.size - 1 - nearest_smaller(positions[::-1])[::-1]
    padded = np.append(ranks, -1)  # read at -1 and at the end, where there is no such position
    return (padded[before] == ranks) | (padded[after] == ranks)


def repeated_starts(parts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """Starts of the windows in each part that also start elsewhere in the parts.

    With ``keep_first``, only those that also start earlier. No two parts hold
    the same place of a text.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    rank, reach = data.astype(np.uint64), 1

    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        new, ordered = np.empty(keys.size, np.int64), keys[order]
        new[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        return new

    for _ in range(3):
        rank = rank[:-reach] << np.uint64(8 * reach) | rank[reach:]
        reach *= 2
    rank = ranked(rank)
    while reach < length:
        step = min(reach, length - reach)
        rank = ranked(rank[:-step] << 32 | rank[step:])
        reach += step
    valid = np.concatenate([np.arange(e - len(p), e - length + 1) for p, e in zip(parts, ends)])
    order = valid[np.argsort(rank[valid], kind="stable")]
    same = rank[order][1:] == rank[order][:-1]
    order = order[np.append(False, same) | np.append(same, False)]  # all others have shorter factors
    ranks = rank[order]
    repeated = has_previous_factor(order, ranks)
    if not keep_first:
        repeated |= has_previous_factor(-order, ranks)
    found = np.sort(order[repeated])
    cuts = np.searchsorted(found, ends)
    return [found[a:b] - (e - len(p)) for a, b, e, p in zip(np.r_[0, cuts[:-1]], cuts, ends, parts)]


def stretches(starts: np.ndarray) -> list[tuple[int, int]]:
    """Ascending numbers as runs of first and last."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), starts[np.r_[breaks, len(starts) - 1]].tolist()))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove every byte that lies in a repeated string of ``length`` bytes.

    With ``keep_first`` the first occurrence, by id and place, stays; without,
    all go. Strings are compared as they are in the input, matches stay within
    texts, and occurrences may overlap. Returns one row per input row: ``id_col``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (binary,
    as a run may end within a character).

    Null and empty texts have no bytes. Rows that share an id are told apart by
    their texts; rows equal in both repeat each other, and with ``keep_first``
    they lose what an earlier document has but not what they share. Columns
    besides the two named are neither read nor returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
    number = lambda *names: [T.StructField(n, T.LongType()) for n in names]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, text in enumerate(batch.column(2)):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                hashes, first, last = anchors(data, length)
                around = [xxhash.xxh64_intdigest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                rows.append(np.full(first.size, row))
                columns.append(np.array([hashes.view("i8"), np.array(around, "u8").view("i8"), first, last]))
            taken = pa.array(np.concatenate(rows)) if rows else pa.array([], pa.int64())
            values = np.concatenate(columns, axis=1) if columns else np.empty((4, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), *map(pa.array, values)],
                ["id", "content", "anchor", "around", "first", "last"],
            )

    filed = stored(
        texts.mapInArrow(file, keyed(texts, "id", number("content", "anchor", "around", "first", "last"))), "anchors"
    )
    # Most anchors occur once, and no window of theirs repeats: only the others are moved from here on.
    # Read back from tables, the joins below are between plain shuffles, which adaptive execution can split.
    shared = stored(filed.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared_anchors")
    filed = stored(filed.join(shared, "anchor", "left_semi"), "shared").withColumn("at", F.struct("id", "content", "first", "last"))
    kinds = stored(filed.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min("at").alias("at")), "kinds")
    # Where all copies go, surroundings that occur twice go whole, so only one that occurs once needs the search.
    searched = "kinds > 1" if keep_first else "kinds > 1 AND least = 1"
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter(searched)
    large = F.col("kinds") * (3 * length // 2) > SORTED
    fetched = stored(kinds.join(mixed, "anchor").select("anchor", "around", "at", large.alias("large")), "fetched")
    same_text = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("content") == F.col("of_content"))
    renamed = {"id": "of_id", "content": "of_content"}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for w in wanted.as_py():
                    rows.append(row)
                    found.append((w["anchor"], w["around"], w["first"], data[w["first"] : w["last"] + length]))
            taken = pa.array(rows, pa.int64())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(taken), batch.column(1).take(taken), *(pa.array([f[k] for f in found], t) for k, t in enumerate(kinds))],
                ["id", "content", "anchor", "around", "first", "bytes"],
            )

    def surroundings(of: DataFrame) -> DataFrame:
        """The bytes of each, once for every input row that is equal to its own.

        Not stored, as Spark then shuffles the texts once for these joins and the last one together.
        """
        place = F.struct("anchor", "around", F.col("at.first").alias("first"), F.col("at.last").alias("last"))
        wanted = of.groupBy("at.id", "at.content").agg(F.collect_list(place).alias("wanted")).withColumnsRenamed(renamed)
        fields = [*number("content", "anchor", "around", "first"), T.StructField("bytes", T.BinaryType())]
        return texts.join(wanted, same_text).select("id", "content", "text", "wanted").mapInArrow(cut, keyed(texts, "id", fields))

    runs = "anchor long, around long, runs array<struct<first:long,last:long>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None

        def out() -> pa.RecordBatch:
            starts = repeated_starts([h[2] for h in held], length, keep_first) if held else []
            found = [(h[0], h[1], [{"first": a, "last": b} for a, b in stretches(s)]) for h, s in zip(held, starts) if len(s)]
            run = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int64(), run))], ["anchor", "around", "runs"]
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != last and size > SORTED // 2:
                    yield out()
                    held, size = [], 0
                if held and held[-1][:2] == row[:2]:
                    continue
                held.append(row)
                size, last = size + len(row[2]), row[0]
        yield out()

    order = ["anchor", "id", "content", "first"]
    small = (
        surroundings(fetched.filter("NOT large")).repartition("anchor").sortWithinPartitions(*order)
        .select("anchor", "around", "bytes").mapInArrow(search, runs)
    )
    many = surroundings(fetched.filter("large")).dropDuplicates(["anchor", "around"])
    repeated = small.union(_by_digest(many, length, keep_first)).withColumn("kept_at", F.lit(None).cast(filed.schema["at"].dataType))
    whole = kinds.filter("n > 1").select("anchor", "around", F.lit(None).alias("runs"), F.col("at").alias("kept_at"))
    span = lambda first, last: F.struct(first.alias("start"), (last + length).alias("end"))
    parts = F.transform("runs", lambda r: span(F.col("first") + r["first"], F.col("first") + r["last"]))
    spans = (
        filed.join(repeated.union(whole), ["anchor", "around"])
        .filter("kept_at IS NULL OR at != kept_at" if keep_first else "true")
        .select("id", "content", F.explode(F.coalesce(parts, F.array(span(F.col("first"), F.col("last"))))).alias("span"))
    )
    gone = spans.groupBy("id", "content").agg(F.sort_array(F.collect_set("span")).alias("spans")).withColumnsRenamed(renamed)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data, kept, at, count = (text.as_py() or "").encode("utf-8", "surrogatepass"), [], 0, 0
                for span in spans.as_py() or ():
                    if span["start"] > at or not count:
                        kept.append(data[at : span["start"]])
                        count += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), count, kept))
            columns = [pa.array([o[k] for o in out], pa.binary() if k == 3 else pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    results = [*number("n_bytes", "n_removed", "n_spans"), T.StructField("kept", T.BinaryType())]
    joined = texts.join(gone, same_text, "left").select("id", "text", "spans")
    return joined.mapInArrow(remove, keyed(texts, "id", results)).withColumnRenamed("id", id_col)


def _by_digest(parts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same search for anchors with too many surroundings for one task.

    Each window becomes a row with its digest, so any number is grouped by
    Spark, with counts combined before the shuffle.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch.column(1).to_pylist()):
                count = len(data) - length + 1
                digests = [xxhash.xxh3_128_digest(data[k : k + length]) for k in range(count)]
                taken = batch.column(0).take(pa.array(np.full(count, row)))
                yield pa.RecordBatch.from_arrays([taken, pa.array(range(count), pa.int64()), pa.array(digests, pa.binary())], ["part", "start", "digest"])

    part = parts.select(F.struct("id", "content", "first", "anchor", "around").alias("part"), "bytes")
    rows = part.mapInArrow(windows, keyed(part, "part", [T.StructField("start", T.LongType()), T.StructField("digest", T.BinaryType())]))
    rows = rows.withColumn("at", F.struct("part", "start"))
    shared = rows.groupBy("digest").agg(F.min("at").alias("least"), F.max("at").alias("most")).filter("least != most")
    found = rows.join(shared.select("digest", "least"), "digest").filter("at != least" if keep_first else "true")
    return found.groupBy("part.anchor", "part.around").agg(
        F.collect_list(F.struct(F.col("start").alias("first"), F.col("start").alias("last"))).alias("runs")
    )
