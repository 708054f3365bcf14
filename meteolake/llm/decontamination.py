"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``window_words`` consecutive words;
a shorter item is one window. A document is hit wherever it contains a whole
window. Every window is a set of word shingles that must all occur, so one of
them is prefix enough: the one that is rarest in the documents. Only
documents holding a window's rarest shingle are candidates; its place in the
window fixes where the window would have to start and end in the document,
and the words there are then compared one by one.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import keyed, stored

#: ASCII letters to lower case; every other ASCII character but digits to a space.
FOLD = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

HITS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


Run = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def runs(words: list[bytes], length: int) -> Iterator[Run]:
    """Every run of ``length`` consecutive words, in order."""
    return zip(*(words[k:] for k in range(length)))


def benchmark_windows(items: list[tuple[str | None, str | None]], window_words: int) -> dict[Run, list[str | None]]:
    """Items by each of their windows."""
    windows = defaultdict(list)
    for item_id, text in items:
        words = words_of(text)
        for window in set(runs(words, min(window_words, len(words)))) if words else ():
            windows[window].append(item_id)
    return dict(windows)


def shingle_counts(docs: DataFrame, text_col: str, shingles: set[Run]) -> dict[Run, int]:
    """How often each of a bounded set of shingles occurs in all documents."""
    lengths = sorted({len(s) for s in shingles})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                for length in lengths:
                    if not shingles.isdisjoint(runs(words, length)):
                        counts.update(s for s in runs(words, length) if s in shingles)
        joined = pa.array([b" ".join(s) for s in counts], pa.binary())
        yield pa.RecordBatch.from_arrays([joined, pa.array(counts.values(), pa.int64())], ["s", "n"])

    counted = docs.select(text_col).mapInArrow(run, "s binary, n long").groupBy("s").agg(F.sum("n").alias("n"))
    return {tuple(bytes(r.s).split(b" ")): r.n for r in counted.collect()}


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
    shingle_words: int = 5,
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Benchmark passages in each document.

    Returns one row per input row: ``id_col``, ``n_words``, ``spans`` (word
    positions covered by windows, merged, end exclusive) and ``items`` (ids of
    the items whose windows occur, as distinct sorted strings).

    The benchmark is taken in blocks of about ``block_bytes`` of text, each
    held by every task while it passes over the documents. Null, empty or
    wordless texts have no words and no hits; a wordless item has no window.
    An item with a null id still marks its words but is not named. Repeated
    rows each get a row; columns not named here are neither read nor returned.
    """
    items = items.select(F.col(item_id_col).cast("string"), F.col(item_text_col).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    result = docs.select(
        id_col, F.col(text_col), F.lit(0).cast("long").alias("n_words"), F.array().cast(HITS[1].dataType).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    ).toDF("id", "text", "n_words", "spans", "items")
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_text"), F.lit(blocks)) == block).collect()
        windows = benchmark_windows([tuple(r) for r in rows], window_words)
        parts = {window: list(runs(window, min(shingle_words, len(window)))) for window in windows}
        counts = shingle_counts(docs, text_col, {s for shingles in parts.values() for s in shingles})
        prefix = defaultdict(list)
        for window, shingles in parts.items():
            offset = min(range(len(shingles)), key=lambda k: (counts.get(shingles[k], 0), k))
            if counts.get(shingles[offset]):
                prefix[shingles[offset]].append((offset, window, windows[window]))
        if block:
            result = stored(result, "contamination")
        result = _add_hits(result, dict(prefix))
    return result.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def _add_hits(result: DataFrame, prefix: dict[Run, list[tuple[int, Run, list[str]]]]) -> DataFrame:
    index = result.sparkSession.sparkContext.broadcast(prefix)
    lengths = sorted({len(s) for s in prefix})

    def hits(text: str | None, spans: list[dict], items: list[str]) -> tuple[int, list[tuple[int, int]], list[str]]:
        words, prefix = words_of(text), index.value
        covered, named = [(s["start"], s["end"]) for s in spans], set(items)
        for length in lengths:
            if prefix.keys().isdisjoint(runs(words, length)):
                continue
            for place, shingle in enumerate(runs(words, length)):
                for offset, window, ids in prefix.get(shingle, ()):
                    start, end = place - offset, place - offset + len(window)
                    if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                        covered.append((start, end))
                        named.update(ids)
        return len(words), merged(covered), sorted(named - {None})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, items = (batch.column(k) for k in (1, 3, 4))
            found = [hits(t.as_py(), s.as_py(), i.as_py()) for t, s, i in zip(texts, spans, items)]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, *columns], names)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds, names = [pa.int64(), pa.list_(span), pa.list_(pa.string())], result.columns
    return result.mapInArrow(run, keyed(result, "id", [result.schema["text"], *HITS]))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as spans that neither overlap nor touch, in order."""
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out
