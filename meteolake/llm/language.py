"""Language identification with string kernels.

Two texts are compared by the character n-grams, of one to ``LONGEST``
characters, that both contain (a blended spectrum kernel on presence),
relative to the number each has. Labelled landmark texts give a Nystroem
approximation of that kernel, on which one ridge regression per language is
fitted against the rest. The kernel is a product of presence vectors, so
landmarks and regressions combine into one matrix of n-grams by languages, and
a batch of texts is scored by multiplying its sparse presence matrix with it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LONGEST = 4
#: N-grams share this many hashed places.
PLACES = 1 << 17
UNKNOWN = "und"
#: ASCII characters that are not letters count as one blank.
FOLDED = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
BLOCK = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """Hashed places of the n-grams that occur in ``text``, ascending."""
    present = np.zeros(PLACES, bool)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, codes.size, BLOCK):
        part = codes[start : start + BLOCK + LONGEST - 1]
        part = np.where(part < 128, FOLDED[np.minimum(part, 127)], part)
        rolled = np.zeros(part.size, np.uint32)
        for n in range(1, min(LONGEST, part.size) + 1):
            rolled = rolled[: part.size - n + 1] * np.uint32(0x01000193) + part[n - 1 :] + np.uint32(n)
            mixed = (rolled ^ rolled >> np.uint32(15)) * np.uint32(0x85EBCA6B)
            present[mixed >> np.uint32(15)] = True
    return np.flatnonzero(present).astype(np.int32)


def _multiply(rows: list[np.ndarray], matrix: np.ndarray) -> np.ndarray:
    """Product of the texts' presence vectors, scaled to length one, with ``matrix``."""
    sizes = np.array([len(r) for r in rows])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    return np.add.reduceat(matrix[np.concatenate(rows)], starts) / np.sqrt(sizes)[:, None]


def fit(rows: list[np.ndarray], languages: list[str], landmarks: int, ridge: float) -> tuple[list[str], np.ndarray]:
    """The languages, and the matrix that turns presence vectors into their scores."""
    names = sorted(set(languages))
    queues = [[k for k, lang in enumerate(languages) if lang == name] for name in names]
    share = max(1, landmarks // len(names))
    chosen = [k for queue in queues for k in queue[:share]]
    marks = np.zeros((PLACES, len(chosen)), np.float32)
    for column, k in enumerate(chosen):
        marks[rows[k], column] = 1 / np.sqrt(len(rows[k]))
    kernel = np.concatenate([_multiply(rows[k : k + 64], marks) for k in range(0, len(rows), 64)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[chosen])
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = kernel @ whiten
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    balance = np.sqrt(1 / np.array([len(queues[names.index(lang)]) for lang in languages]))[:, None]
    features, targets = features * balance, targets * balance
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets)
    return names, (marks @ (whiten @ solved)).astype(np.float32)


def identify_language(
    docs: DataFrame,
    learn: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    landmarks: int = 240,
    ridge: float = 1e-3,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the best language (0 to 1).

    The classifier learns from ``per_language`` different texts of each
    language, or all if it has fewer: those with the smallest hashes among rows
    where ``learn`` holds and ``lang_col`` is known. Copies count once. It then
    reads nothing but the text. Null texts and
    texts without a letter are ``und`` with score 0, and so is everything when
    there is nothing to learn from. Columns of these two names are replaced.
    """
    known = docs.filter(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    known = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    smallest = known.select("lang", "hash").distinct().withColumn("rank", rank).filter(F.col("rank") <= per_language)
    last = {r[0]: r[1] for r in smallest.groupBy("lang").agg(F.max("hash")).collect()}
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if last:
        limits = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
        sample = known.filter(F.col("hash") <= limits[F.col("lang")]).dropDuplicates(["lang", "hash"])
        rows = sample.select("lang", "text", "hash").mapInArrow(_sampled, "lang string, grams binary, hash long").collect()
        rows.sort(key=lambda r: (r.lang, r.hash))
        names, matrix = fit([np.frombuffer(r.grams, np.int32) for r in rows], [r.lang for r in rows], landmarks, ridge)
    else:
        names, matrix = [], np.zeros((PLACES, 1), np.float32)
    model = docs.sparkSession.sparkContext.broadcast((names, matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = model.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            able = [k for k, t in enumerate(texts) if names and t and any(map(str.isalpha, t))]
            for k in range(0, len(able), 64):
                some = able[k : k + 64]
                raised = np.exp(4 * _multiply([ngrams(texts[i]) for i in some], matrix).astype(float))
                for i, row in zip(some, raised / raised.sum(1, keepdims=True)):
                    found[i], scores[i] = names[row.argmax()], float(row.max())
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found), pa.array(scores)], [*others, "lang_pred", "score"])

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.select(others).mapInArrow(run, T.StructType([*(docs.schema[c] for c in others), *fields]))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams = [ngrams(t.as_py()).tobytes() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary()), batch.column(2)], ["lang", "grams", "hash"])
