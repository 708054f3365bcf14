"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair encoding keeps an agenda of the merges that are possible between
neighbouring symbols and carries out the best one first. Merge-dropout skips a
candidate with probability ``dropout`` as it leaves the agenda, so that a
model sees a word cut in several ways. Here chance comes from a keyed hash of
the seed, the text and the candidate's place: a rerun, or a task repeated after
a lost executor, gives the same pieces. Whatever is skipped, the pieces spell
the text, so decoding restores it exactly.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
#: Words of up to so many characters are cut side by side, longer ones one by one.
SHORT = 48
#: Bytes of text to encode, or pieces to decode, at once; bounds a task's memory.
AT_ONCE = 1 << 20
NEVER = np.iinfo(np.int64).max
GAMMA, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def draw(key, left, middle, right):
    """Hash of a word's key and a candidate's three places, uniform over 64 bits."""
    x = key ^ (((left << 42) ^ (middle << 21) ^ right) * GAMMA & (1 << 64) - 1)
    x = (x ^ x >> 31) * MIX & (1 << 64) - 1
    return x ^ x >> 29


def draws(keys: np.ndarray, left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``draw`` for arrays."""
    place = left.astype("u8") << np.uint64(42) ^ middle.astype("u8") << np.uint64(21) ^ right.astype("u8")
    x = keys ^ place * np.uint64(GAMMA)
    x = (x ^ x >> np.uint64(31)) * np.uint64(MIX)
    return x ^ x >> np.uint64(29)


class PairTable:
    """What neighbouring pieces merge into, found by a hash of the pair.

    A merge is one number: its rank in the upper and the resulting piece in the
    lower 32 bits, so that the smallest number is the best merge.
    """

    def __init__(self, merges: dict[tuple[int, int], int]):
        pairs = np.array([a << 32 | b for a, b in merges], np.int64)
        values = np.array(list(merges.values()), np.int64)
        self.levels = []
        while pairs.size:
            bits = pairs.size.bit_length() + 3
            slot = self._slot(pairs, bits)
            _, first = np.unique(slot, return_index=True)
            keys, merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NEVER, np.int64)
            keys[slot[first]], merged[slot[first]] = pairs[first], values[first]
            self.levels.append((bits, keys, merged))
            pairs, values = np.delete(pairs, first), np.delete(values, first)

    @staticmethod
    def _slot(pairs: np.ndarray, bits: int) -> np.ndarray:
        x = pairs.view("u8") * np.uint64(GAMMA - 2 * bits)
        return (x >> np.uint64(64 - bits)).view("i8")

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge of each pair, ``NEVER`` where there is none."""
        pairs = left.astype("i8") << 32 | right
        found, open_at = np.full(pairs.size, NEVER, np.int64), None
        for bits, keys, merged in self.levels:
            slot = self._slot(pairs, bits)
            there = keys[slot]
            hit = np.flatnonzero(there == pairs)
            found[hit if open_at is None else open_at[hit]] = merged[slot[hit]]
            missed = np.flatnonzero((there != pairs) & (there >= 0) & (pairs >= 0))
            if not missed.size:
                break
            open_at, pairs = missed if open_at is None else open_at[missed], pairs[missed]
        return found


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        spm = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.seed, self.limit, count = seed, min(int(dropout * (1 << 64)), (1 << 64) - 1), spm.get_piece_size()
        self.spelled, ids, byte_ids = [b""] * count, {}, {}
        for i in range(count):
            piece = spm.id_to_piece(i)
            if spm.is_byte(i):
                self.spelled[i] = bytes([int(piece[1:-1], 16)])
                byte_ids[self.spelled[i][0]] = i
            elif not (spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i)):
                piece = piece.replace(SPACE, " ")
                self.spelled[i] = piece.encode()
                ids[piece] = i
        if any(" " in p.lstrip(" ") or "\n" in p for p in ids) or len(byte_ids) < 256:
            raise ValueError("the model needs byte fallback, and pieces with spaces in front only and without line feeds")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self.ranked = {p: ids[p] for p in sorted(ids, key=lambda p: (-spm.get_score(ids[p]), ids[p]))}
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """The merge of each pair of pieces that has one; only encoding needs it."""
        ids = self.ranked
        return {
            (ids[p[:k]], ids[p[k:]]): rank << 32 | ids[p]
            for rank, p in enumerate(ids) for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        }

    @cached_property
    def table(self) -> PairTable:
        return PairTable(self.merges)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in one array, and where each text's pieces end.

        No piece reaches across a line feed or into the space before a word, so
        the words between such places are cut independently.
        """
        spaced = [" " + t if t else "" for t in texts]
        codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum([len(t) for t in spaced])
        opens = np.zeros(codes.size + 1, bool)
        space, feed = codes == 32, codes == 10
        opens[:-1] = feed
        opens[1:-1] |= feed[:-1] | space[1:] & ~space[:-1]
        opens[np.r_[0, ends]] = True
        starts = np.flatnonzero(opens)
        sizes, starts = np.diff(starts), starts[:-1]
        text_starts = np.r_[0, ends[:-1]] if len(texts) else ends
        text_of = np.searchsorted(ends, starts, side="right")
        hashes = np.array([xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass"), self.seed) for t in texts], "u8")
        keys = (hashes[text_of] + (starts - text_starts[text_of]).astype("u8")) * np.uint64(MIX)
        pieces, alive = self.characters[codes], np.ones(codes.size, bool)
        for size in np.unique(sizes[sizes > 1]).tolist():
            chosen = sizes == size
            if size <= SHORT:
                self._cut_side_by_side(pieces, alive, starts[chosen], size, keys[chosen])
            else:
                for start, key in zip(starts[chosen].tolist(), keys[chosen].tolist()):
                    self._cut(pieces, alive, start, size, key)
        return self._with_bytes(pieces[alive], codes[alive], np.r_[0, np.cumsum(alive)][ends])

    def _cut_side_by_side(self, pieces: np.ndarray, alive: np.ndarray, starts: np.ndarray, size: int, keys: np.ndarray) -> None:
        """Work off the agendas of many words of one length, a candidate of each at a time."""
        at = (starts[:, None] + np.arange(size)).ravel()
        own, stays = pieces[at], np.ones(at.size, bool)
        best = np.full(at.size, NEVER)
        inner = np.ones(at.size, bool)
        inner[size - 1 :: size] = False
        inner = np.flatnonzero(inner)
        best[inner] = self.table.find(own[inner], own[inner + 1])
        after = np.arange(1, at.size + 1)
        before = after - 2
        rows = np.arange(len(starts)) * size
        grid = best.reshape(-1, size)
        while rows.size:
            left = rows + (grid if rows.size == len(grid) else grid[rows // size]).argmin(1)
            merge = best[left]
            some = np.flatnonzero(merge != NEVER)
            if some.size < rows.size:
                rows, left, merge = rows[some], left[some], merge[some]
            middle = after[left]
            right = after[middle]
            first = rows
            if self.limit:
                drawn = draws(keys[rows // size], left - rows, middle - rows, right - rows)
                best[left[drawn < np.uint64(self.limit)]] = NEVER
                done = np.flatnonzero(drawn >= np.uint64(self.limit))
                first, left, middle, right, merge = (x[done] for x in (rows, left, middle, right, merge))
            own[left], after[left] = merge & 0xFFFFFFFF, right
            stays[middle] = False
            best[middle] = best[left] = NEVER
            follow, lead = np.flatnonzero(right < first + size), np.flatnonzero(left > first)
            a, b = left[follow], right[follow]
            before[b] = a
            c = left[lead]
            d = before[c]
            best[np.r_[a, d]] = self.table.find(own[np.r_[a, d]], own[np.r_[b, c]])
        pieces[at], alive[at] = own, stays

    def _cut(self, pieces: np.ndarray, alive: np.ndarray, start: int, size: int, key: int) -> None:
        """Work off the agenda of one word of any length, kept as a heap."""
        own = pieces[start : start + size].tolist()
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = []

        def propose(left: int, middle: int) -> None:
            if merge := self.merges.get((own[left], own[middle])):
                heappush(agenda, (merge, left, middle, after[middle]))

        for i in range(size - 1):
            propose(i, i + 1)
        while agenda:
            merge, left, middle, right = heappop(agenda)
            if after[left] != middle or after[middle] != right or self.limit and draw(key, left, middle, right) < self.limit:
                continue
            own[left], after[left], after[middle] = merge & 0xFFFFFFFF, right, -1
            if right < size:
                before[right] = left
                propose(left, right)
            if before[left] >= 0:
                propose(before[left], left)
        pieces[start : start + size], alive[start : start + size] = own, [a >= 0 for a in after]

    def _with_bytes(self, pieces: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that no piece spells, replaced by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(pieces < 0)
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in codes[unknown].tolist()]
        widths = np.ones(pieces.size, np.int64)
        widths[unknown] = [len(s) for s in spelled]
        out = np.repeat(pieces, widths)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return out, np.r_[0, np.cumsum(widths)][ends]

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces spell, without the space put in front of it."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def _loaded(model: bytes, dropout: float = 0.0, seed: int = 0) -> PieceModel:
    """Models that this Python worker has already read."""
    return PieceModel(model, dropout, seed)


def encode_pieces(
    docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col`` (array of int).

    ``model`` is the content of a SentencePiece model file. ``dropout`` 0 gives
    the library's own segmentation. A null text has null ids, an empty text
    none. An existing column named ``ids_col`` is replaced; all others stay.
    """

    def run(texts: pa.Array) -> pa.Array:
        ids, ends = _loaded(model, dropout, seed).encode([t or "" for t in texts.to_pylist()])
        return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int32()), mask=texts.is_null())

    return _with_column(docs, text_col, ids_col, T.ArrayType(T.IntegerType()), run)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that ``ids_col`` spells in ``text_col``; null for null ids."""

    def run(ids: pa.Array) -> pa.Array:
        pieces = _loaded(model)
        return pa.array([None if not x.is_valid else pieces.decode(x.values.to_pylist()) for x in ids], pa.string())

    return _with_column(encoded, ids_col, text_col, T.StringType(), run)


def _parts(batch: pa.RecordBatch, source: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``AT_ONCE`` bytes or pieces in column ``source``, one row at least."""
    values = batch.column(source)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(length(values).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        full = (ends[start - 1] if start else 0) + AT_ONCE
        stop = max(start + 1, int(np.searchsorted(ends, full, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _with_column(df: DataFrame, source: str, target: str, kind: T.DataType, run) -> DataFrame:
    others = [c for c in df.columns if c != target]
    at = df.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, at):
                kept = [part.column(k) for k, c in enumerate(part.schema.names) if c != target]
                yield pa.RecordBatch.from_arrays([*kept, run(part.column(at))], [*others, target])

    return df.mapInArrow(add, T.StructType([*(df.schema[c] for c in others), T.StructField(target, kind)]))
