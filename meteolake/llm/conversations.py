"""Repair of conversations so that their roles take turns.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Rows are kept, given another role or deleted,
and turns without text inserted, at the least total cost.

The choice is a shortest path over (row, role before it), found with plain
integer minima: a path's weight is one big integer. Its high digits are the
cost. Below them every edit has a digit at a fixed place, the first edit at the
highest, with zeros after the last, so of paths that cost the same the one
whose edits come first in the alphabet has the smallest weight.
"""

import hashlib
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.common import keyed

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = "\0DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 5
BITS = 3
FAULTS = ("blank", "duplicate", "truncated")
#: Roles that may follow the last one; "" stands for the start. Only "" and "a" may end a conversation.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": b"user", "a": b"assistant"}
LEGAL = {"su", "ua", "au"}
#: Bytes of a conversation's texts held in memory; a longer one goes through a temporary file of the task.
HELD = 1 << 24


def cheapest_edits(roles: str, faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the best repair.

    ``roles`` has the initial of every row's role. The time grows with the
    square of the number of rows, as every weight has a digit for each.
    """
    width = BITS * (len(roles) + 3)

    def edited(rest: int, edit: int, extra: int = 0) -> int:
        """The weight of ``edit`` followed by the edits in ``rest``."""
        cost, letters = rest >> width, rest & ((1 << width) - 1)
        return (cost + COSTS[edit] + extra << width) | edit << (width - BITS) | letters >> BITS

    def with_inserts(best: dict[str, int | None]) -> dict[str, int | None]:
        for _ in NEXT:  # no role is more than three turns from any other
            for last, allowed in NEXT.items():
                options = [edited(best[role], INSERT) for role in allowed if role in NAMES and best[role] is not None]
                best[last] = min([w for w in (best[last], *options) if w is not None], default=None)
        return best

    best = with_inserts({"": 0, "s": None, "u": None, "a": 0})
    for role, fault in zip(reversed(roles), reversed(faults)):
        extra = TRUNCATED if fault == "truncated" else 0
        before = {}
        for last, allowed in NEXT.items():
            options = [edited(best[last], DELETE)]
            if fault not in ("blank", "duplicate"):
                options += [edited(best[new], REROLE, extra) for new in allowed if new in NAMES]
                options += [edited(best[role], KEEP, extra)] if role and role in allowed else []
            before[last] = min(options)
        best = with_inserts(before)
    letters = [LETTERS[best[""] >> at & 7] for at in range(width - BITS, -1, -BITS)]
    return best[""] >> width, "".join(letters).rstrip("\0")


class _Conversation:
    """The rows of one conversation, in order; their texts leave memory when they are long."""

    def __init__(self):
        self.roles, self.faults, self.sizes, self.turns = [], [], [], []
        self.texts = SpooledTemporaryFile(HELD)

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        role_bytes, text_bytes = (part.encode("utf-8", "surrogatepass") for part in (role, text))
        self.roles.append(role[:1])
        self.faults.append(fault)
        self.sizes.append((len(role_bytes), len(text_bytes)))
        self.texts.write(role_bytes + text_bytes)
        if turn is not None and turn not in self.turns[-1:]:
            self.turns.append(turn)

    def result(self) -> tuple:
        cost, audit = cheapest_edits("".join(role or " " for role in self.roles), self.faults)
        gaps = self.turns[-1] - self.turns[0] + 1 - len(self.turns) if self.turns else 0
        illegal = sum(a + b not in LEGAL for a, b in zip(self.roles, self.roles[1:]))
        return gaps, *[self.faults.count(f) for f in FAULTS], illegal, cost, audit, self.repaired(audit)

    def repaired(self, audit: str) -> str:
        """Digest of the repaired ``role:text`` lines."""
        digest, last, lines = hashlib.sha256(), "", 0
        self.texts.seek(0)
        sizes = iter(self.sizes)
        for edit in audit:
            role, text = (self.texts.read(size) for size in next(sizes)) if edit != "I" else (b"", b"")
            if edit == "D":
                continue
            last = chr(role[0]) if edit == "K" else NEXT[last][-1]
            digest.update(b"\n" * (lines > 0) + (role if edit == "K" else NAMES[last]) + b":")
            digest.update(text)
            lines += 1
        self.texts.close()
        return digest.hexdigest()


def with_faults(rows: DataFrame, id_col: str) -> DataFrame:
    """Rows with their first ``fault``: blank, duplicate (role and text seen earlier) or truncated."""
    seen = F.row_number().over(Window.partitionBy(id_col, "role", "text").orderBy(F.asc_nulls_first("turn")))
    return rows.withColumn(
        "fault",
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"),
    )


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it and its cheapest repair.

    ``rows`` has ``id_col``, ``turn``, ``role`` and ``text``; more columns are
    not read. Returns ``gaps`` (turn numbers missing between the first and the
    last), how many rows are ``blank``, ``duplicate`` and ``truncated`` (the
    first of these counts), ``illegal`` (neighbours whose roles may not follow
    each other), the repair's ``cost``, ``audit`` (its edits' initials) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines).

    Rows are ordered by turn, null turns first; equal turns by role and text. A
    null role or text counts as one space. Rows with a null id form a
    conversation. An empty table gives an empty result. Conversations are read
    row by row, so a task holds a few bytes per row and no more than ``HELD``
    bytes of texts.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    plain = rows.select(id_col, F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    ordered = with_faults(plain, id_col).repartition(id_col).sortWithinPartitions(
        F.col(id_col), F.asc_nulls_first("turn"), "role", "text"
    )
    fields = [T.StructField(c, T.LongType()) for c in ("gaps", *FAULTS, "illegal", "cost")]
    schema = keyed(rows, id_col, [*fields, T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        typed = lambda: pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(zip(*done), [id_type, *[pa.int64()] * 6, pa.string(), pa.string()])],
            schema.names,
        )
        for batch in batches:
            id_type = batch.schema.types[0]
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or key != current[0]:
                    if current:
                        done.append((current[0], *current[1].result()))
                    current = key, _Conversation()
                current[1].add(*row)
            if len(done) > 1000:
                yield typed()
                done = []
        if current:
            done.append((current[0], *current[1].result()))
            yield typed()

    return ordered.mapInArrow(run, schema)
