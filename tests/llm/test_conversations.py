import hashlib
import random
from heapq import heappop, heappush

from meteolake.llm import conversations
from meteolake.llm.conversations import cheapest_edits, repair_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def first_found(roles, faults):
    """The cheapest edits, ties by alphabet, by trying edits in that order from the front."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, row, last = heappop(heap)
        if row == len(roles) and last in ("", "a"):
            return cost, letters
        added = [(5, "I", row, new) for new in NEXT[last] if new != "s" and letters.count("I") < 2]
        if row < len(roles):
            added.append((2, "D", row + 1, last))
            if faults[row] not in ("blank", "duplicate"):
                extra = 5 * (faults[row] == "truncated")
                added += [(1 + extra, "R", row + 1, new) for new in NEXT[last] if new != "s"]
                added += [(extra, "K", row + 1, new) for new in NEXT[last] if new == roles[row]]
        for more, letter, at, new in added:
            heappush(heap, (cost + more, letters + letter, at, new))


def test_edits_equal_a_search_from_the_front():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randrange(7)
        roles = "".join(rng.choice("suuaat") for _ in range(n))
        faults = [rng.choice([None, None, None, "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(roles, faults) == first_found(roles, faults), (roles, faults)


def test_inserts_where_they_are_cheaper(monkeypatch):
    monkeypatch.setitem(conversations.COSTS, conversations.DELETE, 9)
    assert cheapest_edits("u", [None]) == (5, "KI")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def found(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as fault", "2 as cost")
    return {row[0]: tuple(row)[1:] for row in repair_conversations(table.repartition(3)).collect()}


def test_conversations(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 6, "assistant", "cut off"), (2, 7, "assistant", " \t"),
        (3, None, None, None), (None, 1, "user", "No id."), (None, 2, "user", "Still none."), (4, 1, "user", "Why?\n"),
        (5, 2, "assistant", "Swapped."), (5, 1, "assistant", "Question?"),
    ]
    assert found(spark, rows) == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi!")),
        2: (2, 1, 1, 1, 2, 8, "DDDD", digest()),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:No id.", "assistant:Still none.")),
        4: (0, 0, 0, 0, 0, 2, "D", digest()),
        5: (0, 0, 0, 0, 1, 1, "RK", digest("user:Question?", "assistant:Swapped.")),
    }


def test_long_texts_and_empty_table(spark):
    long = "x" * 3_000_000 + "."
    rows = [(1, turn, role, str(turn) + long) for turn, role in enumerate(["user", "assistant"] * 4)]
    lines = [f"{role}:{text}" for _, _, role, text in rows]
    assert found(spark, rows)[1] == (0, 0, 0, 0, 0, 0, "K" * 8, digest(*lines))
    assert found(spark, []) == {}
