import hashlib
import heapq
import random

from fillrate.llm import repair


def cheapest(turns):
    """Search over all edits, cheapest and then least first."""
    heap = [(0, "", 0, 0)]
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit
        expected = 3 if state == 2 else 2
        if len(audit) < 3 * len(turns) + 3:
            heapq.heappush(heap, (cost + 3, audit + "I", i, expected))
        if i < len(turns):
            t = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if t != "#":
                cut = 3 * t.isupper()
                heapq.heappush(heap, (cost + 3 + cut, audit + "R", i + 1, expected))
                after = {"s": 1, "u": 2, "a": 3}.get(t.lower())
                if after == expected or (after, state) == (1, 0):
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, after))


def test_matches_search_over_all_edits():
    rng = random.Random(1)
    for _ in range(150):
        turns = "".join(rng.choices("suauauaUASx#", k=rng.randint(1, 7)))
        parts = [turns[i:i + 3] for i in range(0, len(turns), 3)]
        assert repair.chain([repair.align_block(turns)]) == cheapest(turns), turns
        assert repair.chain([repair.align_block(p) for p in parts]) == cheapest(turns), turns


def test_conversations(spark):
    # made-up chat turns with nulls, blanks, repeats and cut texts
    rows = [(1, 1, "user", "Hi.", "x"), (1, 2, "assistant", "Yes.", "x"), (2, 1, "user", "Hi.", "x"), (2, 1, "user", "Hi.", "x"),
            (2, 5, "assistant", "And", "x"), (3, None, None, None, "x")]
    rows += [(4, i, "assistant" if i % 2 else "user", f"{i}.", "x")
             for i in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string")
    got = {r.conv_id: r for r in repair.repair_conversations(table).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Yes."))
    assert tuple(got[2])[1:] == (3, 0, 1, 1, 1, 7, "KDK", digest("user:Hi.\nassistant:And"))
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert (got[4].cost, got[4].audit) == (0, "K" * 300)
    assert repair.repair_conversations(table.limit(0)).count() == 0
