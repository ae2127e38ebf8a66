"""The conversation trie against a plain one built in Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from adlens.llm import conversation_trie as C

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented turns: a third start alike, many are equal, some are long, some have no turns."""
    rng = random.Random(9)
    talks = {}
    for conv in range(600):
        turns = [(rng.choice(["user", "assistant", ""]), " ".join(rng.choices(["yes", "no", "why"], k=rng.randrange(3)))) for _ in range(rng.randrange(6))]
        talks[conv * 7 % 1009] = ([("system", "Be kind and brief.")] if conv % 3 == 0 else []) + turns
    shared = [("user", f"step {i}") for i in range(300)]
    talks |= {2000 + i: shared[:300 - i // 2] + [("user", "end")] * (i % 3) for i in range(8)}
    return talks | {3000 + i: [("user", "hello there")] for i in range(150)}


@pytest.mark.parametrize("shards_each", [16, 1])
def test_trie_equals_a_plain_one(spark, monkeypatch, shards_each):
    monkeypatch.setattr(C, "SHARDS_EACH", shards_each)
    talks = made_up_conversations()
    turns = [(c, None if i == 0 else i, r or None, t or None, "x", "y") for c, ts in talks.items() for i, (r, t) in enumerate(ts)]
    turns.append((None, 1, "user", "no conversation", "x", "y"))
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = C.conversation_trie(spark.createDataFrame(turns, SCHEMA).repartition(5), ids)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(talks)


def test_odd_tables(spark):
    assert C.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    one = spark.createDataFrame([(5, 1, "a", "b c", "", ""), (5, 1, "a", "b c", "", "")], SCHEMA)  # a repeated row is a turn of its own
    assert sorted(map(tuple, C.conversation_trie(one).collect()), key=repr) == plain_trie({5: [("a", "b c")] * 2})


def test_totals_pass_through_a_spilling_queue():
    # A made-up tree: node n has the parent n // 3; deepest level first.
    depth = {0: 0}
    for n in range(1, 3000):
        depth[n] = depth[(n - 1) // 3] + 1
    rows = sorted((-d, n) for n, d in depth.items())
    stream = [(-d, n, 0, (n - 1) // 3 if n else 0, 0, 1, 0, 0, 0, True) for d, n in rows]
    by_memory, by_file = list(C.forward_totals(iter(stream))), list(C.forward_totals(iter(stream), queue_rows=10))
    assert by_memory == by_file
    assert next(r for r in by_file if r[2] == 0)[5:] == (sum(3 * n + 1 >= 3000 for n in depth), 3000)
