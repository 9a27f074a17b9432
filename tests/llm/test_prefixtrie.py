"""The tree of conversation beginnings against one built from all beginnings."""

import hashlib
from random import Random

import pytest

from rewardseg.llm import prefixtrie
from rewardseg.llm.prefixtrie import prefix_trie


def slow(conversations):
    """Rows for {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [other for other in below if not any(more[:-1] == other for more in members if more)]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(other) == len(node) + 1 for other in below), len(leaves),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def made_up(random, count):
    """Invented chats of few different turns, so that many begin alike; a third of all are the same."""
    same = [("user", "hello"), ("assistant", "é漢"), ("user", "")]
    texts = ["hello", "é漢", "", "more text"]
    out = {}
    for conv_id in random.sample(range(10 * count), count):
        turns = [(("user", "assistant")[k % 2], random.choice(texts)) for k in range(random.choice([0, 1, 2, 3, 4, 9]))]
        out[conv_id] = same if random.random() < 0.35 else turns
    return out


def tables(spark, conversations):
    rows = [(c, k, role, text) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ids


@pytest.mark.parametrize(("turns", "chunk"), [(500_000, 10_000), (20, 3)])
def test_same_as_all_beginnings(spark, monkeypatch, turns, chunk):
    """Small shards cut through most nodes, and through a group of equal conversations."""
    monkeypatch.setattr(prefixtrie, "SHARD_TURNS", turns)
    monkeypatch.setattr(prefixtrie, "CHUNK_IDS", chunk)
    conversations = made_up(Random(chunk), 250)
    assert sorted(map(tuple, prefix_trie(*tables(spark, conversations)).collect()), key=str) == slow(conversations)


def test_odd_rows(spark):
    """Invented turns with NULLs, equal rows and a very long conversation."""
    rows = [(1, None, None, "a", 1), (1, 0, "user", None, 2), (2, 5, "", "a", 3), (2, 6, "user", "", None), (None, 1, "user", "a", 4)]
    rows += [(3, 1, "user", "b", 5), (3, 1, "user", "b", 5), (4, 1, "userb", "", 6)] + [(5, k, "user", "x" * 50, 7) for k in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    first = [("", "a"), ("user", "")]
    want = slow({1: first, 2: first, 3: [("user", "b")] * 2, 4: [("userb", "")], 5: [("user", "x" * 50)] * 300})
    assert sorted(map(tuple, prefix_trie(table).collect()), key=str) == want
    assert prefix_trie(table.limit(0)).count() == 0
    none = table.limit(0).select("conv_id")
    assert prefix_trie(table.limit(0), none.union(table.select("conv_id"))).where("depth = 0 AND n_convs = 5").count() == 1
