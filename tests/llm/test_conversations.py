"""The prefix trie against a plain version that lists every opening."""

import hashlib
import random

import pytest

from fleetlens.llm import conversations
from fleetlens.llm.conversations import TURN, conversation_trie, splitters

SCHEMA = "conv_id long, turn long, role string, text string, depth string, id int"


def plain(turns, ids=()):
    found = {key: [] for key in ids}
    for key, turn, role, text in turns:
        if key is not None:
            found.setdefault(key, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {key: tuple((role, text) for _, _, role, text in sorted(rows)) for key, rows in found.items()}
    members = {}
    for key, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(key)
    children = {node: [n for n in members if n and n[:-1] == node] for node in members}
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return sorted(
        (min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(k) for k in sorted(keys) if len(paths[k]) == len(node)).encode()).hexdigest())
        for node, keys in members.items()
    )


def found(spark, turns, ids=None):
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA).repartition(3)
    extra = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return sorted(tuple(r) for r in conversation_trie(df, extra).collect())


@pytest.fixture(scope="module")
def chats():
    """Chat turns made up for the test: few distinct ones, so that openings are shared, and one conversation held by many."""
    rng = random.Random(2)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice([None, "", "yes", "no thanks", "tell me  more\nplease"]))
    turns = []
    for key in range(160):
        turns += [(key, k, *say()) for k in range(rng.randrange(1, 6))]
    turns += [(key, k, "user", f"step {k}") for key in range(1000, 1080) for k in range(7)]
    turns += [(2000, k, "user", f"step {k}") for k in range(400)] + [(2001, None, "user", "a"), (2001, 3, "user", "b"), (2001, 3, "user", "b")]
    turns += [(None, 1, "user", "nobody's"), (-7, 1, "user", "step 0")]
    rng.shuffle(turns)
    return turns


def test_one_shard(spark, chats):
    assert found(spark, chats) == plain(chats)


@pytest.mark.parametrize("size", [20, 150])
def test_many_shards(spark, chats, monkeypatch, size):
    monkeypatch.setattr(conversations, "SHARD", size)
    monkeypatch.setattr(conversations, "IDS", 7)
    assert found(spark, chats, [5, 6000, 6001]) == plain(chats, [5, 6000, 6001])


def test_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [], [3]) == plain([], [3])


def test_splitters_are_short_and_part_equal_paths():
    a, b, c = (bytes([x]) * TURN for x in b"abc")
    assert splitters([(a + b + c, 1), (b + b + c, 2)], 2) == [(b, conversations.FIRST)]
    assert splitters([(a, k) for k in range(10)], 2) == [(a, 5)]
