"""The trie of openings against all prefixes by brute force, on small chats made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from helixframe.llm import prefix_trie


def brute(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
    ends = {node: ",".join(str(i) for i in found if len(conversations[i]) == len(node)) for node, found in members.items()}
    return {
        (found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends[node].encode()).hexdigest())
        for node, found in members.items()
    }


@pytest.fixture(scope="module")
def conversations():
    """Chats with common openings, many copies, one long chat, and one without turns."""
    rng = random.Random(4)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "é"), ("", ""), ("user", "h"), ("us", "er"), *(("user", f"question {i}") for i in range(300))]
    found = {i: [turns[0]] * rng.randint(0, 2) + rng.choices(turns[:6], k=rng.randint(0, 4)) for i in range(400)}
    found |= {i: [turns[0], turns[1], *rng.choices(turns, k=rng.randint(0, 2))] for i in range(400, 900)}
    found |= {i: [turns[1], turns[2]] for i in range(900, 1200)}
    return found | {1200: [turns[1]] * 150, 1201: [turns[1]] * 149 + [turns[2]], 1202: []}


@pytest.mark.parametrize("tree_keys, run_ids", [(20_000, 2_000), (7, 50), (1, 1)])
def test_nodes_match_all_prefixes(spark, conversations, monkeypatch, tree_keys, run_ids):
    """The later cases cut nearly every node into several trees."""
    monkeypatch.setattr(prefix_trie, "TREE_KEYS", tree_keys)
    monkeypatch.setattr(prefix_trie, "RUN_IDS", run_ids)
    rows = [(i, turn, role or None, text or None, "n") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name string").repartition(5)
    found = prefix_trie.prefix_trie(table, also=spark.createDataFrame([(i,) for i in conversations], "conv_id long")).collect()
    assert len(found) == len({tuple(row) for row in found}) and {tuple(row) for row in found} == brute(conversations)


def test_unnumbered_and_repeated_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "user", "b"), (None, 1, "user", "a"), (2, 0, "user", "a")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(row) for row in found} == brute({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_every_node_layout_finds_its_children():
    """More children than each layout holds, added in no order and replaced."""
    node, order = prefix_trie.Node(b""), list(range(256))
    random.Random(2).shuffle(order)
    layouts = set()
    for count, byte in enumerate(order, 1):
        node.put(byte, prefix_trie.Node(bytes([byte])))
        node.put(byte, prefix_trie.Node(bytes([byte, 1])))
        layouts.add(node.layout)
        assert all((node.child(other) is not None) == (other in order[:count]) for other in range(256))
        assert len(list(node.all_children())) == count and node.child(byte).prefix == bytes([byte, 1])
    assert layouts == {16, 48, 256}
