"""The conversation trie against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from shelfwise.llm import conversation_trie
from shelfwise.llm.conversation_trie import Few, Full, Indexed, Node, RadixTree, common_bytes, prefix_nodes


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node) -> tuple[int, int]:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * words
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return sorted((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), *below(node),
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, ids in list(members.items()))


def found_nodes(df) -> list[tuple]:
    return sorted((*r[:2], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("block_rows", [1, 7, 8192])
def test_nodes_equal_plain_counting(spark, monkeypatch, block_rows):
    """Made-up turns; blocks of any size give the same nodes, also where copies fill several blocks."""
    monkeypatch.setattr(conversation_trie, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(block_rows)
    conversations = {}
    for conv_id in range(-5, 260):
        if conv_id % 3 == 0:
            turns = [("system", "be brief"), ("user", "hi")]
        else:
            turns = [(str(random.choice(["user", ""])), "word " * int(random.integers(0, 4))) for _ in range(random.integers(0, 6))]
        conversations[conv_id] = turns
    rows = [(i, n, role, text, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "no conversation", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(3)
    everyone = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert found_nodes(prefix_nodes(turns, everyone)) == plain_nodes(conversations)


def test_odd_turns(spark):
    """Null numbers come first, null texts are empty, repeated rows are repeated turns; no rows give no nodes."""
    rows = [(1, 5, "b", "two words"), (1, None, "a", None), (2, 0, "a", ""), (2, 1, "b", "two words"), (2, 1, "b", "two words")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("a", ""), ("b", "two words")], 2: [("a", ""), ("b", "two words"), ("b", "two words")]}
    assert found_nodes(prefix_nodes(turns)) == plain_nodes(want)
    assert prefix_nodes(turns.limit(0)).count() == 0


def test_layouts_grow_and_keep_their_branches():
    layout, kinds = Few(), []
    nodes = {byte: Node(bytes([byte])) for byte in np.random.default_rng(4).permutation(256).tolist()}
    for byte, node in nodes.items():
        layout = layout.put(byte, Node(b""))
        layout = layout.put(byte, node)  # replaces
        kinds.append(type(layout))
    assert [kinds.count(k) for k in (Few, Indexed, Full)] == [16, 32, 208]
    assert all(layout.get(byte) is node for byte, node in nodes.items())


def test_tree_holds_every_key():
    random = np.random.default_rng(5)
    keys = [bytes(random.integers(0, 3, random.integers(0, 9)).tolist()) for _ in range(500)]
    tree = RadixTree()
    for row, key in enumerate(keys):
        tree.insert(key, row)
    found, stack = {}, [(tree.root, b"")]
    while stack:
        node, before = stack.pop()
        path = before + node.path
        found.update((row, path) for row in node.rows)
        assert node is tree.root or node.rows or len(node.branches.nodes) > 1  # no needless nodes
        stack += [(below, path) for below in node.branches.nodes]
    assert [found[i] for i in range(500)] == keys
    assert common_bytes(b"abcd", b"abxd") == 2 and common_bytes(b"", b"a") == 0 and common_bytes(b"ab", b"abc") == 2
