"""The trie and its totals against ones built turn by turn. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from wardline.llm import queries
from wardline.llm.tree_contraction import subtree_totals

COLUMNS = "conv_id bigint, turn bigint, role string, text string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node in the layout of the query, from conversations as lists of turns."""
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    below: dict[tuple, list[int]] = {path: [0, 0, 0] for path in nodes}
    for path, members in sorted(nodes.items(), key=lambda node: -len(node[0])):
        own = below[path]
        own[1] += own[0] == 0
        own[2] += (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        if path:
            up = below[path[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + own[1], up[2] + own[2]
    return {
        (
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), *below[path],
            hashlib.sha256(",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(path)))).encode()).hexdigest(),
        )
        for path, members in nodes.items()
    }


def found(spark, rows, conversations) -> list[tuple]:
    turns = spark.createDataFrame([(*row, 7) for row in rows], COLUMNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return [tuple(row) for row in queries.trie_nodes(turns, ids).collect()]


def test_every_node_has_its_totals(spark):
    rng = random.Random(4)
    said = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "b c", ""])) for _ in range(rng.randrange(6))] for c in range(150)}
    said |= {500: [("user", f"line {i}") for i in range(90)]}  # one long chain
    said |= {501: said[500][:40] + [("user", "elsewhere")] * 30, 502: said[500][:40], 503: said[500]}
    rows = [(c, i * 3, *turn) for c, turns in said.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = found(spark, rows, said)
    assert len(got) == len(set(got)) and set(got) == plain_trie(said)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, "x"), (1, 0, "user", None), (2, None, "", "x"), (2, 0, "user", ""), (3, 5, "user", "x"), (3, 5, "user", "x")]
    said = {1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", "")], 3: [("user", "x")] * 2}
    assert set(found(spark, rows, said)) == plain_trie(said)
    # Turns of one number follow each other in the same order in every conversation.
    tied = [(c, 1, "user", text) for c, texts in ((1, "pq"), (2, "qp")) for text in texts]
    assert {(row[0], row[3]) for row in found(spark, tied, [1, 2])} == {(1, 2)}


def test_no_turns_and_no_conversations(spark):
    assert set(found(spark, [], [4, 9])) == plain_trie({4: [], 9: []})
    assert found(spark, [], []) == []


def test_totals_of_any_tree(spark):
    rng = random.Random(1)
    for shape in (lambda i: i - 1, lambda i: 0, lambda i: rng.randrange(i), lambda i: max(0, i - rng.randrange(1, 4))):
        parent = {0: None, 1000: None} | {i: shape(i) for i in range(1, 120)}
        own = {node: rng.randrange(-5, 50) for node in parent}
        total = dict(own)
        for node in sorted(parent, reverse=True):
            if parent[node] is not None:
                total[parent[node]] += total[node]
        tree = spark.createDataFrame([(n, p, own[n]) for n, p in parent.items()], "node bigint, parent bigint, own bigint")
        assert {tuple(row) for row in subtree_totals(tree, ["own"]).collect()} == set(total.items())
