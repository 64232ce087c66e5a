"""Tests for the conversation trie against a dictionary of all prefixes. All turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from kinrisk.llm.trie import build_trie, describe_nodes, number_turns, with_last_turn
from kinrisk.sources.tables import literal_table
from tests.llm.corpus import with_colliding_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def group_ordered_turns(rows):
    """Return the ordered (role, text) pairs for each conversation."""
    keyed = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in rows
    ]
    sequences = defaultdict(list)
    for conv_id, _, _, role, text in sorted(row for row in keyed if row[0] is not None):
        sequences[conv_id].append((role, text))
    return dict(sequences)


def reference_node_descriptions(sequences):
    """Compute the expected ``describe_nodes`` rows by enumerating every conversation prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(sequences.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter()
    n_leaves = Counter()
    bytes_saved = Counter()
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[prefix], prefix[:-1]
        n_leaves[prefix] += not n_children[prefix]
        bytes_saved[prefix] += (
            (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(sequences[conv_id]) == len(prefix)
        )
        position = ids[0], len(prefix), ids_by_prefix[parent][0] if prefix else None
        counts = len(ids), n_children[prefix], n_leaves[prefix], bytes_saved[prefix]
        rows.append(
            (*position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
        n_children[parent] += 1
        n_leaves[parent] += n_leaves[prefix]
        bytes_saved[parent] += bytes_saved[prefix]
    return sorted(rows)


def build_trie_from_rows(spark, rows, conv_ids=None):
    turns_df = with_colliding_columns(literal_table(spark, rows, SCHEMA).repartition(3))
    return build_trie(number_turns(turns_df), conv_ids)


@pytest.mark.parametrize("longest", [1, 8, 37])
def test_nodes_match_reference_with_branches_at_every_depth(spark, longest):
    rng = random.Random(longest)
    sequences = [["a"] * longest]
    for _ in range(150):
        prefix = rng.choice(sequences)[: rng.randint(0, longest)]
        suffix = rng.choices(["a", "é", "bb"], k=rng.randint(0, 9))
        sequences.append((prefix + suffix)[:longest])
    ids = rng.sample(range(-3000, 3000), len(sequences))
    rows = [
        (conv_id, 7 * i - 20, "user", text)
        for conv_id, texts in zip(ids, sequences)
        for i, text in enumerate(texts)
    ]
    actual = describe_nodes(build_trie_from_rows(spark, rows)).collect()
    assert sorted(actual) == reference_node_descriptions(group_ordered_turns(rows))


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", "x" * 300_000),
            (1, 0, "user", "x" * 300_000),
        ],
        *[(2, -5, "", ""), (2, 9, "user", "x" * 300_000)],
        *[(3, 1, "b", "a"), (3, 1, "a", "z"), (3, 1, "a", "b"), (4, 0, "a", "b")],
        *[(5, 0, "a b", ""), (6, 0, "a", " b"), (None, 0, "user", "nobody's")],
        *(
            (conv_id, 0, "user", "a crowd ends here")
            for conv_id in range(90, 12_000, 3)
        ),
    ]
    trie = build_trie_from_rows(
        spark, rows, literal_table(spark, [(1,), (0,), (None,)], "conv_id long")
    )
    assert sorted(describe_nodes(trie).collect()) == reference_node_descriptions(
        group_ordered_turns(rows) | {0: []}
    )

    nodes = with_last_turn(trie.nodes, literal_table(spark, rows, SCHEMA)).collect()
    nodes_by_id = {bytes(node.node): node for node in nodes}
    reconstructed = defaultdict(list)
    for conv_id, node_id in trie.ends.collect():
        while (node := nodes_by_id[bytes(node_id)]).depth:
            reconstructed[conv_id].insert(0, (node.role, node.text))
            node_id = node.parent
    assert reconstructed == group_ordered_turns(rows)


def test_empty_input_has_no_root_node(spark):
    assert describe_nodes(build_trie_from_rows(spark, [])).isEmpty()
