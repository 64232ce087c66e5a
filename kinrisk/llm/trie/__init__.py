"""Build a prefix trie of conversation turns and measure the savings from prefix sharing."""

from kinrisk.llm.trie.recursion import PrefixTrie, build_trie
from kinrisk.llm.trie.report import describe_nodes
from kinrisk.llm.trie.turns import number_turns, with_last_turn

__all__ = [
    "PrefixTrie",
    "build_trie",
    "describe_nodes",
    "number_turns",
    "with_last_turn",
]
