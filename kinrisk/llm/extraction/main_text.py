"""Train the DOM node classifier and decode its scores into a consistent node selection per page."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kinrisk.llm.common.batches import iter_texts
from kinrisk.llm.extraction.boosting import BoostedTrees, fit_boosted_trees
from kinrisk.llm.extraction.dom import DomForest
from kinrisk.llm.extraction.features import node_features
from kinrisk.llm.extraction.layouts import generate_synthetic_pages

_PAGE_BATCH_SIZE = 128
_MAX_CANDIDATE_FRAGMENTS = 6


def fit_extractor(
    examples: Iterable[tuple[str, str]] | None = None, max_pages: int = 2500
) -> BoostedTrees:
    """Train a classifier that detects main-content nodes on at most ``max_pages`` labelled pages.

    ``examples`` are pairs of HTML and its main text, one block per line, such as the rows of
    ``labelled.select("html", "text").take(n)``. Synthetic pages are used by default.
    """
    pages = list(
        islice(
            generate_synthetic_pages(max_pages) if examples is None else examples,
            max_pages,
        )
    )
    if not pages:
        raise ValueError("there are no pages to learn from")
    forest = DomForest(html or "" for html, _ in pages)
    target_blocks = [set((text or "").split("\n")) - {""} for _, text in pages]
    is_main = np.zeros(len(forest))
    for node in forest.texts:
        is_main[
            _match_content_nodes(forest, node, target_blocks[forest.page[node]])
        ] = 1
    return fit_boosted_trees(node_features(forest), forest.below(is_main) > 0)


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Inline elements with markup hints, such as an ad or a button
    in a paragraph, are classified separately. Pages are scored in the scan stage, with no shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Pages are parsed in full
    regardless of length or depth, and malformed HTML is tolerated. A node whose total log odds are
    exactly zero is dropped. Rows are processed independently, so null ids and duplicate rows are
    allowed. Empty input returns an empty DataFrame.

    Args:
        pages: DataFrame with an ``html`` column.
        model: A model from :func:`fit_extractor`. If omitted, one is trained in a few seconds.
    """
    trees = model or fit_extractor()

    @arrow_udf("string")
    def main_text_udf(html: pa.Array) -> pa.Array:
        batches = (
            html.slice(offset, _PAGE_BATCH_SIZE)
            for offset in range(0, len(html), _PAGE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                pa.array(extract_main_texts(iter_texts(batch), trees))
                for batch in batches
            ]
        )

    return pages.withColumn("text", main_text_udf("html"))


def extract_main_texts(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a small batch."""
    forest = DomForest(pages)
    keep_mask = decode(forest.parent, model.log_odds(node_features(forest)))
    selected_nodes = {node for node, is_selected in enumerate(keep_mask) if is_selected}
    blocks: dict[int, list[str]] = {page: [] for page in forest.page.tolist()}
    for node in forest.texts:
        if node in selected_nodes and (text := forest.text_of(node, selected_nodes)):
            blocks[forest.page[node]].append(text)
    return ["\n".join(texts) for texts in blocks.values()]


def decode(parents: np.ndarray, log_odds: np.ndarray) -> list[bool]:
    """Return the most probable node mask in which every kept node's parent is also kept.

    A bottom-up pass computes the best total score of each subtree. A top-down pass keeps a node if
    that score is positive and its parent is kept. A high-scoring paragraph can therefore outweigh a
    low-scoring wrapper, but an isolated good sentence inside a rejected sidebar is dropped.
    """
    parent_ids = parents.tolist()
    subtree_scores = log_odds.tolist()
    for node in reversed(range(len(parent_ids))):
        if parent_ids[node] != node and subtree_scores[node] > 0:
            subtree_scores[parent_ids[node]] += subtree_scores[node]
    keep_mask = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parent_ids):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return keep_mask


def _match_content_nodes(
    forest: DomForest, node: int, target_blocks: set[str]
) -> list[int]:
    """Return the text node and the fragments that together match a target block, or ``[]``."""
    fragments = [owner for owner, _ in forest.parts.get(node, ()) if owner != node]
    n = len(fragments)
    sizes = range(n + 1) if n <= _MAX_CANDIDATE_FRAGMENTS else (0, n)
    candidates = (subset for size in sizes for subset in combinations(fragments, size))
    return next(
        (
            [node, *subset]
            for subset in candidates
            if forest.text_of(node, subset) in target_blocks
        ),
        [],
    )
