"""Vectorized feature extraction for all DOM nodes in a batch of pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kinrisk.llm.extraction.dom import DomForest
from kinrisk.llm.extraction.markup import BOILERPLATE_HINTS, HINT_BITS, ROLE


def node_features(forest: DomForest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    subtree_chars = forest.below(forest.chars)
    in_boilerplate = forest.above(_is_marked_boilerplate(forest)) > 0
    # Candidate content is the text outside links and elements marked as boilerplate.
    content_chars = (forest.chars - forest.link_chars) * ~in_boilerplate
    density = list(_density_features(forest, subtree_chars, content_chars))
    features = [
        in_boilerplate,
        *_tag_and_token_features(forest, in_boilerplate),
        *density,
        *(values[forest.parent] for values in density),
        *(values[forest.parent[forest.parent]] for values in density),
        *_sibling_features(forest, subtree_chars),
        *_position_features(forest, content_chars),
    ]
    return np.array(features, np.float32)


def _has_role(forest: DomForest, *names: str) -> np.ndarray:
    return np.isin(forest.role, [ROLE[name] for name in names])


def _has_hint(forest: DomForest, *names: str) -> np.ndarray:
    return forest.hints & sum(HINT_BITS[name] for name in names) > 0


def _is_marked_boilerplate(forest: DomForest) -> np.ndarray:
    """Flag boilerplate elements, ignoring hints on the article's wrappers and sections."""
    hinted = _has_hint(forest, *BOILERPLATE_HINTS) | _has_role(forest, "form")
    wraps_article = forest.below(_has_role(forest, "title", "main")) > 0
    wraps_article |= (
        forest.below(_has_role(forest, "article")) > 0
    ) & _contains_all_with_role(forest, "article")
    wraps_article &= forest.below(_has_role(forest, "paragraph", "main", "article")) > 1
    is_section = _has_hint(forest, "everyday") & _has_anchored_sibling(forest)
    return _has_role(forest, "furniture") | hinted & ~wraps_article & ~is_section


def _has_anchored_sibling(forest: DomForest) -> np.ndarray:
    """Flag untitled sibling containers if any has an anchor, as is typical of article sections."""
    is_untitled_box = _has_role(forest, "box") & (
        forest.below(_has_role(forest, "title")) == 0
    )
    anchor_counts = np.bincount(
        forest.parent, is_untitled_box & _has_hint(forest, "anchor")
    )
    return is_untitled_box & (anchor_counts[forest.parent] > 0)


def _contains_all_with_role(forest: DomForest, role: str) -> np.ndarray:
    count = forest.below(_has_role(forest, role))
    return (count == _max_per_group(forest.page, count)) & ~_has_hint(
        forest, "comments"
    )


def _tag_and_token_features(
    forest: DomForest, in_boilerplate: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tag and attribute token features for each node, its ancestors and its descendants."""
    for name in ROLE:
        yield forest.above(_has_role(forest, name))
    for name in HINT_BITS:
        yield forest.above(_has_hint(forest, name))
    landmarks = [_has_role(forest, name) for name in ("article", "main", "title")]
    for landmark in (*landmarks, _has_hint(forest, "content")):
        n_landmarks = forest.below(landmark & ~in_boilerplate)
        yield n_landmarks
        yield (_max_per_group(forest.page, n_landmarks) > 0) & (
            n_landmarks + forest.above(landmark) == 0
        )


def _density_features(
    forest: DomForest, subtree_chars: np.ndarray, content_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield text length, link density and text density features for each subtree."""
    n_blocks = forest.below(forest.chars > 0)
    subtree_content_chars = forest.below(content_chars)
    yield from (forest.role, subtree_chars, n_blocks, forest.below(forest.controls))
    yield _safe_ratio(forest.below(forest.link_chars), subtree_chars)
    yield _safe_ratio(subtree_chars, forest.below(forest.inline_tags + 1))
    yield _safe_ratio(
        subtree_content_chars, _max_per_group(forest.page, subtree_content_chars)
    )
    yield _safe_ratio(forest.below(_has_role(forest, "paragraph")), n_blocks)


def _sibling_features(
    forest: DomForest, subtree_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield features comparing each node and its parent with their respective siblings."""
    non_root_chars = subtree_chars * (forest.parent != np.arange(len(forest)))
    n_siblings = np.bincount(forest.parent)[forest.parent]
    parent_role_keys = forest.parent * len(ROLE) + forest.role
    # Siblings with the same role and node count, such as comments, count as a repeated structure.
    n_nodes = np.minimum(forest.end - np.arange(len(forest)), 63)
    _, structure_ids = np.unique(parent_role_keys * 64 + n_nodes, return_inverse=True)
    for values in (
        n_siblings,
        np.bincount(structure_ids)[structure_ids] / n_siblings,
        _safe_ratio(non_root_chars, _max_per_group(forest.parent, non_root_chars)),
    ):
        yield values
        yield values[forest.parent]
    yield forest.above(np.ones(len(forest)))
    yield forest.above(_has_anchored_sibling(forest))


def _position_features(
    forest: DomForest, content_chars: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield node positions relative to the page title and the top-scoring paragraph container."""
    nodes = np.arange(len(forest))
    grandparent = forest.parent[forest.parent]
    is_only_block = forest.below(forest.chars > 0)[forest.parent] == 1
    body_scores = np.bincount(
        np.where(is_only_block, grandparent, forest.parent), content_chars, len(forest)
    )
    body = _argmax_per_page(forest, body_scores)
    title_scores = _has_role(forest, "title") * forest.below(content_chars)
    title = _argmax_per_page(forest, title_scores)
    has_title = title_scores[title] > 0
    # The deepest element containing both the title and additional text is usually the article.
    is_candidate = (
        (nodes <= title)
        & (title < forest.end)
        & (forest.below(content_chars) > 2 * title_scores[title])
    )
    is_candidate &= (
        forest.above(_has_role(forest, "header") | _has_hint(forest, "header")) == 0
    )
    article = _max_per_group(
        forest.page, nodes * (is_candidate | (forest.parent == nodes))
    )
    for ref_node, is_present in (
        (body, True),
        (title, has_title),
        (article, has_title),
    ):
        relative_position = np.select(
            [forest.end <= ref_node, nodes < ref_node, nodes < forest.end[ref_node]],
            [1, 4, 3],
            2,
        )
        yield relative_position * is_present
    depth = forest.above(np.ones(len(forest)))
    yield from (depth - depth[body], np.where(has_title, depth - depth[title], -99))
    yield (article <= body) & (body < forest.end[article])
    yield _safe_ratio(body_scores[grandparent], body_scores[body])


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the highest-scoring node on its page, taking the first on ties."""
    is_max = scores == _max_per_group(forest.page, scores)
    return len(forest) - _max_per_group(
        forest.page, (len(forest) - np.arange(len(forest))) * is_max
    )


def _max_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node, return the maximum value in its group. ``values`` must be non-negative."""
    group_max = np.zeros(len(groups), values.dtype)
    np.maximum.at(group_max, groups, values)
    return group_max[groups]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
