"""Parse HTML pages into one flat table of block elements and the text nodes between them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import itemgetter

import numpy as np

from kinrisk.llm.extraction.markup import (
    IMPLIED_END_TAGS,
    CONTROL_TAGS,
    HINT_BITS,
    ROLE,
    TAG_TO_ROLE,
    IGNORED_TAGS,
    NON_RENDERED_TAGS,
    element_hints,
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"<(?:({'|'.join(NON_RENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NON_BOILERPLATE_MASK = (
    HINT_BITS["content"] | HINT_BITS["anchor"] | HINT_BITS["everyday"]
)


class DomForest:
    """The DOM nodes of a batch of pages in document order, stored as one array per attribute.

    Attributes:
        page: Index of the node's page.
        parent: Index of the node's parent. A page's root is its own parent.
        end: Index after the node's last descendant, so each subtree is a contiguous range.
        role: A value of :data:`ROLE`.
        hints: Bitmask of :data:`HINT_BITS`. A fragment inherits from all enclosing inline elements.
        chars, link_chars, inline_tags, controls: Counts per text node or fragment; 0 for elements.
        texts: Decoded text of each text node, including its fragments, keyed by node index.
        parts: The ``(owner node, text)`` segments of each text node that has fragments.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        nodes: list[list[int]] = []
        self.texts: dict[int, str] = {}
        self.parts: dict[int, list[tuple[int, str]]] = {}
        for page, html in enumerate(pages):
            _PageParser(page, nodes, self).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, 9).T.copy()
        self.page, self.parent, self.end, self.role, self.hints = columns[:5]
        self.chars, self.link_chars, self.inline_tags, self.controls = columns[5:]

    def __len__(self) -> int:
        return len(self.page)

    def text_of(self, node: int, selected_nodes: Container[int]) -> str:
        """Return a text node's text, omitting fragments that are not in ``selected_nodes``."""
        if node not in self.parts:
            return self.texts[node]
        return _join_and_normalize_whitespace(
            text
            for owner, text in self.parts[node]
            if owner == node or owner in selected_nodes
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])


@dataclass
class _OpenInlineElement:
    """An open inline element with its hints, block depth and count of nested same-tag elements."""

    tag: str
    hints: int
    depth: int
    n_nested: int = 0


class _PageParser:
    """Parses one page and appends its nodes. Tolerates missing or stray end tags like a browser."""

    def __init__(self, page: int, nodes: list[list[int]], forest: DomForest) -> None:
        self._page = page
        self._nodes = nodes
        self._forest = forest
        self._open: list[tuple[str, int]] = [("", len(nodes))]
        self._n_open: Counter[str] = Counter()
        self._marks: list[_OpenInlineElement] = []
        self._link_depth = 0
        self._start_text()
        self._add(ROLE["box"], 0)

    def read(self, html: str) -> None:
        tokens = _MARKUP.split(html.lstrip("\ufeff"))
        self._pieces.append((0, tokens[0]))
        for closing, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6))
        ):
            if tag and (tag := tag.lower()) in TAG_TO_ROLE:
                self._block(tag, bool(closing), attributes)
            elif tag:
                self._inline(tag, bool(closing), attributes)
            if text:
                hints = self._marked()
                self._pieces.append((hints, text))
                if not text.isspace():
                    self._after_break = False
                    self._link_chars[hints] += len(text) if self._link_depth else 0
        self._end_text()
        while self._open:
            self._pop()

    def _inline(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._link_depth = 0 if closing else len(self._open)
        elif tag == "br":
            # A single <br> counts as whitespace; two in a row end the text block.
            if self._after_break:
                self._end_text()
            self._pieces.append((0, " "))
            self._after_break = True
        if closing:
            self._unmark(tag)
            return
        self._inline_tags += 1
        self._controls += tag in CONTROL_TAGS
        if (
            tag in IGNORED_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        if hints := element_hints(tag, attributes) & ~_NON_BOILERPLATE_MASK:
            self._marks.append(
                _OpenInlineElement(tag, hints | self._marked(), len(self._open))
            )
        elif self._marks and self._marks[-1].tag == tag:
            self._marks[-1].n_nested += 1

    def _unmark(self, tag: str) -> None:
        if self._marks and self._marks[-1].tag == tag:
            self._marks[-1].n_nested -= 1
            if self._marks[-1].n_nested < 0:
                self._marks.pop()

    def _marked(self) -> int:
        """Return the hints of the inline elements open directly inside the current block."""
        in_current_block = self._marks and self._marks[-1].depth == len(self._open)
        return self._marks[-1].hints if in_current_block else 0

    def _block(self, tag: str, closing: bool, attributes: str) -> None:
        if self._pieces or self._inline_tags:
            self._end_text()
        if closing:
            while self._n_open[tag] and self._pop() != tag:
                pass
            return
        while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        if tag != "hr":
            self._add(TAG_TO_ROLE[tag], element_hints(tag, attributes) | self._marked())
            self._open.append((tag, len(self._nodes) - 1))
            self._n_open[tag] += 1

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._n_open[tag] -= 1
        self._nodes[node][2] = len(self._nodes)
        if self._link_depth > len(self._open):
            self._link_depth = 0
        while self._marks and self._marks[-1].depth > len(self._open):
            self._marks.pop()
        return tag

    def _add(
        self, role: int, hints: int, counts: tuple[int, ...] = (0, 0, 0, 0)
    ) -> None:
        self._nodes.append(
            [self._page, self._open[-1][1], len(self._nodes) + 1, role, hints, *counts]
        )

    def _start_text(self) -> None:
        self._pieces: list[tuple[int, str]] = []
        self._link_chars: defaultdict[int, int] = defaultdict(int)
        self._inline_tags = self._controls = 0
        self._after_break = False

    def _end_text(self) -> None:
        runs = groupby(self._pieces, key=itemgetter(0))
        segments = [
            (hints, "".join(_unescape_html(text) for _, text in run))
            for hints, run in runs
        ]
        node = len(self._nodes)
        full_text = _join_and_normalize_whitespace(text for _, text in segments)
        if full_text:
            self._forest.texts[node] = full_text
        if full_text or self._controls:
            fragments = [
                (hints, text)
                for hints, text in segments
                if hints and not text.isspace()
            ]
            n_chars = len(
                _join_and_normalize_whitespace(
                    text for hints, text in segments if not hints
                )
                if fragments
                else full_text
            )
            counts = (
                n_chars,
                min(self._link_chars[0], n_chars),
                self._inline_tags,
                self._controls,
            )
            self._add(ROLE["text"], 0, counts)
            if fragments:
                self._add_fragments(node, segments)
        self._start_text()

    def _add_fragments(self, node: int, segments: list[tuple[int, str]]) -> None:
        self._open.append(("", node))
        node_segments = self._forest.parts[node] = []
        for hints, text in segments:
            n_chars = len(text.strip()) if hints else 0
            node_segments.append((len(self._nodes) if n_chars else node, text))
            if n_chars:
                self._add(
                    ROLE["fragment"],
                    hints,
                    (n_chars, min(self._link_chars[hints], n_chars), 0, 0),
                )
        self._nodes[self._open.pop()[1]][2] = len(self._nodes)


def _join_and_normalize_whitespace(parts: Iterable[str]) -> str:
    return " ".join("".join(parts).split())


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. They aren't valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
