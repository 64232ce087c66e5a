"""Top-k search within one block, grouping documents by the set of query terms they match."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

WORD_BITS = 64
_MAX_LOOKUPS = 1 << 20


@dataclass(frozen=True)
class Ranking:
    """BM25 parameters. Scoring uses integer arithmetic, so it is independent of summation order.

    Attributes:
        top: The number of documents returned per query.
        k1_tenths: The term frequency saturation parameter ``k1``, in tenths.
        b_percent: The document length normalization parameter ``b``, in percent.
    """

    top: int = 20
    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top is positive, k1_tenths not negative, and b_percent 0 to 100"
            )

    def damping(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Compute the length normalization term of the BM25 denominator.

        Uses Python integers because the intermediate product overflows 64 bits on a large corpus.
        """
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths)


class TopKHits:
    """The running top-k documents for one query, ordered by descending score, then ascending id."""

    def __init__(self, top: int) -> None:
        self.top = top
        self.doc_ids = self.scores = np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        """The minimum score a document needs to compete for the top k."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored documents into the current hits and keep the top k."""
        is_competitive = scores >= self.floor
        doc_ids = np.append(self.doc_ids, doc_ids[is_competitive])
        scores = np.append(self.scores, scores[is_competitive])
        top_indices = np.lexsort((doc_ids, -scores))[: self.top]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class BitmapGroups(NamedTuple):
    """Document groups stored as sparse bitmaps. Each entry is one non-zero word of one group.

    Attributes:
        masks: The id of the set of matched terms shared by the word's documents.
        bounds: The score upper bound for that set of terms.
        words: The word's index, which identifies the 64 documents of the block that it covers.
        bits: The word's 64-bit value.
    """

    masks: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    bits: np.ndarray

    def places(self, start: int, end: int) -> np.ndarray:
        """Return the offsets within the block of the documents in entries ``start:end``."""
        flags = np.unpackbits(self.bits[start:end].view(np.uint8), bitorder="little")
        entries, bit_offsets = np.divmod(np.flatnonzero(flags), WORD_BITS)
        return self.words[start + entries] * WORD_BITS + bit_offsets


class BitmapBlock:
    """A block of documents with a presence bitmap for each term.

    Args:
        doc_ids: The document ids, indexed by offset within the block.
        damping: Each document's length normalization, from :meth:`Ranking.damping`.
        postings: The block's postings, sorted by term and then document offset.
        term_ids: The term id of each posting. Ids must be contiguous from 0.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        damping: np.ndarray,
        postings: np.ndarray,
        term_ids: np.ndarray,
    ) -> None:
        doc_offsets = postings["place"].astype(np.int64)
        counts = postings["count"].astype(np.int64)
        self._doc_ids = doc_ids
        self._n_words = -(-len(doc_ids) // WORD_BITS)
        self._impacts = 10**9 * counts // (1000 * counts + damping[doc_offsets])
        self._first_posting = _run_starts(term_ids)
        self._max_impacts = np.maximum.reduceat(self._impacts, self._first_posting)

        starts = _run_starts(term_ids * self._n_words + doc_offsets // WORD_BITS)
        self._words = doc_offsets[starts] // WORD_BITS
        self._bits = np.bitwise_or.reduceat(_bit_mask(doc_offsets), starts)
        self._first_word = np.append(_run_starts(term_ids[starts]), len(starts))

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, top_hits: TopKHits
    ) -> int:
        """Update ``top_hits`` with all competitive documents and return how many were scored.

        Groups are scored in growing batches, by descending upper bound. The search stops early only
        when the next bound is strictly below ``top_hits.floor``, since a tie could still win on id.
        """
        max_scores = weights * self._max_impacts[term_ids]
        order = np.argsort(-max_scores)
        term_ids = term_ids[order]
        weights = weights[order]
        max_scores = max_scores[order]
        bitmaps = self._bitmaps(term_ids)
        groups = group_by_mask(bitmaps, max_scores, top_hits.floor)

        popcounts = np.bitwise_count(bitmaps).astype(np.int64)
        ranks = (
            self._first_posting[term_ids, None]
            + np.cumsum(popcounts, axis=1)
            - popcounts
        )
        starts = np.append(_run_starts(groups.masks), len(groups.masks))
        neg_bounds = -groups.bounds[starts[:-1]]
        cursor = 0
        n_scored = 0
        while cursor < (
            n_eligible := np.searchsorted(neg_bounds, -top_hits.floor, side="right")
        ):
            batch_end = min(2 * cursor + top_hits.top, n_eligible)
            doc_offsets = groups.places(starts[cursor], starts[batch_end])
            for chunk in np.array_split(
                doc_offsets, 1 + len(doc_offsets) * len(term_ids) // _MAX_LOOKUPS
            ):
                top_hits.offer(
                    self._doc_ids[chunk], weights @ self._lookup(bitmaps, ranks, chunk)
                )
            cursor = batch_end
            n_scored = n_scored + len(doc_offsets)
        return n_scored

    def _bitmaps(self, term_ids: np.ndarray) -> np.ndarray:
        bitmaps = np.zeros((len(term_ids), self._n_words), np.uint64)
        spans = map(slice, self._first_word[term_ids], self._first_word[term_ids + 1])
        for bitmap, span in zip(bitmaps, spans, strict=True):
            bitmap[self._words[span]] = self._bits[span]
        return bitmaps

    def _lookup(
        self, bitmaps: np.ndarray, ranks: np.ndarray, doc_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each term's impact per document, locating postings by counting earlier set bits."""
        word_indices = doc_offsets // WORD_BITS
        bit = _bit_mask(doc_offsets)
        bits = bitmaps[:, word_indices]
        posting_indices = ranks[:, word_indices] + np.bitwise_count(
            bits & (bit - np.uint64(1))
        )
        return np.where(bits & bit, self._impacts.take(posting_indices, mode="clip"), 0)


def group_by_mask(
    bitmaps: np.ndarray, max_scores: np.ndarray, threshold: int
) -> BitmapGroups:
    """Group documents by matched terms, ordered by descending sum of those terms' maximum scores.

    Each term's bitmap splits every group in two, using AND and AND NOT. A group is pruned as
    soon as it cannot reach ``threshold`` even by matching all remaining terms.
    """
    bits = np.bitwise_or.reduce(bitmaps)
    words = np.flatnonzero(bits)
    bits = bits[words]
    masks = np.zeros_like(words)
    bounds = np.zeros_like(words)
    remaining = int(max_scores.sum())
    for bitmap, max_score in zip(bitmaps, max_scores.tolist(), strict=True):
        if not len(words):
            break
        remaining -= max_score
        present = bits & bitmap[words]
        absent = bits ^ present
        matched = present.nonzero()[0]
        unmatched = ((absent != 0) & (bounds >= threshold - remaining)).nonzero()[0]
        bits = np.concatenate([present[matched], absent[unmatched]])
        selected = np.concatenate([matched, unmatched])
        words = words[selected]
        bounds = bounds[selected]
        labels = 2 * masks[selected]
        bounds[: len(matched)] += max_score
        labels[: len(matched)] += 1
        masks = np.zeros_like(labels)
        np.cumsum(labels[1:] != labels[:-1], out=masks[1:])
    order = np.argsort(-bounds, kind="stable")
    return BitmapGroups(masks[order], bounds[order], words[order], bits[order])


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _bit_mask(doc_offsets: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (doc_offsets % WORD_BITS).astype(np.uint64)
