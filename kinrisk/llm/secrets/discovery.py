"""False discovery rate (FDR) control for reporting random-looking tokens as secrets.

Passing the randomness tests is weak evidence for a short token, since many long words pass too. So
each *stratum* (an encoding and a length band) is evaluated separately. Decoys are synthetic
text-like strings of that encoding and length, sampled from the corpus's letter frequencies. They
estimate how often ordinary text looks as random as a candidate. The Benjamini-Hochberg procedure
converts this empirical p-value to a q-value over all of the stratum's distinct candidates in the
corpus.

With many candidates a key needs a very small p-value, but the smallest possible is about one over
the number of decoys. Decoys are therefore sampled sequentially (Besag and Clifford, 1991): a stratum
gets more as long as the decoy count is all that prevents a candidate from being reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np

from kinrisk.llm.secrets.battery import (
    ALPHABETS,
    ENCODINGS,
    ENGLISH_LETTER_FREQUENCIES,
    run_randomness_tests,
)
from kinrisk.llm.secrets.patterns import MIN_TOKEN_LENGTH

# The minimum token length of each band.
LENGTH_BANDS = (MIN_TOKEN_LENGTH, 20, 24, 32, 48, 64, 128)
# Grades bin the combined p-value on a log10 scale. The last grade holds tokens that fail the tests.
GRADES_PER_DECADE = 20
FAILING_GRADE = 3 * GRADES_PER_DECADE
GRID_SHAPE = (len(ENCODINGS), len(LENGTH_BANDS), FAILING_GRADE + 1)

# Total pseudocount of the English letter prior, which compensates for a corpus with little prose.
_PRIOR_LETTERS = 1000
_WORD_LENGTH = 5
_NUMBER_SHARE = 0.15


@dataclass(frozen=True)
class DiscoveryPolicy:
    """Settings for false discovery rate control and decoy sampling.

    Attributes:
        false_discovery_rate: The expected fraction of false positives among the distinct tokens
            reported in a stratum. Tokens with a q-value at or below this rate are reported.
        n_decoys: The initial number of decoys per stratum.
        seed: The random seed for decoy generation.
        decoys_per_candidate: Sampling stops once a stratum has this many decoys per candidate.
            In any corpus, a single key needs between ``1 / false_discovery_rate`` and that value
            times the number of strata.
    """

    false_discovery_rate: float = 0.05
    n_decoys: int = 20_000
    seed: int = 0
    decoys_per_candidate: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.false_discovery_rate < 1:
            raise ValueError("false_discovery_rate lies between 0 and 1")
        if min(self.n_decoys, self.decoys_per_candidate) < 1:
            raise ValueError("n_decoys and decoys_per_candidate are positive")


def grade_tokens(tokens: Sequence[str]) -> np.ndarray:
    """Return each token's (encoding, length band, grade) as a flat index into :data:`GRID_SHAPE`."""
    encodings, p_values = run_randomness_tests(tokens)
    bands = (
        np.searchsorted(LENGTH_BANDS, [len(token) for token in tokens], side="right")
        - 1
    )
    grades = -GRADES_PER_DECADE * np.log10(np.clip(p_values, 1e-300, 1))
    return np.ravel_multi_index(
        (encodings, bands, grades.astype(np.int64)), GRID_SHAPE, mode="clip"
    )


def smoothed_letter_frequencies(counts: np.ndarray) -> np.ndarray:
    """Convert a-z counts to frequencies, smoothed with an English prior."""
    return (counts + _PRIOR_LETTERS * ENGLISH_LETTER_FREQUENCIES) / (
        counts.sum() + _PRIOR_LETTERS
    )


def make_decoys(
    encoding: str,
    length: int,
    n_decoys: int,
    letter_freqs: np.ndarray,
    rng: np.random.Generator,
) -> list[str]:
    """Generate strings that mimic ordinary text in the given encoding.

    Decoys are concatenated pseudo-words, with uppercase letters, numbers and separators where the
    alphabet allows. Hexadecimal cannot spell words, so those decoys are hex-encoded text bytes.
    """
    alphabet = ALPHABETS[encoding]
    shape = (n_decoys, length)
    text = rng.choice(_codes(ascii_lowercase), shape, p=letter_freqs)
    if encoding.endswith("hex"):
        hex_tokens = [row.tobytes().hex()[:length] for row in text]
        return (
            hex_tokens
            if alphabet.islower()
            else [token.upper() for token in hex_tokens]
        )

    is_word_start = rng.random(shape) < 1 / _WORD_LENGTH
    if "Z" in alphabet:
        text[is_word_start | ("z" not in alphabet)] -= ord("a") - ord("A")
    if digits := "".join(filter(str.isdigit, alphabet)):
        is_number = rng.random((n_decoys, length + 1)) < _NUMBER_SHARE
        in_number = np.take_along_axis(is_number, is_word_start.cumsum(axis=1), axis=1)
        text[in_number] = rng.choice(_codes(digits), in_number.sum())
    if separators := "".join(symbol for symbol in alphabet if not symbol.isalnum()):
        is_separator = is_word_start & (rng.random(shape) < 0.5)
        text[is_separator] = rng.choice(_codes(separators), is_separator.sum())
    return [row.tobytes().decode() for row in text]


def q_values(candidates: np.ndarray, decoys: np.ndarray) -> np.ndarray:
    """Compute each cell's q-value, the lowest FDR at which its tokens are reported.

    Both arguments hold token counts per cell, with grades on the last axis. Failing tokens get 1.
    """
    cum_decoys = decoys.cumsum(axis=-1)
    return _step_up(candidates, (1 + cum_decoys) / (1 + cum_decoys[..., -1:]))


def adjust_q_values_across_strata(
    candidates: np.ndarray, stratum_q: np.ndarray
) -> np.ndarray:
    """Adjust within-stratum q-values for multiple testing across strata.

    With many strata that contain no keys, some would report a false positive by chance. So strata
    are selected by their minimum q-value, and each one's target FDR is scaled by the fraction of
    strata selected (Benjamini and Bogomolov, 2014).
    """
    min_q = np.sort(
        np.where(candidates > 0, stratum_q, 1).min(axis=-1)[candidates.any(axis=-1)]
    )
    selected_fraction = np.arange(1, len(min_q) + 1) / len(min_q)
    return (np.maximum(stratum_q[..., None], min_q) / selected_fraction).min(
        axis=-1, initial=1
    )


def needs_more_decoys(
    candidates: np.ndarray, decoys: np.ndarray, policy: DiscoveryPolicy
) -> np.ndarray:
    """Flag strata under the decoy limit where more decoys would get another candidate reported.

    Assumes that additional decoys follow the grade distribution observed so far.
    """
    cum_decoys = decoys.cumsum(axis=-1)
    n_decoys = decoys.sum(axis=-1)
    projected_q = _step_up(candidates, cum_decoys / np.maximum(n_decoys, 1)[..., None])
    is_reported, would_be_reported = (
        adjust_q_values_across_strata(candidates, stratum_q)
        <= policy.false_discovery_rate
        for stratum_q in (q_values(candidates, decoys), projected_q)
    )
    is_pending = (candidates > 0) & would_be_reported & ~is_reported
    under_limit = n_decoys < policy.decoys_per_candidate * candidates.sum(axis=-1)
    return is_pending[..., :FAILING_GRADE].any(axis=-1) & under_limit


def _step_up(candidates: np.ndarray, p_values: np.ndarray) -> np.ndarray:
    n_reported = np.maximum(candidates.cumsum(axis=-1), 1)
    fdr = p_values * n_reported[..., -1:] / n_reported
    return np.minimum.accumulate(fdr[..., ::-1], axis=-1)[..., ::-1]


def _codes(symbols: str) -> np.ndarray:
    return np.frombuffer(symbols.encode(), np.uint8)
