"""Statistical tests of whether a token's symbols are independent and uniform over its alphabet."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# Alphabets used to encode keys, smallest first. A token gets the first that has all its symbols.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
ENCODINGS = tuple(ALPHABETS)
NO_ENCODING = -1

# In short tokens, pooled counts are far more informative than per-symbol counts. These letters make
# up two thirds of European prose but less than a third of the alphabet.
_COMMON_LETTERS = "aeinorst"
_SYMBOL_POOLS = (
    digits,
    _COMMON_LETTERS,
    _COMMON_LETTERS.upper(),
    ascii_lowercase,
    ascii_uppercase,
)
_CHARACTER_CLASSES = (digits, ascii_lowercase, ascii_uppercase)
_VOWELS = ("aeiouAEIOU",)
_TOKEN_BATCH_SIZE = 8192

# English letters by descending frequency, and the a-z frequencies estimated from those ranks.
_LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
_LETTER_WEIGHTS = np.log(
    [27 / (1 + _LETTERS_BY_FREQUENCY.index(letter)) for letter in ascii_lowercase]
)
ENGLISH_LETTER_FREQUENCIES = _LETTER_WEIGHTS / _LETTER_WEIGHTS.sum()
# Rough frequencies in names and paths: uppercase among letters, each digit, each punctuation mark.
_CAPITAL_SHARE = 0.2
_DIGIT_SHARE = 0.02
_MARK_SHARE = 0.05
# Most non-random tokens are text, so the only test that targets text gets a higher weight.
_TREND_WEIGHT = 3


class RandomnessResults(NamedTuple):
    """Each token's encoding index and its p-value under the null hypothesis that it is random."""

    encodings: np.ndarray
    p_values: np.ndarray


class _TokenBatch(NamedTuple):
    """Concatenated tokens: each symbol's alphabet index and token index, plus the token lengths."""

    symbols: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray

    def sum_of_pairs(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the adjacent symbol pairs within each token."""
        same_token = self.owners[1:] == self.owners[:-1]
        return np.bincount(self.owners[1:], values * same_token, len(self.lengths))


def run_randomness_tests(tokens: Sequence[str]) -> RandomnessResults:
    """Infer each token's encoding and combine its :func:`compute_p_values` by Fisher's method.

    Decimal numbers are never treated as keys and get a p-value of 0, as do tokens with no encoding.
    """
    encodings = np.fromiter(map(infer_encoding, tokens), np.int64, len(tokens))
    p_values = np.zeros(len(tokens))
    for encoding in np.unique(encodings[encodings > ENCODINGS.index("decimal")]):
        indices = np.flatnonzero(encodings == encoding)
        for batch in np.array_split(indices, -(-len(indices) // _TOKEN_BATCH_SIZE)):
            results = compute_p_values(
                [tokens[i] for i in batch], ALPHABETS[ENCODINGS[encoding]]
            )
            p_values[batch] = combine_p_values(results)
    return RandomnessResults(encodings, p_values)


def infer_encoding(token: str) -> int:
    """Return the :data:`ENCODINGS` index of the smallest matching alphabet, or ``NO_ENCODING``."""
    matches = (
        i for i, alphabet in enumerate(ALPHABETS.values()) if not token.strip(alphabet)
    )
    return next(matches, NO_ENCODING)


def compute_p_values(tokens: Sequence[str], alphabet: str) -> dict[str, np.ndarray]:
    """Compute each test's p-values for tokens that share an alphabet.

    The runs test uses digits, lowercase and uppercase, falling back to vowels and consonants. If
    the alphabet can spell words, uniformity is also tested against a ``trend`` towards text.
    """
    byte_to_index = np.zeros(256, np.int64)
    byte_to_index[list(alphabet.encode())] = range(len(alphabet))
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    symbols = byte_to_index[np.frombuffer("".join(tokens).encode(), np.uint8)]
    batch = _TokenBatch(symbols, np.repeat(np.arange(len(tokens)), lengths), lengths)
    classes = _assign_symbol_cells(alphabet, _CHARACTER_CLASSES)
    results = {
        "uniformity": _chi_squared_test(batch, np.arange(len(alphabet))),
        "pooled_uniformity": _chi_squared_test(
            batch, _assign_symbol_cells(alphabet, _SYMBOL_POOLS)
        ),
        "runs": _runs_test(
            batch, classes if classes.any() else _assign_symbol_cells(alphabet, _VOWELS)
        ),
        "serial_correlation": _serial_correlation_test(batch, len(alphabet)),
    }
    return (
        results | {"trend": _trend_test(batch, alphabet)}
        if "z" in alphabet.lower()
        else results
    )


def combine_p_values(results: dict[str, np.ndarray]) -> np.ndarray:
    """Combine p-values using Fisher's method, weighting ``trend`` as in Good (1955).

    This is exact for independent tests. The uniformity tests are correlated, so the result is only
    used to rank tokens, and error rates are estimated from decoys.
    """
    neg_log_p = {
        name: -np.log(np.clip(p_values, 1e-300, 1))
        for name, p_values in results.items()
    }
    trend = neg_log_p.pop("trend", None)
    if trend is None:
        return _gamma_tail(sum(neg_log_p.values()), len(neg_log_p))
    total = sum(neg_log_p.values()) + _TREND_WEIGHT * trend
    n, rate = len(neg_log_p), 1 - 1 / _TREND_WEIGHT
    trend_term = (
        np.exp(-total / _TREND_WEIGHT) * (1 - _gamma_tail(total * rate, n)) / rate**n
    )
    return _gamma_tail(total, n) + trend_term


def _assign_symbol_cells(alphabet: str, pools: Sequence[str]) -> np.ndarray:
    """Assign each symbol a zero-based cell index according to the first pool that contains it."""
    pool_ids = [
        [symbol in pool for pool in (*pools, alphabet)].index(True)
        for symbol in alphabet
    ]
    return np.unique(pool_ids, return_inverse=True)[1]


def _chi_squared_test(batch: _TokenBatch, cells: np.ndarray) -> np.ndarray:
    """Run Pearson's test using the statistic's exact first three moments (Haldane, 1937).

    The asymptotic test needs several symbols per cell, but a key may have fewer symbols than cells.
    """
    probs = np.bincount(cells) / len(cells)
    n = batch.lengths.astype(float)
    k = len(probs)
    counts = np.bincount(batch.owners * k + cells[batch.symbols], minlength=len(n) * k)
    statistic = (counts.reshape(-1, k) ** 2 / probs).sum(axis=1) / n - n

    r1, r2 = (1 / probs).sum(), (1 / probs**2).sum()
    variance = 2 * (k - 1) + (r1 - k**2 - 2 * k + 2) / n
    third_moment = 8 * (k - 1) + (22 * r1 - 18 * k**2 - 36 * k + 32) / n
    third_moment += (r2 - (3 * k + 22) * r1 + 2 * k**3 + 18 * k**2 + 28 * k - 24) / n**2
    dof = 8 * variance**3 / third_moment**2
    # The cube root of a chi-squared variable is nearly normal (Wilson and Hilferty, 1931).
    scaled = 1 + (statistic - (k - 1)) * np.sqrt(2 / (dof * variance))
    return _normal_tail((np.cbrt(scaled) - 1 + 2 / (9 * dof)) / np.sqrt(2 / (9 * dof)))


def _trend_test(batch: _TokenBatch, alphabet: str) -> np.ndarray:
    """Run a one-sided test for a shift from uniform towards text-like symbol frequencies.

    This uses one signed component of Pearson's statistic, because the full statistic also penalizes
    keys that are even less text-like than a typical key.
    """

    def get_text_frequency(symbol: str) -> float:
        if not symbol.isalpha():
            return _DIGIT_SHARE if symbol.isdigit() else _MARK_SHARE
        case_freq = _CAPITAL_SHARE if symbol.isupper() else 1 - _CAPITAL_SHARE
        letter_freq = ENGLISH_LETTER_FREQUENCIES[ascii_lowercase.index(symbol.lower())]
        return letter_freq * case_freq if symbol.swapcase() in alphabet else letter_freq

    scores = np.log([get_text_frequency(symbol) for symbol in alphabet])
    z_scores = (scores - scores.mean()) / scores.std()
    sums = np.bincount(batch.owners, z_scores[batch.symbols], len(batch.lengths))
    return _normal_tail(sums / np.sqrt(batch.lengths))


def _runs_test(batch: _TokenBatch, cells: np.ndarray) -> np.ndarray:
    probs = np.bincount(cells) / len(cells)
    n = batch.lengths
    classes = cells[batch.symbols]
    p_pair = (probs**2).sum()
    p_triple = (probs**3).sum()
    excess = batch.sum_of_pairs(classes[1:] != classes[:-1]) - (n - 1) * (1 - p_pair)
    variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    return 2 * _normal_tail(np.abs(excess) / np.sqrt(variance))


def _serial_correlation_test(batch: _TokenBatch, alphabet_size: int) -> np.ndarray:
    z_scores = (batch.symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    products = batch.sum_of_pairs(z_scores[1:] * z_scores[:-1])
    return 2 * _normal_tail(np.abs(products) / np.sqrt(batch.lengths - 1))


def _gamma_tail(sums: np.ndarray, n: int) -> np.ndarray:
    """Return the probability that a sum of ``n`` standard exponentials exceeds ``sums``."""
    return np.exp(-sums) * sum(
        sums**order / math.factorial(order) for order in range(n)
    )


def _normal_tail(scores: np.ndarray) -> np.ndarray:
    return (
        np.fromiter(
            map(math.erfc, (scores / math.sqrt(2)).tolist()), float, len(scores)
        )
        / 2
    )
