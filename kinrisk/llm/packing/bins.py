"""Online best-fit bin packing with a bounded number of open bins."""

from __future__ import annotations

from collections import defaultdict


class BestFitPacker:
    """Assign items one at a time to the open bin with the tightest fit.

    Bit ``n`` of a bitmask is set when an open bin has exactly ``n`` free slots, so the lowest set
    bit at or above the item's length identifies the best fit. If no bin fits and ``max_open`` bins
    are already open, the fullest is closed before a new one is opened.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self.n_bins = 0
        self._capacity = capacity
        self._vacancies = max_open
        self._free_spaces = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item of length 1 to ``capacity`` and return its zero-based bin ID and offset."""
        fit_mask = self._free_spaces >> length
        if fit_mask:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.n_bins
            self.n_bins += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._vacancies += 1
        return bins.pop()

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if not self._vacancies:
            self._take(_lowest_bit(self._free_spaces))
        self._vacancies -= 1
        self._bins_by_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
