"""PartEnum signatures: any two sets that meet a Jaccard similarity threshold share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (VLDB 2006). Similar sets
have similar sizes, so sets are bucketed into size bands and each pair is compared in the band of
its larger set. Within that band, a similar pair differs in at most ``k`` features. The feature
domain is split into more than ``k / 2`` partitions, so at least one has at most one difference.
Each partition is split into three cells, and each two-cell subset is hashed to a signature, so at
least one subset excludes that difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from pagemill.llm.arrays import Lists, splitmix64, offsets, concat_ranges

CELLS = 3
CELL_SUBSETS = list(combinations(range(CELLS), CELLS - 1))

# With more than the minimum number of partitions, similar sets share many signatures. Each set can
# then drop its most frequent signatures, which come from boilerplate and empty cells.
_PARTITION_HEADROOM = 1.25
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class BandEntries:
    """Assignments of a batch's ``sets`` to size ``bands``, with each band's number of ``partitions``.

    A pair of sets scores 2 for each partition that matches fully, and 1 for each that matches only
    on a cell subset. A similar pair scores at least the ``needed`` value of either set.
    """

    sets: np.ndarray
    bands: np.ndarray
    partitions: np.ndarray
    needed: np.ndarray

    def sign(self, batch: Lists) -> Lists:
        """Compute each set's signatures in partition order. ``batch`` must hold sorted hashes."""
        sizes = batch.sizes[self.sets]
        features = batch.values[concat_ranges(batch.bounds[self.sets], sizes)]
        # Cells are hash ranges, so the features in each cell are already contiguous.
        num_cells = self.partitions * CELLS
        local_cell_ids = (features >> 32).view(np.int64) * np.repeat(
            num_cells, sizes
        ) >> 32
        cell_ids = np.repeat(offsets(num_cells)[:-1], sizes) + local_cell_ids
        cell_bounds = offsets(np.bincount(cell_ids, minlength=num_cells.sum()))
        cell_hashes = np.diff(offsets(features)[cell_bounds]).reshape(-1, CELLS)
        subset_hashes = np.stack(
            [sum(cell_hashes[:, cell] for cell in subset) for subset in CELL_SUBSETS], 1
        )
        num_signatures = self.partitions * len(CELL_SUBSETS)
        subset_ids = concat_ranges(self.bands << 40, num_signatures).view(np.uint64)
        return Lists(
            splitmix64(subset_hashes.ravel() + splitmix64(subset_ids)),
            offsets(num_signatures),
        )


class PartEnum:
    """The PartEnum signature scheme for a given Jaccard similarity threshold."""

    def __init__(self, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(int(upper_bounds[-1] / threshold**2), upper_bounds[-1] * 5 // 4 + 1)
            )
        self._band_tops = np.array(upper_bounds)

    def signatures_per_feature(self) -> float:
        """Estimate the number of signatures per feature for a large set."""
        per_band = (
            len(CELL_SUBSETS)
            * _PARTITION_HEADROOM
            * (1 - self._threshold)
            / (1 + self._threshold)
        )
        return 1.5 * per_band / self._threshold**2

    def bands(self, sizes: np.ndarray) -> Iterator[BandEntries]:
        """Assign each set to its own size band, then to the next if that could hold a similar set."""
        max_match_sizes = (
            sizes * self._threshold.denominator // self._threshold.numerator
        )
        base_band = np.searchsorted(self._band_tops, sizes)
        for band, is_eligible in (
            (base_band, sizes > 0),
            (base_band + 1, max_match_sizes > self._band_tops[base_band]),
        ):
            set_ids = np.flatnonzero(is_eligible)
            upper_bounds = self._band_tops[band[set_ids]]
            min_partitions = (self._max_differences(2 * upper_bounds) + 1) / 2
            partitions = np.ceil(min_partitions * _PARTITION_HEADROOM).astype(np.int64)
            max_differences = self._max_differences(
                sizes[set_ids] + np.minimum(upper_bounds, max_match_sizes[set_ids])
            )
            yield BandEntries(
                set_ids, band[set_ids], partitions, 2 * partitions - max_differences
            )

    def _max_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self._threshold) / (1 + self._threshold)
        return combined_sizes * ratio.numerator // ratio.denominator
