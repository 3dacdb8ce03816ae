"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

A difference cover modulo v is a set of residues such that, for any two positions, some common offset
below v moves both into the set. The suffixes at covered positions (the cover sample) are ranked first.
Two suffixes with a common prefix of at least v bytes can then be ordered by comparing two ranks, regardless
of the prefix length. The full suffix array is therefore never materialized: splitters partition it into
blocks, and each block is collected, sorted and yielded independently.

Byte values must be below 255, which always holds for UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wharfline.llm.arrays import duplicate_mask, run_start_mask

# A minimum-size difference cover modulo 64.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)
SUFFIXES_PER_BLOCK = 1 << 16

# For each pair of residues, the offset that moves both into the cover.
_OFFSET_TO_COVER = np.array(
    [
        [
            next(
                s
                for s in range(PERIOD)
                if {(i + s) % PERIOD, (j + s) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ],
    np.uint8,
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts selected suffixes of a text, storing only the text and the ranks of the cover sample."""

    def __init__(self, text: np.ndarray) -> None:
        # Reserve zero as the end-of-text sentinel, which sorts before every byte.
        padded = np.zeros(len(text) + 3 * PERIOD, np.uint8)
        padded[: len(text)] = text + 1
        self._eight_bytes = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
        self._ranks = self._rank_sample(len(text) // PERIOD + 1)

    def blocks(
        self, suffixes: np.ndarray, block_size: int = SUFFIXES_PER_BLOCK
    ) -> Iterator[np.ndarray]:
        """Yield start positions in sorted suffix order, in blocks of roughly `block_size`.

        Suffixes that share their first eight bytes are in the same block.
        """
        prefixes = self._prefixes(suffixes)
        sample_stride = max(1, block_size // 64)
        splitters = np.unique(
            np.sort(prefixes[::sample_stride])[:: block_size // sample_stride][1:]
        )
        for low, high in zip(
            [0, *splitters], [*(splitters - 1), np.iinfo(np.uint64).max]
        ):
            if len(block := suffixes[(prefixes >= low) & (prefixes <= high)]):
                yield self._settle_ties(*self._sort_by_period(block))

    def _prefixes(self, positions: np.ndarray) -> np.ndarray:
        return self._eight_bytes[positions].astype(np.uint64)

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by at least their first `PERIOD` bytes, and mark the start of each run of ties."""
        keys = self._prefixes(positions)
        order = np.argsort(keys)
        positions = positions[order]
        is_run_start = run_start_mask(keys[order])
        depth = 8
        tied = np.flatnonzero(duplicate_mask(is_run_start))
        while depth < PERIOD and len(tied):
            # Pack the run id and as many subsequent bytes as fit into one 64-bit sort key.
            run_ids = np.cumsum(is_run_start[tied], dtype=np.uint64)
            prefix_bits = (64 - int(run_ids[-1]).bit_length()) // 8 * 8
            keys = run_ids << prefix_bits | self._prefixes(positions[tied] + depth) >> (
                64 - prefix_bits
            )
            tied = _refine_ties(positions, is_run_start, tied, keys)
            depth += prefix_bits // 8
        return positions, is_run_start

    def _rank_sample(self, num_periods: int) -> np.ndarray:
        """Rank the cover sample by prefix doubling. If position i is sampled, so is i + `PERIOD`."""
        positions, is_run_start = self._sort_by_period(
            (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )
        samples = _sample_index(positions)
        offset = len(DIFFERENCE_COVER)
        # The last entry stays zero as the sentinel rank for positions past the end of the text.
        ranks = np.zeros(len(samples) + 1, np.int32)
        ranks[samples] = (
            np.maximum.accumulate(
                np.where(is_run_start, np.arange(len(is_run_start)), 0)
            )
            + 1
        )
        tied = np.flatnonzero(
            duplicate_mask(is_run_start) & (self._prefixes(positions) > 0)
        )
        while len(tied):
            next_samples = np.minimum(samples[tied] + offset, len(samples))
            still_tied = _refine_ties(
                samples,
                is_run_start,
                tied,
                ranks[samples[tied]].astype(np.int64) << 32 | ranks[next_samples],
            )
            ranks[samples[tied]] = (
                np.maximum.accumulate(np.where(is_run_start[tied], tied, 0)) + 1
            )
            tied, offset = still_tied, 2 * offset
        return ranks

    def _settle_ties(
        self, positions: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Break ties with a vectorized quicksort over all runs. Each comparison needs only two sample ranks."""
        rng = np.random.default_rng(0)
        tied = np.flatnonzero(duplicate_mask(is_run_start))
        while len(tied):
            suffixes = positions[tied]
            run_starts = np.flatnonzero(is_run_start[tied])
            run_ids = np.cumsum(is_run_start[tied]) - 1
            pivots = suffixes[
                rng.integers(run_starts, np.append(run_starts[1:], len(tied)))
            ][run_ids]
            offsets = _OFFSET_TO_COVER[suffixes % PERIOD, pivots % PERIOD]
            comparison = np.sign(
                self._ranks[_sample_index(suffixes + offsets)]
                - self._ranks[_sample_index(pivots + offsets)]
            )
            tied = _refine_ties(positions, is_run_start, tied, 3 * run_ids + comparison)
        return positions


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


def _refine_ties(
    items: np.ndarray, is_run_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort tied items in place by `keys` and return the indices still tied. Keys must keep runs separate."""
    order = np.argsort(keys)
    items[tied] = items[tied[order]]
    is_run_start[tied] = is_new_run_start = run_start_mask(keys[order])
    return tied[duplicate_mask(is_new_run_start)]
