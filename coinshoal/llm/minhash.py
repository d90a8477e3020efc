"""Shingle sets and one-permutation MinHash signatures, computed per batch of texts.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification for
fast and accurate minwise hashing" (2017).
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from coinshoal.llm.arrays import (
    sum_by_group,
    hash_windows,
    members,
    splitmix64,
    sizes_to_offsets,
    split_words,
)


class ShingleSets(NamedTuple):
    """Distinct 64-bit shingle hashes for a batch of texts, sorted in ascending order within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles from ASCII-lowercased texts.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.per_text, width)
        n_windows = (words.per_text - widths + 1) * (widths > 0)
        text_idx, window_idx = members(n_windows)
        hashes = hash_windows(
            words.hashes(),
            sizes_to_offsets(words.per_text)[text_idx] + window_idx,
            widths[text_idx],
        )
        for text_hashes in np.split(hashes, sizes_to_offsets(n_windows)[1:-1]):
            text_hashes.sort()
        is_distinct = (window_idx == 0) | (hashes != np.roll(hashes, 1))
        return cls(hashes[is_distinct], sum_by_group(is_distinct, n_windows))

    def digests(self) -> np.ndarray:
        """Return a 128-bit hash of each set, as two rows of 64-bit integers."""
        digests = b"".join(
            map(
                xxh3_128_digest,
                np.split(self.hashes, sizes_to_offsets(self.sizes)[1:-1]),
            )
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2).T

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return each set's minimum hash in each of ``n_bins`` equal-width bins, or all zeros for an empty set.

        Empty bins are densified: each probes other bins and copies the value of the first non-empty one.
        The probe order is pseudorandom per bin and identical for all sets.
        """
        text_idx, _ = members(self.sizes)
        flat_idx = text_idx * n_bins + (
            (self.hashes >> 32) * np.uint64(n_bins) >> 32
        ).astype(np.int64)
        is_bin_min = np.diff(flat_idx, prepend=-1) > 0
        minima = np.zeros(len(self.sizes) * n_bins, np.uint64)
        is_filled = np.zeros(len(self.sizes) * n_bins, bool)
        minima[flat_idx[is_bin_min]], is_filled[flat_idx[is_bin_min]] = (
            self.hashes[is_bin_min],
            True,
        )

        empty_idx = np.flatnonzero(~is_filled & np.repeat(self.sizes > 0, n_bins))
        for attempt in count(1):
            if not len(empty_idx):
                return minima.reshape(-1, n_bins)
            bins = np.arange(n_bins)
            probe_offsets = (
                splitmix64(attempt * n_bins + bins) % np.uint64(n_bins)
            ).astype(np.int64) - bins
            probe_idx = empty_idx + probe_offsets[empty_idx % n_bins]
            is_hit = is_filled[probe_idx]
            minima[empty_idx[is_hit]], empty_idx = (
                minima[probe_idx[is_hit]],
                empty_idx[~is_hit],
            )

    def buckets(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return one LSH bucket key per signature band, flattened in set order."""
        signatures = self.signatures(n_bands * band_size).ravel()
        bands = np.arange(len(self.sizes) * n_bands)
        return hash_windows(signatures, bands * band_size, band_size) + (
            bands % n_bands
        ).astype(np.uint64)

    def parities(self, n_words: int) -> np.ndarray:
        """Return a parity bitmap of ``n_words`` 64-bit words per set, flattened in set order.

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
        size of the sets' symmetric difference.
        """
        bitmaps = np.zeros(len(self.sizes) * n_words, np.uint64)
        word_idx = members(self.sizes)[0] * n_words + (
            (self.hashes >> 6) % np.uint64(n_words)
        ).astype(np.int64)
        np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (self.hashes & 63))
        return bitmaps
