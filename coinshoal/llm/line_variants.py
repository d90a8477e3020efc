"""Hash the word spans and deletion variants of lines, one chunk of lines at a time."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from coinshoal.llm.arrays import (
    HASH_MULTIPLIER,
    slice_by_size,
    members,
    splitmix64,
    sizes_to_offsets,
    split_words,
)

_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_VARIANTS_PER_BATCH = 200_000


class HashedLines:
    """Prefix sums of a polynomial hash over words, used to hash any word span in constant time."""

    def __init__(self, lines: pa.StringArray):
        words = split_words(lines)
        self.n_words = words.per_text
        self._starts = sizes_to_offsets(words.per_text)[:-1]
        powers = np.cumprod(np.full(len(words.codes), HASH_MULTIPLIER))
        self._prefix = np.append(np.uint64(0), np.cumsum(words.hashes() * powers))
        self._inverse_powers = np.cumprod(
            np.full(len(self._prefix), _HASH_MULTIPLIER_INVERSE)
        )

    def _stretch(
        self,
        line_idx: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        shift: np.ndarray | int,
    ) -> np.ndarray:
        """Hash the word span ``[start, stop)`` of each line as if it were shifted left by ``shift`` positions."""
        offset = self._starts[line_idx]
        return (
            self._prefix[offset + stop] - self._prefix[offset + start]
        ) * self._inverse_powers[offset + shift]

    def segment_keys(self, line_idx: np.ndarray, max_edits: int) -> np.ndarray:
        """Return blocking keys for the selected lines. Two lines within ``max_edits`` share at least one key.

        If the shorter line is split into ``max_edits + 1`` segments, at least one segment is unedited and
        appears in the other line at one of a few positions (Li et al., "Pass-Join", 2011).
        """
        keys, n_segments = [], max_edits + 1
        for length_diff in range(n_segments):
            length = self.n_words[line_idx] - length_diff
            for segment in range(n_segments):
                start = length * segment // n_segments
                stop = length * (segment + 1) // n_segments
                n_remaining = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - n_remaining),
                    min(segment, length_diff + n_remaining) + 1,
                ):
                    segment_hash = self._stretch(
                        line_idx, start + shift, stop + shift, start + shift
                    )
                    keys.append(
                        segment_hash + splitmix64(length * n_segments + segment)
                    )
        return np.stack(keys, axis=1)

    def variants(
        self, max_edits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (line index, variant hash, hash of deleted positions) for up to ``max_edits`` word deletions."""
        line_idx = np.arange(len(self.n_words))
        empty_hash = np.zeros(len(line_idx), np.uint64)
        return self._variants(
            line_idx, np.zeros_like(line_idx), empty_hash, empty_hash, 0, max_edits
        )

    def _variants(
        self,
        line_idx: np.ndarray,
        suffix_start: np.ndarray,
        prefix_hash: np.ndarray,
        deletion_hash: np.ndarray,
        n_deleted: int,
        max_edits: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield variants by recursively deleting words at or after ``suffix_start``.

        ``prefix_hash`` is the hash of the words retained before that position.
        """
        variant_hash = prefix_hash + self._stretch(
            line_idx, suffix_start, self.n_words[line_idx], n_deleted
        )
        # Deleting any word in a run of equal words gives the same variant, so emit one entry for the whole run.
        run_starts = np.flatnonzero(
            (np.diff(line_idx, prepend=-1) != 0)
            | (variant_hash != np.roll(variant_hash, 1))
        )
        yield line_idx[run_starts], variant_hash[run_starts], np.add.reduceat(
            deletion_hash, run_starts
        )
        if n_deleted == max_edits:
            return
        n_deletable = self.n_words[line_idx] - suffix_start
        for batch in slice_by_size(n_deletable, _VARIANTS_PER_BATCH):
            parent_idx, offset = members(n_deletable[batch])
            parent_idx += batch.start
            delete_pos = suffix_start[parent_idx] + offset
            next_prefix_hash = prefix_hash[parent_idx] + self._stretch(
                line_idx[parent_idx], suffix_start[parent_idx], delete_pos, n_deleted
            )
            next_deletion_hash = splitmix64(
                deletion_hash[parent_idx] + (delete_pos + 1).astype(np.uint64)
            )
            yield from self._variants(
                line_idx[parent_idx],
                delete_pos + 1,
                next_prefix_hash,
                next_deletion_hash,
                n_deleted + 1,
                max_edits,
            )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + skip_left :],
            right[first_mismatch + skip_right :],
            max_edits - 1,
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )
