"""Static range asymmetric numeral system (rANS) coding for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). The id
at position i is assigned to coder i modulo the number of coders. The interleaved coders advance together
in one vectorized step and share a single stream of 32-bit words.
"""

from collections.abc import Mapping, Sequence

import numpy as np

# A coder's state lies in [2^31, 2^63).
_STATE_LOWER_BOUND = 1 << 31
_IDS_PER_CODER = 512
_MIN_PRECISION = 20


def normalize_frequencies(counts: Mapping[int, int]) -> list[int]:
    """Scale counts to a frequency table, indexed by id, that sums to a power of two. Observed ids get at least 1."""
    counts = counts or {0: 1}
    n_slots = 1 << max(_MIN_PRECISION, len(counts).bit_length() + 2)
    total = sum(counts.values())
    frequencies = [0] * (max(counts) + 1)
    for token, count in counts.items():
        frequencies[token] = 1 + count * (n_slots - len(counts)) // total
    frequencies[frequencies.index(max(frequencies))] += n_slots - sum(frequencies)
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: Sequence[int]):
        self._frequency = np.array(frequencies, np.uint64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._id_in_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._precision = len(self._id_in_slot).bit_length() - 1

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a block of token ids as ``(checkpoint, payload)``.

        The checkpoint holds the final coder states, from which decoding starts. The payload holds the
        emitted 32-bit words.
        """
        states = np.full(len(ids) // _IDS_PER_CODER + 1, _STATE_LOWER_BOUND, "<u8")
        words = []
        for start in reversed(range(0, len(ids), len(states))):
            step_ids = ids[start : start + len(states)]
            state = states[: len(step_ids)]
            frequency = self._frequency.take(step_ids)
            renorm_idx = np.flatnonzero(state >> (63 - self._precision) >= frequency)
            words.append(state[renorm_idx].astype("<u4").tobytes())
            state[renorm_idx] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._precision)
                + remainder
                + self._first_slot.take(step_ids)
            )
        return states.tobytes(), b"".join(reversed(words))

    def decode(self, checkpoint: bytes, payload: bytes, n_ids: int) -> np.ndarray:
        """Decode a block of token ids.

        Raises ``ValueError`` unless the payload is fully consumed and every coder returns to the initial
        encoder state.
        """
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(payload, "<u4")
        ids = np.empty(n_ids, np.int32)
        for start in range(0, n_ids, len(states)):
            state = states[: n_ids - start]
            slot = state & ((1 << self._precision) - 1)
            ids[start : start + len(state)] = step_ids = self._id_in_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self._frequency.take(step_ids) * (state >> self._precision)
                + slot
                - self._first_slot.take(step_ids)
            )
            renorm_idx = np.flatnonzero(state < _STATE_LOWER_BOUND)[: len(words)]
            state[renorm_idx] = state[renorm_idx] << 32 | words[: len(renorm_idx)]
            words = words[len(renorm_idx) :]
        if len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "a block of tokens is damaged: its words do not fit its checkpoint"
            )
        return ids
