"""Vectorized masked CRC-32C checksums for batches of byte strings.

A CRC is linear: the checksum of a string is the XOR of the checksums of its blocks, each advanced by the
number of bytes that follow it. This allows the blocks of all strings to be processed in parallel.
"""

from collections.abc import Sequence

import numpy as np

from txnscreen.llm.text.words import counts_to_offsets

# The reflected Castagnoli polynomial and the TFRecord masking constant.
_POLYNOMIAL = 0x82F63B78
_CRC_MASK_DELTA = 0xA282EAD8
_BLOCK_BYTES = 32


class Checksummer:
    """Computes CRC-32C checksums using lookup tables, which take a few milliseconds to build."""

    def __init__(self) -> None:
        states = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        for _ in range(8):
            states = states >> 1 ^ (states & 1) * np.uint32(_POLYNOMIAL)
        # Entry n holds the per-byte lookup tables that advance a CRC state by 2**n zero bytes.
        self._jumps = [states]
        for _ in range(31):
            self._jumps.append(self._jump(self._jumps[-1], -1))
        halfwords = np.arange(1 << 16, dtype=np.uint32)
        self._low, self._high = self._jump(halfwords, 2), self._jump(halfwords << 16, 2)

    def plain(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the unmasked CRC-32C of each string."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        n_blocks = lengths // _BLOCK_BYTES + 1
        # Left padding is safe because zero bytes leave a zero state unchanged.
        padded = b"".join(
            s.rjust(size, b"\0")
            for s, size in zip(strings, (n_blocks * _BLOCK_BYTES).tolist())
        )
        states = np.zeros(n_blocks.sum(), np.uint32)
        for column in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
            states ^= column
            states = self._low.take(states & 0xFFFF) ^ self._high.take(states >> 16)

        offsets = counts_to_offsets(n_blocks)
        trailing_blocks = np.repeat(offsets[1:], n_blocks) - np.arange(
            1, len(states) + 1
        )
        crcs = np.bitwise_xor.reduceat(
            self._advance(states, trailing_blocks * _BLOCK_BYTES), offsets[:-1]
        )
        return ~(
            crcs ^ self._advance(np.full(len(strings), 0xFFFFFFFF, np.uint32), lengths)
        )

    def masked(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return masked (rotated and offset) CRCs, which stay reliable on data with embedded CRCs."""
        crcs = self.plain(strings)
        return (crcs >> 15 | crcs << 17) + np.uint32(_CRC_MASK_DELTA)

    def _jump(self, states: np.ndarray, power: int) -> np.ndarray:
        parts = [
            table.take(states >> 8 * byte & 0xFF)
            for byte, table in enumerate(self._jumps[power])
        ]
        return np.bitwise_xor.reduce(parts)

    def _advance(self, states: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        for power in range(int(byte_counts.max(initial=0)).bit_length()):
            indices = np.flatnonzero(byte_counts >> power & 1)
            states[indices] = self._jump(states[indices], power)
        return states
