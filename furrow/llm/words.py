"""Vectorized word tokenization for batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import numpy as np
import pyarrow as pa

from furrow.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    expand_counts,
    mix64,
    counts_to_offsets,
)

# Maps each byte to its lowercase form, or to zero if it is a word delimiter.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()


class Words:
    """The tokenized words of a batch of texts, in order. `counts` is the word count per text."""

    def __init__(self, texts: list[bytes]):
        self._folded = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        is_word_byte = np.frombuffer(self._folded, np.uint8) != 0
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self._starts
        text_offsets = counts_to_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self._starts, text_offsets))

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the normalized words as an Arrow binary array."""
        raw_buffers = [
            counts_to_offsets(self.lengths),
            self._folded.translate(None, b"\0"),
        ]
        buffers = [None, *map(pa.py_buffer, raw_buffers)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        return self._hashes(self._starts, self.lengths)

    def stem_hashes(self, selection: np.ndarray, suffix_length: int) -> np.ndarray:
        """Hash the selected words without their last `suffix_length` bytes.

        The bits are inverted so that a stem hashes differently from an identical whole word.
        """
        return ~self._hashes(
            self._starts[selection], self.lengths[selection] - suffix_length
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        chunks = sliding_uint64(self._folded)
        hashes = mix64(chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        word_idx, chunk_idx = expand_counts((lengths - 1) // 8)
        offsets = 8 * (chunk_idx + 1)
        tail = (
            chunks[starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(tail) + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes
