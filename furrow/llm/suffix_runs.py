"""Compact representation of all suffixes of a corpus, truncated to a fixed-size window.

One row per suffix would multiply the corpus size by the window size. Instead, suffixes are sorted
by their *minimizer*: the substring of the window, about half its length, with the smallest hash.
Equal windows have equal minimizers at equal offsets, so they still sort next to each other.
Consecutive suffixes usually share a minimizer, so they are shuffled as a single *run* that stores
their overlapping bytes once.

The full sort key is: minimizer, minimizer offset in the window, window, document id, position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from furrow.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    sliding_uint64,
    expand_counts,
    counts_to_offsets,
    is_run_start,
)

# Minimizers of this size rarely collide by chance. Longer ones would only shorten the runs.
_MAX_MINIMIZER_BYTES = 21
_ZSTD_LEVEL = 3
_FIELDS = 5


class Passage(NamedTuple):
    """A document slice at byte offset `start`. `variant` distinguishes texts that share an id."""

    doc: int
    variant: int
    start: int
    data: bytes


@dataclass(frozen=True)
class Window:
    """The comparison window: the first `size` bytes of a suffix."""

    size: int

    @property
    def lead(self) -> int:
        """The minimizer length in bytes."""
        return min(_MAX_MINIMIZER_BYTES, (self.size + 1) // 2)

    @property
    def reach(self) -> int:
        """The maximum minimizer offset, equal to the number of window bytes outside it."""
        return self.size - self.lead


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive suffixes that share a minimizer, stored as parallel arrays.

    A run's minimizer starts at `anchor` in its document, and at offsets `low` to `high` in its
    windows. Each row of `text` holds the minimizer with `window.reach` bytes on either side.
    """

    window: Window
    doc: np.ndarray
    variant: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, passages: Sequence[Passage], window: Window) -> Self:
        """Build runs from all suffixes with a full window. Each passage must have at least one."""
        docs, variants, starts, texts = zip(*passages)
        data = b"".join(texts)
        bounds = counts_to_offsets([len(text) for text in texts])
        anchors = _minimizer_positions(data, window)
        start_limits = bounds[1:] - window.size + 1

        is_boundary = np.append(is_run_start(anchors), True)
        is_boundary[bounds[:-1]] = is_boundary[start_limits] = True
        edges = np.flatnonzero(is_boundary)
        passage_idx = np.searchsorted(bounds, edges[:-1], "right") - 1
        valid = edges[:-1] < start_limits[passage_idx]
        first = edges[:-1][valid]
        last = edges[1:][valid] - 1
        passage_idx = passage_idx[valid]

        anchor = anchors[first]
        padded = np.pad(np.frombuffer(data, np.uint8), window.reach)
        return cls(
            window,
            doc=np.array(docs)[passage_idx],
            variant=np.array(variants)[passage_idx],
            anchor=anchor + (np.array(starts) - bounds[:-1])[passage_idx],
            low=anchor - last,
            high=anchor - first,
            text=sliding_window_view(padded, window.size + window.reach)[anchor],
        )

    @classmethod
    def join(cls, parts: Sequence[Self]) -> Self:
        """Concatenate the runs of all parts in order."""
        return cls(
            parts[0].window,
            *map(np.concatenate, zip(*[part._arrays() for part in parts])),
        )

    def __len__(self) -> int:
        return len(self.doc)

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        return type(self)(self.window, *[array[index] for array in self._arrays()])

    def _arrays(self) -> list[np.ndarray]:
        return [self.doc, self.variant, self.anchor, self.low, self.high, self.text]

    def leads(self) -> np.ndarray:
        """Return the minimizer of each run as a byte matrix."""
        return self.text[:, self.window.reach : self.window.size]

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the run index and minimizer offset of every suffix."""
        run_idx, position = expand_counts(self.high - self.low + 1)
        return run_idx, self.low[run_idx] + position

    def windows(self, runs: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        """Return the windows at the given run indices and minimizer offsets as a byte matrix."""
        return sliding_window_view(self.text, self.window.size, 1)[
            runs, self.window.reach - offset
        ]

    def keys(self) -> np.ndarray:
        """Return the full sort key of each run's first suffix as a byte matrix."""
        return np.hstack(
            [
                self.leads(),
                to_big_endian(self.high, 4),
                self.windows(np.arange(len(self)), self.high),
                to_big_endian(self.doc ^ np.iinfo(np.int64).min, 8),
                to_big_endian(self.anchor, 4),
            ]
        )

    def contents(self) -> np.ndarray:
        """Return a byte matrix of content keys, minimizer first. Equal runs have equal keys."""
        text = self.text * _coverage_mask(self.window, self.low, self.high)
        return np.hstack(
            [
                self.leads(),
                to_big_endian(self.low, 4),
                to_big_endian(self.high, 4),
                text,
            ]
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize to compressed metadata and text, omitting bytes outside each run's windows."""
        metadata = np.stack(
            [np.diff(self.doc, prepend=0), *self._arrays()[1:_FIELDS]], axis=1
        )
        byte_planes = metadata.view(np.uint8).T.tobytes()
        text = self.text[_coverage_mask(self.window, self.low, self.high)]
        codec = pa.Codec("zstd", _ZSTD_LEVEL)
        return codec.compress(byte_planes, asbytes=True), codec.compress(
            text, asbytes=True
        )

    @classmethod
    def unpack(cls, window: Window, count: int, metadata: bytes, text: bytes) -> Self:
        """Deserialize `count` runs written by `pack`, zero-filling bytes outside their windows."""
        planes = np.frombuffer(
            pa.decompress(metadata, 8 * _FIELDS * count, "zstd"), np.uint8
        )
        doc_deltas, variant, anchor, low, high = (
            planes.reshape(-1, count).T.copy().view(np.int64).T
        )
        covered = _coverage_mask(window, low, high)
        rows = np.zeros(covered.shape, np.uint8)
        size = int((high - low + window.size).sum())
        rows[covered] = np.frombuffer(pa.decompress(text, size, "zstd"), np.uint8)
        return cls(window, np.cumsum(doc_deltas), variant, anchor, low, high, rows)


def split_key(key: np.ndarray, window: Window) -> tuple[np.ndarray, int, np.ndarray]:
    """Split a sort key into its minimizer, minimizer offset and window."""
    minimizer, offset, rest = np.split(key, [window.lead, window.lead + 4])
    return minimizer, int.from_bytes(offset.tobytes()), rest[: window.size]


def to_big_endian(values: np.ndarray, size: int) -> np.ndarray:
    """Encode integers as big-endian rows of `size` bytes, which sort in unsigned order."""
    return values.astype(f">u{size}").view(np.uint8).reshape(-1, size)


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """Convert byte matrix rows to fixed-width strings that NumPy can compare and search."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def _coverage_mask(window: Window, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in each run's row that are covered by one of its windows."""
    offsets = (
        np.arange(window.size + window.reach) - np.arange(window.reach, -1, -1)[:, None]
    )
    return (offsets >= 0).take(high, 0) & (offsets < window.size).take(low, 0)


def _minimizer_positions(data: bytes, window: Window) -> np.ndarray:
    """Return the minimizer position for each window of `data`, taking the leftmost on hash ties."""
    words = sliding_uint64(data).copy()
    count = len(data) - window.lead + 1
    hashes = np.ones(count, np.uint64)
    for offset in range(0, window.lead, 8):
        hashes += (
            words[offset : offset + count]
            & LOW_BYTE_MASKS[min(8, window.lead - offset)]
        )
        hashes *= GOLDEN_RATIO_64
    rolling_min = (hashes & ~LOW_BYTE_MASKS[4]) | np.arange(count, dtype=np.uint64)
    width = 1
    while width <= window.reach:
        step = min(width, window.reach + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return (rolling_min & LOW_BYTE_MASKS[4]).view(np.int64)
