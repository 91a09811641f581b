"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity for batches of texts."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from furrow.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    mix64,
    counts_to_offsets,
    is_run_start,
)
from furrow.llm.words import Words

_NGRAMS_PER_MATMUL = 4096


def ngram_hashes(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word n-gram hashes, concatenated in text order, and the count per text.

    A text with fewer than `n` words yields a single n-gram. A text with no words yields none.
    """
    words = Words(texts)
    counts = np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
    padded = np.zeros(len(words.lengths) + n * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.lengths)) + n * words.owners()] = words.hashes()
    rolling_hashes = padded[:-n].copy()
    for shift in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift - n]
    text_idx, positions = expand_counts(counts)
    return (
        mix64(
            rolling_hashes[counts_to_offsets(words.counts + n)[text_idx] + positions]
        ),
        counts,
    )


@dataclass(frozen=True)
class LshBanding:
    """LSH layout of `bands` bands of `rows` MinHashes. Texts matching on a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int = 128) -> Self:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        return cls(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each text that has n-grams.

        Each band has its own seeds, so hashes from different bands do not match.
        """
        starts = counts_to_offsets(counts)[:-1][counts > 0]
        hashes = np.empty((len(starts), self.bands), np.uint64)
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        permuted = np.empty(len(ngrams), np.uint32)
        for band, row_seeds in enumerate(seeds.reshape(self.bands, self.rows)):
            values = (ngrams * row_seeds[0] >> np.uint64(32)).astype(np.uint32)
            combined = np.full(len(starts), row_seeds[0])
            for multiplier in row_seeds.astype(np.uint32):
                np.multiply(values, multiplier, out=permuted)
                combined = mix64(combined + np.minimum.reduceat(permuted, starts))
            hashes[:, band] = combined
        return hashes.view(np.int64)


def _ngram_sets(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, text index) pairs as parallel arrays, sorted by hash."""
    ngrams, counts = ngram_hashes(texts, n)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_idx = expand_counts(counts)[0][order]
    is_first = is_run_start(ngrams, text_idx)
    return ngrams[is_first], text_idx[is_first]


def jaccard_to_consensus(texts: list[bytes], n: int) -> tuple[int, np.ndarray]:
    """Return a hash of the consensus set and each text's Jaccard similarity to that set.

    The consensus set contains the n-grams that appear in more than half of the texts.
    """
    ngrams, text_idx = _ngram_sets(texts, n)
    is_first = is_run_start(ngrams)
    ngram_ids = np.cumsum(is_first) - 1
    in_consensus = 2 * np.bincount(ngram_ids)[ngram_ids] > len(texts)
    consensus = ngrams[is_first & in_consensus]
    shared_counts, extra_counts = (
        np.bincount(text_idx[mask], minlength=len(texts))
        for mask in (in_consensus, ~in_consensus)
    )
    return int(consensus.view(np.int64).sum()), shared_counts / (
        len(consensus) + extra_counts
    )


def jaccard_matrix(texts: list[bytes], n: int) -> np.ndarray:
    """Return the pairwise Jaccard similarities of the texts' full n-gram sets.

    Only off-diagonal entries for texts with at least one word are meaningful.
    """
    ngrams, text_idx = _ngram_sets(texts, n)
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    is_first = is_run_start(ngrams)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    col_idx = np.cumsum(is_first[is_shared]) - 1
    text_idx = text_idx[is_shared]
    shared_counts = np.zeros((len(texts), len(texts)))
    block_bounds = [
        *np.flatnonzero(is_run_start(col_idx // _NGRAMS_PER_MATMUL)),
        len(col_idx),
    ]
    for start, end in zip(block_bounds, block_bounds[1:]):
        incidence = np.zeros(
            (len(texts), col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[text_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts / (set_sizes[:, None] + set_sizes - shared_counts)
