"""Word-level suffix array for exact-match search within one shard.

Words are encoded as positive integers. Zero is a separator that terminates every sequence and
never matches.
"""

import numpy as np

from furrow.llm.arrays import expand_counts, counts_to_offsets, is_run_start


def insert_separators(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Insert a separator after each concatenated text, given the token count of each."""
    return np.insert(tokens, np.cumsum(counts), 0)


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of all words, sorted by suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007): each step sorts only the suffixes that are
    still tied. Separators start with distinct ranks, so no tie extends past a separator.
    """
    separators = np.flatnonzero(tokens == 0)
    tied = np.flatnonzero(tokens)
    rank = np.full(len(tokens), len(separators))
    rank[separators] = np.arange(len(separators))
    keys, depth = tokens[tied], 1
    while len(tied):
        order = np.argsort(keys)
        tied, is_group_start, indices = (
            tied[order],
            is_run_start(keys[order]),
            np.arange(len(tied)),
        )
        old_group_start = np.maximum.accumulate(indices * is_run_start(rank[tied]))
        rank[tied] += np.maximum.accumulate(indices * is_group_start) - old_group_start
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[tied] * len(tokens) + rank[tied + depth]
        depth *= 2
    positions = np.empty_like(rank)
    positions[rank] = np.arange(len(tokens))
    return positions[len(separators) :]


class SuffixArray:
    """The sorted suffixes of a token sequence."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.positions = build_suffix_array(tokens)

    def maximal_matches(
        self, queries: np.ndarray, counts: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary-search every suffix of the queries, and return (query, position, length) arrays.

        `queries` holds separator-terminated texts of `counts` tokens. A match has at least
        `min_length` tokens or covers a whole query, and is not contained in a longer match of the
        same query.
        """
        query_ids = expand_counts(counts + 1)[0]
        required_lengths = np.minimum(counts, min_length)[query_ids]
        start, low, high = self._ranges(queries, required_lengths)

        # Identical windows in a query have the same range, and share one result slot per occurrence.
        keys = query_ids[start] * len(self.tokens) + low
        _, first_indices, window_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        range_sizes = (high - low)[first_indices]
        range_ids, range_offsets = expand_counts(range_sizes)
        slot_offsets = counts_to_offsets(range_sizes)[window_ids] - low
        extensions = self._extensions(
            queries,
            start,
            required_lengths[start],
            low,
            high,
            slot_offsets,
            len(range_ids),
        )

        query_starts = start[first_indices][range_ids]
        positions = self.positions[low[first_indices][range_ids] + range_offsets]
        order = np.lexsort((positions, query_ids[query_starts]))
        query_starts = query_starts[order]
        positions = positions[order]
        query_ids = query_ids[query_starts]
        lengths = required_lengths[query_starts] + extensions[order]
        is_maximal = is_run_start(query_ids, positions + lengths)
        return query_ids[is_maximal], positions[is_maximal], lengths[is_maximal]

    def _ranges(
        self, queries: np.ndarray, required_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return query suffixes that match for the required length, with their suffix array ranges."""
        bounds = counts_to_offsets(
            np.bincount(self.tokens, minlength=queries.max(initial=0) + 1)[1:]
        )
        low, high = bounds[queries - 1], bounds[queries]
        active, depth = np.flatnonzero(low < high), 1
        while len(active := active[required_lengths[active] > depth]):
            low[active], high[active] = self._narrow(
                low[active],
                high[active],
                np.full(len(active), depth),
                queries[active + depth],
            )
            active = active[low[active] < high[active]]
            depth += 1
        start = np.flatnonzero(low < high)
        return start, low[start], high[start]

    def _extensions(
        self,
        queries: np.ndarray,
        start: np.ndarray,
        depth: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        slot_offsets: np.ndarray,
        n_slots: int,
    ) -> np.ndarray:
        """Count the additional matching tokens for each result slot by narrowing the ranges."""
        deltas = np.zeros(n_slots + 1, np.int64)
        while len(start):
            low, high = self._narrow(low, high, depth, queries[start + depth])
            state = np.stack([start, depth + 1, low, high, slot_offsets])
            start, depth, low, high, slot_offsets = state[:, low < high]
            deltas[np.unique(low + slot_offsets)] += 1
            deltas[np.unique(high + slot_offsets)] -= 1
        return np.cumsum(deltas[:-1])

    def _narrow(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to the suffixes with `token` after a common prefix of `depth` tokens."""
        low = self._lower_bound(low, high, depth, np.maximum(token, 1))
        return low, self._lower_bound(low, high, depth, token + 1)

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, token: np.ndarray
    ) -> np.ndarray:
        low, high, active = low.copy(), high.copy(), np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            is_less = (
                self.tokens[self.positions[middle] + depth[active]] < token[active]
            )
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low
