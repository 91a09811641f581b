"""Executor-side steps of the distributed suffix sort: select splitters, partition, sort buckets."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from furrow.llm.arrays import group_minimum, batch_by_size, release_memory, is_run_start
from furrow.llm.multikey import sort_ranks
from furrow.llm.suffix_runs import Passage, Runs, Window, as_strings, split_key

SAMPLE_SCHEMA = "key binary, contents binary, doc long"
SHUFFLE_BLOCK_SCHEMA = "bucket long, count long, numbers binary, text binary"
SPAN_SCHEMA = "doc long, variant long, start int, length int, boundary binary"

SAMPLES_PER_BUCKET = 128
# A key prefix (lead) sampled at least this often is likely to span a bucket boundary.
_FREQUENT_IN_SAMPLE = 4
_PASSAGE_BYTES = 2**16
_SUFFIXES_PER_SORT = 2**17


class Splitters(NamedTuple):
    """Range partition boundaries: `keys` is a byte matrix of the buckets' sorted lower bounds.

    Each splitter has a reference run: the `contents` of the most frequent sampled run with the same
    key prefix, and the first `doc` known to contain it. A copy in a later document is a full
    duplicate, so it is never split, no matter how many splitters a frequent passage has.
    """

    keys: np.ndarray
    contents: np.ndarray
    doc: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: Window) -> Self:
        """Build splitters from the output of `select_splitters`."""
        keys, contents, doc_ids = table.sort_by("key").to_pydict().values()
        matrix = np.frombuffer(b"".join(keys), np.uint8)
        width = len(keys[0]) if keys else window.size
        return cls(
            matrix.reshape(-1, width),
            np.array(contents, bytes),
            np.array(doc_ids, np.int64),
        )

    def around(self, bucket: int) -> Self:
        """Return the splitters that bound `bucket`."""
        return type(self)(*[values[max(bucket - 1, 0) : bucket + 1] for values in self])

    def vouches(
        self, index: np.ndarray | int, contents: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each run is a later duplicate of the reference run at `index`."""
        return (as_strings(contents) == self.contents[index]) & (
            doc_ids > self.doc[index]
        )


def read_texts(batches: Iterable[pa.RecordBatch], window: Window) -> Iterator[Runs]:
    """Yield batches of suffix runs from (doc, variant, start, data) rows."""
    for passages in batch_by_size(
        _split_passages(batches, window), _PASSAGE_BYTES, lambda p: len(p.data)
    ):
        yield Runs.of(passages, window)


def read_parcels(batches: Iterable[pa.RecordBatch], window: Window) -> Iterator[Runs]:
    """Deserialise `SHUFFLE_BLOCK_SCHEMA` rows into batches of suffix runs."""
    blocks = (
        Runs.unpack(window, *[cell.as_py() for cell in cells])
        for batch in batches
        for cells in zip(batch["count"], batch["numbers"], batch["text"])
    )
    batch_size = max(1, _PASSAGE_BYTES // window.size)
    slices = (
        runs[i : i + batch_size]
        for runs in blocks
        for i in range(0, len(runs), batch_size)
    )
    return map(Runs.join, batch_by_size(slices, batch_size))


def _split_passages(
    batches: Iterable[pa.RecordBatch], window: Window
) -> Iterator[Passage]:
    """Split texts into bounded-size chunks that overlap so that each window is in exactly one."""
    for batch in batches:
        metadata = [batch[name].to_pylist() for name in ("doc", "variant", "start")]
        for doc_id, variant, start, cell in zip(*metadata, batch["data"]):
            data = cell.as_py()
            for offset in range(0, len(data) - window.size + 1, _PASSAGE_BYTES):
                chunk = data[offset : offset + _PASSAGE_BYTES + window.size - 1]
                yield Passage(doc_id, variant, start + offset, chunk)


def to_sample_batch(runs: Runs, offsets: np.ndarray) -> pa.RecordBatch:
    """Build a `SAMPLE_SCHEMA` batch with one suffix from each run."""
    keys = replace(runs, low=offsets, high=offsets).keys()
    columns = [[row.tobytes() for row in matrix] for matrix in (keys, runs.contents())]
    return pa.record_batch([*columns, runs.doc], ["key", "contents", "doc"])


def select_splitters(samples: pa.RecordBatch, window: Window) -> pa.RecordBatch:
    """Select bucket start keys and their reference runs from sorted `SAMPLE_SCHEMA` rows.

    Runs whose key prefix spans a bucket boundary may be split into shorter runs, which take more
    space. Frequent prefixes are therefore weighted higher and get more buckets.
    """
    keys, contents, doc_ids = samples.to_pydict().values()
    prefix_ids = (
        np.cumsum(is_run_start(np.array([key[: window.lead] for key in keys]))) - 1
    )
    weights = np.where(
        np.bincount(prefix_ids)[prefix_ids] >= _FREQUENT_IN_SAMPLE,
        1 + window.reach // 2,
        1,
    )
    splitter_keys = [
        keys[i]
        for i in np.flatnonzero(is_run_start(np.cumsum(weights) // SAMPLES_PER_BUCKET))
    ]

    most_common_by_prefix = {
        run[: window.lead]: run for run, _ in reversed(Counter(contents).most_common())
    }
    first_doc_by_run = dict(sorted(zip(contents, doc_ids), reverse=True))
    reference_runs = [
        most_common_by_prefix[key[: window.lead]] for key in splitter_keys
    ]
    return pa.record_batch(
        [
            splitter_keys,
            reference_runs,
            [first_doc_by_run[run] for run in reference_runs],
        ],
        samples.schema,
    )


def assign_sweeps(runs: Runs, n_passes: int) -> np.ndarray:
    """Assign each run to a sort pass by hashing its key prefix, so equal windows share a pass."""
    weights = np.random.default_rng(0).integers(2**48, size=runs.window.lead)
    return (runs.leads() @ weights >> 16) % n_passes


def partition_runs(
    run_batches: Iterable[Runs], splitters: Splitters, buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition runs by the splitters and return `SHUFFLE_BLOCK_SCHEMA` batches."""
    return to_shuffle_blocks(
        (part for runs in run_batches for part in _assign_buckets(runs, splitters)),
        buffer_size,
    )


def to_shuffle_blocks(
    bucketed_runs: Iterable[tuple[Runs, np.ndarray]], buffer_size: int
) -> Iterator[pa.RecordBatch]:
    """Buffer about `buffer_size` runs at a time, and flush them as one shuffle block per bucket."""
    non_empty = (part for part in bucketed_runs if len(part[0]))
    for buffer in batch_by_size(non_empty, buffer_size, lambda part: len(part[0])):
        runs = Runs.join([runs for runs, _ in buffer])
        buckets = np.concatenate([buckets for _, buckets in buffer])
        buffer.clear()
        release_memory()
        order = np.argsort(buckets, kind="stable")
        indices_by_bucket = np.split(
            order, np.flatnonzero(is_run_start(buckets[order]))[1:]
        )
        blocks = [
            (int(buckets[indices[0]]), len(indices), *runs[indices].pack())
            for indices in indices_by_bucket
        ]
        del runs
        yield pa.record_batch(
            list(zip(*blocks)), ["bucket", "count", "numbers", "text"]
        )


def _assign_buckets(
    runs: Runs, splitters: Splitters
) -> Iterator[tuple[Runs, np.ndarray]]:
    """Yield runs with their buckets, using only the key prefix unless a splitter shares it."""
    keys = as_strings(splitters.keys)
    prefixes = as_strings(runs.leads())
    buckets = np.searchsorted(keys, prefixes)
    tied = buckets < len(keys)
    tied[tied] = (
        as_strings(splitters.keys[buckets[tied], : runs.window.lead]) == prefixes[tied]
    )
    yield runs[~tied], buckets[~tied]
    if tied.any():
        runs = runs[tied]
        buckets = np.searchsorted(keys, as_strings(runs.keys()), "right")
        contents = runs.contents()
        is_duplicate = splitters.vouches(np.maximum(buckets - 1, 0), contents, runs.doc)
        is_duplicate |= splitters.vouches(
            np.minimum(buckets, len(keys) - 1), contents, runs.doc
        )
        yield runs[is_duplicate], buckets[is_duplicate]
        yield _cut_at_splitters(runs[~is_duplicate], keys)


def _cut_at_splitters(runs: Runs, keys: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Find the bucket of each suffix, and split runs only where the bucket changes."""
    run_indices, offsets = runs.suffixes()
    suffixes = replace(runs[run_indices], low=offsets, high=offsets)
    buckets = np.searchsorted(keys, as_strings(suffixes.keys()), "right")
    is_first = is_run_start(run_indices, buckets)
    return (
        replace(suffixes[is_first], high=offsets[np.roll(is_first, -1)]),
        buckets[is_first],
    )


def repeated_spans(runs: Runs, splitters: Splitters) -> pa.Table:
    """Return the spans of windows that also occur in an earlier document in the same bucket.

    `splitters` are the bucket's own bounds. Only their windows can also occur in other buckets, so
    the bucket's earliest document containing each is returned too, with the window as `boundary`.
    """
    release_memory()
    low, high = _repeated_offsets(runs, splitters)
    has_repeats = low <= high
    tables = [_span_table(runs[has_repeats], low[has_repeats], high[has_repeats], None)]
    for splitter in splitters.keys:
        prefix, offset, window = split_key(splitter, runs.window)
        same_prefix = as_strings(runs.leads()) == as_strings(prefix[None])
        matches = np.flatnonzero(
            same_prefix & (runs.low <= offset) & (offset <= runs.high)
        )
        matches = runs[matches[(runs.windows(matches, offset) == window).all(axis=1)]]
        if len(matches):
            earliest = matches[matches.doc == matches.doc.min()]
            offsets = np.full(len(earliest), offset)
            tables.append(_span_table(earliest, offsets, offsets, window.tobytes()))
    return pa.concat_tables(tables)


def _repeated_offsets(
    runs: Runs, splitters: Splitters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max offset of each run's repeated windows, or an empty range if none.

    Whole runs are sorted first, which resolves exact duplicates and runs with a unique key prefix.
    Only the remaining runs need a suffix-level sort.
    """
    contents = runs.contents()
    ranks = sort_ranks(contents)
    is_duplicate = runs.doc > group_minimum(ranks, runs.doc)
    index_by_rank = np.full(len(runs), -1)
    index_by_rank[ranks[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    for splitter_index in range(len(splitters.keys)):
        is_duplicate |= splitters.vouches(splitter_index, contents, runs.doc)
    del contents

    distinct = index_by_rank[index_by_rank >= 0]
    prefix_ids = np.cumsum(is_run_start(as_strings(runs.leads()[distinct]))) - 1
    shares_prefix = np.bincount(prefix_ids)[prefix_ids] > 1
    candidates = distinct[shares_prefix]
    prefix_ids = np.cumsum(is_run_start(prefix_ids[shares_prefix])) - 1

    low = np.full(len(runs), runs.window.size)
    high = np.full(len(runs), -1)
    runs_per_sort = max(1, _SUFFIXES_PER_SORT // (runs.window.reach + 1))
    batch_bounds = [
        *np.unique(np.searchsorted(prefix_ids, prefix_ids[::runs_per_sort])),
        len(prefix_ids),
    ]
    for start, end in zip(batch_bounds, batch_bounds[1:]):
        batch = runs[candidates[start:end]]
        run_indices, offsets = batch.suffixes()
        group_ids = (prefix_ids[start:end] - prefix_ids[start])[run_indices] * (
            runs.window.reach + 1
        ) + offsets
        doc_ids = batch.doc[run_indices]
        is_repeated = doc_ids > group_minimum(
            sort_ranks(batch.windows(run_indices, offsets), group_ids), doc_ids
        )
        repeated_ranks = ranks[candidates[start:end]][run_indices[is_repeated]]
        np.minimum.at(low, repeated_ranks, offsets[is_repeated])
        np.maximum.at(high, repeated_ranks, offsets[is_repeated])
    return np.where(is_duplicate, runs.low, low[ranks]), np.where(
        is_duplicate, runs.high, high[ranks]
    )


def _span_table(
    runs: Runs, low: np.ndarray, high: np.ndarray, boundary: bytes | None
) -> pa.Table:
    """Build one span per run. Its windows all overlap at the key prefix, so they leave no gaps."""
    return pa.table(
        {
            "doc": runs.doc,
            "variant": runs.variant,
            "start": (runs.anchor - high).astype(np.int32),
            "length": (high - low + runs.window.size).astype(np.int32),
            "boundary": pa.repeat(pa.scalar(boundary, pa.binary()), len(runs)),
        }
    )
