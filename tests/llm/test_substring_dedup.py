import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm import jobs, suffix_buckets
from furrow.llm.multikey import sort_ranks
from furrow.llm.substring_dedup import mark_repeats, remove_repeats
from furrow.llm.suffix_runs import Passage, Runs, Window
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_substring_dedup(rows, size):
    """Yield (doc_id, removed spans, retained bytes) for each row by indexing every byte window."""
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - size + 1):
            first_seen.setdefault(data[offset : offset + size], sort_key)
    for doc_id, sort_key, data in docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - size + 1):
            if first_seen[data[offset : offset + size]] < sort_key:
                removal_mask[offset : offset + size] = b"\1" * size
        boundaries = np.flatnonzero(np.diff([0, *removal_mask, 0])).tolist()
        spans = [
            (start, end - start)
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, spans, bytes(
            itertools.compress(data, [not is_removed for is_removed in removal_mask])
        )


def assert_matches_brute_force(spark, rows, size=50, **settings):
    marked_rows = mark_repeats(documents(spark, rows), size, **settings).collect()
    actual = [
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in marked_rows
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, size)))


def make_overlapping_docs(num_docs):
    """Yield documents with random excerpts of one source; every third uses the same fixed passage."""
    rng, source = random.Random(1), prose(0, 300)
    for i in range(num_docs):
        start = rng.randrange(len(source))
        excerpt = (
            source[:200] if i % 3 == 0 else source[start : start + rng.randint(30, 120)]
        )
        yield i * 7 % num_docs, prose(i + 1, rng.randint(0, 12)) + excerpt + prose(
            -i - 1, 5
        )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11), max_size=40
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(rows):
    ranks = sort_ranks(np.array(rows, np.uint8).reshape(-1, 11))
    assert ranks.tolist() == [sorted(rows).index(row) for row in rows]


@given(st.binary(min_size=9, max_size=200), st.integers(1, 9))
def test_packed_runs_contain_each_window_exactly_once(data, size):
    runs = Runs.of(
        [Passage(-3, 0, 0, data), Passage(2**63 - 1, 5, 0, data)], Window(size)
    )
    runs = Runs.unpack(runs.window, len(runs), *runs.pack())
    run_indices, offsets = runs.suffixes()
    actual = zip(
        runs.doc[run_indices],
        runs.anchor[run_indices] - offsets,
        map(bytes, runs.windows(run_indices, offsets)),
    )
    starts = range(len(data) - size + 1)
    assert sorted(actual) == [
        (doc_id, start, data[start : start + size])
        for doc_id in (-3, 2**63 - 1)
        for start in starts
    ]


def test_skewed_passage_is_distributed_across_buckets_with_few_run_splits():
    passage = prose(1, 20).encode()
    runs = Runs.of(
        [Passage(doc_id, 0, 0, passage) for doc_id in range(4000)], Window(50)
    )
    run_indices, offsets = (values[::31] for values in runs.suffixes())
    sample = suffix_buckets.to_sample_batch(runs[run_indices], offsets).sort_by("key")
    splitters = suffix_buckets.select_splitters(sample, runs.window)
    (partitioned_batch,) = suffix_buckets.partition_runs(
        [runs], suffix_buckets.Splitters.of(splitters, runs.window), 10**6
    )
    assert len(runs) <= sum(partitioned_batch["count"].to_pylist()) < 1.1 * len(runs)
    assert max(partitioned_batch["count"].to_pylist()) <= 300


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_bytes": 500}, {"bucket_bytes": 4000, "max_buckets": 4}]
)
def test_matches_brute_force_across_bucket_settings(spark, settings):
    assert_matches_brute_force(spark, list(make_overlapping_docs(150)), **settings)


def test_repetitive_texts_with_custom_window_size(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("a\0", [9, 1], k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, size=17, bucket_bytes=200)


def test_edge_case_rows(spark):
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_rows(),
            (950, prose(905, 40_000)[100:]),
            (951, prose(908, 20)),
        ],
    )


def test_empty_table_and_texts_shorter_than_window(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    assert_matches_brute_force(spark, [(1, "short"), (2, "short"), (3, None)])


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = prose(1, 30)
    rows = [
        (1, passage + "é"),
        (2, "new " + passage + "è!"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "doc", "variant", "spans", "cut", "kept"
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    expected = [rows[0], (2, "new !"), *rows[3:]]
    assert_same_rows(result_df, [(*row, *["mine"] * 7) for row in expected])


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    rows = (
        jobs.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(retained) + removed_length,
            removed_length,
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in brute_force_substring_dedup(rows, 50)
        for removed_length in [sum(length for _, length in spans)]
    ]
    assert_same_rows(jobs.repeated_passages(spark, small_data), expected)
