import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from furrow.llm import jobs
from furrow.llm.decontamination import (
    longest_matches,
    mark_matches,
    remove_contaminated,
)
from furrow.llm.suffix_array import SuffixArray, insert_separators
from furrow.llm.words import Words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, get_physical_plan


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(2)


def brute_force_contamination(rows, items):
    """Yield (doc_id, word count, matched word count, item IDs) per row using an n-gram index."""
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = words_of(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(map(str, matched_ids))


@given(st.lists(st.text(), max_size=5))
def test_tokenization_matches_reference_regex(texts):
    words = Words([text.encode() for text in texts])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.lists(st.integers(1, 3), max_size=9), max_size=4),
)
def test_suffix_array_finds_exactly_the_maximal_matches(text, queries):
    expected = []
    for query_id, query in enumerate(queries):
        substrings = {
            tuple(query[a:b]) for b in range(len(query) + 1) for a in range(b)
        }
        spans = [
            (a, b)
            for b in range(len(text) + 1)
            for a in range(b - min(3, len(query)) + 1)
            if tuple(text[a:b]) in substrings
        ]
        nested_spans = {
            (a, b)
            for a, b in spans
            for c, d in spans
            if c <= a and b <= d and d - c > b - a
        }
        expected += [
            (query_id, a, b - a) for a, b in spans if (a, b) not in nested_spans
        ]
    query_lengths = np.array([len(query) for query in queries], int)
    tokens = insert_separators(np.array(sum(queries, []), int), query_lengths)
    actual = SuffixArray(np.array([*text, 0])).maximal_matches(tokens, query_lengths, 3)
    assert sorted(zip(*actual)) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [2**24, 600])
def test_matches_brute_force_on_edge_cases(spark, block_bytes):
    long_text = prose(1, 40)
    items = [
        (1, long_text),
        (1, long_text),
        (2, "Zero byte"),
        (3, None),
        (4, "--"),
        (None, prose(907, 12)),
    ]
    items += [(10, prose(1, 15)), (11, "la " * 30)]
    rows = [
        *make_edge_case_rows(),
        (1, f"before {long_text.replace('k', 'K').replace(' ', ', ')} after"),
        (2, prose(1, 9)),
        (3, " ".join(long_text.split()[9:18])),
        (4, "la " * 500),
        (5, f"{prose(1, 10)} and {prose(1, 12)}"),
    ]
    marked_df = mark_matches(
        documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            sorted({str(match.item_id) for match in row.matches}),
        )
        for row in marked_df.collect()
    ]
    assert_same_rows(actual, list(brute_force_contamination(rows, items)))


def test_finds_longest_match_across_shards(spark):
    rows = [
        (1, prose(1, 12)),
        (3, "a b " + prose(1, 25)),
        (2, "a " + prose(1, 25)),
        (4, "b"),
    ]
    marked_df = mark_matches(
        documents(spark, rows), benchmark(spark, [(7, prose(1, 40)), (8, "c")])
    )
    assert_same_rows(longest_matches(marked_df), [(7, 25, 2, 1, 3)])


def test_remove_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, "so " + prose(1, 10)), (2, prose(2, 50)), (3, None)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "matches", "found", "doc", "n_hit"
    )
    clean_df = remove_contaminated(docs_df, benchmark(spark, [(1, prose(1, 20))]))
    assert clean_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        clean_df
    )
    assert_same_rows(clean_df, [(*row, *["mine"] * 6) for row in rows[1:]])


def test_empty_tables(spark):
    assert mark_matches(documents(spark, []), benchmark(spark, [(1, "a")])).count() == 0
    assert (
        remove_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, medium_data):
    rows = (
        jobs.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = jobs.read_table(spark, medium_data, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, medium_data), expected)
