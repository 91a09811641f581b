import random

import pytest
from pyspark.sql import functions as F

from furrow.llm import fingerprints
from furrow.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import get_physical_plan


def lines(numbers):
    return "\n".join(f"paragraph {number} 😀" for number in numbers)


def make_version_pairs_df(spark, pairs):
    return spark.createDataFrame(pairs, "old string, new string").coalesce(3)


def parts(text):
    chunk_size = fingerprints.MAX_PARAGRAPH_CHARS
    return {
        line[start : start + chunk_size]
        for line in (text or "").splitlines()
        for start in range(0, len(line), chunk_size)
    }


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        (lines(rng.sample(range(2 * n), n)), lines(rng.sample(range(2 * n), n)))
        for n in range(80)
    ]
    pairs += [
        (None, None),
        (None, ""),
        ("a", None),
        ("a\r\na\n\nb", "b\na"),
        ("a", "b"),
        ("a", "b"),
    ]
    pairs += [
        (prose(1, 2000), prose(1, 1500)),
        (lines(range(5000)), lines(range(2500, 7500))),
    ]
    pairs_df = with_conflicting_columns(
        make_version_pairs_df(spark, pairs), "change", "likeness"
    )
    result = compare_versions(pairs_df, "old", "new")
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Arrow", "Exchange")
    )

    chunk_rows = [
        (chunk,)
        for chunk in set().union(*[parts(text) for pair in pairs for text in pair])
    ]
    digest_by_chunk = dict(
        spark.createDataFrame(chunk_rows, "part string")
        .select("part", F.xxhash64("part"))
        .collect()
    )
    result = result.collect()
    assert len(result) == len(pairs)
    for row in result:
        old, new = parts(row.old), parts(row.new)
        assert row.removed == sorted(digest_by_chunk[chunk] for chunk in old - new)
        assert row.added == sorted(digest_by_chunk[chunk] for chunk in new - old)
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert row.change == "mine"
    assert {16, 64, 4096} <= {row.cells_needed for row in result}


def test_stored_fingerprints_decode_small_diff_in_long_text(spark):
    pairs = [
        (lines(range(3000)), lines(range(shift, 3000 + shift))) for shift in (0, 3, 200)
    ]
    fingerprint_pairs = make_version_pairs_df(spark, pairs).select(
        *[fingerprint(paragraph_digests(column)) for column in ("old", "new")]
    )
    fingerprint_pairs = fingerprint_pairs.collect()
    assert (
        fingerprint_pairs[0][0] == fingerprint_pairs[0][1]
        and len(fingerprint_pairs[0][0]) < 2200
    )

    diff_col = compare_fingerprints(F.col("old"), F.col("new"))
    no_diff, small_diff, large_diff, size_mismatch = [
        row[0]
        for row in make_version_pairs_df(spark, [*fingerprint_pairs, ("16", "64")])
        .select(diff_col)
        .collect()
    ]
    assert (no_diff.likeness, small_diff.likeness, large_diff, size_mismatch) == (
        1,
        2997 / 3003,
        None,
        None,
    )


def test_empty_table(spark):
    assert (
        compare_versions(make_version_pairs_df(spark, []), "old", "new").collect() == []
    )
