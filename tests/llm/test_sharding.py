import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from furrow.llm import jobs
from furrow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "doc_id long, x double, y double, source string, size long"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def group_by_shard(rows):
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def build_reference_kd_tree(points, depth, ranges):
    """Build a k-d tree by sorting (id, x, y, source, size) points and return each leaf's IDs."""
    if depth == 0:
        return [{point[0] for point in points}]
    axis = max(
        ranges,
        key=lambda a: (max(p[a] for p in points) - min(p[a] for p in points))
        / ranges[a],
    )
    points = sorted(points, key=lambda point: point[axis])
    sizes = [point[4] for point in points]
    split_index = min(
        range(len(points)), key=lambda i: abs(sum(sizes[:i]) - sum(sizes[i:]))
    )
    return build_reference_kd_tree(
        points[:split_index], depth - 1, ranges
    ) + build_reference_kd_tree(points[split_index:], depth - 1, ranges)


def test_matches_reference_kd_tree(spark):
    rng = random.Random(0)
    points = [
        (n, rng.random(), rng.random() ** 3, "a", rng.randint(10**5, 10**6))
        for n in range(300)
    ]
    ranges = {a: max(p[a] for p in points) - min(p[a] for p in points) for a in (1, 2)}
    shards = group_by_shard(
        assign_shards(table(spark, points), ["x", "y"], "size", shards=8).collect()
    )
    assert [
        {row.doc_id for row in shards[n]} for n in range(8)
    ] == build_reference_kd_tree(points, 3, ranges)


def test_splits_hot_key_and_derives_shard_count_from_target_size(spark, tmp_path):
    rows = [
        (n, n % 7 / 7, None, f"s{n % 11}", 10) if n % 3 else (n, 0.5, None, "hot", 10)
        for n in range(3000)
    ]
    sharded_df = assign_shards(
        table(spark, rows), ["source", "x", "y"], "size", 6500, group="source"
    )
    row_counts = [len(shard) for shard in group_by_shard(sharded_df.collect()).values()]
    assert row_counts == pytest.approx([600] * 5, rel=0.05)
    write_shards(sharded_df, f"{tmp_path}/out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select(sharded_df.columns), sharded_df
    )


def test_edge_case_rows_and_empty_table(spark):
    values = [None, math.nan, math.inf, -1.7e308, 1.7e308, 0.0]
    rows = [
        (n % 4 or None, x, 1.0, None, size)
        for n, x in enumerate(values)
        for size in (None, -1, 5, 5)
    ]
    edge_case_df = with_conflicting_columns(
        table(spark, rows), "node", "point", "tie", "Shard", "weight"
    )
    sharded_rows = assign_shards(
        edge_case_df, ["x", "y", "source"], "size", shards=3
    ).collect()
    assert len(sharded_rows) == len(rows) and set(group_by_shard(sharded_rows)) == {
        0,
        1,
        2,
    }
    assert {(row.node, row.point, row.tie, row.weight) for row in sharded_rows} == {
        ("mine",) * 4
    }
    assert assign_shards(table(spark, []), ["x"], "size", shards=4).collect() == []


def test_job_balances_shards_without_python_udfs(spark, medium_data):
    result_df = jobs.balanced_shards(spark, medium_data)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    rows = result_df.collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in jobs.read_table(spark, medium_data, "documents").collect()
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(d, len(t) + 1, zlib.crc32(t)) for d, t in texts.items()],
    )
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    assert sizes == pytest.approx([sum(sizes) / 16] * 16, rel=0.1)
    shards_per_text = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in rows}
    )
    assert max(shards_per_text.values()) == 1
