"""Test the generic operators against brute force. Low limits trigger their skew-handling paths."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from furrow.operators.columns import MissingColumns, create_literal_df, locate_columns
from furrow.operators.fuzzy import find_nearest_names
from furrow.operators.joins import salted_join, broadcast_if_small, lookup_join
from furrow.operators.keys import audit_keys, average_by_key, get_first_rows
from furrow.operators.ordered import OrderedGroups, compute_median_and_mad
from furrow.operators.sampling import stratified_sample
from furrow.operators.similarity import find_similar_sets
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_locate_columns_prefers_first_alias_and_leftmost_duplicate():
    indices = locate_columns(
        ["year", "Year", "Year"], {"year_raw": ["Year", "year"]}, "input"
    )
    assert indices == {"year_raw": 1}


def test_locate_columns_reports_all_missing_columns():
    with pytest.raises(MissingColumns, match="input lacks .*state_raw.*State.*units"):
        locate_columns(["STATE"], {"state_raw": ["State"], "units": []}, "input")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("tile_rows", [1, 7, 40, 999])
def test_salted_join_matches_plain_join(spark, how, tile_rows):
    rng = random.Random(2)

    def make_skewed_df(value_col, unmatched_key):
        keys = (
            ["hot"] * 60
            + [unmatched_key] * 9
            + [None] * 9
            + rng.choices("abcdefgh", k=20)
        )
        rows = [(key, rng.choice([1, 1, 1, None, rng.randrange(50)])) for key in keys]
        return create_literal_df(spark, rows, f"key STRING, {value_col} INT")

    left = make_skewed_df("l", "only left")
    right = make_skewed_df("r", "only right")
    joined = salted_join(left, right, ["key"], how, tile_rows)
    assert joined.columns == ["key", "l", "r"]
    assert_same_rows(joined, left.join(right, "key", how))


@pytest.mark.parametrize("sizes", [(2000, 2000), (50_000, 1), (1, 50_000)])
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, sizes):
    left, right = (spark.range(size).selectExpr("int(id < 0) AS key") for size in sizes)
    joined = salted_join(left, right, ["key"], "left")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sizes[0] * sizes[1]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_table_over_size_limit_is_not_broadcast(spark):
    large_df = spark.range(10**9)
    small_df = spark.range(3)
    assert "BroadcastHashJoin" in get_physical_plan(
        large_df.join(broadcast_if_small(small_df, 3), "id")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        large_df.join(broadcast_if_small(small_df, 2), "id")
    )
    wide_df = broadcast_if_small(
        small_df.selectExpr("*", "sequence(1, 1000)"), max_bytes=10_000
    )
    assert "BroadcastHashJoin" not in get_physical_plan(large_df.join(wide_df, "id"))


def test_lookup_join_to_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    df = session.range(0, 50_000, 1, 8).selectExpr(
        "IF(id % 100 = 0, id, 0) AS key", "id"
    )
    joined = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined.collect()) == 50_000 and "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_ordered_groups_match_window_functions(spark, max_rows):
    rng = random.Random(3)
    groups = rng.choices("hhhhhhwwwabcdefgijklmnop", k=200)
    rows = [(group, time, rng.randrange(10)) for time, group in enumerate(groups)]
    df = create_literal_df(spark, rows, "g STRING, t INT, v INT")
    # This filter removes every row from some slices.
    predicate = "v > 1 AND t NOT BETWEEN 40 AND 160"

    ordered = OrderedGroups.of(df, ["g"], ["t"], max_rows)
    assert ordered.sliced == (max_rows == 10)
    actual = (
        ordered.lag("before", "v").where(predicate).running_sum("total", F.col("v"))
    )
    actual = actual.row_number("place").lead("after", "v").rows()

    window = Window.partitionBy("g").orderBy("t")
    expected = df.withColumn("before", F.lag("v").over(window)).where(predicate)
    functions = {"total": F.sum("v"), "place": F.row_number(), "after": F.lead("v")}
    expected = expected.withColumns(
        {name: f.over(window) for name, f in functions.items()}
    )
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("max_rows", [4, 1000])
def test_median_and_mad_are_exact(spark, max_rows):
    rng = random.Random(4)
    groups = {
        n: [rng.choice([1.0, rng.gauss(0, 9)]) for _ in range(n)] for n in range(1, 14)
    }
    groups |= {100: [rng.random() for _ in range(100)], 101: [2.0] * 5 + [7.0] * 5}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    assert_same_rows(
        compute_median_and_mad(
            create_literal_df(spark, rows, "g INT, v DOUBLE"), ["g"], "v", max_rows
        ),
        [
            (
                group,
                len(values),
                median(values),
                median(abs(v - median(values)) for v in values),
            )
            for group, values in groups.items()
        ],
    )


def test_salting_and_slicing_are_deterministic_after_shuffle_output_loss(spark):
    df = spark.range(600).repartition(5).selectExpr("int(id % 50 = 0) AS key", "id")
    salted = salted_join(df, df.toDF("key", "other"), ["key"], tile_rows=64)
    sliced = (
        OrderedGroups.of(df, ["key"], ["id"], max_rows=20).row_number("place").rows()
    )
    for result in salted, sliced:
        checksums = result.groupBy(F.spark_partition_id()).agg(
            F.sum(F.hash(*result.columns))
        )
        expected = checksums.collect()
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(checksums.collect(), expected)


def test_audit_keys_treats_null_keys_as_equal(spark):
    rows = [(1, None, "x"), (1, None, "y"), (1, 2, "z")]
    df = create_literal_df(spark, rows, "a INT, b INT, c STRING")
    assert collect_rows(audit_keys(df, ["a", "b"])) == [(3, 3, 0, 2, 1)]


def test_average_by_key_drops_string_columns_and_is_idempotent(spark):
    rows = [(1, 2.0, "x"), (1, None, "y"), (1, 4.0, "z"), (2, None, "x")]
    averaged = average_by_key(
        create_literal_df(spark, rows, "k INT, v DOUBLE, note STRING"), ["k"]
    )
    assert_same_rows(averaged, [(1, 3.0), (2, None)])
    assert_same_rows(average_by_key(averaged, ["k"]), averaged)


def test_get_first_rows_sorts_nulls_last_and_keeps_duplicates(spark):
    df = create_literal_df(
        spark, [(2, 0), (1, None), (1, 5), (None, 0), (1, 5)], "a INT, b INT"
    )
    assert collect_rows(get_first_rows(df, 4)) == [
        (1, 1, 5),
        (2, 1, 5),
        (3, 1, None),
        (4, 2, 0),
    ]


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark):
    df = spark.range(8002).selectExpr("id DIV 20 AS g", "string(id % 20) AS member")
    sample = stratified_sample(df, ["g"], "member", 5).toPandas()
    weights = sample.groupby("g").weight.agg(["size", "sum"])
    assert weights.values.tolist() == [[5, 20]] * 400 + [[2, 2]]
    assert sample.member.value_counts().between(70, 130).sum() == 20
    repartitioned_sample = stratified_sample(df.repartition(3), ["g"], "member", 5)
    assert_same_rows(repartitioned_sample, sample.itertuples(index=False))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_names_per_key", [0, 5, 200])
def test_find_nearest_names_matches_brute_force(spark, max_names_per_key):
    rng = random.Random(5)
    alphabet = "abAé \N{EAR OF MAIZE}"
    names = {"".join(rng.choices(alphabet, k=rng.randint(0, 18))) for _ in range(80)}
    names |= {f"District no. {rng.randrange(10**5)}" for _ in range(20)}

    def misspell(text):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            inserted = rng.choice(["", rng.choice(alphabet)])
            n_deleted = rng.randint(0, 1)
            text = text[:pos] + inserted + text[pos + n_deleted :]
        return text

    labels = {misspell(name) for name in sorted(names) for _ in range(8)}
    nearest = {
        label: min((edit_distance(label, name), name) for name in names)
        for label in labels
    }
    assert_same_rows(
        find_nearest_names(
            create_literal_df(spark, zip(labels), "label STRING"),
            create_literal_df(spark, zip(names), "name STRING"),
            max_names_per_key,
        ),
        [
            (label, name, distance)
            for label, (distance, name) in nearest.items()
            if distance <= 2
        ],
    )


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3), Fraction(1)])
def test_find_similar_sets_matches_brute_force(spark, threshold):
    rng, sets = random.Random(6), defaultdict(set)
    for size in [1, 2, 3, 5, 8, 11, 13, 16, 20, 24, 30, 45, 55, 70]:
        base = rng.sample(range(90), size)
        for variant in range(8):
            subset = rng.sample(base, size - rng.randint(0, size // 3))
            sets[f"{size}-{variant}"] = {
                *subset,
                *rng.sample(range(90), rng.randint(0, 1)),
            }
    sets |= {f"copy-{i}": sets["8-0"] for i in range(70)}
    rows = [
        (owner, item) for owner, items in sets.items() for item in [*items, min(items)]
    ]
    assert_same_rows(
        find_similar_sets(
            create_literal_df(spark, rows, "owner STRING, item INT"), threshold
        ),
        [
            (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            for a, b in combinations(sorted(sets), 2)
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ],
    )
