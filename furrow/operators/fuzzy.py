"""Fuzzy name matching: exact nearest-neighbour search within edit distance 2, using equi-joins."""

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.joins import salted_join, broadcast_if_small, find_hot_keys
from furrow.operators.keys import union_by_name
from furrow.workspace import materialize

MAX_EDITS = 2
PIECES = 6
# Comparing a label with more names than this costs more than another round of blocking.
MAX_NAMES_PER_KEY = 200


class _EditHypothesis(NamedTuple):
    """A candidate pair of edited segments in a name, and the length change of each."""

    first: int
    second: int
    early: int = 0
    late: int = 0


_UNSHIFTED_HYPOTHESES = [
    _EditHypothesis(*segments) for segments in combinations(range(PIECES), 2)
]
_EDIT_HYPOTHESES = [
    _EditHypothesis(first, second, first_delta, second_delta)
    for first, second in combinations(range(PIECES), 2)
    for first_delta, second_delta in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    # Adjacent segments have no text between them, so only their combined length change matters.
    if abs(first_delta) + abs(second_delta) <= MAX_EDITS
    and (second > first + 1 or first_delta == 0)
]


def find_nearest_names(
    labels: DataFrame, names: DataFrame, max_names_per_key: int = MAX_NAMES_PER_KEY
) -> DataFrame:
    """Return the nearest `name` and its `distance` for each `label` with a match within two edits.

    Ties go to the name that sorts first. Each name is split into six segments. Two edits affect at
    most two of them, and the rest appear in the label, shifted by any insertions or deletions. Both
    sides are therefore joined on blocking keys built from the text outside each pair of segments.
    Each key covers most of the text, so a common word such as 'County' does not match everything.
    """
    candidates = _generate_candidates(
        labels.selectExpr("label", "label AS text", "0L AS key"),
        names.selectExpr("name", "name AS text", "0L AS key"),
        max_names_per_key,
    )
    return (
        union_by_name(candidates)
        .withColumn("distance", F.levenshtein("label", "name", MAX_EDITS))
        .where("distance >= 0")
        .groupBy("label")
        .agg(F.min(F.struct("distance", "name")).alias("nearest"))
        .select("label", "nearest.name", "nearest.distance")
    )


def _generate_candidates(
    labels: DataFrame, names: DataFrame, max_names: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of label-name pairs that share a blocking key.

    Names that differ in only one place, such as a serial number, can produce a hot key. The edits
    must then be in the two segments excluded from that key, so those are split and blocked
    recursively. Each level reduces the text to a third of its length.
    """
    labels, names = _explode_blocking_keys(
        labels, "label", _EDIT_HYPOTHESES
    ), materialize(_explode_blocking_keys(names, "name", _UNSHIFTED_HYPOTHESES))
    hot_keys = find_hot_keys(
        names.where(f"length(text) > {MAX_EDITS}"), ["key"], max_names
    )
    if hot_keys.count() > 0:
        hot_keys = broadcast_if_small(hot_keys)
        hot_dfs = [df.join(hot_keys, "key", "left_semi") for df in (labels, names)]
        yield from _generate_candidates(materialize(hot_dfs[0]), hot_dfs[1], max_names)
        labels, names = (
            df.join(hot_keys, "key", "left_anti") for df in (labels, names)
        )
    yield salted_join(labels.drop("text"), names, ["key"]).select("label", "name")


def _explode_blocking_keys(
    df: DataFrame, id_col: str, hypotheses: list[_EditHypothesis]
) -> DataFrame:
    """Return one row per input row and edit hypothesis.

    The unedited text is hashed into `key`, and the two edited segments become the new `text`.
    """
    hypotheses_sql = ", ".join(str(tuple(hypothesis)) for hypothesis in hypotheses)
    segment_offset = f"int(({{}}) * original_length DIV {PIECES})".format
    return (
        df.selectExpr("*", "length(text) AS text_length")
        .selectExpr(
            "*", f"inline(array({hypotheses_sql})) AS (first, second, early, late)"
        )
        .selectExpr("*", "text_length - early - late AS original_length")
        .selectExpr(
            "*",
            f"{segment_offset('first')} AS a",
            f"{segment_offset('first + 1')} + early AS b",
            f"{segment_offset('second')} + early AS c",
            f"{segment_offset('second + 1')} + early + late AS d",
        )
        .selectExpr(
            id_col,
            "IF(b = c, substr(text, a + 1, d - a), "
            "substr(text, a + 1, b - a) || substr(text, c + 1, d - c)) AS text",
            "xxhash64(key, original_length, first, second, "
            "left(text, a), substr(text, b + 1, c - b), substr(text, d + 1)) AS key",
        )
    )
