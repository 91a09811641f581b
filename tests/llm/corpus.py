"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vé",
    "or",
    "ni",
    "pla",
    "ße",
    "dum",
]
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudowords. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "mine", using the given names plus some that require quoting."""
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*names, "row", "a.b")]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicates, and an ID collision."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t"),
        (904, "?!"),
        (905, prose(905, 40_000)),
        (906, prose(906, 30)),
        (906, prose(906, 30)),
        (907, prose(907, 30)),
        (907, prose(908, 30)),
        (None, prose(907, 30)),
        (None, prose(909, 30)),
        (-5, "😀 zero\0byte " + "x" * 3000),
    ]
