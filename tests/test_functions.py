import math
import random
import re

import pytest
from pyspark.sql import functions as F

from furrow.functions import delimited
from furrow.functions.numbers import number_status, parse_number, parse_year
from furrow.functions.stats import correlation_p_value, pearson
from furrow.functions.text import clean_label, first_matching_label, standard_name
from furrow.operators.columns import create_literal_df
from furrow.plans.cleaning import is_national
from furrow.study import CROP_KEYWORDS, TRAIT_KEYWORDS

# Exclude four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE_CHARS = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)


def apply(spark, function, inputs, data_type="STRING") -> dict:
    df = create_literal_df(
        spark, [(cell,) for cell in inputs], f"cell {data_type}"
    ).repartition(1)
    return dict(df.select("cell", function("cell")).collect())


def make_random_texts(alphabet, max_length: int, count: int = 5000) -> list:
    rng, empty = random.Random(1), alphabet[0][:0]
    return [
        empty.join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_standard_name_normalizes_case_and_whitespace(spark):
    cases = {
        "U.S. TOTAL": "U.S. Total",
        "O'BRIEN": "O'Brien",
        "WINSTON-SALEM": "Winston-Salem",
        "\tnew \N{EM SPACE} york\N{NO-BREAK SPACE}": "New York",
        "ÎLE PEÑA (PART) 2ND": "Île Peña (Part) 2Nd",
        "McLean": "Mclean",
        "Iowa\n": "Iowa",
        "NA": "Na",
        " \t": None,
        None: None,
    }
    assert apply(spark, standard_name, cases) == cases


def test_standard_name_matches_python_title_case(spark):
    texts = make_random_texts(
        "aaabAAABéÉñжЖǆªⅷ東1.-'()$\\_   \t\n\N{NO-BREAK SPACE}", 8
    )
    expected = {text: " ".join(text.split()).title() or None for text in texts}
    assert apply(spark, standard_name, texts) == expected


def test_clean_label_trims_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {f"{space}a{space}B{space}": f"a{space}B" for space in WHITESPACE_CHARS}
    cases[WHITESPACE_CHARS] = None
    assert apply(spark, clean_label, cases) == cases


def test_parse_number(spark):
    numbers = {
        "1,234.5": 1234.5,
        "1,2": 12,
        "1e3": 1000,
        "-.5": -0.5,
        "5.": 5,
        "\t+7 ": 7,
    }
    invalid = [
        "(D)",
        "Z",
        "",
        None,
        "12%",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1_000",
        "٤٢",
        "9" * 400,
    ]
    assert apply(spark, parse_number, [*numbers, *invalid]) == numbers | dict.fromkeys(
        invalid
    )


def test_parse_number_matches_python_float(spark):
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")

    def reference_parse(text):
        cleaned = text.strip().replace(",", "")
        return (
            float(cleaned)
            if decimal_pattern.fullmatch(cleaned) and math.isfinite(float(cleaned))
            else None
        )

    texts = make_random_texts("01234599..,+-eEdf \n", 6)
    assert apply(spark, parse_number, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_parse_number_rejects_commas_when_disallowed(spark):
    cases = {"4.5": 4.5, "1,234": None}
    assert (
        apply(spark, lambda col: parse_number(col, allow_commas=False), cases) == cases
    )


def test_number_status(spark):
    cases = {
        "1": "number",
        " (Z) ": "suppressed",
        "(d)": "unparsable",
        " ": "blank",
        None: "blank",
    }
    assert apply(spark, number_status, cases) == cases


def test_parse_year(spark):
    years = {"2005": 2005, " 2005.0 ": 2005, "2.005e3": 2005, "-2147483648": -(2**31)}
    invalid = ["2005.5", "2,005", "2005/06", "x", "2147483648", "1e999", "2005d", None]
    assert apply(spark, parse_year, [*years, *invalid]) == years | dict.fromkeys(
        invalid
    )


def test_is_national(spark):
    national = [
        "U.S.",
        "us",
        " ALL ",
        "Total",
        "US Total",
        "non-US",
        "U.S. 1/",
        "The United States",
    ]
    non_national = [
        "Russia",
        "Other States",
        "USA",
        "US_West",
        "Subtotal",
        "éus",
        "us2",
        "",
        None,
    ]
    expected = dict.fromkeys(national, True) | dict.fromkeys(non_national, False)
    assert apply(spark, is_national, expected) == expected


def test_first_matching_label_respects_rule_order(spark):
    crops = {
        "Popcorn": "corn",
        "Soy and corn": "corn",
        "SOYBEAN": "soybeans",
        "Rye": None,
    }
    traits = {
        "Subtotal": "ir",
        "Insect and herbicide": "ht",
        "Stacked": None,
        None: None,
    }
    assert (
        apply(spark, lambda col: first_matching_label(CROP_KEYWORDS, col), crops)
        == crops
    )
    assert (
        apply(spark, lambda col: first_matching_label(TRAIT_KEYWORDS, col), traits)
        == traits
    )


@pytest.mark.parametrize("encoding", ["UTF-16LE", "UTF-16BE", "UTF-8", "ISO-8859-1"])
def test_decode_text_matches_python_on_malformed_bytes(spark, encoding):
    # Simulate corrupt content: random bytes with many surrogates and truncated sequences.
    octets = [
        bytes([byte]) for byte in b"\x00\x00A\n\x85\xd8\xd8\xdc\xdc\xc3\xa9\xe2\xf0\x9f"
    ]
    contents = make_random_texts(octets, 9)
    decoded = apply(
        spark,
        lambda col: delimited.decode_text(col, repr(encoding)),
        contents,
        "BINARY",
    )
    assert decoded == {
        content: content.decode(encoding, "replace") for content in contents
    }


def test_detect_delimiter(spark):
    cases = {"a,b\tc\td\te": "\t", "a,b\tc\td": ",", "a;b|c": ";", "a\tb;c": "\t"}
    cases |= {"a|b": "|", "": ","}
    assert apply(spark, delimited.detect_delimiter, cases) == cases


def test_records_split_only_on_unquoted_lf_and_crlf(spark):
    cases = {'a\rb,c\r\n\r\n"d\ne",5" f\n"g': ["a\rb,c", '"d\ne",5" f', '"g']}
    assert (
        apply(spark, lambda text: delimited.split_records(text, "','"), cases) == cases
    )


@pytest.mark.parametrize(
    "xs, ys, r, p",
    [
        ([1, 2, 3, 4, 5], [2, 1, 4, 3, 5], 0.8, 0.104088),
        ([1, 2], [3, 9], 1, 1),
        ([1, 2, 3], [6, 4, 2], -1, 0),
        ([1e9 + 1, 1e9 + 2, 1e9 + 3], [1, 3, 2], 0.5, 2 / 3),
        ([0.1 + 0.2, 0.3, 0.3], [1, 2, 3], None, None),
        ([1], [1], None, None),
        ([], [], None, None),
    ],
)
def test_pearson_correlation_and_p_value(spark, xs, ys, r, p):
    points = create_literal_df(
        spark, zip(map(float, xs), map(float, ys)), "x DOUBLE, y DOUBLE"
    )
    stats_df = points.agg(pearson("x", "y").alias("r"), F.count("*").alias("n"))
    actual = stats_df.select(
        "r", correlation_p_value(F.col("r"), F.col("n") - 2)
    ).first()
    assert tuple(actual) == pytest.approx((r, p), abs=1e-6)


@pytest.mark.parametrize("z", [0.01, 0.9, 1.1, 1.96, 5])
@pytest.mark.parametrize("n", [10**8, 10**12])
def test_p_value_matches_normal_approximation_for_large_samples(spark, z, n):
    p = (
        spark.range(1)
        .select(correlation_p_value(F.lit(z / math.sqrt(n)), F.lit(n)))
        .first()[0]
    )
    assert p == pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-7)
