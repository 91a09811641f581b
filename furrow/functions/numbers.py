"""Number and year parsing. Invalid input returns null instead of raising, even in ANSI mode."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.text import clean_label, quote_literals, strip_sql

# Codes that statistical agencies use for values that are withheld or too small to report.
SUPPRESSION_CODES = ("(D)", "(Z)", "D", "Z")
_SUPPRESSED = rf"(?U)\A\s*+(?:{'|'.join(map(re.escape, SUPPRESSION_CODES))})\s*+\z"

# Validate with this pattern first, since a plain cast also accepts '7d', '0x1p4' and 'NaN'.
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Fast path: most cells match one of these and skip whitespace stripping and range checks.
_PLAIN_DECIMAL = r"\A\d{1,30}+(?:\.\d++)?\z"
_PLAIN_WITH_COMMAS = r"\A\d[\d,]{0,30}+(?:\.\d++)?\z"
_PLAIN_YEAR = r"\A\d{4}\z"


def _parse_decimal_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, {quote_literals(_DECIMAL)}, 0) AS DOUBLE)"


def parse_number(text: str, allow_commas: bool = True) -> Column:
    """Parse a finite double, or return null. With `allow_commas`, ignore commas in any position."""
    preprocess = "replace({}, ',')".format if allow_commas else str
    fast_path_pattern = _PLAIN_WITH_COMMAS if allow_commas else _PLAIN_DECIMAL
    value = _parse_decimal_sql(preprocess(strip_sql(text)))
    return F.expr(f"""CASE
            WHEN {text} RLIKE {quote_literals(fast_path_pattern)} THEN try_cast({preprocess(text)} AS DOUBLE)
            WHEN abs({value}) < double('inf') THEN {value}
        END""")


def parse_year(text: str) -> Column:
    """Parse an integer year, or return null. Accepts '2005.0' but not '2005.5'."""
    value = _parse_decimal_sql(strip_sql(text))
    return F.expr(f"""CASE
            WHEN {text} RLIKE {quote_literals(_PLAIN_YEAR)} THEN try_cast({text} AS INT)
            WHEN {value} % 1 = 0 THEN try_cast({value} AS INT)
        END""")


def is_suppressed(text: str) -> Column:
    """Check whether the cell is a suppression code. Return null for null input."""
    return F.expr(f"{text} RLIKE {quote_literals(_SUPPRESSED)}")


def number_status(text: str) -> Column:
    """Classify a cell as 'number', 'suppressed', 'unparsable' or 'blank'."""
    return (
        F.when(parse_number(text).isNotNull(), "number")
        .when(is_suppressed(text), "suppressed")
        .when(clean_label(text).isNotNull(), "unparsable")
        .otherwise("blank")
    )
