"""Expressions for cleaning and classifying labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# With (?U), \s matches every code point with the Unicode White_Space property.
_OUTER_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_ALREADY_STANDARD = r"\A\p{Lu}\p{Ll}*+(?:(?:\.? \(?|[-'.])\p{Lu}\p{Ll}*+)*+[.)]?\z"
_PLAIN_WORDS = r"\A\p{LC}++(?:\.? \p{LC}++)*+\z"
_NOT_BLANK = r"(?U)\S"
_IRREGULAR_SPACE = r"(?U)\s(?:\s+|(?<! ))"
_UNCASED = r"\P{LC}(?<![ \p{IsLowercase}\p{IsUppercase}])"
# No tabs remain after collapsing whitespace, so a tab is a safe sentinel for a temporary space.
_WORD_BREAK = "\t "


def quote_literals(*texts: str) -> str:
    """Format strings as escaped, comma-separated SQL string literals."""
    escaped = [text.replace("\\", "\\\\").replace("'", "\\'") for text in texts]
    return ", ".join(f"'{text}'" for text in escaped)


def strip_sql(text: str) -> str:
    """Build SQL that strips surrounding Unicode whitespace; `trim` only removes ASCII spaces."""
    return f"regexp_replace({text}, {quote_literals(_OUTER_SPACE)}, '')"


def _has_visible_ascii_ends(text: str) -> str:
    """Build a cheap SQL check for visible ASCII at both ends, so most labels skip the regex."""
    char_codes = [f"ascii({text})", f"ascii(substr({text}, -1))"]
    return " AND ".join(f"{code} BETWEEN 33 AND 126" for code in char_codes)


def clean_label(text: str) -> Column:
    """Strip surrounding whitespace from a label, returning null if it is blank."""
    return F.expr(
        f"IF({_has_visible_ascii_ends(text)}, {text}, nullif({strip_sql(text)}, ''))"
    )


def normalize_label(text: str) -> Column:
    """Strip and lowercase a label for use in a key, replacing null with ''."""
    return F.expr(
        f"lower(IF({_has_visible_ascii_ends(text)}, {text}, coalesce({strip_sql(text)}, '')))"
    )


def standard_name(text: str) -> Column:
    """Standardize a label for use as a join key by collapsing whitespace and applying title case.

    " o'pel-MOR  u.s." becomes "O'Pel-Mor U.S." and a blank label becomes null. `initcap` only
    treats spaces as word boundaries, so a temporary space is inserted after each non-space
    separator. Most labels skip this step through one of two fast paths.
    """
    single_spaced = (
        f"trim(regexp_replace({text}, {quote_literals(_IRREGULAR_SPACE)}, ' '))"
    )
    with_word_breaks = f"regexp_replace({single_spaced}, {quote_literals(_UNCASED, '$0' + _WORD_BREAK)})"
    return F.expr(f"""CASE
            WHEN {text} RLIKE {quote_literals(_ALREADY_STANDARD)} THEN {text}
            WHEN {text} RLIKE {quote_literals(_PLAIN_WORDS)} THEN initcap({text})
            WHEN {text} RLIKE {quote_literals(_NOT_BLANK)}
                THEN replace(initcap({with_word_breaks}), {quote_literals(_WORD_BREAK)})
        END""")


def contains_all(text: str, keywords: Iterable[str]) -> Column:
    """Check whether the lowercased text contains every keyword. Return null for null input."""
    return F.expr(
        " AND ".join(_contains_keyword_sql(text, keyword) for keyword in keywords)
    )


def first_matching_label(rules: Mapping[str, Iterable[str]], *texts: str) -> Column:
    """Return the first label in `rules` with a keyword in any of the lowercased texts, or null."""
    branches = []
    for label, keywords in rules.items():
        condition = " OR ".join(
            _contains_keyword_sql(text, keyword)
            for keyword in keywords
            for text in texts
        )
        branches.append(f"WHEN {condition} THEN {quote_literals(label)}")
    return F.expr(f"CASE {' '.join(branches)} END")


def _contains_keyword_sql(text: str, keyword: str) -> str:
    return f"contains(lower({text}), {quote_literals(keyword)})"
