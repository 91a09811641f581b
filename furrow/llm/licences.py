"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences. Each is normalised and mapped to the identifier of a known licence
sentence, and ordered rules are matched against the sequence of identifiers. The scan is a single
projection of built-in functions and requires no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.licence_rules import KEYWORDS, RULES, SENTENCE_PATTERNS
from furrow.llm.rows import unwrap_rows, wrap_rows, let

UNKNOWN = "unknown"
_PROSE = "prose"
# Notices are line-wrapped, so only terminal punctuation or a line without words ends a sentence.
# The period in the version abbreviation "v." is not a sentence boundary.
_SENTENCE_END = r"""[.!?:](?<!\bv\.)["')]*+\s|\n[ \t\r#*/;-]*+\n"""


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add each text's distinct `licences`, in order of appearance, and its `licence_sentences`.

    `licence_sentences` holds an identifier for every sentence containing a keyword, or "unknown" if
    no pattern matches, which flags the text for review. An unrelated sentence between two licence
    sentences prevents a rule from matching, but list numbers, comment markers, case and line
    wrapping are ignored. Both arrays are empty for null or empty text.

    See `licence_rules` for the format of `sentence_patterns`, `rules` and `keywords`.
    """
    lowercase_text = F.lower(F.coalesce("text", F.lit("")))
    classified_df = wrap_rows(
        docs,
        ids=let(
            lowercase_text,
            lambda text: _classify_sentences(text, sentence_patterns, keywords),
        ),
    )
    return unwrap_rows(
        classified_df,
        licences=_apply_rules(F.col("ids"), rules),
        licence_sentences=F.array_remove("ids", _PROSE),
    )


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def _normalise(sentence: Column) -> Column:
    """Reduce a lowercase sentence to space-separated words and replace "licence" with "license"."""
    words = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]++", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _classify_sentences(
    text: Column, sentence_patterns: Mapping[str, str], keywords: Sequence[str]
) -> Column:
    """Map lowercase text to one identifier per sentence, or an empty array if it has no keyword."""

    def match_patterns(sentence: Column) -> Column:
        matches = [
            F.when(
                sentence.rlike(pattern),
                F.regexp_replace(sentence, f"^.*?{pattern}.*", identifier),
            )
            for identifier, raw_pattern in sentence_patterns.items()
            for pattern in [rf"\b(?:{raw_pattern})\b"]
        ]
        return F.coalesce(*matches, F.lit(UNKNOWN))

    def classify(sentence: Column) -> Column:
        identifier = let(_normalise(sentence), match_patterns)
        return F.when(_has_keyword(sentence, keywords), identifier).otherwise(_PROSE)

    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(r"\p{L}{2}")
    )
    return F.when(
        _has_keyword(text, keywords), F.transform(sentences, classify)
    ).otherwise(F.array())


def _apply_rules(identifiers: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Encode identifiers as "<a><b>", replace rule matches with "[name]", and extract the names."""
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    for name, steps in rules:
        sequence = F.regexp_replace(
            sequence, "".join(map(_step_pattern, steps.split())), f"[{name}]"
        )
    licence_names = F.array_distinct(
        F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"))
    )
    return F.when(F.size(identifiers) > 0, licence_names).otherwise(F.array())


def _step_pattern(step: str) -> str:
    pattern = f"<{step.removesuffix('?').replace('=', '=([^>]+)')}>"
    return f"(?:{pattern})?" if step.endswith("?") else pattern
