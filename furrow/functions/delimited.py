"""Expressions for parsing delimited text from a binary column, with a separate dialect per row.

Spark's CSV reader supports one encoding, delimiter and header per scan. These expressions accept
them per row, so small files with mixed dialects can be read in a single pass.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.text import quote_literals

BYTE_ORDER_MARKS = {
    "UTF-16LE": codecs.BOM_UTF16_LE,
    "UTF-16BE": codecs.BOM_UTF16_BE,
    "UTF-8": codecs.BOM_UTF8,
}

DELIMITER_NAMES = {",": "comma", "\t": "tab", ";": "semicolon", "|": "pipe"}

# Missing-value tokens written by spreadsheets and DataFrame libraries. Must match the entire cell.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# %1$s is the delimiter placeholder. Possessive quantifiers prevent regex stack overflows on long
# cells. A quote starts a quoted cell only if it is the cell's first character.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^%1$s\n])"(?:[^"]++|"")*+"|"|\r(?!\n))++'
_CELL_PATTERN = r'((?:"(?:[^"]++|"")*+")?+[^%1$s]*+)[%1$s]'

# Per byte order: a non-surrogate code unit, a high surrogate, a low surrogate and U+FFFD.
_UTF16_UNITS = {
    "UTF-16LE": (r".[^\xD8-\xDF]", r".[\xD8-\xDB]", r".[\xDC-\xDF]", "\xfd\xff"),
    "UTF-16BE": (r"[^\xD8-\xDF].", r"[\xD8-\xDB].", r"[\xDC-\xDF].", "\xff\xfd"),
}
_SURROGATE_BYTE = r"[\xD8-\xDF]"
_LEADING_BOM = r"\A\x{FEFF}"


def detect_bom_encoding(content: str) -> Column:
    """Return the encoding indicated by the byte order mark (BOM), or null if there is none."""
    branches = [
        f"WHEN startswith({content}, X'{bom.hex()}') THEN '{encoding}'"
        for encoding, bom in BYTE_ORDER_MARKS.items()
    ]
    return F.expr(f"CASE {' '.join(branches)} END")


def has_zero_byte(content: str) -> Column:
    """Check for a zero byte, which indicates UTF-16 in a text file."""
    return F.expr(f"contains(binary({content}), X'00')")


def infer_encoding_without_bom(
    contains_zero_byte: Column, is_valid_utf8: Column
) -> Column:
    """Infer the encoding of a file without a BOM. Both flags must cover the entire file."""
    return (
        F.when(contains_zero_byte, "UTF-16LE")
        .when(is_valid_utf8, "UTF-8")
        .otherwise("ISO-8859-1")
    )


def detect_encoding(content: str) -> Column:
    """Detect the encoding as 'UTF-8', 'UTF-16LE', 'UTF-16BE' or 'ISO-8859-1'."""
    is_valid_utf8 = F.expr(f"is_valid_utf8(string({content}))")
    inferred_encoding = infer_encoding_without_bom(
        has_zero_byte(content), is_valid_utf8
    )
    return F.coalesce(detect_bom_encoding(content), inferred_encoding)


def _decode_utf16(content: str, encoding: str) -> str:
    """Build SQL that decodes UTF-16 content.

    Unpaired surrogates and an odd trailing byte make `decode` raise, so they become U+FFFD first.
    """
    non_surrogate, high_surrogate, low_surrogate, replacement = _UTF16_UNITS[encoding]
    repair_pattern = rf"(?s)\G((?:{non_surrogate}|{high_surrogate}{low_surrogate})*+)(?:{high_surrogate}.\z|..?)"
    latin1_text = f"decode({content}, 'ISO-8859-1')"
    repaired = f"regexp_replace({latin1_text}, {quote_literals(repair_pattern, '$1' + replacement)})"
    may_be_malformed = f"length({content}) % 2 = 1 OR {latin1_text} RLIKE {quote_literals(_SURROGATE_BYTE)}"
    return f"decode(IF({may_be_malformed}, encode({repaired}, 'ISO-8859-1'), {content}), '{encoding}')"


def decode_text(content: str, encoding: str) -> Column:
    """Decode file content and strip the BOM. Undecodable bytes become U+FFFD."""
    text = f"""CASE {encoding}
        WHEN 'UTF-8' THEN make_valid_utf8(string({content}))
        WHEN 'UTF-16LE' THEN {_decode_utf16(content, "UTF-16LE")}
        WHEN 'UTF-16BE' THEN {_decode_utf16(content, "UTF-16BE")}
        ELSE decode({content}, 'ISO-8859-1')
    END"""
    return F.expr(f"regexp_replace({text}, {quote_literals(_LEADING_BOM)}, '')")


def detect_delimiter(first_line: str) -> Column:
    """Detect the delimiter from a header line.

    Use tab if there are at least three, even if a column name contains a comma. Otherwise use comma
    if there is one, then fall back to the most frequent other delimiter. Default to comma.
    """
    tab_count, semicolon_count, pipe_count = (
        f"regexp_count({first_line}, '[{sep}]')" for sep in "\t;|"
    )
    max_count = f"greatest({tab_count}, {semicolon_count}, {pipe_count})"
    return F.expr(f"""CASE
            WHEN {tab_count} >= 3 THEN '\t'
            WHEN contains({first_line}, ',') OR {max_count} = 0 THEN ','
            WHEN {tab_count} = {max_count} THEN '\t'
            WHEN {semicolon_count} = {max_count} THEN ';'
            ELSE '|'
        END""")


def delimiter_name(delimiter: str) -> Column:
    """Map a delimiter to its name: 'comma', 'tab', 'semicolon' or 'pipe'."""
    branches = [f"WHEN '{sep}' THEN '{name}'" for sep, name in DELIMITER_NAMES.items()]
    return F.expr(f"CASE {delimiter} {' '.join(branches)} END")


def _format_pattern_sql(template: str, delimiter: str) -> str:
    return f"format_string({quote_literals(template)}, {delimiter})"


def first_record(text: str, delimiter: str) -> Column:
    """Return the header record, or '' if the text has no records."""
    return F.expr(
        f"regexp_extract({text}, {_format_pattern_sql(_RECORD_PATTERN, delimiter)}, 0)"
    )


def split_records(text: str, delimiter: str) -> Column:
    """Split text into non-empty records on unquoted LF or CRLF line endings."""
    return F.expr(
        f"regexp_extract_all({text}, {_format_pattern_sql(_RECORD_PATTERN, delimiter)}, 0)"
    )


def split_cells(record: str, delimiter: str) -> Column:
    """Split a record into raw cells, preserving quotes."""
    return F.expr(rf"""IF(
            contains({record}, '"'),
            regexp_extract_all({record} || {delimiter}, {_format_pattern_sql(_CELL_PATTERN, delimiter)}, 1),
            split({record}, '\\' || {delimiter})
        )""")


def unquote_sql(cell: str) -> str:
    """Build SQL that strips a cell's enclosing quotes and unescapes doubled quotes."""
    inner = f"substr({cell}, 2, length({cell}) - 2)"
    return f"""IF({cell} LIKE '"%"', replace({inner}, '""', '"'), {cell})"""


def null_if_missing(text: str) -> Column:
    """Replace empty cells and missing-value tokens with null."""
    return F.expr(f"IF({text} IN ({quote_literals(*NULL_TOKENS)}), NULL, {text})")
