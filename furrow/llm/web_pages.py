"""Extract a page's text, title and links from an HTTP response body."""

import codecs
import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

# Bodies that decompress beyond this size are rejected as decompression bombs.
MAX_INFLATED_BYTES = 2**28

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_INVISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)[\s>].*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TITLE = re.compile(rf"<title\b{_ATTRIBUTES}>([^<]*+)", re.I)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<]*+)"|'([^'<]*+)'|([^\s<>]++))""", re.I
)
# Block-level elements, which browsers render on their own lines.
_BLOCK_TAG = re.compile(
    r"</?(?:address|article|aside|blockquote|br|d[dlt]|div|figcaption|figure|footer|form|h[1-6r]"
    rf"|header|li|main|nav|[ou]l|p|pre|section|table|t[dhr])\b{_ATTRIBUTES}>",
    re.I,
)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}>")
_HEADER_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
_META_CHARSET = re.compile(rb"""<meta\s[^<>]*?charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_HEADER = re.compile(rb"\s*+([0-9a-fA-F]++)(?:[; \r][^\n]*+)?\n")


class Page(NamedTuple):
    """The visible text, title and outgoing links of a page."""

    text: str
    title: str | None
    links: list[str]


def decode_body(body: bytes, headers: dict[str, str]) -> str:
    """Dechunk, decompress and decode a body using its declared charset, falling back to UTF-8.

    Raises ValueError if the content encoding is unsupported or the compressed data is corrupt.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    body = _decompress(body, headers.get("content-encoding", "").lower())
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    if not body.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            if charset_match := _HEADER_CHARSET.search(headers.get("content-type", "")):
                return body.decode(charset_match[1], "replace")
            if charset_match := _META_CHARSET.search(body):
                return body.decode(charset_match[1].decode(), "replace")
    return body.decode("utf-8-sig", "replace")


def parse_html(markup: str) -> Page:
    """Parse a page into one line per block element, collapsing whitespace and decoding entities."""
    markup = _INVISIBLE_MARKUP.sub("", markup).replace("\n", " ")
    title = _TITLE.search(markup)
    links = [
        "".join(groups).strip().replace("&amp;", "&")
        for groups in _LINK.findall(markup)
    ]
    blocks = _TAG.sub("", _BLOCK_TAG.sub("\n", _TITLE.sub("", markup))).split("\n")
    text = "\n".join(filter(None, map(_normalize_text, filter(None, blocks))))
    return Page(text, title and _normalize_text(title[1]), links)


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so an unchunked body is returned unchanged.
    """
    chunks, pos = [], 0
    while header := _CHUNK_HEADER.match(body, pos):
        pos = min(header.end() + int(header[1], 16), len(body))
        chunks.append(body[header.end() : pos])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding in ("gzip", "x-gzip", "deflate"):
        auto_detect_wbits = zlib.MAX_WBITS + 32
        raw_wbits = -zlib.MAX_WBITS
        for wbits in (auto_detect_wbits, raw_wbits):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(wbits)
                decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
                if decompressor.eof:
                    return decompressed
    raise ValueError(f"the content encoding {encoding!r} cannot be undone")
