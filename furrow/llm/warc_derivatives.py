"""Derive metadata and plain-text conversion records from the responses of a web archive."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from furrow.llm import warc, web_pages
from furrow.llm.rows import unwrap_rows, wrap_rows, make_text_udf

_DERIVATIVE_SCHEMA = pa.struct(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_digest": pa.string(),
        "source_intact": pa.bool_(),
        "block_digest": pa.string(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(records: DataFrame) -> DataFrame:
    """Return one row per record derived from the binary WARC records in the `record` column.

    Every response produces a `metadata` record: JSON with its original WARC and HTTP headers, title
    and links. A response with an HTML or plain-text payload, even an empty one, also produces a
    `conversion` record with the text. Both reference the response in WARC-Refers-To and each other
    in WARC-Concurrent-To. Their ids are derived deterministically from the response id, so reruns
    and duplicate rows produce identical bytes.

    `record` is replaced by the derived record. The added columns are `record_type`, `record_id`,
    `refers_to`, `target_uri`, `block_digest`, `source_digest` (the response's payload digest) and
    `source_intact` (whether its declared digests match, or null if it declares none). Other record
    types are dropped. A null or corrupt record produces a row with only `error` set. Payload
    decoding failures are also reported in `error` to avoid silent data loss.
    """
    return_type = pa.list_(_DERIVATIVE_SCHEMA)
    derive_udf = make_text_udf(
        lambda batch: pa.array(
            [list(_derive_records(data)) for data in batch], return_type
        ),
        from_arrow_type(return_type),
    )
    derived = wrap_rows(records).select("row", F.inline(derive_udf("row.record")))
    return unwrap_rows(
        derived, **{name: F.col(name) for name in _DERIVATIVE_SCHEMA.names}
    )


def _derive_records(data: bytes) -> Iterator[dict]:
    try:
        response = warc.parse_record(data)
    except ValueError as exc:
        yield {"error": str(exc)}
        return
    warc_headers = response.by_name()
    if warc_headers.get("warc-type") != "response":
        return
    if "warc-record-id" not in warc_headers:
        yield {"error": "the response has no record id"}
        return

    http = _parse_http_message(response, warc_headers.get("content-type", ""))
    digest_inputs = {
        "warc-block-digest": response.body,
        "warc-payload-digest": http.body,
    }
    checks = {
        warc.digest_matches(warc_headers.get(name), body)
        for name, body in digest_inputs.items()
    } - {None}
    common_fields = {
        "refers_to": warc_headers["warc-record-id"],
        "target_uri": warc_headers.get("warc-target-uri"),
        "source_digest": warc_headers.get("warc-payload-digest")
        or warc.digest(http.body),
        "source_intact": all(checks) if checks else None,
    }
    try:
        page = _parse_page(http)
    except ValueError as exc:
        page, common_fields["error"] = None, str(exc)

    blocks = {
        "metadata": _build_metadata_json(
            response, http, page, common_fields["source_digest"]
        )
    }
    if page is not None:
        blocks["conversion"] = page.text.encode(errors="replace")
    ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, kind + common_fields['refers_to']).urn}>"
        for kind in blocks
    }
    for kind, block in blocks.items():
        fields = {
            "record_type": kind,
            "record_id": ids[kind],
            "block_digest": warc.digest(block),
        }
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": ids[kind],
            "WARC-Date": warc_headers.get("warc-date"),
            "WARC-Target-URI": common_fields["target_uri"],
            "WARC-Refers-To": common_fields["refers_to"],
            "WARC-Concurrent-To": next(
                (ids[other] for other in ids if other != kind), None
            ),
            "WARC-Source-Payload-Digest": common_fields["source_digest"],
            "WARC-Truncated": (
                warc_headers.get("warc-truncated") if kind == "conversion" else None
            ),
            "WARC-Block-Digest": fields["block_digest"],
            "Content-Type": _CONTENT_TYPES[kind],
        }
        yield common_fields | fields | {"record": warc.format_record(headers, block)}


def _parse_http_message(response: warc.Message, content_type: str) -> warc.Message:
    """Parse the response's HTTP message. For other protocols, the whole block is the payload."""
    if response.body.startswith(b"HTTP/"):
        return warc.Message.parse(response.body)
    return warc.Message("", [("Content-Type", content_type)], response.body)


def _parse_page(http: warc.Message) -> web_pages.Page | None:
    headers = http.by_name()
    media_type = (
        headers.get("content-type", "text/html").partition(";")[0].strip().lower()
    )
    if media_type in ("text/html", "application/xhtml+xml"):
        return web_pages.parse_html(web_pages.decode_body(http.body, headers))
    if media_type == "text/plain":
        return web_pages.Page(web_pages.decode_body(http.body, headers), None, [])
    return None


def _build_metadata_json(
    response: warc.Message,
    http: warc.Message,
    page: web_pages.Page | None,
    payload_digest: str,
) -> bytes:
    metadata = {
        "warc": {"version": response.start, "headers": response.headers},
        "http": (
            {"status_line": http.start, "headers": http.headers} if http.start else None
        ),
        "payload": {"length": len(http.body), "digest": payload_digest},
        "page": page and {"title": page.title, "links": page.links},
    }
    return json.dumps(metadata).encode()
