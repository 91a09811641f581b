"""Tests for WARC processing. All archives, URLs and pages are synthetic."""

import gzip
import json
import time

import pytest

from furrow.llm import jobs, warc, web_pages
from furrow.llm.warc_derivatives import build_derivatives
from tests.llm.corpus import prose, with_conflicting_columns

SAMPLE_HTML = """<!DOCTYPE html><title>A &amp; B</title><script>x = "</p><a href=no>";</script>
<h1>Caf\xe9</h1><!-- <p>hidden --><p title="1 > 0">one <b>tw</b>o
three<br>1 &lt; 2 < 3</p><a class=x href='/a?b=1&amp;copy=2'>link</a>"""
EXPECTED_TEXT = "Café\none two three\n1 < 2 < 3\nlink"


def response(record_id, body, *http_headers, kind="response", stated=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-02-02T00:00:00Z",
        "WARC-Target-URI": f"http://example.org/{record_id}",
        "WARC-Block-Digest": warc.digest(block),
        "WARC-Payload-Digest": stated or warc.digest(body),
    }
    return warc.format_record(headers, block)


def records(spark, raw_records):
    return spark.createDataFrame(
        list(enumerate(raw_records)), "n long, record binary"
    ).coalesce(2)


def test_extracts_visible_text_title_and_links():
    assert web_pages.parse_html(SAMPLE_HTML) == (
        EXPECTED_TEXT,
        "A & B",
        ["/a?b=1&copy=2"],
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<", '<p "', "<script>", "<!--", "<a href", "<title", "<meta ", " "],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    web_pages.parse_html(web_pages.decode_body(("<a " + piece * 100_000).encode(), {}))
    assert time.process_time() - start_time < 2


def test_derived_records_are_linked_and_preserve_source_headers(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode("latin-1"))
    body = b"5\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    headers = [
        "Content-Type: text/html; charset=ISO-8859-1",
        "X-Twice: 1",
        "X-Twice: 2",
    ]
    source = response(
        1, body, *headers, "Content-Encoding: gzip", "Transfer-Encoding: chunked"
    )
    rows = build_derivatives(records(spark, [source])).collect()
    metadata, conversion = (warc.parse_record(bytes(row.record)) for row in rows)

    assert conversion.body.decode() == EXPECTED_TEXT
    parsed_metadata = json.loads(metadata.body)
    assert parsed_metadata["warc"]["headers"] == [
        list(pair) for pair in warc.parse_record(source).headers
    ]
    assert [
        ": ".join(pair) for pair in parsed_metadata["http"]["headers"][:3]
    ] == headers
    for row, record, sibling in zip(
        rows, (metadata, conversion), (conversion, metadata)
    ):
        fields = record.by_name()
        assert fields["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert (
            fields["warc-concurrent-to"]
            == sibling.by_name()["warc-record-id"]
            != row.record_id
        )
        assert (
            fields["warc-block-digest"] == row.block_digest == warc.digest(record.body)
        )
        assert row.source_digest == warc.digest(body) and row.source_intact


def test_edge_case_records(spark):
    raw_records = [
        None,
        b"not a record",
        response(2, b"cut short")[:-9],
        response(3, b"", kind="request"),
        response(4, b"\x89PNG", "Content-Type: image/png"),
        response(5, b"junk", "Content-Encoding: gzip"),
        response(
            6, b"", "Content-Type: text/html; charset=nonsense", stated="sha1:AAAA"
        ),
        *[response(7, prose(7, 100_000).encode(), "Content-Type: text/plain")] * 2,
    ]
    edge_case_df = with_conflicting_columns(
        records(spark, raw_records), "derived", "error"
    )
    rows = build_derivatives(edge_case_df).collect()
    assert [
        (row.n, row.record_type, bool(row.error), row.source_intact) for row in rows
    ] == [
        *[(n, None, True, None) for n in range(3)],
        (4, "metadata", False, True),
        (5, "metadata", True, True),
        *[
            (n, kind, False, n > 6)
            for n in (6, 7, 8)
            for kind in ("metadata", "conversion")
        ],
    ]
    assert rows[-1].record == rows[-3].record and rows[-1].derived == "mine"
    assert warc.parse_record(bytes(rows[-1].record)).body.decode() == prose(7, 100_000)
    assert build_derivatives(records(spark, [])).count() == 0


def test_archive_write_read_round_trip(spark, tmp_path):
    raw_records = [response(i, b"\xff\r\n\r\nWARC/1.1\r\n" * i) for i in range(9)]
    warc.write_archives(records(spark, [*raw_records, None]), f"{tmp_path}/crawl")
    (tmp_path / "crawl" / "plain.warc").write_bytes(
        raw_records[1] + b"damage\r\n\r\n" + raw_records[2]
    )
    rows = warc.read_archives(spark, f"{tmp_path}/crawl").collect()
    assert (
        sorted(bytes(row.record) for row in rows if row.file.endswith(".gz"))
        == raw_records
    )
    uncompressed = [
        (row.offset, bytes(row.record)) for row in rows if row.file.endswith(".warc")
    ]
    size = len(raw_records[1])
    assert uncompressed == [
        (0, raw_records[1]),
        (size, b"damage\r\n"),
        (size + 10, raw_records[2]),
    ]


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    texts = [prose(seed, 3000) for seed in range(5)]
    uncompressed = [response(i, text.encode()) for i, text in enumerate(texts)]
    compressed = [gzip.compress(record, mtime=0) for record in uncompressed]
    # In each file, record 1 is deliberately corrupted and record 4 is truncated.
    files = {
        "header.warc": (
            uncompressed,
            uncompressed[1].replace(b"Content-Length", b"Content-Lemgth"),
        ),
        "length.warc": (
            uncompressed,
            uncompressed[1].replace(b"Length: ", b"Length: " + b"9" * 5000),
        ),
        "zeroed.warc.gz": (
            compressed,
            compressed[1][:20] + bytes(200) + compressed[1][220:],
        ),
        "start.warc.gz": (compressed, compressed[1][2:]),
    }
    (tmp_path / "crawl").mkdir()
    for name, (raw_records, corrupt_record) in files.items():
        (tmp_path / "crawl" / name).write_bytes(
            b"".join([raw_records[0], corrupt_record, *raw_records[2:]])[:-500]
        )

    report_df = jobs.archive_derivatives(
        spark, f"{tmp_path}/crawl", f"{tmp_path}/derived"
    )
    assert report_df.where("error IS NOT NULL").count() == 2 * len(files)
    output_rows = warc.read_archives(spark, f"{tmp_path}/derived/conversion").collect()
    actual = [warc.parse_record(bytes(row.record)).body.decode() for row in output_rows]
    assert sorted(actual) == sorted([texts[0], texts[2], texts[3]] * len(files))
