"""Read and write web archives (WARC, ISO 28500), with one record per row."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Generator, Iterator
from typing import BinaryIO, NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.arrays import batch_by_size
from furrow.llm.rows import BLOCK_BYTES

RECORD_END = "\r\n\r\n"
# Size limit of a single column value. A corrupt Content-Length can be arbitrarily large.
_MAX_BLOCK_BYTES = 2**31 - 2**20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS + 16
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_HEADER_END = re.compile(rb"\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, headers and a body."""

    start: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse `data`, keeping header order, case and duplicates. Invalid UTF-8 becomes U+FFFD."""
        head, *body = _HEADER_END.split(data, 1)
        start, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split("\n")
        fields = [line.split(":", 1) for line in lines if ":" in line]
        return cls(
            start.strip(),
            [(name.strip(), value.strip()) for name, value in fields],
            b"".join(body),
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming the body to its content block. Raises ValueError if corrupt."""
    record = Message.parse(data)
    length = _block_length(record)
    if length is None:
        raise ValueError("this is not a WARC record")
    if len(record.body) < length:
        raise ValueError("the record is cut short")
    return record._replace(body=record.body[:length])


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding Content-Length and omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return RECORD_END.encode().join([head.encode(), block, b""])


def digest(data: bytes) -> str:
    """Compute the conventional WARC digest: base32 SHA-1, prefixed with the algorithm name."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check `data` against a prefixed hex or base32 digest. Return None if it is unverifiable."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(actual).decode().lower()
    return value in (actual.hex(), base32, base32.rstrip("="))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives from a path or glob into rows of (file, offset, record).

    Offsets are in uncompressed bytes. Each file is read by a single task and must be under 2 GB
    (1 GB is typical). Corrupt data produces a row that `parse_record` rejects, and reading resumes
    at the next record or gzip member. Later offsets exclude data that could not be decompressed.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file.as_py(), offset, record)
            for batch in batches
            for file, content in zip(batch["path"], batch["content"])
            for offset, record in _iter_records(content.as_py())
        )
        for block in batch_by_size(rows, BLOCK_BYTES, lambda row: len(row[2])):
            yield pa.record_batch(list(zip(*block)), ["file", "offset", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "file string, offset long, record binary")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the non-null `record` values to a new directory of gzipped archives, one per task."""
    unterminated = F.substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    lines = records.where(F.col("record").isNotNull()).select(unterminated)
    lines.write.text(path, compression="gzip", lineSep=RECORD_END)


def _block_length(record: Message) -> int | None:
    length = record.by_name().get("content-length", "")
    valid = record.start.startswith("WARC/") and re.fullmatch(r"[0-9]{1,20}", length)
    return int(length) if valid else None


def _iter_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    if not content.startswith(_GZIP_MAGIC):
        yield from _split_stream(io.BytesIO(content), 0)
        return
    start = offset = 0
    while start >= 0:
        reader = _GzipMemberReader(content, start)
        offset = yield from _split_stream(io.BufferedReader(reader), offset)
        start = content.find(_GZIP_MAGIC, reader.start + 1)


def _split_stream(
    stream: BinaryIO, pos: int
) -> Generator[tuple[int, bytes], None, int]:
    """Yield (offset, record) from a stream starting at offset `pos`. Return the final offset."""
    head, resyncing = bytearray(), False
    try:
        for line in stream:
            starts_record, is_blank = _VERSION_LINE.fullmatch(line), not line.strip()
            if head and (starts_record or is_blank):
                offset, record = pos - len(head), bytes(head)
                length = _block_length(Message.parse(record)) if is_blank else None
                if length is not None:
                    block = stream.read(min(length, _MAX_BLOCK_BYTES))
                    terminator = RECORD_END.encode() if len(block) == length else b""
                    record, pos = b"".join([head, line, block, terminator]), pos + len(
                        block
                    )
                yield offset, record
                head, resyncing = bytearray(), length is None
            resyncing &= not starts_record
            if not (resyncing or is_blank):
                head += line
            pos += len(line)
    except (EOFError, zlib.error):
        yield pos - len(head), bytes(head)
    else:
        if head:
            yield pos - len(head), bytes(head)
    return pos


class _GzipMemberReader(io.RawIOBase):
    """A streaming gzip reader that, unlike `gzip`, exposes the current member's `start` offset."""

    def __init__(self, content: bytes, start: int):
        self._content = content
        self.start = start
        self._at = start
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and self.start < len(self._content):
            compressed = self._content[self._at : self._at + io.DEFAULT_BUFFER_SIZE]
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self.start = self._at = (
                    self._at + len(compressed) - len(self._inflater.unused_data)
                )
                self._inflater = zlib.decompressobj(_GZIP_WBITS)
            elif compressed or data:
                self._at += len(compressed) - len(self._inflater.unconsumed_tail)
            else:
                raise EOFError("the last gzip member is cut short")
        buffer[: len(data)] = data
        return len(data)
