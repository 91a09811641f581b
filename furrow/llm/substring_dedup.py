"""Deduplicate substrings that occur in an earlier document, using a distributed suffix sort.

Sampled splitters range-partition all suffixes by their leading bytes. Each bucket is sorted with
multikey quicksort, making identical windows adjacent. Splitters include the document and position,
so a very frequent passage is spread over many buckets. Comparing bucket boundaries then finds the
first document that contains it. Results are exact because bytes are compared rather than hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.rows import unwrap_rows, wrap_rows, text_bytes
from furrow.llm.suffix_runs import Window
from furrow.llm.suffix_sort import find_repeats

_MAX_DOC_ID = 2**63 - 1


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 2**22,
    max_buckets: int = 2**14,
) -> DataFrame:
    """Remove repeated passages from each document's `text`; see `mark_repeats`.

    A character split by a span boundary is removed entirely. Documents whose text is fully removed
    are dropped. All other rows are kept, and texts without repeats, even null or empty, are unchanged.
    """
    marked = _mark_repeated_spans(
        docs, Window(min_bytes), bucket_bytes, max_buckets, whole_characters=True
    )
    is_unchanged = F.size("cut.removed") == 0
    return unwrap_rows(
        marked.where(is_unchanged | (F.length("cut.kept") > 0)),
        text=F.when(is_unchanged, F.col("row.text")).otherwise(
            F.col("cut.kept").cast("string")
        ),
    )


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 2**22,
    max_buckets: int = 2**14,
) -> DataFrame:
    """Add `removed`, the maximal repeated byte spans (start, length), and `kept`, the other bytes.

    A byte is repeated if it is in a substring of `min_bytes` bytes that also occurs in a document
    with a smaller `doc_id`. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Nothing is removed from null or short texts.

    Each task sorts the suffixes of about `bucket_bytes` of text, using roughly 40 times that much
    memory. A corpus that needs more than `max_buckets` buckets is sorted in multiple passes, which
    limits the number of splitters. Neither setting changes the result.
    """
    marked = _mark_repeated_spans(
        docs, Window(min_bytes), bucket_bytes, max_buckets, whole_characters=False
    )
    remaining_bytes = F.when(
        F.size("cut.removed") == 0, text_bytes("row.text")
    ).otherwise(F.col("cut.kept"))
    return unwrap_rows(marked, removed=F.col("cut.removed"), kept=remaining_bytes)


def _mark_repeated_spans(
    docs: DataFrame,
    window: Window,
    bucket_bytes: int,
    max_buckets: int,
    whole_characters: bool,
) -> DataFrame:
    """Return the wrapped rows with a `cut` struct of removed spans and remaining bytes."""
    if window.size < 1:
        raise ValueError("min_bytes must be at least 1")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    total_bytes, has_ambiguous_ids = (
        docs.select(
            doc_id.alias("doc"),
            F.octet_length("text").alias("n"),
            F.xxhash64("text").alias("h"),
        )
        .groupBy("doc")
        .agg(F.sum("n").alias("n"), (F.min("h") != F.max("h")).alias("ambiguous"))
        .agg(F.coalesce(F.sum("n"), F.lit(0)), F.bool_or("ambiguous"))
        .first()
    )
    # If each id maps to a single text, use a constant variant, which adds no shuffle cost.
    variant = F.xxhash64("text") if has_ambiguous_ids else F.lit(0).cast("long")
    texts = docs.select(
        doc_id.alias("doc"),
        variant.alias("variant"),
        F.lit(0).alias("start"),
        text_bytes().alias("data"),
    )

    join_keys = ["doc", "variant"] if has_ambiguous_ids else ["doc"]
    spans_by_doc = (
        find_repeats(texts, window, total_bytes, bucket_bytes, max_buckets)
        .select(
            *join_keys,
            (F.shiftleft(F.col("start").cast("long"), 32) + F.col("length")).alias(
                "span"
            )
        )
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(F.collect_set("span").alias("spans"))
    )

    @F.arrow_udf(
        "struct<removed: array<struct<start: long, length: long>>, kept: binary>"
    )
    def remove_spans_udf(data: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct({"start": pa.int64(), "length": pa.int64()})
        results = [
            (
                _remove_spans(
                    text.as_py(), doc_spans.values.to_numpy(), whole_characters
                )
                if text.is_valid
                else ([], b"")
            )
            for text, doc_spans in zip(data, spans)
        ]
        return pa.array(
            results, pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})
        )

    joined = wrap_rows(docs, doc=doc_id, variant=variant).join(
        spans_by_doc, join_keys, "left"
    )
    affected_text = F.when(F.col("spans").isNotNull(), text_bytes("row.text"))
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return joined.select(
        "row",
        remove_spans_udf.asNondeterministic()(affected_text, "spans").alias("cut"),
    )


def _remove_spans(
    data: bytes, spans: np.ndarray, whole_characters: bool
) -> tuple[list[tuple], bytes]:
    """Merge spans encoded as start * 2**32 + length, and return them with the remaining bytes."""
    starts, lengths = np.divmod(np.sort(spans), 2**32)
    ends = np.maximum.accumulate(starts + lengths)
    has_gap = starts[1:] > ends[:-1]
    starts, ends = (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    parts = [data[end:start] for end, start in zip([0, *ends], [*starts, len(data)])]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return [(start, end - start) for start, end in zip(starts, ends)], b"".join(parts)
