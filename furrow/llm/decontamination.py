"""Find and remove training documents that contain benchmark text.

A word-level suffix array is built for each corpus shard and binary-searched for every suffix of the
benchmark items. The items are broadcast, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import to_list_array, counts_to_offsets
from furrow.llm.rows import unwrap_rows, wrap_rows, text_bytes, make_text_udf
from furrow.llm.suffix_array import SuffixArray, insert_separators
from furrow.llm.words import Words
from furrow.workspace import materialize

SHARD_BYTES = 2**21
ITEM_BLOCK_BYTES = 2**24
_BYTES_PER_ITEM_ID = 32


def mark_matches(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `matches` and `n_hit` (the count of words in any match) to each document.

    `items` has the columns `item_id` and `text`. A match (start, length, item_id) is a maximal
    word sequence that appears verbatim in an item. It has at least `min_words` words, or is an
    entire shorter item. Texts without words match nothing, items are deduplicated, and a null
    `item_id` is treated as a regular ID.

    Items are broadcast in blocks of about `block_bytes`, with one pass over the corpus per block.
    """
    marked_df = wrap_rows(docs, matches=F.array())
    for block_idx, block_df in enumerate(_partition_items(items, block_bytes)):
        if block_idx:
            marked_df = materialize(marked_df)
        marked_df = marked_df.withColumn(
            "found", _find_block_matches(block_df, F.col("row.text"), min_words)
        ).select(
            "row",
            "found.n_words",
            F.concat("matches", "found.matches").alias("matches"),
        )
    matches = F.sort_array("matches")
    return unwrap_rows(
        marked_df,
        n_words=F.col("n_words"),
        matches=matches,
        n_hit=_count_covered_words(matches),
    )


def remove_contaminated(
    docs: DataFrame, items: DataFrame, min_words: int = 10
) -> DataFrame:
    """Return the unmodified rows for which `mark_matches` finds no match."""
    marked_df = mark_matches(
        docs.select("text", F.struct("*").alias("doc")), items, min_words
    )
    return marked_df.where(F.size("matches") == 0).select("doc.*")


def longest_matches(marked_df: DataFrame) -> DataFrame:
    """Return each leaked item's longest match (`length`, `doc_id`, `start`) from `mark_matches`.

    Ties are broken by lowest `doc_id`, then earliest `start`. `n_matches` counts all of the
    item's matches.
    """
    best_match = F.min(
        F.struct((-F.col("length")).alias("shortfall"), "doc_id", "start")
    )
    return (
        marked_df.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(best_match.alias("best"), F.count("*").alias("n_matches"))
        .withColumn("length", -F.col("best.shortfall"))
        .select("item_id", "length", "best.doc_id", "best.start", "n_matches")
    )


def _partition_items(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the items into blocks of about `block_bytes` and deduplicate each block."""
    items = items.select("item_id", text_bytes().alias("data"))
    total_bytes = (
        items.agg(F.sum(F.length("data") + _BYTES_PER_ITEM_ID)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "data"), F.lit(n_blocks)) == block_idx
        ).distinct()


def _find_block_matches(items: DataFrame, text: Column, min_words: int) -> Column:
    """Return a struct column with the text's `n_words` and its `matches` against one item block."""
    table = items.toArrow()
    words = Words(table["data"].to_pylist())
    encoded = words.spellings().dictionary_encode()
    tokens = insert_separators(encoded.indices.to_numpy() + 1, words.counts)
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        (table["item_id"].combine_chunks(), encoded.dictionary, tokens, words.counts)
    )

    def search_shard(texts: list[bytes]) -> pa.Array:
        item_ids, vocabulary, queries, counts = broadcast_items.value
        shard = Words(texts)
        # Words outside the item vocabulary cannot be part of a match, so they act as separators.
        token_ids = (
            pc.index_in(shard.spellings(), vocabulary).fill_null(-1).to_numpy() + 1
        )
        suffix_array = SuffixArray(insert_separators(token_ids, shard.counts))
        raw_matches = np.stack(suffix_array.maximal_matches(queries, counts, min_words))
        item_idx, position, length = raw_matches[:, np.argsort(raw_matches[1])]
        offsets = counts_to_offsets(shard.counts + 1)
        text_idx = np.searchsorted(offsets, position, "right") - 1
        matches = pa.StructArray.from_arrays(
            [position - offsets[text_idx], length, item_ids.take(item_idx)],
            ["start", "length", "item_id"],
        )
        matches_per_text = to_list_array(
            np.bincount(text_idx, minlength=len(texts)), matches
        )
        return pa.StructArray.from_arrays(
            [shard.counts, matches_per_text], ["n_words", "matches"]
        )

    match_fields = f"start: long, length: long, item_id: {items.schema['item_id'].dataType.simpleString()}"
    return_type = f"struct<n_words: long, matches: array<struct<{match_fields}>>>"
    return make_text_udf(search_shard, return_type, SHARD_BYTES)(text)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by `start`."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        covered = acc["covered"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(end.alias("end"), covered.alias("covered"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("covered")), merge_match
    )["covered"]
