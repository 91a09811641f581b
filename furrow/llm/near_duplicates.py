"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

Exact duplicates are first collapsed into one *node*. Nodes are bucketed by MinHash band hash, and
the smallest node id in a bucket is its *leader*. Buckets with the same leader form a *cell*, so a
text is shuffled once per leader instead of once per band. `verification` then checks each cell's
candidate pairs against their full n-gram sets. Bucket sizes are not capped.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import to_list_array
from furrow.llm.components import connected_components
from furrow.llm.minhash import LshBanding, ngram_hashes
from furrow.llm.rows import unwrap_rows, wrap_rows, text_bytes, make_text_udf
from furrow.llm.verification import TEXTS_PER_PARTITION, verify_links
from furrow.operators.joins import lookup_join
from furrow.workspace import store


def similarity_classes(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    part_texts: int = TEXTS_PER_PARTITION,
) -> DataFrame:
    """Cluster near-duplicate documents, returning (doc_id, class_id, n_links) for each input row.

    Two rows are linked if their texts are identical or their word `n`-gram sets have a Jaccard
    similarity of at least `threshold`. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. `n_links` counts the rows linked to
    each row, including exact duplicates. `class_id` is the minimum non-null `doc_id` in the row's
    connected component.

    A text with fewer than `n` words is one n-gram. One with no words links only to identical texts.
    """
    signatures, classes = _assign_similarity_classes(
        docs, n, threshold, recall, part_texts
    )
    return signatures.join(classes, "digest").select("doc_id", "class_id", "n_links")


def deduplicate_by_similarity(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Keep exactly one row per `similarity_classes` cluster: the one with the smallest `doc_id`.

    Ties on `doc_id` are broken by row content.
    """
    _, classes = _assign_similarity_classes(
        docs, n, threshold, recall, TEXTS_PER_PARTITION
    )
    representatives = (
        classes.where(F.col("first_id").eqNullSafe(F.col("class_id")))
        .groupBy("root")
        .agg(F.min(F.struct("digest", "first_id")).alias("winner"))
    )
    return unwrap_rows(
        _join_representative_rows(docs, representatives.select("winner.*"))
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256))


def _join_representative_rows(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row of `texts` to a single wrapped document on `digest` and `first_id`.

    Including the id in the join key avoids skew from heavily duplicated texts.
    """
    keyed_df = wrap_rows(
        docs, key=F.struct(_digest().alias("digest"), F.col("doc_id").alias("first_id"))
    )
    joined_df = keyed_df.join(
        texts.withColumn("key", F.struct("digest", "first_id")), "key"
    )
    representative = F.min_by(
        F.struct("row", *texts.columns), F.xxhash64(F.col("row").cast("string"))
    )
    return (
        joined_df.groupBy("key").agg(representative.alias("chosen")).select("chosen.*")
    )


def _assign_similarity_classes(
    docs: DataFrame, n: int, threshold: float, recall: float, part_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures with `digest`, and per-digest `root`, `class_id` and `n_links`."""
    banding = LshBanding.for_recall(threshold, recall)
    signatures = store(_compute_signatures(docs, n, banding), "signatures")
    distinct_texts = signatures.groupBy("digest", "size", "bands").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = store(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "texts"
    )

    candidates = _join_representative_rows(
        docs, _find_candidates(nodes, banding)
    ).select(
        "node",
        "copies",
        "size",
        "leaders",
        "cells",
        text_bytes("row.text").alias("data"),
    )
    forest = store(
        verify_links(store(candidates, "candidates"), n, threshold, part_texts), "links"
    )

    link_counts = forest.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_components = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(forest), "node", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    class_ids = node_components.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return signatures, store(
        lookup_join(node_components, class_ids, ["root"]), "classes"
    )


def _compute_signatures(docs: DataFrame, n: int, banding: LshBanding) -> DataFrame:
    def compute_band_hashes(texts: list[bytes]) -> pa.Array:
        ngrams, counts = ngram_hashes(texts, n)
        return to_list_array(
            (counts > 0) * banding.bands, banding.band_hashes(ngrams, counts).ravel()
        )

    return docs.select(
        "doc_id",
        _digest().alias("digest"),
        F.length(text_bytes()).alias("size"),
        make_text_udf(compute_band_hashes, "array<long>")("text").alias("bands"),
    )


def _find_candidates(nodes: DataFrame, banding: LshBanding) -> DataFrame:
    """Return nodes that share an LSH bucket, with their per-band `leaders` and their `cells`."""
    entries = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.count("*").alias("n")
    )
    leader_by_band = F.map_from_entries(F.collect_list(F.struct("band", "cell")))
    # A node in a singleton bucket is its own leader for that band.
    leaders = [
        F.coalesce(F.col("by_band")[band], F.col("node"))
        for band in range(banding.bands)
    ]
    return (
        lookup_join(entries, buckets.where(F.col("n") > 1).drop("n"), ["bucket"])
        .groupBy("node")
        .agg(leader_by_band.alias("by_band"), F.collect_set("cell").alias("cells"))
        .select("node", "cells", F.array(*leaders).alias("leaders"))
        .join(nodes.drop("bands"), "node")
    )
