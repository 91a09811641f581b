"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow import filesystem
from furrow.llm import (
    decontamination,
    licences,
    near_duplicates,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    warc,
    warc_derivatives,
)
from furrow.llm.rows import text_bytes
from furrow.sources.parquet import get_table_path
from furrow.workspace import store

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(filesystem.escape_glob(get_table_path(data_dir, name)))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_predictions(
    scored_df: DataFrame, score: str, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col(score) >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), F.col(score).alias("score"), predicted
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model from the positive labels. Other labels only inform the class prior."""
    prior = labels.agg(F.zeroifnull(F.avg("toxic"))).first()[0]
    return toxicity.train_toxicity(docs, labels.where(F.col("toxic") == 1), prior)


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a sequence.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    examples = packing.tokenize_documents(
        docs.select("doc_id", "text"), tokenizer_path, END_OF_DOCUMENT
    )
    return packing.cut(examples.drop("text"))


def build_packing_plan(chunks: DataFrame) -> DataFrame:
    """Assign chunks from `tokenize_and_chunk` to sequences, replacing token ids with a checksum."""
    summary_df = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "loss_tokens",
    )
    return packing.place(summary_df).drop("loss_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on positive labels outside a 25% holdout."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    positive_labels = read_table(spark, data_dir, "labels").where(
        ~held_out & (F.col("quality") == 1)
    )
    scored_df = quality.score_quality(
        docs, quality.train_quality(docs, positive_labels)
    )
    return _select_predictions(scored_df, "quality", held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on toxic labels outside a 20% holdout."""
    docs = _read_document_texts(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "toxicity", held_out, TOXICITY_THRESHOLD
    )


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the supporting licence sentence identifiers."""
    return licences.scan_licences(_read_document_texts(spark, data_dir)).drop("text")


def archive_derivatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract metadata and plain-text records from a WARC directory, plus one row per error.

    If `out_dir` is set, the records are written as archives to its `metadata` and `conversion`
    subdirectories, and the `record` column is dropped from the result.
    """
    derivatives = warc_derivatives.build_derivatives(
        warc.read_archives(spark, data_dir)
    )
    if out_dir is None:
        return derivatives
    derivatives = store(derivatives, "derivatives")
    for record_type in ("metadata", "conversion"):
        warc.write_archives(
            derivatives.where(F.col("record_type") == record_type),
            f"{out_dir}/{record_type}",
        )
    return derivatives.drop("record")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all document chunks into 4096-token sequences."""
    return build_packing_plan(
        tokenize_and_chunk(_read_document_texts(spark, data_dir), tokenizer_dir)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, clustered by text features.

    The features are length, line count and bytes per character (a proxy for script). They depend
    only on the text, so exact duplicates have the same coordinates and tend to share a shard.
    """
    size = F.length(text_bytes()).cast("long") + 1
    features_df = _read_document_texts(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("lines"),
        (size / (F.zeroifnull(F.length("text")) + 1)).alias("bytes_per_char"),
    )
    dimensions = [F.log("size"), F.log("lines"), "bytes_per_char"]
    sharded_df = sharding.assign_shards(
        features_df, dimensions, "size", shards=shards, group="text_crc32"
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's contaminated words and matched benchmark items, using 10-grams."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    marked_df = decontamination.mark_matches(
        _read_document_texts(spark, data_dir), benchmark_df
    )
    item_ids = F.sort_array(
        F.array_distinct(F.col("matches.item_id").cast("array<string>"))
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return near_duplicates.similarity_classes(_read_document_texts(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the retained text.

    Spans of at least 50 bytes that appear in an earlier document count as removed.
    """
    return substring_dedup.mark_repeats(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _array_sum(F.col("removed.length")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
