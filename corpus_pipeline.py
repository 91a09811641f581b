"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory containing the auxiliary
`labels` and `benchmark` tables. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import decontamination, jobs, near_duplicates, substring_dedup, toxicity
from furrow.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxicity labels and drop the documents it flags."""
    model = jobs.fit_toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return toxicity.remove_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first. Null and empty texts count as equal."""
    return near_duplicates.deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop emptied documents, and update `n_chars`."""
    deduplicated_df = substring_dedup.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.remove_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences. A null or empty text yields only an EOS token."""
    return jobs.build_packing_plan(jobs.tokenize_and_chunk(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materializing each result as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
