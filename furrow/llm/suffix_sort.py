"""Spark stages of the distributed suffix sort: sample, partition, sort, merge at boundaries."""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import suffix_buckets
from furrow.llm.suffix_buckets import (
    SHUFFLE_BLOCK_SCHEMA,
    SAMPLE_SCHEMA,
    SAMPLES_PER_BUCKET,
    SPAN_SCHEMA,
    Splitters,
)
from furrow.llm.suffix_runs import Runs, Window
from furrow.operators.joins import lookup_join
from furrow.workspace import store

Batches = Iterator[pa.RecordBatch]


def find_repeats(
    texts: DataFrame,
    window: Window,
    total_bytes: int,
    bucket_bytes: int,
    max_buckets: int,
) -> DataFrame:
    """Return overlapping `SPAN_SCHEMA` spans covering every window also found in a lower `doc`.

    `texts` has the columns doc, variant, start and data. If it needs more than `max_buckets`
    buckets, the suffixes are first hash-partitioned into *sweeps* within that limit and
    materialized. Each sweep is sorted with its own splitters, so the work stays linear in the
    corpus size.
    """
    num_sweeps = max(1, math.ceil(total_bytes / (bucket_bytes * max_buckets)))
    bytes_per_core = math.ceil(
        total_bytes / texts.sparkSession.sparkContext.defaultParallelism
    )
    bucket_bytes = max(SAMPLES_PER_BUCKET, min(bucket_bytes, bytes_per_core))
    # A partitioning task buffers as many runs as a sort task holds.
    max_buffered_runs = 2 * bucket_bytes // (window.reach + 2)
    sample = store(
        _sample_suffixes(texts, window, bucket_bytes, num_sweeps),
        "suffix-sample",
        "sweep",
    )

    def get_splitters(sweep: int) -> Splitters:
        return _collect_splitters(sample.where(F.col("sweep") == sweep), window)

    if num_sweeps == 1:
        return _sort_and_find_repeats(
            texts,
            suffix_buckets.read_texts,
            window,
            get_splitters(0),
            max_buffered_runs,
        )

    def partition_by_sweep(batches: Batches) -> Batches:
        blocks = suffix_buckets.read_texts(batches, window)
        assigned = (
            (runs, suffix_buckets.assign_sweeps(runs, num_sweeps)) for runs in blocks
        )
        return suffix_buckets.to_shuffle_blocks(assigned, max_buffered_runs)

    partitioned = store(
        texts.mapInArrow(partition_by_sweep, SHUFFLE_BLOCK_SCHEMA),
        "suffix-sweeps",
        "bucket",
    )
    sweep_spans = []
    for sweep in range(num_sweeps):
        sweep_blocks = partitioned.where(F.col("bucket") == sweep)
        spans = _sort_and_find_repeats(
            sweep_blocks,
            suffix_buckets.read_parcels,
            window,
            get_splitters(sweep),
            max_buffered_runs,
        )
        sweep_spans.append(store(spans, "sweep-spans"))
    return reduce(DataFrame.union, sweep_spans)


def _sample_suffixes(
    texts: DataFrame, window: Window, bucket_bytes: int, num_sweeps: int
) -> DataFrame:
    """Sample suffixes uniformly, returning `SAMPLE_SCHEMA` rows with an added `sweep` column."""
    num_suffixes = F.length("data") - window.size + 1
    jitter = F.pmod(F.xxhash64("doc", "data"), F.lit(2**32)) / 2**32
    num_samples = F.floor(num_suffixes * (SAMPLES_PER_BUCKET / bucket_bytes) + jitter)

    def extract_excerpt(sample_idx: Column) -> Column:
        """Extract enough text for a sampled suffix's full run, identified by its position."""
        position = F.pmod(F.xxhash64("doc", sample_idx), num_suffixes)
        start = F.greatest(position - window.reach, F.lit(0)).cast("int")
        data = F.substring("data", start + 1, window.size + 2 * window.reach)
        return F.struct(
            position.alias("variant"), start.alias("start"), data.alias("data")
        )

    def build_samples(batches: Batches) -> Batches:
        for runs in suffix_buckets.read_texts(batches, window):
            offsets = runs.anchor - runs.variant
            is_sampled = (runs.low <= offsets) & (offsets <= runs.high)
            samples = suffix_buckets.to_sample_batch(
                runs[is_sampled], offsets[is_sampled]
            )
            yield samples.append_column(
                "sweep", suffix_buckets.assign_sweeps(runs[is_sampled], num_sweeps)
            )

    excerpts = F.inline(
        F.when(
            num_samples > 0,
            F.transform(F.sequence(F.lit(1), num_samples), extract_excerpt),
        )
    )
    return texts.select("doc", excerpts).mapInArrow(
        build_samples, f"{SAMPLE_SCHEMA}, sweep long"
    )


def _collect_splitters(sample: DataFrame, window: Window) -> Splitters:
    """Sort and downsample in Spark, collecting only the selected splitters to the driver."""

    def downsample(batches: Batches) -> Batches:
        return (suffix_buckets.select_splitters(batch, window) for batch in batches)

    downsampled = (
        sample.drop("sweep").orderBy("key").mapInArrow(downsample, SAMPLE_SCHEMA)
    )
    return Splitters.of(downsampled.toArrow(), window)


def _sort_and_find_repeats(
    source: DataFrame,
    read_runs: Callable[[Batches, Window], Iterator[Runs]],
    window: Window,
    splitters: Splitters,
    max_buffered_runs: int,
) -> DataFrame:
    """Sort the suffixes that `read_runs` reads from `source` and return the duplicate spans."""
    splitters_bc = source.sparkSession.sparkContext.broadcast(tuple(splitters))

    def partition_by_bucket(batches: Batches) -> Batches:
        return suffix_buckets.partition_runs(
            read_runs(batches, window),
            Splitters(*splitters_bc.value),
            max_buffered_runs,
        )

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        runs = Runs.join(list(suffix_buckets.read_parcels(blocks.to_batches(), window)))
        return suffix_buckets.repeated_spans(
            runs, Splitters(*splitters_bc.value).around(bucket)
        )

    buckets = source.mapInArrow(partition_by_bucket, SHUFFLE_BLOCK_SCHEMA).groupBy(
        "bucket"
    )
    spans = store(buckets.applyInArrow(sort_bucket, SPAN_SCHEMA), "repeated-spans")
    splitters_bc.destroy()

    boundary_spans = spans.where(F.col("boundary").isNotNull())
    min_docs = boundary_spans.groupBy("boundary").agg(F.min("doc").alias("earliest"))
    boundary_repeats = lookup_join(boundary_spans, min_docs, ["boundary"]).where(
        F.col("doc") > F.col("earliest")
    )
    return spans.where(F.col("boundary").isNull()).unionByName(
        boundary_repeats.drop("earliest")
    )
