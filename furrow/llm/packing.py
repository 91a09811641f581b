"""Pack training examples into sequences, subject to limits on tokens, segments and loss tokens.

Tokenize the examples, chunk oversized ones with `cut`, assign chunks to sequences with `place`,
then call `assemble_sequences`. An example has the columns `ids` (see `tokens.make_tokenizer_udf`)
and `loss_mask`, a string with 1 for each token that contributes to the loss and 0 otherwise. A null
mask means that all tokens contribute.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.llm.arrays import batch_by_size
from furrow.llm.rows import unwrap_rows, wrap_rows
from furrow.llm.tokens import ID_BYTES, make_tokenizer_udf
from furrow.workspace import store

# Target chunks per packing pool. Larger pools pack more tightly, but runtime grows quadratically.
POOL_PIECES = 2048


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_documents(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Tokenize `text` into `ids` and append `eos_id`. All tokens contribute to the loss."""
    ids = F.concat(
        make_tokenizer_udf(docs.sparkSession, tokenizer_file)("text"),
        _token_id_literal(eos_id),
    )
    return unwrap_rows(
        wrap_rows(docs, ids=ids), ids=F.col("ids"), loss_mask=F.lit(None).cast("string")
    )


def tokenize_instructions(
    pairs: DataFrame, tokenizer_file: str, eos_id: int
) -> DataFrame:
    """Tokenize `prompt` and `response` into `ids`, append `eos_id`, and mask the prompt's loss."""
    encode = make_tokenizer_udf(pairs.sparkSession, tokenizer_file)
    response_ids = F.concat(encode("response"), _token_id_literal(eos_id))
    mask = F.concat(
        F.repeat(F.lit("0"), _count_tokens("asked")),
        F.repeat(F.lit("1"), _count_tokens("answer")),
    )
    encoded_df = wrap_rows(pairs, asked=encode("prompt"), answer=response_ids)
    return unwrap_rows(encoded_df, ids=F.concat("asked", "answer"), loss_mask=mask)


def cut(examples: DataFrame, limits: SequenceLimits = SequenceLimits()) -> DataFrame:
    """Return one row per chunk, with its `ids`, `loss_mask`, `start`, `length` and `loss_tokens`.

    Examples within `limits` are kept intact. Others are split into consecutive chunks that fit.
    `example_tokens` is the length before splitting. Examples with null or empty ids are dropped.
    """
    num_tokens = _count_tokens("ids")
    exceeds_loss_limit = (
        _count_loss_tokens(F.col("loss_mask"), num_tokens) > limits.loss_tokens
    )
    stride = F.when(
        exceeds_loss_limit, min(limits.tokens, limits.loss_tokens)
    ).otherwise(limits.tokens)
    starts = F.when(
        F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1, "stride")
    )
    chunks = wrap_rows(examples, total=num_tokens, stride=stride).withColumn(
        "start", F.explode(starts)
    )

    start = F.col("start")
    length = F.least("stride", F.col("total") - start)
    mask = F.substring("row.loss_mask", start + 1, length)
    return unwrap_rows(
        chunks,
        ids=F.substring("row.ids", start * ID_BYTES + 1, length * ID_BYTES),
        loss_mask=mask,
        start=start.cast("long"),
        length=length.cast("long"),
        loss_tokens=_count_loss_tokens(mask, length).cast("long"),
        example_tokens=F.col("total").cast("long"),
    )


def place(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Only `length` and `loss_tokens` are required, so drop `ids` first if you only need the plan.
    Chunks are hash-partitioned into pools on all columns, which mixes sources and spreads out
    duplicate texts. Each pool is packed with `dot_product_packing`. Every row is assigned,
    including duplicates. Sequence ids are unique but not consecutive.
    """
    stored_df = store(
        wrap_rows(chunks, length=F.col("length"), loss=F.col("loss_tokens")), "pieces"
    )
    num_pools = max(1, math.ceil(stored_df.count() / pool_pieces))

    def pack_pool(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Only identical rows can cause an oversized pool, which is then packed block by block.
        slices = (
            b[start : start + pool_pieces]
            for b in batches
            for start in range(0, len(b), pool_pieces)
        )
        base_id = key[0].as_py() << 32
        for block in batch_by_size(slices, 2 * pool_pieces):
            batch = pa.concat_batches(block).sort_by("draw")
            sequence_ids, offsets = dot_product_packing(
                batch["length"].to_numpy(), batch["loss"].to_numpy(), limits
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence": base_id + sequence_ids,
                    "offset": offsets,
                }
            )
            base_id += int(sequence_ids.max()) + 1

    output_schema = (
        StructType([stored_df.schema["row"]])
        .add("sequence", "long")
        .add("offset", "long")
    )
    packed_df = (
        stored_df.withColumn("draw", F.xxhash64(F.col("row").cast("string")))
        .withColumn("pool", F.pmod("draw", F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
    )
    return unwrap_rows(packed_df, sequence_id=F.col("sequence"), offset=F.col("offset"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one unpadded row per sequence, with its `ids`, `loss_mask` and `segment_lengths`."""
    mask = F.coalesce(
        "loss_mask", F.repeat(F.lit("1"), F.col("length").cast("int"))
    ).alias("mask")
    segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids", mask)))
    return (
        packed_df.groupBy("sequence_id")
        .agg(segments.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.array_join("parts.mask", "").alias("loss_mask"),
            F.col("parts.length").alias("segment_lengths"),
        )
    )


def dot_product_packing(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset using vector bin packing (Panigrahy et al., 2011).

    Sequences are filled one at a time. Among the chunks that fit, each step picks the one whose
    demand vector has the largest dot product with the remaining capacity. Each dimension is
    weighted by its average demand, so the tightest constraint matters most.
    """
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens], axis=1)
    if not (demands <= capacity).all():
        raise ValueError(
            "a piece exceeds the limits; cut the examples with the same limits first"
        )
    relative_demands = demands / capacity
    weighted_demands = (
        relative_demands * relative_demands.mean(axis=0) / capacity
    ).T.copy()

    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    unassigned = np.ones(len(lengths), bool)
    current_id = 0
    free_capacity = capacity.copy()
    for _ in range(len(lengths)):
        eligible = (
            unassigned
            & (lengths <= free_capacity[0])
            & (loss_tokens <= free_capacity[2])
        )
        if free_capacity[1] == 0 or not eligible.any():
            eligible = unassigned
            current_id = current_id + 1
            free_capacity = capacity.copy()
        best_idx = np.where(eligible, free_capacity @ weighted_demands, -1).argmax()
        sequence_ids[best_idx], offsets[best_idx], unassigned[best_idx] = (
            current_id,
            capacity[0] - free_capacity[0],
            False,
        )
        free_capacity -= demands[best_idx]
    return sequence_ids, offsets


def _token_id_literal(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(ID_BYTES, "little"))


def _count_tokens(ids_col: str) -> Column:
    return (F.length(ids_col) / ID_BYTES).cast("int")


def _count_loss_tokens(mask: Column, length: Column) -> Column:
    return F.coalesce(F.length(F.replace(mask, F.lit("0"))), length)
