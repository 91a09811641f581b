"""Column and UDF helpers that operators use to read documents and attach results."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from furrow.llm.arrays import batch_by_size, release_memory

# Text bytes per vectorised call: enough to amortise call overhead while still fitting in cache.
BLOCK_BYTES = 2**19


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def make_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from `batch_fn`, which returns one value for each text in a batch."""

    def process_texts(texts: pa.Array) -> pa.Array:
        release_memory()
        batches = batch_by_size((text.as_py() for text in texts), block_bytes)
        return pa.concat_arrays([batch_fn(batch) for batch in batches])

    return lambda text: F.arrow_udf(process_texts, return_type)(text_bytes(text))


def wrap_rows(frame: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_columns`."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return frame.select(F.struct("*").alias("row"), *aliased)


def unwrap_rows(frame: DataFrame, **results: Column) -> DataFrame:
    """Undo `wrap_rows` and add `results`, replacing any input columns with the same name."""
    columns = {name: F.col("row")[name] for name in frame.schema["row"].dataType.names}
    base_columns = {
        name.lower() if name.lower() in results else name: c
        for name, c in columns.items()
    }
    return frame.select(
        *[column.alias(name) for name, column in (base_columns | results).items()]
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a constant, non-empty array of longs as a single plan literal, regardless of size."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, as Spark skips subexpression elimination inside lambdas."""
    return F.transform(F.array(value), body)[0]
