"""Apply vectorized functions to a DataFrame in bounded-size blocks to limit task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mindgauge.llm.arrays import list_offsets, lists_from_offsets, lengths_to_offsets

BLOCK_SIZE = 2**20
_ROW_OVERHEAD = 512
_CELLS_PER_SLICE = 1024

BlockFunction = Callable[[pa.Array], Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Yield slices of about `block_size` string bytes or list elements, never splitting a row.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_list(values.type):
        lengths = np.diff(list_offsets(values))
    else:
        lengths = pc.binary_length(values).to_numpy()
    offsets = lengths_to_offsets(lengths + _ROW_OVERHEAD)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    # Workers are reused, and memory retained by Arrow's allocator is unavailable to NumPy.
    pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about `block_size` bytes in their `text` column."""
    for batch in batches:
        for row_slice in iter_block_slices(batch["text"], block_size):
            yield batch[row_slice]


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    """Regroup batches, in order, into tables of `rows_per_block` rows; the last may have fewer."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= rows_per_block:
            yield pa.Table.from_batches(
                [*buffer, batch[: rows_per_block - buffered_rows]]
            )
            batch = batch[rows_per_block - buffered_rows :]
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def add_columns(
    df: DataFrame,
    schema_ddl: str,
    block_fn: BlockFunction,
    input_column: Column | None = None,
) -> DataFrame:
    """Add the columns declared in `schema_ddl` by applying `block_fn` to each input block.

    No shuffle is needed, and only `input_column` (the sanitized `text` by default) is sent to
    Python. All rows and other columns are preserved; a column with an output name is overwritten.
    """
    return add_columns_per_task(df, schema_ddl, lambda: block_fn, input_column)


def add_columns_per_task(
    df: DataFrame,
    schema_ddl: str,
    make_block_fn: Callable[[], BlockFunction],
    input_column: Column | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like `add_columns`, but call `make_block_fn` once per task to create a stateful function."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for values in batches:
            block_fn = block_fn or make_block_fn()
            for row_slice in iter_block_slices(values, block_size):
                columns = zip(block_fn(values[row_slice]), arrow_fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    temp_column = temp_column_name()
    result_df = df.withColumn(
        temp_column,
        process_blocks(sanitize_text() if input_column is None else input_column),
    )
    return result_df.withColumns(
        {name: col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def sum_over_blocks(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate text blocks into an array of `shape`, using `accumulate(array, block)` in place.

    Each task computes its own partial sums, which are then summed slice by slice.
    """
    size = int(np.prod(shape))
    offsets = np.append(np.arange(0, size, _CELLS_PER_SLICE), size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in iter_text_blocks(batches):
            accumulate(sums, block)
        if sums.any():
            yield pa.record_batch(
                {
                    "first": offsets[:-1],
                    "sums": lists_from_offsets(sums.ravel(), offsets),
                }
            )

    def sum_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch({"first": batch["first"][:1], "sums": [total]})

    schema = "first bigint, sums array<double>"
    slice_sums_df = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_slice, schema)
    )
    sums = (
        slice_sums_df.toArrow()
        .sort_by("first")["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return sums.reshape(shape) if len(sums) else np.zeros(shape)
