"""Helpers for transferring text between Spark, Arrow and NumPy in size-bounded batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linkhealth.llm.columns import quote_identifier

# Approximate bytes of text a Python worker processes at a time. A longer text is processed whole.
SLICE_BYTES = 1 << 21

BatchFunction = Callable[[pa.Array], list[pa.Array]]


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a binary array, each covering about `target_bytes` bytes."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + target_bytes)), len(values)
        )
        yield slice(start, end)
        start = end


def replace_column(
    df: DataFrame,
    column: str,
    value: Column,
    schema: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Replace `column` with the columns in `schema`, computed in Python from the binary `value`.

    `make_batch_fn` is called once per task and returns the function to apply to each slice. Results
    are yielded one slice at a time, so they can safely be several times larger than the input.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_names = df.drop(column, *added_schema.names).columns
    # Alias passthrough columns by position, since Python UDFs cannot handle names with dots.
    passthrough_cols = [
        col(quote_identifier(name)).alias(f"_{i}")
        for i, name in enumerate(passthrough_names)
    ]
    input_df = df.select(*passthrough_cols, value.alias("value"))
    output_schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for row_slice in iter_slices(batch["value"]):
                *passthrough, values = batch[row_slice].columns
                yield pa.record_batch(
                    passthrough + batch_fn(values), names=output_schema.names
                )

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_names, *added_schema.names
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def binary_to_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def numpy_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        offsets.astype(np.int64) * data.itemsize,
        np.ascontiguousarray(data).view(np.uint8),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
