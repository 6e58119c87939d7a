"""Helpers for applying NumPy and Arrow kernels to a column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2**21
_BYTES_PER_ROW = 64

Kernel = Callable[[pa.Array], pa.Array]


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices that exceed `limit` by at most one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_sizes // limit, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def apply_kernel(kernel: Kernel, column: Column, result_type: str) -> Column:
    """Apply a kernel as a scalar Arrow UDF. Only the input column is sent to Python."""

    def run(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch[row_slice]) for row_slice in slice_by_bytes(batch)]
        )

    return arrow_udf(run, result_type)(column)


def apply_iterator_kernel(
    kernel_factory: Callable[[], Kernel], column: Column, result_type: str
) -> Column:
    """Like `apply_kernel`, but for kernels with expensive initialization or large results.

    Each task initializes the kernel once and yields results one slice at a time. The trade-off is
    that each such column needs its own Python worker.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for row_slice in slice_by_bytes(batch):
                yield kernel(batch[row_slice])

    return arrow_udf(run, result_type)(column)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list array to NumPy arrays. Null lists become empty arrays."""
    end_offsets = np.cumsum(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    ).tolist()
    values = list_array.flatten().to_numpy()
    return [values[start:end] for start, end in pairwise([0, *end_offsets])]
