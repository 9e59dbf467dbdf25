"""Helpers for running Python UDFs on Arrow batches of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_SIZE = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one.

    With Spark's default of 64 MiB, a task uses several times that much off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(_SLICE_SIZE))


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = _SLICE_SIZE,
) -> Column:
    """Apply ``func`` to Arrow arrays of ``columns``, producing a column of ``return_type``.

    Each call receives about ``size`` bytes or elements of the first column, or a single value that is larger.
    """
    limit_arrow_batch_size(SparkSession.active())

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for start, stop in _slice_bounds(arrays[0], size):
                yield func(*(array[start:stop] for array in arrays))
        # The Python worker is reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    args_struct = struct(
        *(column.alias(f"argument{i}") for i, column in enumerate(columns))
    )
    # Mark as nondeterministic so the optimizer does not duplicate the UDF call in every filter on its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()(args_struct)


def apply_row_udf(
    func: Callable[..., object], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` row by row via :func:`apply_arrow_udf`. Use when the work per row outweighs the call overhead."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def evaluate(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_arrow_udf(evaluate, return_type, *columns)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _slice_bounds(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist(), len(values)]
    )
