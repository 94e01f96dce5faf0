"""Embedding vectors as whole numbers.

Whole numbers make sums, distances and inner products exact in any order, so
results don't depend on how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Components stay below this, so that squared distances are exact in float64.
LIMIT = 1 << 22


def whole_numbers(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, matrix)``: floor(scale * x) of every usable vector, and its row."""
    fits = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False), nan=-1) == size
    values = column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values.reshape(-1, size) * scale)
        usable = (np.abs(scaled) < LIMIT).all(axis=1)
    return np.flatnonzero(fits)[usable], scaled[usable].astype(np.int32)


def packed(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of ``matrix``."""
    width = matrix.dtype.itemsize * matrix.shape[1]
    data = pa.py_buffer(np.ascontiguousarray(matrix).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(matrix), [None, data]).cast(pa.binary())


def unpacked(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The matrix whose rows :func:`packed` wrote."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def integer_vectors(table: DataFrame, carry: tuple[str, ...] = (), size: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id``, the ``carry`` columns and ``vector``, the components
    floor(``scale`` * x) as 32-bit integers, from ``table (vec_id, embedding)``.

    Left out are vectors that are NULL, don't have ``size`` components or hold a
    component that is NULL, not finite, or 2**22 or more after scaling.
    """
    names = ["vec_id", *carry]

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matrix = whole_numbers(batch.column("embedding"), size, scale)
            kept = [batch.column(c).take(pa.array(rows)) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, packed(matrix)], [*names, "vector"])

    schema = "".join(f"{c} {table.schema[c].dataType.simpleString()}, " for c in names)
    return table.select(*names, "embedding").mapInArrow(convert, f"{schema}vector binary")
