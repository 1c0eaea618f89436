"""Vector columns as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of a whole ``embedding`` column, the smaller of equally frequent ones; 0 if there is none."""
    lengths = vectors.select(F.size("embedding").alias("length")).where("length > 0").groupBy("length").count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return usual.length if usual else 0


def matrix(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a list column, as doubles, and their places.

    Rows that are null, of another length or hold null or non-finite components
    are left out.
    """
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    rows = np.flatnonzero(lengths == length) if length else []
    if not len(rows):
        return np.zeros((0, length)), np.zeros(0, int)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    found = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False).reshape(-1, length)
    good = np.isfinite(found).all(1)
    return found[good], rows[good]


def packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row."""
    return pa.array([x.tobytes() for x in np.ascontiguousarray(rows)], pa.binary())


def unpacked(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
