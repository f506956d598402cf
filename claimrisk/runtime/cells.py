"""Serialize numeric columns into one binary cell, so Spark moves a compressed block instead of a row per value."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def packed(ascending: Sequence[str] = (), /, **columns: np.ndarray) -> bytes:
    """Serialize equal-length ``columns`` to Parquet bytes, delta-encoding the mostly sorted ones in ``ascending``."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        use_dictionary=[name for name in columns if name not in ascending],
        column_encoding=dict.fromkeys(ascending, "DELTA_BINARY_PACKED"),
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def to_numpy_columns(cell: bytes, *column_names: str) -> list[np.ndarray]:
    """Deserialize the named columns of a binary cell into NumPy arrays, which may be read-only."""
    table = pq.ParquetFile(pa.BufferReader(cell), pre_buffer=False).read(
        column_names, use_threads=False
    )
    return [table[name].to_numpy() for name in column_names]
