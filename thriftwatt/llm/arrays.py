"""Vectorised helpers for runs and ranges, shared by executor-side code."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

_CODEC = pa.Codec("zstd", compression_level=1)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given `lengths`, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def expand_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element in consecutive runs of the given `lengths`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of keys below 2**32. Packing key and index into one integer sorts much faster."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= 0xFFFFFFFF
    return packed.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash in which each output bit depends on all input bits."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    return bits ^ bits >> 31


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Split `values` into lists of the given `lengths`, or wrap them in a single list by default."""
    return pa.ListArray.from_arrays(
        offsets([len(values)] if lengths is None else lengths).astype(np.int32), values
    )


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns. Delta encoding and byte shuffling make sorted columns very compact."""
    byte_planes = b"".join(
        np.diff(column, prepend=column.dtype.type(0))
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T.tobytes()
        for column in columns
    )
    return len(columns[0]).to_bytes(4, "little") + _CODEC.compress(
        byte_planes, asbytes=True
    )


def decompress_columns(
    compressed: bytes, dtypes: Sequence[DTypeLike]
) -> list[np.ndarray]:
    """Restore the columns encoded by `compress_columns`."""
    n_rows = int.from_bytes(compressed[:4], "little")
    bounds = offsets([np.dtype(dtype).itemsize for dtype in dtypes])
    byte_planes = np.frombuffer(
        _CODEC.decompress(compressed[4:], n_rows * bounds[-1]), np.uint8
    ).reshape(bounds[-1], n_rows)
    return [
        np.cumsum(byte_planes[start:end].T.ravel().view(dtype), dtype=dtype)
        for dtype, start, end in zip(dtypes, bounds, bounds[1:])
    ]
