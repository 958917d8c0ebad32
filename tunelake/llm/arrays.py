"""NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 21


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Row ranges of texts or lists, each holding about ``SLICE_BYTES`` elements or one longer value."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(length(values).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(values)])
        if start < stop
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``keys`` into tables of about ``rows`` rows that cut no group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows and (
            cut := int(run_starts(*(batch[key].to_numpy() for key in keys))[-1])
        ):
            yield pa.Table.from_batches([*held[:-1], batch[:cut]])
            held = [batch[cut:]]
    if held:
        yield pa.Table.from_batches(held)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any column differs from the row before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where segments of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_segments(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of segments of the given lengths: its segment, and its position in it."""
    segment = np.repeat(np.arange(len(counts)), counts)
    return segment, np.arange(len(segment)) - counts_to_offsets(counts)[segment]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment's rows; zero for an empty segment."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(values, offsets[filled], axis=0)
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), sums.dtype)
    result[filled] = sums
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: a one-to-one map of 64-bit words in which every bit affects every other."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bytes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and the bytes of binary values laid end to end; null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The inverse of :func:`unpack_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """One list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """One struct per row of the equally long ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
