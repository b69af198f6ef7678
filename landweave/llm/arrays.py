"""NumPy and Arrow helpers for tasks that process a partition in bounded slices."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 512 << 10
ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes in ``column``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        for start, stop in pairwise(find_run_bounds(end_offsets // size)):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group is split. Yield each batch with its group offsets."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_run_bounds(*(combined[key].to_numpy() for key in keys))
        pending = combined.slice(offsets[-2])
        if len(offsets) > 2:
            yield combined.slice(0, offsets[-2]), offsets[:-1]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a bigint column as unsigned 64-bit hashes."""
    return column.to_numpy().view(np.uint64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` into rows of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list array."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().to_numpy()
    )
