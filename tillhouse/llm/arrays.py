"""NumPy and Arrow helpers for vectorized processing inside Spark tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit load.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def chunks(texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_rows` texts and `max_bytes`. An oversized text gets its own slice."""
    offsets = offsets_from_counts(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def sliding_ints(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a sliding-window view of the integer at each byte offset, zero-padding the end of the data."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


class Words(NamedTuple):
    """Word spans for a batch of texts. Text i contains the words in `bounds[i]:bounds[i + 1]`."""

    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        block_counts = (self.lengths + 7) // 8
        offsets = 8 * ranges(0, block_counts)
        values = self.octets[np.repeat(self.starts, block_counts) + offsets]
        values &= LOW_BYTE_MASKS[
            np.minimum(np.repeat(self.lengths, block_counts) - offsets, 8)
        ]
        sums = np.add.reduceat(
            mix64(values + offsets.view(np.uint64) * GOLDEN_GAMMA),
            offsets_from_counts(block_counts)[:-1],
        )
        return mix64(sums + self.lengths.view(np.uint64))


def split_words(data: bytes, offsets: np.ndarray, word_byte_table: bytes) -> Words:
    """Split `data` into maximal runs of bytes that `word_byte_table` maps to 1. Words never cross text boundaries."""
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(
        sliding_ints(data), starts, stops - starts, np.searchsorted(starts, offsets)
    )


def pack_blocks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at `starts` into binary blocks, so that Spark shuffles one row per block instead of per value."""
    offsets = np.append(starts, len(values)).astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack_blocks(blocks: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(flatten_bytes(blocks)[0], dtype)


def partition_by_hash(
    hashes: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition `columns` into one row per non-empty `shard`, packing each column's values in input order."""
    keys = np.sort(
        (hashes % np.uint64(num_shards)).view(np.int64) << 32 | np.arange(len(hashes))
    )
    shard_ids = (keys >> 32).astype(np.int32)
    order = keys & 0xFFFFFFFF
    starts, _ = find_runs(shard_ids)
    blocks = {
        name: pack_blocks(values.take(order), starts)
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[starts], **blocks})


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array in which row i contains the next `counts[i]` values."""
    return pa.ListArray.from_arrays(
        pa.array(offsets_from_counts(counts), pa.int32()), values
    )
