"""Helpers for processing Arrow text batches in Python workers with bounded memory."""

from collections.abc import Callable, Iterable, Sequence
from itertools import filterfalse, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Kernels use tens of bytes of memory per input byte, so batches are split into slices of this size.
SLICE_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CACHED_SEGMENTS = 250_000

# A key packs the segment's bytes and length into two 64-bit words, ruling out false cache hits.
KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

Built = TypeVar("Built")


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def compute_segment_keys(
    data: np.ndarray, offsets: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's low and high key words and a hash of ``hash_bits`` bits."""
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    word_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    low = word_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = word_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    high |= sizes.astype(np.uint64) << 56
    slots = (low ^ (low >> 32) ^ high * _HASH_MULTIPLIERS[0]) * _HASH_MULTIPLIERS[
        1
    ] >> (64 - hash_bits)
    return low, high, slots.astype(np.int64)


def apply_in_slices(
    kernel: Callable[[pa.Array], pa.Array], values: Column, data_type: str
) -> Column:
    """Apply a kernel to a string or list column in slices, without splitting individual values.

    The JVM and Python each hold several copies of a batch during transfer, so this also sets the
    session's Arrow batch size limit to ``SLICE_BYTES`` unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)

    @arrow_udf(data_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        length_fn = (
            pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        )
        lengths = length_fn(batch).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        return pa.concat_arrays(
            [kernel(batch[start:end]) for start, end in pairwise(boundaries)]
        )

    return process_batch(values)


def cache_per_worker(
    factory: Callable[..., Built], *arguments: Any
) -> Callable[[], Built]:
    """Broadcast the arguments and return a getter caching ``factory(*arguments)`` per worker."""
    broadcast = SparkSession.active().sparkContext.broadcast({"arguments": arguments})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


class SegmentCache:
    """Two-generation cache of token IDs for a worker's most recently seen text segments."""

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[bytes]]):
        self._encode = encode
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def ids(self, segments: pa.Array) -> pa.Array:
        """Return packed token IDs per segment. Only distinct segments incur Python overhead."""
        if len(self._recent) > CACHED_SEGMENTS:
            self._older, self._recent = self._recent, {}
        recent = self._recent
        older = self._older
        misses = []
        dict_array = segments.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        for segment in filterfalse(recent.__contains__, distinct):
            if segment in older:
                recent[segment] = older[segment]
            else:
                misses.append(segment)
        recent.update(
            zip(misses, self._encode([s.decode(errors="replace") for s in misses]))
        )
        packed_ids = pa.array(list(map(recent.__getitem__, distinct)), pa.binary())
        # Evict long segments: they rarely recur and would make the cache size depend on the input.
        for segment in misses:
            if len(segment) > 32:
                del recent[segment]
        return packed_ids.take(dict_array.indices)

    def joined_ids(
        self, data: np.ndarray, segment_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> pa.Array:
        """Return packed token IDs per text. ``segment_offsets`` must include ``text_offsets``."""
        ids, id_offsets = to_byte_buffers(
            self.ids(from_byte_buffers(data, segment_offsets))
        )
        return from_byte_buffers(
            ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        )


class VectorizedSegmentCache(SegmentCache):
    """Caches short segments in a NumPy hash table, so only cache misses incur Python overhead.

    Token IDs must be 32-bit, and a segment must not have more IDs than bytes. On a hash collision,
    the new segment evicts the existing entry.
    """

    def __init__(self, encode: Callable[[Sequence[str]], Iterable[bytes]]):
        super().__init__(encode)
        self._bits = (4 * CACHED_SEGMENTS).bit_length()
        self._low, self._high = np.zeros((2, 2**self._bits), np.uint64)
        self._counts = np.zeros(2**self._bits, np.uint8)
        self._ids = np.zeros((2**self._bits, KEY_BYTES), np.uint32)

    def _stored(self, slots: np.ndarray) -> pa.Array:
        counts = self._counts[slots]
        ids = self._ids.take(slots, axis=0)[
            np.arange(KEY_BYTES, dtype=np.uint8) < counts[:, None]
        ]
        return from_byte_buffers(
            ids, np.append(0, np.cumsum(counts, dtype=int)) * ids.itemsize
        )

    def _store(
        self, ids: pa.Array, low: np.ndarray, high: np.ndarray, slots: np.ndarray
    ) -> None:
        slots, first_idx = np.unique(slots, return_index=True)
        packed_ids, offsets = to_byte_buffers(ids.take(first_idx))
        rows = np.zeros((len(slots), KEY_BYTES), np.uint32)
        counts = np.diff(offsets) // rows.itemsize
        rows[np.arange(KEY_BYTES) < counts[:, None]] = packed_ids.view(np.uint32)
        self._low[slots], self._high[slots] = low[first_idx], high[first_idx]
        self._counts[slots], self._ids[slots] = counts, rows

    def ids(self, segments: pa.Array) -> pa.Array:
        """Return packed token IDs per segment."""
        dict_array = segments.dictionary_encode()
        data, offsets = to_byte_buffers(dict_array.dictionary)
        low, high, slots = compute_segment_keys(data, offsets, self._bits)
        is_hit = (self._low[slots] == low) & (self._high[slots] == high)
        is_long = np.diff(offsets) > KEY_BYTES
        hit_idx, miss_idx, long_idx = map(
            np.flatnonzero, (is_hit, ~is_hit & ~is_long, is_long)
        )
        misses = dict_array.dictionary.take(miss_idx).to_numpy(zero_copy_only=False)
        encoded = pa.array(
            self._encode([s.decode(errors="replace") for s in misses]), pa.binary()
        )
        id_arrays = [
            self._stored(slots[hit_idx]),
            encoded,
            super().ids(dict_array.dictionary.take(long_idx)),
        ]
        self._store(encoded, low[miss_idx], high[miss_idx], slots[miss_idx])
        inverse_idx = np.argsort(
            np.concatenate([hit_idx, miss_idx, long_idx]), kind="stable"
        )
        return pa.concat_arrays(id_arrays).take(inverse_idx).take(dict_array.indices)
