"""Exact token counts using a two-tier map-side lookup. Pre-tokens are never shuffled.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses fall back
to a per-worker cache, and only cache misses are encoded. The table is built from a sample, which
affects performance but never the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.llm.batches import (
    KEY_BYTES,
    from_byte_buffers,
    to_byte_buffers,
    apply_in_slices,
    cache_per_worker,
    compute_segment_keys,
)
from wickline.llm.expressions import text_or_empty
from wickline.llm.pretokens import ID_BYTES, ByteLevelEncoder, read_byte_level_tokenizer


class TokenCountTable:
    """A single-probe hash table with 17 bytes per slot. On collision, the first pre-token is kept."""

    def __init__(self, pretokens: pa.Array, counts: np.ndarray):
        self._bits = max(len(pretokens), 1).bit_length() + 1
        self._low, self._high = np.zeros((2, 2**self._bits), np.uint64)
        self._counts = np.zeros(2**self._bits, np.uint8)
        low, high, slots = compute_segment_keys(*to_byte_buffers(pretokens), self._bits)
        slots, first = np.unique(slots, return_index=True)
        self._low[slots], self._high[slots] = low[first], high[first]
        self._counts[slots] = counts[first]

    def counts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token delimited by ``boundaries``, or 0 on a miss."""
        low, high, slots = compute_segment_keys(data, boundaries, self._bits)
        hit = (self._low[slots] == low) & (self._high[slots] == high)
        return (self._counts[slots] * hit).astype(np.int64)


def _find_frequent_pretokens(
    docs: DataFrame, tokenizer: str, sample_size: int, max_entries: int
) -> pa.Table:
    """Return the most frequent short pre-tokens, with ``n_tokens``, in about ``sample_size`` docs."""
    encoder = cache_per_worker(ByteLevelEncoder, tokenizer)

    def select_most_frequent(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = pa.schema(
            {"values": pa.binary(), "counts": pa.int64()}
        ).empty_table()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                data, offsets = to_byte_buffers(batch["text"][start : start + 1000])
                pretokens = from_byte_buffers(data, encoder().cuts(data, offsets))
                pretokens = pretokens.filter(
                    pc.less_equal(pc.binary_length(pretokens), KEY_BYTES)
                )
                frequencies = (
                    pa.concat_tables(
                        [
                            frequencies,
                            pa.Table.from_struct_array(pretokens.value_counts()),
                        ]
                    )
                    .group_by("values", use_threads=False)
                    .aggregate([("counts", "sum")])
                    .rename_columns({"counts_sum": "counts"})
                    .sort_by([("counts", "descending")])[: 4 * max_entries]
                )
        top_pretokens = frequencies["values"][:max_entries].combine_chunks()
        n_tokens = pc.divide(
            pc.binary_length(encoder().cache.ids(top_pretokens)), ID_BYTES
        )
        yield pa.record_batch(
            {"pretoken": top_pretokens, "n_tokens": n_tokens.cast(pa.int8())}
        )

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    return (
        sample.repartition(1)
        .mapInArrow(select_most_frequent, "pretoken binary, n_tokens byte")
        .toArrow()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sample_size: int = 5_000,
    table_entries: int = 130_000,
) -> DataFrame:
    """Add ``n_tokens``, the encoded length of each text without added special tokens.

    A special token that appears in the text counts as one token. Null or empty text counts as 0,
    and text is never truncated. Rows are counted independently, so null ids and duplicates have no
    effect. Other columns pass through, but an existing ``n_tokens`` is overwritten. Empty input
    returns no rows.

    The broadcast table holds at most ``table_entries`` pre-tokens from about ``sample_size`` texts.
    """
    tokenizer = read_byte_level_tokenizer(tokenizer_path)
    texts = docs.select(text_or_empty().alias("text"))
    frequent = _find_frequent_pretokens(texts, tokenizer, sample_size, table_entries)
    encoder = cache_per_worker(ByteLevelEncoder, tokenizer)
    table = cache_per_worker(
        TokenCountTable,
        frequent["pretoken"].combine_chunks(),
        frequent["n_tokens"].to_numpy(),
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(texts)
        boundaries = encoder().cuts(data, offsets)
        counts = table().counts(data, boundaries)
        misses = np.flatnonzero(counts == 0)
        ids = encoder().cache.ids(from_byte_buffers(data, boundaries).take(misses))
        counts[misses] = pc.binary_length(ids).to_numpy() // ID_BYTES
        prefix_sums = np.concatenate([[0], np.cumsum(counts)])
        return pa.array(np.diff(prefix_sums[np.searchsorted(boundaries, offsets)]))

    return docs.withColumn(
        "n_tokens", apply_in_slices(count_batch_tokens, col("text"), "long")
    )
