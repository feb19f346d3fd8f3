"""Group near duplicates from candidate buckets without materialising all pairs in a bucket.

A skewed bucket is salted into blocks, and each pair of blocks is a tile that any task can compare.
Each task reduces its links to a spanning forest, so it emits at most one row per input row.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wickline.operators.components import connected_components
from wickline.operators.skew import skew_join
from wickline.session import materialize

# Bucket sizes are estimated from a sample with this many rows per full block.
SAMPLES_PER_BLOCK = 32
LINKS_PER_TASK = 1_000_000

# Takes a batch sorted by tile and the offsets of the tile boundaries.
TileKernel = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of a 2 x N edge array and the minimum node reachable from each."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return nodes, nodes[parent]


def find_close_pairs(
    words: Sequence[np.ndarray], offsets: np.ndarray, max_bits: int
) -> np.ndarray:
    """Return same-tile index pairs whose 64-bit words are within Hamming distance ``max_bits``."""
    words = [word.view(np.uint64) for word in words]
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    pairs, active, shift = [np.empty((2, 0), np.int64)], np.arange(len(tile_end)), 1
    while len(active := active[active + shift < tile_end[active]]):
        distances = sum(
            np.bitwise_count(word[active] ^ word[active + shift]) for word in words
        )
        matches = active[distances <= max_bits]
        pairs.append(np.stack([matches, matches + shift]))
        shift += 1
    return np.hstack(pairs)


def by_groups(
    rows: DataFrame, key: Sequence[str], kernel: TileKernel, schema: str
) -> DataFrame:
    """Apply a kernel to batches of complete groups. The integer key must bound the group sizes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            buffer = pa.concat_batches([*pending, batch])
            key_changed = np.any(
                [np.diff(buffer[name].to_numpy()) != 0 for name in key], axis=0
            )
            offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
            pending = [buffer[offsets[-1] :]]
            yield kernel(buffer[: offsets[-1]], offsets)
        for buffer in pending:
            yield kernel(buffer, np.array([0, len(buffer)]))

    return (
        rows.repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(process_partition, schema)
    )


def _find_skewed_buckets(
    df: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Estimate each skewed bucket's block counts for its largest clique (the core) and the rest."""
    sample_interval = max(block_rows // SAMPLES_PER_BLOCK, 1)
    largest_clique = F.max(when(col("clique").isNotNull(), struct("blocks", "clique")))
    core_blocks = zeroifnull(col("core.blocks"))
    return materialize(
        df.filter(pmod(xxhash64("id"), sample_interval) == 0)
        .groupBy(*bucket_cols, "clique")
        .agg((count("*") * sample_interval / block_rows).alias("blocks"))
        .groupBy(*bucket_cols)
        .agg(F.sum("blocks").alias("total"), largest_clique.alias("core"))
        .filter("total > 1")
        .select(
            *bucket_cols,
            col("core.clique").alias("core_clique"),
            ceil(core_blocks).cast("int").alias("core_blocks"),
            ceil(col("total") - core_blocks).cast("int").alias("rest_blocks"),
        )
    )


def _replicate_to_tiles(
    df: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Replicate each row to every tile (``low``, ``high``) that includes its ``block``."""
    skewed_df = _find_skewed_buckets(df, bucket_cols, block_rows)
    rest_blocks = greatest("rest_blocks", lit(1))
    core_blocks = zeroifnull("core_blocks")
    in_core = col("clique") == col("core_clique")
    block = when(in_core, rest_blocks + pmod(F.hash("id"), core_blocks)).otherwise(
        pmod(F.hash("id"), rest_blocks)
    )
    replication_factor = when(in_core, rest_blocks).otherwise(rest_blocks + core_blocks)
    return (
        skew_join(df, skewed_df, bucket_cols, "id", "left")
        .select(
            *df.columns,
            block.alias("block"),
            explode(sequence(lit(0), replication_factor - 1)).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner")
    )


def compare_in_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    kernel: TileKernel,
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Compare each bucket's rows by applying a kernel to tiles of at most about two blocks.

    ``df`` must have the integer ``bucket_cols``, an ``id`` and a ``clique``. Two rows of a bucket
    are compared in the tile for their pair of blocks, unless they share a non-null clique. Such
    rows are already known to be linked, so a bucket full of them has only linear cost.
    """
    return by_groups(
        _replicate_to_tiles(df, bucket_cols, block_rows),
        [*bucket_cols, "low", "high"],
        kernel,
        schema,
    )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["id"], batch["linked"]]) for batch in batches]
    if edges:
        yield pa.record_batch(
            list(find_local_components(np.hstack(edges))), ["id", "linked"]
        )


def find_connected_components(links_df: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each non-root id, given (``id``, ``linked``) edges.

    Each task first contracts a bounded subset of the edges, leaving a small graph to iterate over.
    """
    edges_df = materialize(
        links_df.select("id", "linked").filter("id != linked").distinct()
    )
    n_tasks = max(math.ceil(edges_df.count() / LINKS_PER_TASK), 1)
    forest_df = edges_df.repartition(n_tasks).mapInArrow(
        _contract_links, "id long, linked long"
    )
    return connected_components(forest_df).toDF("id", "component_id")
