"""SimHash near-duplicate detection, blocking on the popcounts of fingerprint segments.

Counting the set bits in each segment maps a fingerprint to a point on an integer grid. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on
the Hamming distance. Points within distance d share a cell within ceil(d / 2) of both. Each
distinct fingerprint is therefore replicated to all cells in that radius, and fingerprints that
share a cell are verified by exact Hamming distance.
"""

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, least, shiftright, when

from wickline.llm.batches import apply_in_slices
from wickline.llm.expressions import collection_literal, text_or_empty
from wickline.llm.links import (
    find_close_pairs,
    compare_in_tiles,
    find_connected_components,
    find_local_components,
)
from wickline.operators.skew import skew_join
from wickline.session import materialize

SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() affects only A-Z and split() recognises only ASCII whitespace.
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of word shingles.

    ASCII letters are lowercased first. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words yields zero. Tied bits are left unset.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text or b"", shingle_words) for text in raw],
            pa.int64(),
        )

    return apply_in_slices(fingerprint_batch, text, "long")


def _strides(num_segments: int) -> list[int]:
    """Return the stride of each dimension, used to flatten grid coordinates into a cell id."""
    return [(64 // num_segments + 1) ** segment for segment in range(num_segments)]


def _cell_id(bits: Column, num_segments: int) -> Column:
    width = 64 // num_segments
    segments = (
        shiftright(bits, start).bitwiseAND(2**width - 1)
        for start in range(0, 64, width)
    )
    popcounts = (bit_count(segment).cast("long") for segment in segments)
    return sum(
        count * stride for count, stride in zip(popcounts, _strides(num_segments))
    )


def _neighbour_offsets(num_segments: int, radius: int) -> list[int]:
    """Return the cell id offsets of all cells within Manhattan distance ``radius``."""
    steps = [sign * stride for stride in _strides(num_segments) for sign in (1, -1)]
    offsets = {0}
    for _ in range(radius):
        offsets |= {offset + step for offset in offsets for step in steps}
    return sorted(offsets)


def find_fingerprint_links(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    num_segments: int,
    block_rows: int,
) -> DataFrame:
    """Return edges (``id``, ``linked``) that connect all fingerprints within ``max_distance``."""
    if num_segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")

    def verify_candidates(
        batch: pa.RecordBatch, boundaries: np.ndarray
    ) -> pa.RecordBatch:
        pairs = find_close_pairs(
            [batch["fingerprint"].to_numpy()], boundaries, max_distance
        )
        forest = find_local_components(batch["id"].to_numpy()[pairs])
        return pa.record_batch(list(forest), ["id", "linked"])

    offsets = collection_literal(
        _neighbour_offsets(num_segments, math.ceil(max_distance / 2)), "array<long>"
    )
    replicated = distinct_fingerprints.select(
        "id", "fingerprint", _cell_id(col("fingerprint"), num_segments).alias("home")
    ).withColumn("move", explode(offsets))
    members = replicated.selectExpr(
        "home + move AS cell", "id", "fingerprint", "int(NULL) AS clique"
    )
    return compare_in_tiles(
        members, ["cell"], verify_candidates, "id long, linked long", block_rows
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 16,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives, and
    ``component_id`` is the minimum id in the connected component. Null text and text with no words
    have fingerprint zero and are linked like any other. Rows with the same id count as one
    document, and rows with a null id have no component. All shingles are used regardless of text
    length. Other columns are ignored, and empty input returns no rows.

    Increasing ``num_segments`` replicates each fingerprint to more cells but produces far fewer
    false-positive candidates. It does not affect the result; 32 suits tens of billions of documents.
    """
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col("doc_id").cast("long"), fingerprint_col))
    distinct_fingerprints = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    components = find_connected_components(
        find_fingerprint_links(
            distinct_fingerprints, max_distance, num_segments, block_rows
        )
    )
    duplicate_groups = materialize(
        distinct_fingerprints.join(components, "id", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component_id, id) AS least")
    )
    component_id = when(col("doc_id").isNotNull(), least("least", "doc_id"))
    return skew_join(
        fingerprints, duplicate_groups, ["fingerprint"], "doc_id", "left"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    groups = group_by_simhash(docs, shingle_words, max_distance)
    duplicates = materialize(groups.filter("doc_id != component_id").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
