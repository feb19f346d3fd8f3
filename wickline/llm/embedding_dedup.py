"""Near-duplicate vector detection using Euclidean p-stable LSH with exact cosine verification.

Based on Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004).
For unit vectors, cosine similarity maps to Euclidean distance. Each hash table buckets vectors by
several quantised Gaussian projections, and vectors that share a bucket are candidates for an exact
comparison. A pair counts only in the first table where it collides, so links are counted once
without materialising the pairs.

A 16-byte sketch, the sign bits of additional projections, is shuffled to the buckets instead of the
full vector and filters out random collisions. Only vectors whose sketches are close to another's
are joined back, and a candidate group that occurs in several tables is joined only once.

Identical vectors are deduplicated into one weighted row. Vectors within half the threshold angle of
a centre all link with each other, so a very large group of near duplicates is counted as a clique
without pairwise comparisons.
"""

import math
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from wickline.llm.links import (
    by_groups,
    find_close_pairs,
    compare_in_tiles,
    find_connected_components,
    find_local_components,
)
from wickline.operators.skew import skew_join
from wickline.session import materialize

# The number of projections is chosen so that about this many unrelated vectors share a bucket.
RANDOM_COLLISION_BUDGET = 64
MIN_PROJECTIONS = 4
# Sample size for finding clique centres. Cliques are an optimisation and do not affect results.
CENTRE_SAMPLE = 2048
CENTRE_SAMPLES = 8
SKETCH_WORDS = ("signs_0", "signs_1")
SKETCH_BITS = 64 * len(SKETCH_WORDS)
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
SKETCH_MISS_RATE = 0.001

_DIGEST_COLUMNS = ("digest_0", "digest_1")
_SKETCH_FIELDS = ", ".join(f"{word} long" for word in SKETCH_WORDS)
# The sketch distinguishes different vectors that share an id.
_MEMBER_COLUMNS = [*SKETCH_WORDS, "id"]

# Maps each scope to its clique ids and centre vectors.
Centres = dict[int, tuple[np.ndarray, np.ndarray]]


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that points ``distance`` apart collide in one quantised projection."""
    ratio = width / distance
    return (
        math.erf(ratio / 2**0.5)
        + math.expm1(-(ratio**2) / 2) * (2 / math.pi) ** 0.5 / ratio
    )


def _max_hamming_distance(distance: float, miss_rate: float) -> int:
    """Return the Hamming distance limit for sketches.

    Unit vectors ``distance`` apart exceed it with a probability of at most ``miss_rate``.
    """
    p_flip = 2 * math.asin(distance / 2) / math.pi
    p_tail = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        p_tail += (
            math.comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
        )
        if p_tail > miss_rate:
            return bits
    return 0


def _project_vectors(unit_vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project vectors in fixed point, so sums are exact and do not depend on the batch."""
    return np.rint(unit_vectors * 2**20) @ directions / 2**36


class _RandomProjections(NamedTuple):
    directions: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray
    sign_directions: np.ndarray


@dataclass
class StableHash:
    """LSH tables of quantised random projections, deterministic across tasks."""

    tables: int
    projections: int
    width: float
    sign_limit: int
    seed: int
    _drawn: dict[int, _RandomProjections] = field(default_factory=dict)

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, n_vectors: int, seed: int
    ) -> Self:
        """Choose LSH parameters that achieve ``recall`` at the threshold, and more above it."""
        distance = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = 4 * distance
        required_projections = math.log(
            RANDOM_COLLISION_BUDGET / max(n_vectors, 1),
            _collision_probability(2**0.5, width),
        )
        projections = max(math.ceil(required_projections), MIN_PROJECTIONS)
        recall_per_table = _collision_probability(distance, width) ** projections
        p_sketch_miss = (1 - recall) * SKETCH_MISS_RATE
        tables = math.ceil(math.log(1 - recall - p_sketch_miss, 1 - recall_per_table))
        return cls(
            tables,
            projections,
            width,
            _max_hamming_distance(distance, p_sketch_miss),
            seed,
        )

    def _draws(self, dimension: int) -> _RandomProjections:
        if dimension not in self._drawn:
            rng = np.random.default_rng([self.seed, dimension])
            total_projections = self.tables * self.projections
            self._drawn[dimension] = _RandomProjections(
                np.rint(rng.standard_normal((dimension, total_projections)) * 2**16),
                rng.random(total_projections),
                rng.integers(-(2**63), 2**63, self.projections),
                np.rint(rng.standard_normal((dimension, SKETCH_BITS)) * 2**16),
            )
        return self._drawn[dimension]

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with one row per unit vector and one column per hash table."""
        params = self._draws(unit_vectors.shape[1])
        bins = np.floor(
            _project_vectors(unit_vectors, params.directions) / self.width
            + params.shifts
        )
        return (
            bins.astype(np.int64).reshape(-1, self.tables, self.projections)
            @ params.mixers
        )

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sign bits as 64-bit words. Hamming distance estimates the angle."""
        signs = (
            _project_vectors(
                unit_vectors, self._draws(unit_vectors.shape[1]).sign_directions
            )
            > 0
        )
        return np.packbits(signs, axis=1).view(np.int64)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise equal-length vectors into a float64 matrix, scaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_indices_by_scope(scopes: pa.Array) -> dict[int, np.ndarray]:
    """Map each scope to its row indices."""
    order = np.argsort(scopes, kind="stable")
    unique_scopes, starts = np.unique(scopes.to_numpy()[order], return_index=True)
    return dict(zip(unique_scopes.tolist(), np.split(order, starts[1:])))


def _find_clique_centres(distinct_df: DataFrame, min_cosine: float) -> Centres:
    """Find centres of dense clusters in a sample, using ``min_cosine`` to define neighbours."""
    sample_df = (
        distinct_df.orderBy(xxhash64("id"))
        .limit(CENTRE_SAMPLE)
        .select("scope", "vector")
    )
    scopes, vectors = (
        column.combine_chunks() for column in sample_df.toArrow().columns
    )
    centres = {}
    for scope, indices in _group_indices_by_scope(scopes).items():
        unit_vectors = _normalize_vectors(vectors.take(indices))
        clique_ids = []
        sums = []
        is_near = unit_vectors @ unit_vectors.T >= min_cosine
        while is_near[pivot := is_near.sum(axis=1).argmax()].sum() >= CENTRE_SAMPLES:
            is_member = is_near[pivot].copy()
            clique_ids.append(indices[pivot])
            sums.append(unit_vectors[is_member].sum(axis=0))
            is_near[is_member], is_near[:, is_member] = False, False
        if sums:
            centres[scope] = np.array(clique_ids), sums / np.linalg.norm(
                sums, axis=1, keepdims=True
            )
    return centres


def _hash_vectors(lsh: StableHash, centres: Centres, min_cosine: float) -> Column:
    """Compute each vector's ``buckets``, sketch and ``clique`` (null if no centre is close)."""

    @arrow_udf(f"buckets array<long>, clique int, {_SKETCH_FIELDS}")
    def hash_batch(scopes: pa.Array, vectors: pa.Array) -> pa.Array:
        buckets = np.empty((len(scopes), lsh.tables), np.int64)
        sketches = np.empty((len(SKETCH_WORDS), len(scopes)), np.int64)
        cliques = np.full(len(scopes), -1, np.int32)
        for scope, indices in _group_indices_by_scope(scopes).items():
            unit_vectors = _normalize_vectors(vectors.take(indices))
            buckets[indices] = lsh.buckets(unit_vectors) ^ scope
            sketches[:, indices] = lsh.sketches(unit_vectors).T
            if scope in centres:
                clique_ids, directions = centres[scope]
                is_near = unit_vectors @ directions.T >= min_cosine
                cliques[indices] = np.where(
                    is_near.any(axis=1), clique_ids[is_near.argmax(axis=1)], -1
                )
        offsets = np.arange(0, buckets.size + 1, lsh.tables, dtype=np.int32)
        bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
        return pa.StructArray.from_arrays(
            [bucket_lists, pa.array(cliques, mask=cliques < 0), *sketches],
            ["buckets", "clique", *SKETCH_WORDS],
        )

    return hash_batch("scope", "vector")


def _nulls_to_nan(values: pa.Array) -> np.ndarray:
    """Convert small integers to NumPy with nulls as NaN, so that nulls never compare equal."""
    return values.to_numpy(zero_copy_only=False)


def _find_candidate_groups(
    hashed_df: DataFrame, lsh: StableHash, block_rows: int
) -> DataFrame:
    """Return candidate groups: rows connected by close sketches within one tile of a ``table``.

    The group id, ``meeting``, is a hash of the member ids, so duplicate groups are kept only for
    the first table. In a two-block tile ``side`` is the row's block, and same-side pairs belong to
    another tile.
    """

    def filter_by_sketch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        sides = pc.if_else(pc.equal(batch["low"], batch["high"]), None, batch["block"])
        sketches = [batch[word].to_numpy() for word in SKETCH_WORDS]
        pairs = find_close_pairs(sketches, offsets, lsh.sign_limit)
        for values in map(_nulls_to_nan, (batch["clique"], sides)):
            pairs = pairs[:, values[pairs[0]] != values[pairs[1]]]
        members, roots = find_local_components(pairs)
        group_ids = np.zeros(len(batch), np.uint64)
        np.add.at(group_ids, roots, hash_array(batch["id"].to_numpy()[members]) | 1)
        candidates = (
            batch.select([*_MEMBER_COLUMNS, "table"])
            .append_column("side", sides)
            .take(members)
        )
        return candidates.append_column(
            "meeting", pa.array(group_ids[roots].view(np.int64))
        )

    members_df = hashed_df.select(
        posexplode("buckets").alias("table", "bucket"), *_MEMBER_COLUMNS, "clique"
    )
    schema = f"{_SKETCH_FIELDS}, id long, table int, side int, meeting long"
    return materialize(
        compare_in_tiles(
            members_df, ["bucket", "table"], filter_by_sketch, schema, block_rows
        )
        .groupBy(*_MEMBER_COLUMNS, "meeting")
        .agg(F.min("table").alias("table"), min_by("side", "table").alias("side"))
    )


def _find_verified_links(
    hashed_df: DataFrame, lsh: StableHash, threshold: float, block_rows: int
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Each row has an ``id``, the root of its local component (``linked``), and the total weight of
    its matches outside its clique (``found``).
    """

    def verify_candidates(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        ids, weights, tables = (
            batch[name].to_numpy() for name in ("id", "weight", "table")
        )
        cliques = _nulls_to_nan(batch["clique"])
        sides = _nulls_to_nan(batch["side"])
        vectors = batch["vector"]
        pairs = [np.empty((2, 0), np.int64)]
        for start, end in pairwise(offsets):
            unit_vectors = _normalize_vectors(vectors[start:end])
            *earlier_buckets, bucket = lsh.buckets(unit_vectors).T[: tables[start] + 1]
            is_linked = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1) & (
                bucket[:, None] == bucket
            )
            for values in (cliques[start:end], sides[start:end], *earlier_buckets):
                is_linked &= values[:, None] != values
            pairs.append(np.stack(np.nonzero(is_linked)) + start)
        edges = np.hstack(pairs)
        nodes, roots = find_local_components(ids[edges])
        match_weights = np.zeros(len(nodes), np.int64)
        np.add.at(
            match_weights, np.searchsorted(nodes, ids[edges]), weights[edges[::-1]]
        )
        return pa.record_batch({"id": nodes, "linked": roots, "found": match_weights})

    candidates_df = _find_candidate_groups(hashed_df, lsh, block_rows).join(
        hashed_df.select(*_MEMBER_COLUMNS, "scope", "clique", "weight", "vector"),
        _MEMBER_COLUMNS,
    )
    key = ["meeting", "table", "scope"]
    schema = "id long, linked long, found long"
    return materialize(by_groups(candidates_df, key, verify_candidates, schema))


def _with_digest(vectors_df: DataFrame) -> DataFrame:
    """Compute a 128-bit digest of each row's label and vector, or null if the row cannot link."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid_vector = is_finite & exists("embedding", lambda value: value != 0)
    can_link = col("vec_id").isNotNull() & col("label").isNotNull() & is_valid_vector
    hashes = (
        xxhash64(lit(name), "label", "embedding").alias(name)
        for name in _DIGEST_COLUMNS
    )
    return vectors_df.select(
        col("vec_id").cast("long"),
        xxhash64("label", size("embedding")).alias("scope"),
        col("embedding").alias("vector"),
        inline(array(when(can_link, struct(*hashes)))),
    )


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Link rows with equal ``label`` whose ``embedding`` cosine is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked to it) and
    ``component_id`` (the minimum id in its connected component). Pairs below the threshold never
    link, and a pair exactly at the threshold is found with probability ``recall``.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    has a non-finite value. Vectors of different lengths do not link. Duplicate rows link with each
    other, and different vectors with the same id share their links. Other columns are ignored, and
    empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    digest_df = _with_digest(vectors_df)
    distinct_df = materialize(
        digest_df.dropna(subset=_DIGEST_COLUMNS)
        .groupBy(*_DIGEST_COLUMNS, "scope", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("weight"))
    )
    max_scope_size = (
        distinct_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    lsh = StableHash.for_recall(threshold, recall, max_scope_size, seed)
    clique_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    hash_col = _hash_vectors(
        lsh, _find_clique_centres(distinct_df, clique_cosine), clique_cosine
    )
    hashed_df = materialize(distinct_df.select("*", inline(array(hash_col))))

    links_df = _find_verified_links(hashed_df, lsh, threshold, block_rows)
    cliques_df = (
        hashed_df.where("clique IS NOT NULL")
        .groupBy("clique")
        .agg(F.min("id").alias("linked"), F.sum("weight").alias("clique_weight"))
    )
    enriched_df = hashed_df.join(broadcast(cliques_df), "clique", "left")
    components_df = find_connected_components(
        links_df.drop("found").union(enriched_df.select("id", "linked"))
    )
    matched_df = materialize(
        enriched_df.join(
            links_df.groupBy("id").agg(F.sum("found").alias("found")), "id", "left"
        )
        .join(components_df, "id", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "zeroifnull(found) + coalesce(clique_weight, weight) - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        .where("n_links > 0")
    )
    return skew_join(
        digest_df.select("vec_id", *_DIGEST_COLUMNS),
        matched_df,
        _DIGEST_COLUMNS,
        "vec_id",
        "left",
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
