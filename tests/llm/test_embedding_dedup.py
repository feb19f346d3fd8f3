import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tests.support import collect_sorted_rows
from wickline.llm import embedding_dedup
from wickline.llm.embedding_dedup import group_similar_embeddings
from wickline.llm.queries import embedding_duplicates

SCHEMA = "vec_id long, embedding array<double>, label int"


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(rows, SCHEMA)


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_groups(vectors, labels):
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, num_matches - 1, component_ids[i])
        for i, num_matches in enumerate(adjacency.sum(axis=1).tolist())
    ]


def generate_clustered_vectors(seed):
    """Generate labeled vectors: a tight cluster, a looser one around it, duplicates and outliers.

    The tight cluster holds a third of the vectors.
    """
    rng = np.random.default_rng(seed)
    noise = np.repeat([0.05, 0.27, 0.0, 50.0], [300, 200, 50, 350])[:, None]
    vectors = rng.standard_normal(32) + noise * rng.standard_normal((900, 32))
    return vectors, (rng.random(900) < 0.1).astype(int)


def test_corpus_embedding_groups_match_brute_force(spark, corpus):
    embeddings = (
        pq.read_table(f"{corpus}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    expected = brute_force_groups(
        np.array(embeddings["embedding"]), np.array(embeddings["label"])
    )
    assert collect_sorted_rows(embedding_duplicates(spark, corpus)) == [
        (*r, r[0] == r[2]) for r in expected
    ]


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(0)
    base = normalize(rng.standard_normal((1000, 64)))
    orthogonal = rng.standard_normal((1000, 64))
    orthogonal = normalize(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.repeat([0.9301, 0.9299], 500)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    actual = collect_sorted_rows(
        group_similar_embeddings(table(spark, vectors, np.zeros(2000, int)))
    )
    assert {num_neighbors for _, num_neighbors, _ in actual[500:1000]} == {0}
    assert (
        np.mean([row == (1000 + i, 1, i) for i, row in enumerate(actual[1000:1500])])
        >= 0.97
    )


def test_dense_cluster_counts_are_exact_with_cliques_and_tiles(spark):
    vectors, labels = generate_clustered_vectors(1)
    groups_df = group_similar_embeddings(
        table(spark, vectors, labels), recall=1 - 1e-9, block_rows=64
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(vectors, labels)


def test_dense_cluster_counts_are_exact_with_tiles_only(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CENTRE_SAMPLE", 1)
    vectors, labels = generate_clustered_vectors(2)
    groups_df = group_similar_embeddings(
        table(spark, vectors, labels), recall=1 - 1e-9, block_rows=64
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(vectors, labels)


def test_fetches_only_near_duplicates_once_per_pair(spark, monkeypatch):
    fetched_ids = []
    original_by_groups = embedding_dedup.by_groups

    def capture_fetched_ids(df, *args):
        fetched_ids.extend(collect_sorted_rows(df, "id"))
        return original_by_groups(df, *args)

    monkeypatch.setattr(embedding_dedup, "by_groups", capture_fetched_ids)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 256))
    labels = np.zeros(600, int)
    vectors[50:100] = vectors[:50] + 0.05 * rng.standard_normal((50, 256))
    assert collect_sorted_rows(
        group_similar_embeddings(table(spark, vectors, labels))
    ) == brute_force_groups(vectors, labels)
    assert fetched_ids == [(i,) for i in range(100)]


def test_id_with_multiple_vectors_matches_on_each_vector(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (2, [1.0, 0.1], 1),
        (3, [0.1, 1.0], 1),
    ]
    groups_df = group_similar_embeddings(spark.createDataFrame(rows, SCHEMA))
    assert collect_sorted_rows(groups_df) == [
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_invalid_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, [1.0, 2.0], 1)], SCHEMA)
    )
    expected = [(i, 3, 30) if i >= 30 else (i, 0, i) for i, _, _ in rows]
    assert collect_sorted_rows(group_similar_embeddings(vectors_df)) == [
        *expected,
        (None, 0, None),
    ]
    assert group_similar_embeddings(vectors_df.filter(lit(False))).collect() == []
