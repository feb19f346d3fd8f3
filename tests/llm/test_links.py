import numpy as np
import pyarrow as pa

from tests.llm.corpora import reference_connected_components
from tests.support import collect_sorted_rows
from wickline.llm import links


def test_local_components_match_reference():
    edges = np.random.default_rng(0).integers(-500, 500, (2, 600))
    nodes, component_ids = links.find_local_components(edges)
    assert dict(zip(nodes, component_ids)) == reference_connected_components(
        edges.ravel(), edges.T
    )


def test_chain_split_across_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(links, "LINKS_PER_TASK", 10)
    edges_df = spark.range(20).selectExpr("id", "id + 1 AS linked")
    assert collect_sorted_rows(links.find_connected_components(edges_df)) == [
        (node, 0) for node in range(1, 21)
    ]


def get_tile_sizes(spark, clique_expr):
    members_df = spark.range(6000).selectExpr(
        "id", "0 AS bucket", f"{clique_expr} AS clique"
    )
    tiles_df = links.compare_in_tiles(
        members_df,
        ["bucket"],
        lambda _, offsets: pa.record_batch({"n": np.diff(offsets)}),
        "n long",
        200,
    )
    return [size for (size,) in tiles_df.collect()]


def test_skewed_bucket_is_split_into_bounded_tiles(spark):
    assert max(get_tile_sizes(spark, "int(NULL)")) < 3 * 200


def test_bucket_dominated_by_one_clique_has_minimal_replication(spark):
    sizes = get_tile_sizes(spark, "if(id < 10, NULL, 1)")
    assert max(sizes) < 2 * 200 and sum(sizes) < 1.1 * 6000
