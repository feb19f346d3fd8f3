"""Approximate nearest neighbour search by cosine similarity, without a cross join.

The corpus is partitioned into cells around k-means centroids, as in an inverted file (IVF) index,
and each query probes only its nearest cells. The number of probes is calibrated against exact
results for a sample of queries, so recall holds regardless of the data distribution.

The number of centroids scales with the square root of the query count and the sample is bounded,
so both are broadcast. Fitting, cell assignment and exact search therefore avoid shuffling vectors.
The corpus is shuffled once, into tiles of bounded size, and all matrix products run on executors.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wickline.session import materialize

_CHUNK_ROWS = 1024
_SCORES_PER_BATCH = 2**19
_TILE_VALUES = 1_500_000
_CENTRE_UPDATES = 2
_SAMPLE_ROWS_PER_CELL = 64
_TRIAL_QUERIES = 256
_TRIAL_MATCHES = 32

_TILE = ["cell", "band", "shard"]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, with nulls as NaN."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _iter_chunks(batches: Iterable, size: int) -> Iterator:
    """Yield slices of at most ``size`` rows from Arrow batches, tables or arrays."""
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, unsorted."""
    if k == 1:
        return scores.argmax(axis=1)[:, None]
    return np.argpartition(scores, -min(k, scores.shape[1]), axis=1)[:, -k:]


def _row_hash(df: DataFrame, salt: str) -> Column:
    return xxhash64(lit(salt), *df.drop("vector").columns)


def _match_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    schema = StructType([*queries.drop("vector").schema])
    schema.add("similarity", "double").add("distance", "double")
    for field in corpus.drop("vector").schema:
        schema.add(f"match_{field.name}", field.dataType)
    return schema


def _rank_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches for each query, with their ``rank``."""
    query_cols = matches.columns[: matches.columns.index("similarity")]
    match_cols = matches.columns[len(query_cols) + 2 :]
    rank_window = Window.partitionBy(*query_cols).orderBy(
        desc("similarity"), *match_cols
    )
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class NeighbourSearch:
    """Find the ``count`` most similar corpus vectors for each query, excluding its own stock.

    Both inputs need ``stock_code`` and ``vector`` columns, and queries must have one row per stock.
    Null elements are treated as 0. If ``centred`` is set, each vector is mean-centred first.
    ``good_enough`` maps exact similarities to the minimum acceptable for an approximate match, and
    ``quality`` is the target recall: the fraction of matches that must meet that threshold. Each
    side of a tile is limited to about ``tile_rows`` rows, by default 12 MB of vectors.
    """

    count: int
    good_enough: Callable[[np.ndarray], np.ndarray]
    centred: bool = False
    quality: float = 0.97
    cell_rows: int = 2048
    tile_rows: int | None = None

    def run(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Run the search and return one row per query and ``rank``.

        Each row has the query's columns, ``similarity``, the ``distance`` between unit vectors and
        the match's columns prefixed with ``match_``. ``queries`` is evaluated several times.
        """
        num_queries = queries.count()
        corpus_size = corpus.count()
        if not num_queries or not corpus_size:
            empty_df = queries.sparkSession.createDataFrame(
                [], _match_schema(queries, corpus)
            )
            return _rank_top_matches(empty_df, self.count)
        # More cells make assignment slower but search faster; this balances the two costs.
        num_cells = max(
            1, min(4 * math.isqrt(num_queries), corpus_size // self.cell_rows)
        )
        centroids = self._centres(corpus, corpus_size, num_cells)
        index = materialize(
            corpus.withColumn("cell", self._nearest_cells(centroids, 1)[0])
        )
        sample = materialize(
            queries.orderBy(_row_hash(queries, "trial")).limit(_TRIAL_QUERIES)
        )
        sample_cells = sample.withColumn(
            "cells", self._nearest_cells(centroids, num_cells)
        )
        num_probes = self._probes_needed(
            self._exact_matches(sample, index), sample_cells
        )

        def search(pending: DataFrame, num_probes: int) -> DataFrame:
            hits = self._search(pending, index, centroids, num_probes)
            # Retry with more probes if a query's cells hold too few rows from other stocks.
            retry = pending.join(
                hits.where(col("rank") == self.count), "stock_code", "left_anti"
            )
            if num_probes >= num_cells or retry.isEmpty():
                return hits
            return hits.join(retry, "stock_code", "left_anti").union(
                search(retry, 4 * num_probes)
            )

        return search(queries, num_probes)

    def _directions(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values = np.nan_to_num(to_matrix(vectors))
        return _l2_normalize(
            values - values.mean(axis=1, keepdims=True) if self.centred else values
        )

    def _matches(
        self, queries: pa.Table, corpus: Iterable, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Scan the corpus in chunks, yielding pairs that enter a query's running top ``k``."""
        query_vecs = self._directions(queries["vector"])
        query_meta = queries.drop_columns("vector")
        codes = query_meta["stock_code"].combine_chunks()
        top_k = np.full((len(query_vecs), k), -np.inf)
        for chunk in _iter_chunks(corpus, _CHUNK_ROWS):
            chunk_vecs, chunk_meta = self._directions(
                chunk["vector"]
            ), chunk.drop_columns("vector")
            query_indices = (
                pc.index_in(chunk["stock_code"], codes).fill_null(-1).to_numpy()
            )
            scores = query_vecs @ chunk_vecs.T
            is_query_stock = query_indices >= 0
            scores[query_indices[is_query_stock], is_query_stock] = -np.inf
            improved = np.flatnonzero(scores.max(axis=1) > top_k[:, 0])
            candidates = _top_k_indices(scores[improved], k)
            chunk_top = scores[improved[:, None], candidates]
            prev_top = top_k[improved]
            top_k[improved] = np.sort(np.hstack([prev_top, chunk_top]))[:, -k:]
            pairs = np.argwhere(
                (chunk_top > prev_top[:, :1]) & (chunk_top >= top_k[improved, :1])
            )
            for start in range(0, len(pairs), _CHUNK_ROWS):
                row, column = pairs[start : start + _CHUNK_ROWS].T
                query, match = improved[row], candidates[row, column]
                hits = {c: query_meta[c].take(query) for c in query_meta.schema.names}
                # Unlike the matrix product, this gives identical vectors exactly equal scores.
                hits["similarity"] = (query_vecs[query] * chunk_vecs[match]).sum(axis=1)
                hits["distance"] = np.linalg.norm(
                    query_vecs[query] - chunk_vecs[match], axis=1
                )
                hits |= {
                    f"match_{c}": chunk_meta[c].take(match)
                    for c in chunk_meta.schema.names
                }
                yield from pa.table(hits).to_batches()

    def _tile_matches(self, queries: pa.Table, corpus: pa.Table) -> pa.Table:
        queries, corpus = queries.drop_columns(_TILE), corpus.drop_columns(_TILE)
        sort_cols = corpus.drop_columns("vector").schema.names
        corpus = corpus.sort_by([(name, "ascending") for name in sort_cols])
        chunks = _iter_chunks([queries], _SCORES_PER_BATCH // _CHUNK_ROWS)
        hits = [
            batch
            for chunk in chunks
            for batch in self._matches(chunk, [corpus], self.count)
        ]
        return pa.Table.from_batches(hits).combine_chunks() if hits else pa.table({})

    def _exact_matches(self, sample: DataFrame, index: DataFrame) -> DataFrame:
        """Find exact top matches for a small query sample without shuffling the corpus."""
        queries_bc = sample.sparkSession.sparkContext.broadcast(sample.toArrow())
        k = max(_TRIAL_MATCHES, self.count)
        schema = _match_schema(sample, index)
        hits = index.mapInArrow(
            lambda corpus: self._matches(queries_bc.value, corpus, k), schema
        )
        return _rank_top_matches(hits, k)

    def _placings(
        self, batches: Iterable, centroids: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield chunks of unit vectors with their ``k`` nearest cells, nearest first."""
        for chunk in _iter_chunks(
            batches, max(_SCORES_PER_BATCH // max(centroids.shape), 1)
        ):
            unit_vecs = self._directions(chunk)
            scores = unit_vecs @ centroids.T
            cells = np.sort(_top_k_indices(scores, k))
            order = np.argsort(
                -np.take_along_axis(scores, cells, axis=1), kind="stable"
            )
            yield unit_vecs, np.take_along_axis(cells, order, axis=1)

    def _nearest_cells(self, centroids: Broadcast, k: int) -> Column:
        """Return an array column of the ``k`` cells nearest to each vector, nearest first."""

        @arrow_udf("array<long>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            assignments = self._placings([vectors], centroids.value, k)
            return _to_list_array(np.vstack([cells for _, cells in assignments]))

        return find_nearest_cells("vector")

    def _cell_sums(self, sample: DataFrame, centroids: Broadcast) -> DataFrame:
        """Sum the unit vectors assigned to each non-empty ``cell``."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(centroids.value)
            is_used = np.zeros(len(centroids.value), bool)
            vectors = (batch["vector"] for batch in batches)
            for unit_vecs, cells in self._placings(vectors, centroids.value, 1):
                np.add.at(sums, cells[:, 0], unit_vecs)
                is_used[cells] = True
            used_cells = np.flatnonzero(is_used)
            yield pa.record_batch(
                {"cell": used_cells, "vector": _to_list_array(sums[used_cells])}
            )

        return (
            sample.select("vector")
            .mapInArrow(sum_partition, "cell long, vector array<double>")
            .select("cell", posexplode("vector").alias("place", "sum"))
            .groupBy("cell", "place")
            .agg(F.sum("sum").alias("sum"))
            .groupBy("cell")
            .agg(
                sort_array(collect_list(struct("place", "sum")))["sum"].alias("vector")
            )
        )

    def _centres(
        self, corpus: DataFrame, corpus_size: int, num_cells: int
    ) -> Broadcast:
        """Run a few k-means iterations on a corpus sample and broadcast the unit centroids."""

        def broadcast_centroids(centroids: DataFrame) -> Broadcast:
            unit_vecs = self._directions(centroids.toArrow().sort_by("cell")["vector"])
            _, unique_indices = np.unique(unit_vecs, axis=0, return_index=True)
            return corpus.sparkSession.sparkContext.broadcast(
                unit_vecs[np.sort(unique_indices)]
            )

        num_buckets = max(corpus_size // (num_cells * _SAMPLE_ROWS_PER_CELL), 1)
        sample = materialize(
            corpus.where(pmod(_row_hash(corpus, "sample"), num_buckets) == 0)
        )
        seed_hash = _row_hash(sample, "seed")
        by_cell = sample.groupBy(pmod(seed_hash, num_cells).alias("cell"))
        centroids = broadcast_centroids(
            by_cell.agg(min_by("vector", seed_hash).alias("vector"))
        )
        for _ in range(_CENTRE_UPDATES):
            centroids = broadcast_centroids(self._cell_sums(sample, centroids))
        return centroids

    def _probes_needed(self, exact: DataFrame, sample: DataFrame) -> int:
        """Return how many ``cells`` the sample queries must probe to reach the target recall."""
        cells = sample.select(
            "stock_code", posexplode("cells").alias("turn", "match_cell")
        )
        matches = (
            exact.join(cells, ["stock_code", "match_cell"])
            .toPandas()
            .sort_values("rank")
        )
        probe_counts = []
        for _, hits in matches.groupby("stock_code"):
            similarity = hits["similarity"].to_numpy()
            cell_rank = hits["turn"].to_numpy() + 1
            for i, cutoff in enumerate(self.good_enough(similarity[: self.count])):
                probe_counts.append(
                    np.sort(cell_rank[similarity >= min(cutoff, similarity[i])])[i]
                )
        return int(np.quantile(probe_counts or [1], self.quality, method="higher"))

    def _search(
        self,
        queries: DataFrame,
        index: DataFrame,
        centroids: Broadcast,
        num_probes: int,
    ) -> DataFrame:
        """Find each query's top matches within its ``num_probes`` nearest cells.

        Each cell's queries are split into bands and its corpus rows into shards. A tile pairs one
        band with one shard.
        """
        tile_rows = self.tile_rows or math.ceil(_TILE_VALUES / centroids.value.shape[1])

        def count_splits(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("cell").agg(ceil(F.count("*") / tile_rows).alias(name))

        def group_by_tile(df: DataFrame, split_col: str, replicate_col: str):
            tile_keys = {
                split_col: pmod(_row_hash(df, split_col), col(split_col)),
                replicate_col: explode(sequence(lit(0), col(replicate_col) - 1)),
            }
            return df.join(grid, "cell").withColumns(tile_keys).groupBy(*_TILE)

        routed = materialize(
            queries.withColumn("cell", self._nearest_cells(centroids, num_probes))
        )
        probes = routed.withColumn("cell", explode("cell"))
        grid = materialize(
            count_splits(probes, "band").join(count_splits(index, "shard"), "cell")
        )
        schema = _match_schema(queries, index.drop("cell"))
        hits = (
            group_by_tile(probes, "band", "shard")
            .cogroup(group_by_tile(index, "shard", "band"))
            .applyInArrow(lambda band, shard: self._tile_matches(band, shard), schema)
        )
        return materialize(_rank_top_matches(hits, self.count))
