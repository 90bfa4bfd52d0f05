"""Approximate maximum inner product search using an inverted multi-index.

Each vector is assigned to a cell, and cells are packed into shards of bounded size; a large cell
spans several shards. A query probes cells, nearest first, until it reaches its candidate budget.
It is then routed to those cells' shards, where candidates are reranked on the original vectors.

Duplicate vectors tie for every query, and ties go to the smaller id. A search for ``k`` neighbours
therefore needs to rerank at most ``k + 1`` copies of any vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hazeline.llm.batches import to_list_array, lengths_to_offsets, share
from hazeline.llm.codebooks import Codebooks
from hazeline.operators.dedup import top_rows
from hazeline.sources.folders import materialize
from hazeline.sources.sizes import broadcast_if_small

SHARD_ROWS = 8_192
# Target entries per cell, and maximum centroids per codebook.
_CELL_ROWS, _MAX_CENTROIDS = 32, 1_024
# Target queries per reranking task, and queries per matrix multiplication.
_TASK_QUERIES, _BLOCK_QUERIES = 4_096, 128
# Minimum rows per task when shrinking tasks to use all cores on small inputs.
_MIN_TASK_ROWS = 256
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for search.

    A valid row has a non-null id and a non-null, non-zero vector with only finite components.
    Valid rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return valid_by_id.agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``width`` columns."""
    vectors = pc.list_slice(rows["embedding"], 0, width)
    matrix = np.zeros((len(rows), width))
    is_present = np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix[is_present] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _get_rows_per_task(table: DataFrame, n_rows: int, max_rows: int) -> int:
    """Return the rows per task for compute-heavy work on a table with ``n_rows`` rows."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return min(max_rows, max(_MIN_TASK_ROWS, math.ceil(n_rows / (2 * cores))))


def _hash_sample(vectors: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample up to ``size`` of ``n_rows`` vectors by id hash, prefiltering to limit the sort."""
    hash_fraction = F.pmod(F.xxhash64("vec_id"), F.lit(2**48)) / 2**48
    candidates = vectors.filter(
        hash_fraction < (size + 4 * math.sqrt(size) + 8) / max(n_rows, 1)
    )
    return candidates.orderBy(hash_fraction, "vec_id").limit(size).toArrow()


def _rerank(
    queries: pa.Table, entries: pa.Table, width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries, restricted to its ``cells`` if that column exists.

    Matrix multiplication has position-dependent rounding, so it is only used to select candidates.
    Their inner products are then summed left to right so that identical vectors always tie.
    """
    ids = entries["vec_id"].to_numpy()
    entries_t = _to_embedding_matrix(entries, width).T.copy()
    tolerance = 1e-12 * np.linalg.norm(entries_t, axis=0).max()
    cells, cell_indices = np.unique(entries["cell"].to_numpy(), return_inverse=True)
    for block in queries.combine_chunks().to_batches(_BLOCK_QUERIES):
        is_probed = np.full((len(block), len(cells)), "cells" not in block.column_names)
        if "cells" in block.column_names:
            probe_indices = pc.index_in(block["cells"].flatten(), pa.array(cells))
            rows = pc.list_parent_indices(block["cells"]).filter(
                probe_indices.is_valid()
            )
            is_probed[rows.to_numpy(), probe_indices.drop_null().to_numpy()] = True
        candidates = np.flatnonzero(is_probed.any(axis=0)[cell_indices])
        if not len(candidates):
            continue
        query_ids, vectors = block["vec_id"].to_numpy(), _to_embedding_matrix(
            block, width
        )
        eligible = is_probed[:, cell_indices[candidates]] & (
            query_ids[:, None] != ids[candidates]
        )
        estimates = np.where(eligible, vectors @ entries_t[:, candidates], -np.inf)
        kth = -min(k, len(candidates))
        cutoffs = np.partition(estimates, kth)[:, kth] - tolerance * np.linalg.norm(
            vectors, axis=1
        )
        rows, columns = np.nonzero(eligible & (estimates >= cutoffs[:, None]))
        columns = candidates[columns]
        scores = sum(
            vectors[rows, dim] * entries_t[dim, columns] for dim in range(width)
        )
        order = np.lexsort((ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        result_columns = query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]
        yield pa.record_batch(list(result_columns), _RESULT_ARROW_SCHEMA)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata shared by all tasks. Cell ``c`` spans slots ``edges[c]:edges[c + 1]``."""

    codebooks: Codebooks
    width: int
    edges: np.ndarray
    shard_rows: int

    def visits(self, queries: np.ndarray, budget: int) -> Iterator[np.ndarray]:
        """Yield each query's nearest non-empty cells, stopping once ``budget`` entries are covered."""
        sizes = np.diff(self.edges).tolist()
        for query in queries:
            probed_cells, n_candidates = [], 0
            for cell in filter(sizes.__getitem__, self.codebooks.traverse(query)):
                probed_cells.append(cell)
                if (n_candidates := n_candidates + sizes[cell]) >= budget:
                    break
            yield np.array(probed_cells, np.int64)

    def requests(self, queries: pa.RecordBatch, budget: int) -> pa.RecordBatch:
        """Return one row per query and target ``shard``, with the ``cells`` to probe there."""
        probes = list(self.visits(_to_embedding_matrix(queries, self.width), budget))
        rows = np.repeat(np.arange(len(probes)), [len(cells) for cells in probes])
        cells = np.concatenate([np.sort(cells) for cells in probes])
        first_shard = self.edges[cells] // self.shard_rows
        spans = (self.edges[cells + 1] - 1) // self.shard_rows - first_shard + 1
        shards = np.arange(spans.sum()) + np.repeat(
            first_shard - lengths_to_offsets(spans)[:-1], spans
        )
        rows, cells = np.repeat(rows, spans), np.repeat(cells, spans)
        starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1))
        return (
            queries.take(rows[starts])
            .append_column("shard", pa.array(shards[starts]))
            .append_column(
                "cells",
                to_list_array(cells.astype(np.int32), np.append(starts, len(cells))),
            )
        )


@dataclass(frozen=True)
class MultiIndex:
    """An index whose materialized ``entries`` have ``vec_id``, ``embedding`` and ``cell``."""

    entries: DataFrame
    codebooks: Codebooks
    width: int

    @classmethod
    def build(cls, embeddings: DataFrame, *, sample_rows: int = 16_384) -> MultiIndex:
        """Index all rows returned by :func:`filter_valid_vectors`.

        Codebooks are fitted on at most ``sample_rows`` vectors. Shorter vectors are treated as
        zero-padded. Empty input produces an empty index.
        """
        vectors = materialize(filter_valid_vectors(embeddings))
        n_rows, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
        width = max(width or 0, 2)
        sample = _to_embedding_matrix(_hash_sample(vectors, n_rows, sample_rows), width)
        n_centroids = min(math.isqrt(n_rows // _CELL_ROWS) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            sample if len(sample) else np.zeros((1, width)), n_centroids
        )
        codebooks_bc = share(embeddings.sparkSession, codebooks)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = codebooks_bc.value.cells_of(_to_embedding_matrix(batch, width))
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

        entries = vectors.mapInArrow(
            assign_cells, f"{vectors.schema.toDDL()}, cell int"
        )
        return cls(materialize(entries), codebooks, width)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        trial_queries: int = 200,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Find ``k`` approximate nearest neighbours for each valid query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
        double precision. Ties go to the smaller id. Uses the smallest candidate budget that meets
        the target ``recall`` against brute-force search on up to ``trial_queries`` sampled queries.
        """
        shards = self.shards(k, shard_rows)
        queries = materialize(filter_valid_vectors(queries))
        query_sample = _hash_sample(queries, queries.count(), trial_queries)
        return shards.search(queries, shards.budget_for(query_sample, recall))

    def shards(self, k: int, shard_rows: int = SHARD_ROWS) -> ShardedIndex:
        """Partition all possible top-``k`` entries into shards of up to about ``shard_rows``."""
        if k < 1:
            raise ValueError("k must be at least 1")
        pruned_entries = top_rows(
            self.entries, ["cell", "embedding"], ["vec_id"], k + 1
        )
        entries = materialize(pruned_entries.drop("place"))
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(self.codebooks.n_cells, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        offsets_bc = share(entries.sparkSession, lengths_to_offsets(sizes))
        shard_rows = _get_rows_per_task(entries, sizes.sum(), shard_rows)

        @F.arrow_udf("long")
        def assign_shard(cells: pa.Array, salts: pa.Array) -> pa.Array:
            start = offsets_bc.value[cells.to_numpy()]
            end = offsets_bc.value[cells.to_numpy() + 1]
            return pa.array((start + salts.to_numpy() % (end - start)) // shard_rows)

        layout = IndexLayout(
            self.codebooks, self.width, lengths_to_offsets(sizes), shard_rows
        )
        sharded_entries = entries.withColumn(
            "shard", assign_shard("cell", F.xxhash64("vec_id"))
        )
        return ShardedIndex(sharded_entries, layout, k)


@dataclass(frozen=True)
class ShardedIndex:
    """Index ``entries`` with a ``shard`` column, prepared for top-``k`` search."""

    entries: DataFrame
    layout: IndexLayout
    k: int

    def search(self, queries: DataFrame, budget: int) -> DataFrame:
        """Find each query's neighbours among ``budget`` or more entries from its nearest cells."""
        layout_bc = share(queries.sparkSession, self.layout)
        width = self.layout.width
        k = self.k

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BLOCK_QUERIES):
                    yield layout_bc.value.requests(
                        batch.slice(start, _BLOCK_QUERIES), budget
                    )

        def rerank_shard(shard_queries: pa.Table, entries: pa.Table) -> pa.Table:
            result_batches = (
                _rerank(shard_queries, entries, width, k) if len(entries) else []
            )
            return pa.Table.from_batches(result_batches, _RESULT_ARROW_SCHEMA)

        request_schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
        n_queries = queries.count()
        repartitioned = queries.repartition(
            n_queries // _get_rows_per_task(queries, n_queries, _TASK_QUERIES) + 1
        )
        requests = materialize(repartitioned.mapInArrow(route_queries, request_schema))
        tasks_per_shard = F.ceil(F.count("*") / _TASK_QUERIES).alias("tasks")
        task_counts = materialize(requests.groupBy("shard").agg(tasks_per_shard))
        (n_tasks,) = task_counts.agg(F.sum("tasks")).first()

        def group_by_task(df: DataFrame, task: Column) -> GroupedData:
            with_task = df.join(broadcast_if_small(task_counts), "shard").withColumn(
                "task", task
            )
            partitioned = with_task.drop("tasks").repartition(
                2 * (n_tasks or 1), "shard", "task"
            )
            return partitioned.groupBy("shard", "task")

        query_groups = group_by_task(requests, F.pmod(F.xxhash64("vec_id"), "tasks"))
        entry_groups = group_by_task(
            self.entries, F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
        )
        return _select_top_k(
            query_groups.cogroup(entry_groups).applyInArrow(
                rerank_shard, _RESULT_SCHEMA
            ),
            k,
        )

    def brute_force(self, queries: pa.Table) -> DataFrame:
        """Return exact neighbours for a small query set, with the same schema as :meth:`search`."""
        queries_bc = share(self.entries.sparkSession, queries)
        width = self.layout.width
        k = self.k

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(queries_bc.value, pa.table(batch), width, k)

        return _select_top_k(
            self.entries.drop("shard").mapInArrow(score_batches, _RESULT_SCHEMA), k
        )

    def budget_for(self, queries: pa.Table, recall: float) -> int:
        """Return the candidate budget needed to reach the target ``recall`` on these queries."""
        ground_truth = F.broadcast(self.brute_force(queries))
        neighbours = (
            self.entries.join(ground_truth, "vec_id")
            .select("query_id", "cell")
            .toArrow()
        )
        query_ids = neighbours["query_id"].to_numpy()
        cells = neighbours["cell"].to_numpy()
        sizes = np.diff(self.layout.edges)
        required_budgets = []
        vectors = _to_embedding_matrix(queries, self.layout.width)
        for query_id, query in zip(queries["vec_id"].to_numpy(), vectors):
            distances = np.add.outer(*self.layout.codebooks.distances(query)).ravel()
            for cell in cells[query_ids == query_id]:
                required_budgets.append(
                    sizes @ (distances <= distances[cell]) - sizes[cell] + 1
                )
        return max(
            int(np.quantile(required_budgets or [0], recall, method="higher")),
            self.k + 1,
        )
