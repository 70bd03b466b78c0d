"""Approximate nearest neighbour search using a few Gaussian projections (Sun et al. 2014).

Unit vectors are projected onto m random directions. The Gaussian is 2-stable, so a pair's squared
projected distance is its true squared distance times a chi-square variable with m degrees of
freedom. A kd-tree yields candidates in order of projected distance, and each is scored against its
original vector. The search terminates early once any point nearer than the current k-th best would,
with the requested confidence, already have been visited.

The tree is distributed. Its top levels partition the projected space into roughly task-sized cells,
and tasks build the lower levels. A query searches its own cell first. The same termination test
then prunes whole cells, so the query is routed only to those within its search radius, with its
k-th best score as a lower bound. An oversized cell is hash-partitioned into shards, and its queries
into blocks, which bounds the number of vector elements held by any task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from railreach.llm.kd_tree import SpacePartitioner, KdTree
from railreach.operators.joins import enrich
from railreach.operators.ranking import top_per_group
from railreach.operators.scratch import checkpointed, written
from railreach.operators.sizing import (
    ROWS_PER_TASK_KEY,
    MeasuredFrame,
    checkpoint_and_measure,
    get_size_limit,
)

_NEIGHBOURS_SCHEMA = "query_id long, query long, vec_id long, score double"
_COGROUP_KEYS = ("cell", "size", "shard", "block")
# Well above the rounding error in the squared distance between two identical unit vectors.
_TOLERANCE = 1e-12
_SAMPLES_PER_CELL = 256
_CELL_VISITS_PER_BATCH = 2**15


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    projections: int = 24,
    confidence: float = 0.97,
    seed: int = 1,
    sample_rows: int = 2**19,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and an `embedding`. `score` is the exact cosine similarity
    in double precision, with ties broken by the smaller id. Each true neighbour is found with a
    probability of at least `confidence`. A query never matches a vector with the same id or a
    different dimension, and returns fewer rows if there are fewer candidates. Cell boundaries are
    fitted on at most `sample_rows` projections; all vectors are searched regardless of the sample.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, are ignored. Duplicate vectors are separate candidates; queries are deduplicated.
    """
    if min(k, projections, sample_rows) < 1 or not 0 < confidence < 1:
        raise ValueError(
            "All counts are positive, and the confidence is between 0 and 1."
        )
    search = _NeighbourSearch(
        k, projections, chi_square_quantile(confidence, projections), seed
    )
    index = _VectorIndex(
        _cap_duplicate_vectors(_filter_valid_vectors(vectors), k), search, sample_rows
    )
    queries_df = written(index.placed(_filter_valid_vectors(queries).distinct()))

    def select_top_k(candidates_df: DataFrame) -> DataFrame:
        return top_per_group(
            candidates_df, ["query_id", "query"], [F.desc("score"), "vec_id"], k, "rank"
        )

    neighbours_df = select_top_k(
        index.visit(queries_df.withColumn("floor", F.lit(-math.inf)))
    )
    if index.cells.count > 1:
        neighbours_df = checkpointed(neighbours_df)
        min_scores_df = neighbours_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "query AS digest", "score AS floor"
        )
        bounded_df = written(
            queries_df.join(min_scores_df, ["vec_id", "digest"], "left")
        )
        neighbours_df = select_top_k(
            neighbours_df.drop("rank").union(index.visit(index.onward(bounded_df)))
        )
    return neighbours_df.select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF for `dof` degrees of freedom by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        shape, cumulative = (0.5, math.erf(math.sqrt(half))) if dof % 2 else (0.0, 1.0)
        while shape < dof / 2:
            cumulative -= math.exp(
                shape * math.log(half) - half - math.lgamma(shape + 1)
            )
            shape += 1
        return cumulative

    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Reduce each large group of identical vectors to the rows that can win a tie-break.

    Duplicates have equal scores, so only their k + 1 smallest ids can appear in a result. The extra
    id is needed because one of them may be the query's own.
    """
    hashed_df = vectors.withColumn("content", F.xxhash64("embedding"))
    hot_keys = checkpoint_and_measure(
        hashed_df.groupBy("content").count().filter(F.col("count") > k + 1)
    )
    if not hot_keys.rows:
        return vectors
    counts_df = (
        enrich(hashed_df, hot_keys, "content", "left_semi")
        .groupBy(vectors.columns)
        .count()
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    capped_df = top_per_group(counts_df, ["embedding"], ["vec_id"], k + 1).withColumn(
        "copy", copy_number
    )
    remaining_df = enrich(hashed_df, hot_keys, "content", "left_anti")
    return remaining_df.select(vectors.columns).union(capped_df.select(vectors.columns))


class _VectorIndex:
    """Materialized vectors with their cell assignments."""

    def __init__(
        self, vectors: DataFrame, search: _NeighbourSearch, sample_rows: int
    ) -> None:
        self._search = search
        self._budget = get_size_limit(vectors.sparkSession, ROWS_PER_TASK_KEY)
        self._cores = vectors.sparkSession.sparkContext.defaultParallelism
        self.cells = self._fit_cells(vectors, sample_rows)
        self._vectors = written(self.placed(vectors))

    def placed(self, df: DataFrame) -> DataFrame:
        """Add each vector's dimension (`size`), assigned `cell` and row hash (`digest`)."""
        cells, search = self.cells, self._search

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(cells.homes(search.project(embeddings)))

        cell = F.arrow_udf(assign_cells, "long")("embedding")
        return df.withColumns(
            {"size": F.size("embedding"), "cell": cell, "digest": _row_hash()}
        )

    def onward(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every other `cell` not pruned by its minimum score (`floor`)."""
        bounded_df = queries.withColumn("floor", F.coalesce("floor", F.lit(-math.inf)))
        return bounded_df.mapInArrow(
            partial(_route_queries, self.cells, self._search), bounded_df.schema
        )

    def visit(self, queries: DataFrame) -> DataFrame:
        """Return the top candidates in each query's `cell` that score at least its `floor`."""
        # With few cells, split their queries into more blocks to keep every core busy.
        num_blocks = F.greatest(
            self._tasks(), F.lit(math.ceil(self._cores / self.cells.count))
        )
        shard_counts_df = self._vectors.groupBy("cell").agg(
            self._tasks().alias("shards")
        )
        grid = checkpoint_and_measure(
            queries.groupBy("cell")
            .agg(num_blocks.alias("blocks"))
            .join(shard_counts_df, "cell"),
            meetings="coalesce(sum(blocks * shards), 1)",
        )
        query_groups = self._dealt(
            queries, grid, shard=_explode_salts("shards"), block=_assign_salt("blocks")
        )
        vector_groups = self._dealt(
            self._vectors,
            grid,
            shard=_assign_salt("shards"),
            block=_explode_salts("blocks"),
        )
        cogrouped = query_groups.cogroup(vector_groups)
        search = self._search
        return cogrouped.applyInArrow(
            lambda block, shard: search.run(block, shard), _NEIGHBOURS_SCHEMA
        )

    def _dealt(
        self, df: DataFrame, grid: MeasuredFrame, shard: Column, block: Column
    ) -> GroupedData:
        """Salt rows with their shard and block, then repartition and group by the cogroup keys."""
        salted_df = (
            enrich(df, grid, "cell")
            .withColumn("shard", shard)
            .withColumn("block", block)
        )
        # Re-aliasing gives each side distinct column references, as a cogroup requires.
        aliased_df = salted_df.toDF(*salted_df.columns).drop("shards", "blocks")
        # Spark would size partitions by bytes, but a cogroup's cost is the product of its sides.
        max_partitions = max(
            self._cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return aliased_df.repartition(
            min(grid.figures["meetings"], max_partitions), *_COGROUP_KEYS
        ).groupBy(*_COGROUP_KEYS)

    def _tasks(self) -> Column:
        return F.least(F.ceil(F.sum("size") / self._budget), F.count("*"))

    def _fit_cells(self, vectors: DataFrame, sample_rows: int) -> SpacePartitioner:
        num_rows, num_elements = vectors.agg(
            F.count("*"), F.sum(F.size("embedding"))
        ).first()
        depth = ((num_elements or 0) // self._budget).bit_length()
        if depth == 0:
            return SpacePartitioner(np.empty((0, self._search.projections)), depth)
        stride = math.ceil(num_rows / min(sample_rows, _SAMPLES_PER_CELL << depth))
        sample = (
            vectors.filter(F.pmod(_row_hash(), F.lit(stride)) == 0)
            .mapInArrow(
                partial(_project_embeddings, self._search), "point array<double>"
            )
            .limit(sample_rows)
            .toArrow()
        )
        values = sample["point"].combine_chunks().flatten().to_numpy()
        return SpacePartitioner(values.reshape(-1, self._search.projections), depth)


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "embedding")


def _assign_salt(num_salts_col: str) -> Column:
    return F.pmod("digest", num_salts_col)


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))


def _project_embeddings(
    search: _NeighbourSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = search.project(batch["embedding"])
        yield pa.record_batch({"point": pa.array(list(points), pa.list_(pa.float64()))})


def _route_queries(
    cells: SpacePartitioner, search: _NeighbourSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    step = max(1, _CELL_VISITS_PER_BATCH // cells.count)
    for batch in batches:
        points = search.project(batch["embedding"])
        sq_radii = search.reach(batch["floor"].to_numpy())
        for start in range(0, len(batch), step):
            row_indices, target_cells = cells.around(
                points[start : start + step], sq_radii[start : start + step]
            )
            for offset in range(0, len(row_indices), _CELL_VISITS_PER_BATCH):
                chunk = slice(offset, offset + _CELL_VISITS_PER_BATCH)
                routed = batch.take(start + row_indices[chunk])
                column_index = batch.schema.names.index("cell")
                yield routed.set_column(
                    column_index, "cell", pa.array(target_cells[chunk])
                )


class _VectorBatch:
    """Double-precision vectors of the same dimension, with their L2 norms."""

    def __init__(self, embeddings: pa.ListArray) -> None:
        values = (
            embeddings.flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        # Scaling by a power of two keeps squares from over- or underflowing and preserves cosines.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.values, self.values))


@dataclass(frozen=True)
class _NeighbourSearch:
    k: int
    projections: int
    quantile: float
    seed: int

    def project(self, embeddings: pa.ListArray) -> np.ndarray:
        """Normalize each vector and project it onto the random directions."""
        dims = embeddings.value_lengths().to_numpy()
        points = np.empty((len(dims), self.projections))
        for dim in np.unique(dims):
            vectors = _VectorBatch(embeddings.filter(dims == dim))
            projection_matrix = np.random.default_rng(self.seed).standard_normal(
                (dim, self.projections)
            )
            points[dims == dim] = (
                vectors.values @ projection_matrix / vectors.norms[:, None]
            )
        return points

    def reach(self, cosine: np.ndarray | float) -> np.ndarray | float:
        """Return the squared projected distance beyond which this cosine similarity is unlikely."""
        # Between unit vectors, the squared distance is 2 - 2 cos.
        return self.quantile * (2 - 2 * cosine + _TOLERANCE)

    def run(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Return the top-k candidates in a vector shard for each query in a block."""
        query_indices, ids, scores = [], [], []
        if len(block) and len(shard):
            for query_index, (best_ids, best_scores) in enumerate(
                self._answers(block, shard)
            ):
                query_indices += [query_index] * len(best_ids)
                ids += best_ids.tolist()
                scores += best_scores.tolist()
        query_keys = block.select(["vec_id", "digest"]).take(
            pa.array(query_indices, pa.int64())
        )
        neighbour_columns = [pa.array(ids, pa.int64()), pa.array(scores, pa.float64())]
        return pa.table(
            [*query_keys.columns, *neighbour_columns],
            ["query_id", "query", "vec_id", "score"],
        )

    def _answers(
        self, block: pa.Table, shard: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        query_embeddings, shard_embeddings = (
            table["embedding"].combine_chunks() for table in (block, shard)
        )
        query_ids, shard_ids = (table["vec_id"].to_numpy() for table in (block, shard))
        queries = _VectorBatch(query_embeddings)
        points = _VectorBatch(shard_embeddings)
        projected = self.project(shard_embeddings)
        tree = KdTree(projected)
        min_scores = block["floor"].to_numpy()
        for query_index, target in enumerate(self.project(query_embeddings)):
            ids = np.empty(0, np.int64)
            scores = np.empty(0)
            min_score = min_scores[query_index]
            for candidates, searched_sq_radius in tree.nearest_first(target):
                if searched_sq_radius > self.reach(min_score):
                    deltas = projected[candidates] - target
                    candidates = candidates[
                        np.einsum("ij,ij->i", deltas, deltas) <= self.reach(min_score)
                    ]
                cosines = np.einsum(
                    "ij,j->i",
                    points.values.take(candidates, 0),
                    queries.values[query_index],
                )
                cosines /= points.norms[candidates] * queries.norms[query_index]
                is_eligible = (cosines >= min_score) & (
                    shard_ids[candidates] != query_ids[query_index]
                )
                if is_eligible.any():
                    ids = np.concatenate([ids, shard_ids[candidates[is_eligible]]])
                    scores = np.concatenate([scores, cosines[is_eligible]])
                    top_k = np.lexsort((ids, -scores))[: self.k]
                    ids, scores = ids[top_k], scores[top_k]
                    min_score = scores[-1] if len(scores) == self.k else min_score
                if searched_sq_radius > self.reach(min_score):
                    break
            yield ids, scores
