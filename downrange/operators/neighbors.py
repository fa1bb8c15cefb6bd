"""An exact k-nearest-neighbour join that uses spatial partitioning to avoid a cross join.

1. A bounded sample of the candidates partitions the space into cells of similar row count, so
   dense regions get small cells. Splits fall in sparse regions, so few searches cross a boundary.
2. Each query searches its home cell. The distance to its k-th match there is its search radius.
3. It then probes only the other cells whose candidates' bounding box is within that radius.
4. Matches are merged for queries that probed other cells. All other matches are already final.

Task size is bounded: an oversized cell is split on the query side, the candidate side or both.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from downrange.arrays import to_matrix
from downrange.operators.regions import (
    TIE_DECIMALS,
    Pairs,
    Points,
    SpatialTree,
    clearest_axis,
    nearest_in_block,
    widest_axis,
)
from downrange.runtime import (
    checkpoint,
    create_local_df,
    run_concurrently,
    extend_schema,
)

log = logging.getLogger(__name__)

# Approximate maximum candidates per cell. Cells grow larger only once the sample size is capped.
ROWS_PER_CELL = 4096

# Maximum number of coordinate values in the sample (128 MB) and in one task's candidates (64 MB).
_MAX_SAMPLE_VALUES = 1 << 24
_MAX_BLOCK_VALUES = 1 << 23

_SAMPLES_PER_CELL = 64
_MIN_QUERIES_PER_BLOCK = 16_384
_BLOCKS_PER_TASK = 16

_BLOCK_KEY = ("_cell", "_shard", "_chunk")


def nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, k: int, p: int = 2, **options
) -> DataFrame:
    """Run ``neighbors_by_distance`` for a single distance metric and drop the ``_p`` column."""
    return neighbors_by_distance(queries, candidates, k, [p], **options).drop("_p")


def neighbors_by_distance(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    ps: Sequence[int],
    *,
    max_distance: float = math.inf,
    same: Sequence[str] = (),
    different: str | None = None,
    slack: float = 1.0,
    cell_rows: int = ROWS_PER_CELL,
    block_rows: int | None = None,
) -> DataFrame:
    """Return the ``k`` nearest candidates per query, or all eligible ones if there are fewer.

    Both DataFrames need a unique ``id`` and a ``point`` (an array of finite doubles). The result
    has the query's other columns, ``_p`` (one of ``ps``), ``neighbor`` (the candidate's other
    columns), ``distance`` and a 1-based ``rank``. Distances are compared to nine decimal places,
    and ties are broken by the lower id.

    Args:
        ps: the distance metrics, 1 for Manhattan and 2 for Euclidean. They share every shuffle.
        max_distance: candidates beyond this distance are excluded.
        same: integer columns in which a candidate must equal the query. Requires ``max_distance``.
        different: a low-cardinality numeric column, such as the fold, in which a candidate must
            differ from the query.
        slack: values above 1 make the search approximate. It skips cells that could only reduce
            the distance to the k-th neighbour by less than this factor.
        block_rows: maximum rows from either side in one task; by default derived from memory use.
    """
    if not set(ps) <= {1, 2} or k < 1:
        raise ValueError("p must be 1 or 2, and k at least 1")
    if same:
        queries, candidates = (
            _add_separation_axes(df, same, max_distance) for df in (queries, candidates)
        )
    spark = queries.sparkSession
    query_schema, neighbor_schema = (
        df.drop("point").schema.toNullable() for df in (queries, candidates)
    )
    pair_schema = StructType([*query_schema, StructField("neighbor", neighbor_schema)])
    match_schema = extend_schema(pair_schema, "_p int, distance double, rank int")

    n_candidates, n_dims = candidates.agg(F.count("*"), F.max(F.size("point"))).first()
    if not n_candidates:
        return spark.createDataFrame([], match_schema)
    cells = _build_cells(candidates, n_candidates, n_dims, cell_rows, exact=slack <= 1)
    cell_candidates, cell_queries = run_concurrently(
        spark,
        [
            lambda: _partition_candidates(candidates, cells, k, different),
            lambda: _PartitionedRows.counted(checkpoint(_assign_cells(queries, cells))),
        ],
    )

    block_rows = block_rows or _MAX_BLOCK_VALUES // n_dims
    n_queries = sum(cell_queries.sizes.values())
    # Ranks are per query id, so a block can assign them only if no other block has the same id.
    has_unique_ids = cell_queries.rows.select("id").distinct().count() == n_queries
    unsplit_cells = {
        cell for cell, size in cell_candidates.sizes.items() if size <= block_rows
    }
    search = _BlockSearch(
        cells=cells,
        ranking_cells=unsplit_cells if has_unique_ids else set(),
        query_columns=query_schema.names,
        neighbor_columns=neighbor_schema.names,
        k=k,
        ps=sorted(set(ps)),
        max_distance=float(max_distance),
        different=different,
        slack=slack,
    )

    def run_pass(
        rows: _PartitionedRows, search_fn: Callable, schema: StructType
    ) -> DataFrame:
        return _run_block_search(
            rows, cell_candidates, search_fn, schema, block_rows, len(search.ps)
        )

    radius_ddl = ", ".join(f"{_radius_column_name(p)} double" for p in search.ps)
    home_schema = extend_schema(
        match_schema, f"point array<double>, _cell bigint, {radius_ddl}"
    )
    home_df = checkpoint(run_pass(cell_queries, search.at_home, home_schema))
    is_probe = F.col("_cell").isNotNull()
    is_final = F.col("rank").isNotNull()
    matches = home_df.where(~is_probe & ~is_final).select(match_schema.names)
    probes = _PartitionedRows.counted(
        home_df.where(is_probe).drop("neighbor", "_p", "distance", "rank")
    )
    n_probes = sum(probes.sizes.values())
    log.info(
        "%d queries in %d cells visit %d others",
        n_queries,
        len(cell_candidates.sizes),
        n_probes,
    )
    if n_probes:
        matches = matches.union(run_pass(probes, search.away, match_schema))

    rounded_distance = F.rint(F.col("distance") * 10.0**TIE_DECIMALS)
    query_window = Window.partitionBy(F.xxhash64("id", "_p"), "id", "_p")
    rank = F.row_number().over(query_window.orderBy(rounded_distance, "neighbor.id"))
    merged = matches.withColumn("rank", rank).where(F.col("rank") <= k)
    return home_df.where(is_final).select(match_schema.names).union(merged)


class _PartitionedRows(NamedTuple):
    """A DataFrame with a ``_cell`` column, and the row count of each non-empty cell."""

    rows: DataFrame
    sizes: dict[int, int]

    @classmethod
    def counted(cls, df: DataFrame) -> _PartitionedRows:
        return cls(df, dict(df.groupBy("_cell").count().collect()))


class _PendingVisits(NamedTuple):
    """A block's (``query``, ``cell``) pairs to probe, and every query's radius (``reach``)."""

    query: np.ndarray
    cell: np.ndarray
    reach: np.ndarray


@dataclass(frozen=True)
class _BlockSearch:
    """The search that a task runs on one block of queries and candidates.

    In ``ranking_cells``, a single block finds all matches for a query that probes no other cell.
    """

    cells: SpatialTree
    ranking_cells: set[int]
    query_columns: list[str]
    neighbor_columns: list[str]
    k: int
    ps: list[int]
    max_distance: float
    different: str | None
    slack: float

    def at_home(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the matches in the queries' home cell, plus a row for each other cell to probe.

        Only final matches have a ``rank``.
        """
        candidates = candidates.sort_by("id")
        home_cell, shard = (queries[name][0].as_py() for name in ("_cell", "_shard"))
        # Arrow sorts null ids last, but the final ranking puts them first among ties.
        can_rank = home_cell in self.ranking_cells and not candidates["id"].null_count
        results, probes = [], {}
        for p in self.ps:
            pairs = self._nearest(
                queries, candidates, np.full(len(queries), self.max_distance), p
            )
            probes[p] = self._onward(queries, pairs, home_cell, p)
            is_final = can_rank & ~np.isin(pairs.query, probes[p].query)
            ranks = pa.array(pairs.ranks(), mask=~is_final)
            results.append(
                self._matches(queries, candidates, pairs, p).append_column(
                    "rank", ranks
                )
            )
        # Every shard of a cell receives the same queries, so only the first emits probe rows.
        if shard == 0:
            results.append(self._visits(queries, probes))
        return pa.concat_tables(results, promote_options="default")

    def away(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return matches for queries from other cells, for each metric with a non-null radius."""
        candidates, results = candidates.sort_by("id"), []
        for p in self.ps:
            active = queries.filter(queries[_radius_column_name(p)].is_valid())
            pairs = self._nearest(
                active, candidates, active[_radius_column_name(p)].to_numpy(), p
            )
            results.append(self._matches(active, candidates, pairs, p))
        return pa.concat_tables(results)

    def _nearest(
        self, queries: pa.Table, candidates: pa.Table, radii: np.ndarray, p: int
    ) -> Pairs:
        if not len(queries) or not len(candidates):
            return Pairs()
        return nearest_in_block(
            self._points(queries), self._points(candidates), radii, self.k, p
        )

    def _matches(
        self, queries: pa.Table, candidates: pa.Table, pairs: Pairs, p: int
    ) -> pa.Table:
        neighbors = candidates.select(self.neighbor_columns).take(pairs.candidate)
        fields = [values.combine_chunks() for values in neighbors.columns]
        return (
            queries.select(self.query_columns)
            .take(pairs.query)
            .append_column(
                "neighbor", pa.StructArray.from_arrays(fields, self.neighbor_columns)
            )
            .append_column("_p", pa.repeat(pa.scalar(p, pa.int32()), len(neighbors)))
            .append_column("distance", pa.array(pairs.distance))
        )

    def _onward(
        self, queries: pa.Table, pairs: Pairs, home_cell: int, p: int
    ) -> _PendingVisits:
        """Find the other cells that could contain closer neighbours than those in ``pairs``."""
        has_k_matches = np.bincount(pairs.query, minlength=len(queries)) == self.k
        farthest_distance = np.zeros(len(queries))
        np.maximum.at(farthest_distance, pairs.query, pairs.distance)
        radii = np.where(has_k_matches, farthest_distance, self.max_distance)
        pruning_radii = np.where(has_k_matches, radii / self.slack, radii)
        nearby_leaves = self.cells.leaves_within(
            to_matrix(queries["point"]), pruning_radii, p
        )
        rows, cells = map(np.concatenate, zip(*nearby_leaves))
        return _PendingVisits(
            rows[cells != home_cell], cells[cells != home_cell], radii
        )

    def _visits(self, queries: pa.Table, probes: dict[int, _PendingVisits]) -> pa.Table:
        """Return one row per query and cell to probe, with a radius per metric that needs it."""
        shape = len(queries), len(self.cells.child)
        probe_ids = {
            p: np.ravel_multi_index((v.query, v.cell), shape) for p, v in probes.items()
        }
        unique_probe_ids = np.unique(np.concatenate(list(probe_ids.values())))
        rows, cells = np.unravel_index(unique_probe_ids, shape)
        probe_table = queries.select([*self.query_columns, "point"]).take(rows)
        for p, pending in probes.items():
            radii = pa.array(
                pending.reach[rows], mask=~np.isin(unique_probe_ids, probe_ids[p])
            )
            probe_table = probe_table.append_column(_radius_column_name(p), radii)
        return probe_table.append_column("_cell", pa.array(cells))

    def _points(self, table: pa.Table) -> Points:
        groups = table[self.different].to_numpy() if self.different else None
        return Points(to_matrix(table["point"]), groups)


def _radius_column_name(p: int) -> str:
    return f"_reach_{p:g}"


def _add_separation_axes(
    df: DataFrame, same: Sequence[str], max_distance: float
) -> DataFrame:
    """Append an axis per column, scaled so unequal values are more than ``max_distance`` apart."""
    if math.isinf(max_distance):
        raise ValueError("matching on equal columns needs a finite max_distance")
    axes = [F.col(name) * (2.0 * max_distance + 1.0) for name in same]
    return df.withColumn("point", F.concat("point", F.array(axes)))


def _build_cells(
    candidates: DataFrame, n_rows: int, n_dims: int, cell_rows: int, exact: bool
) -> SpatialTree:
    target_sample_size = _SAMPLES_PER_CELL * max(n_rows / cell_rows, 0.5)
    fraction = min(target_sample_size, _MAX_SAMPLE_VALUES / n_dims, n_rows) / n_rows
    sample = candidates.select("point").sample(fraction=fraction, seed=1).toArrow()
    leaf_size = max(math.ceil(cell_rows * fraction), _SAMPLES_PER_CELL // 4)
    # Partitioning affects the results of an approximate search, but only the cost of an exact one.
    choose_split_axis = clearest_axis if exact else widest_axis
    return SpatialTree(
        np.unique(to_matrix(sample["point"]), axis=0), leaf_size, choose_split_axis
    )


def _assign_cells(df: DataFrame, cells: SpatialTree) -> DataFrame:
    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "_cell", pa.array(cells.locate(to_matrix(batch["point"])))
            )

    return df.mapInArrow(add_cell_ids, extend_schema(df.schema, "_cell bigint"))


def _partition_candidates(
    candidates: DataFrame, cells: SpatialTree, k: int, different: str | None
) -> _PartitionedRows:
    """Assign candidates to ``cells`` and refit the bounding boxes to cover all candidates."""
    group_by = [different] if different else []
    # Only the k lowest ids of a duplicated point can win a tie-break. Spark also applies this limit
    # on the map side, so even a heavily duplicated point is never shuffled in full to one task.
    # Here and in the final merge, the leading hash is only there to speed up the sort.
    window = Window.partitionBy(
        F.xxhash64("point", *group_by), "point", *group_by
    ).orderBy("id")
    numbered = candidates.withColumn("_copy", F.row_number().over(window))
    assigned = checkpoint(
        _assign_cells(numbered.where(F.col("_copy") <= k).drop("_copy"), cells)
    )

    axes = [F.col("point")[axis] for axis in range(cells.low.shape[1])]
    stats_df = assigned.groupBy("_cell", *group_by).agg(
        F.count("*").alias("n"),
        F.array([F.min(axis) for axis in axes]).alias("low"),
        F.array([F.max(axis) for axis in axes]).alias("high"),
    )
    stats = stats_df.toArrow().sort_by("_cell")
    leaves, offsets = np.unique(stats["_cell"], return_index=True)
    sizes = np.add.reduceat(stats["n"].to_numpy(), offsets)
    max_group_sizes = (
        np.maximum.reduceat(stats["n"].to_numpy(), offsets) if different else 0
    )
    low = np.minimum.reduceat(to_matrix(stats["low"]), offsets)
    high = np.maximum.reduceat(to_matrix(stats["high"]), offsets)
    cells.refit(leaves, low, high, enough=sizes - max_group_sizes >= k)
    return _PartitionedRows(assigned, dict(zip(leaves.tolist(), sizes.tolist())))


def _run_block_search(
    queries: _PartitionedRows,
    candidates: _PartitionedRows,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    block_rows: int,
    n_metrics: int,
) -> DataFrame:
    """Run ``search_fn`` on every (candidate shard, query chunk) block of each cell.

    A query produces matches for each metric, so it counts ``n_metrics`` times when sizing chunks
    and tasks. Columns of ``schema`` that ``search_fn`` omits are filled with nulls.
    """
    layout = []
    for cell, n_queries in queries.sizes.items():
        n_candidates = candidates.sizes.get(cell, 1)
        # Make each chunk at least as large as the shard that is replicated for it.
        chunk_rows = min(max(n_candidates, _MIN_QUERIES_PER_BLOCK), block_rows)
        n_chunks = math.ceil(n_metrics * n_queries / chunk_rows)
        layout.append((cell, math.ceil(n_candidates / block_rows), n_chunks))
    spark = queries.rows.sparkSession
    # Safe to broadcast: one row per cell, and the sample size cap bounds the number of cells.
    layout_df = create_local_df(spark, layout, "_cell bigint, _shards int, _chunks int")
    # The search is expensive per byte, so size the tasks explicitly instead of relying on AQE.
    n_blocks = sum(n_shards * n_chunks for _, n_shards, n_chunks in layout)
    parallelism = spark.sparkContext.defaultParallelism
    n_tasks = n_metrics * max(
        min(n_blocks, parallelism), n_blocks // _BLOCKS_PER_TASK, 1
    )

    def group_by_block(df: DataFrame, shard: Column, chunk: Column) -> GroupedData:
        assigned = df.join(F.broadcast(layout_df), "_cell").select(
            *df.columns, shard.alias("_shard"), chunk.alias("_chunk")
        )
        return assigned.repartition(n_tasks, *_BLOCK_KEY).groupBy(*_BLOCK_KEY)

    arrow_schema = to_arrow_schema(schema)

    def search_block(query_chunk: pa.Table, candidate_shard: pa.Table) -> pa.Table:
        if not len(query_chunk):
            return arrow_schema.empty_table()
        result = search_fn(query_chunk, candidate_shard)
        for field in arrow_schema:
            if field.name not in result.column_names:
                result = result.append_column(field, pa.nulls(len(result), field.type))
        return result.select(arrow_schema.names).cast(arrow_schema)

    chunks = group_by_block(
        queries.rows, _explode_buckets("_shards"), _hash_bucket("_chunks")
    )
    shards = group_by_block(
        candidates.rows, _hash_bucket("_shards"), _explode_buckets("_chunks")
    )
    return chunks.cogroup(shards).applyInArrow(search_block, schema)


def _hash_bucket(count_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count_column)).cast("int")


def _explode_buckets(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))
