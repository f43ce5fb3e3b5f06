"""Near-duplicate vector detection using an exact subspace pigeonhole join.

Unit vectors with a cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``. If their
coordinates are split into blocks, at least one block contributes no more than its proportional share of that
distance. Each block is therefore range-joined independently in low dimensions, and the candidates are verified
on the full vectors. A random rotation is applied first to spread differences evenly across the blocks.

A k-d tree partitions each block's space into cells. A vector is assigned to one home cell and probes the later
cells within its range. A pair is counted only in the first block where it matches, which deduplicates the
candidates without materializing them: cells emit link counts and spanning trees, never pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import is_true, or_zero
from linkmeter.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    split_batches_by_key,
    to_struct_array,
)
from linkmeter.llm.duplicates import union_pairs, with_component_min_key
from linkmeter.llm.frames import row_key, join_results
from linkmeter.llm.subspaces import CellTree, Subspaces, as_matrix
from linkmeter.operators.skew import (
    join_lookup,
    join_aggregated,
    with_salted_aggregates,
)
from linkmeter.scratch import materialize, materialize_with_count

_SAMPLES_PER_CELL = 16
_ROUTING_BATCH_SIZE = 1024
_COMPARISON_BATCH_SIZE = 2**19

Trees = Mapping[int, list[CellTree]]


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        yield row_indices, as_matrix(vectors.take(row_indices))


def _fit_trees(
    distinct: DataFrame,
    count: int,
    subspaces: Subspaces,
    cell_size: int,
    sample_size: int,
) -> Trees:
    """Fit a k-d tree per vector dimension and block. Sampling affects only cell balance, not the links found."""
    if count <= cell_size:
        return {}
    sample = (
        distinct.select("vector")
        .sample(min(1.0, sample_size / count), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    trees = {}
    for row_indices, matrix in _group_by_dimension(sample["vector"].combine_chunks()):
        n_cells = min(
            count * len(row_indices) / len(sample) / cell_size,
            len(row_indices) / _SAMPLES_PER_CELL,
        )
        depth = math.ceil(math.log2(max(n_cells, 1)))
        trees[matrix.shape[1]] = [
            CellTree(points, depth) for points in subspaces.split(matrix)
        ]
    return trees


def _assign_cells(trees: Trees, subspaces: Subspaces) -> Column:
    """Return the cell assignments of ``vector`` across all blocks."""

    def route_vectors(vectors: pa.Array) -> pa.Array:
        block_assignments = []
        for row_indices, matrix in _group_by_dimension(vectors):
            dim = matrix.shape[1]
            for block, (points, budget) in enumerate(
                zip(subspaces.split(matrix), subspaces.budgets(dim))
            ):
                tree = trees[dim][block] if dim in trees else CellTree(points, 0)
                point_ids, leaves, is_home = tree.reach(points, budget)
                block_assignments.append(
                    [
                        row_indices[point_ids],
                        np.full(len(point_ids), block),
                        leaves,
                        is_home,
                    ]
                )
        assignments = np.hstack(block_assignments)
        vector_ids, blocks, leaves, is_home = assignments[
            :, np.argsort(assignments[0], kind="stable")
        ]
        return to_list_array(
            to_struct_array(block=blocks, leaf=leaves, resides=is_home > 0),
            sizes_to_offsets(np.bincount(vector_ids)),
        )

    def route_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                yield route_vectors(batch[start : start + _ROUTING_BATCH_SIZE])

    return F.arrow_udf(
        route_batches, "array<struct<block long, leaf long, resides boolean>>"
    )("vector")


def _assign_tiles(routed: DataFrame, cell_size: int) -> DataFrame:
    """Add a ``tile`` to each cell assignment. Oversized cells are split, with probes replicated to every tile."""
    assignments = routed.select(
        "node", "copies", "vector", F.size("vector").alias("length"), F.inline("places")
    )
    assignments = assignments.withColumn("cell", F.xxhash64("length", "block", "leaf"))
    tile_counts = (
        assignments.filter("resides")
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / (2 * cell_size)).alias("tiles"))
    )
    home_index = F.pmod(F.xxhash64("node"), "tiles")
    tile_index = F.col("part")
    tile_indices = F.explode(
        F.sequence(
            F.when(F.col("resides"), home_index).otherwise(0), F.col("tiles") - 1
        )
    )
    replicated = join_lookup(assignments, tile_counts, ["cell"], "node").withColumn(
        "part", tile_indices
    )
    is_probe = ~F.col("resides") | (tile_index != home_index)
    return replicated.select(
        F.xxhash64("cell", tile_index).alias("tile"),
        is_probe.alias("visits"),
        "block",
        "node",
        "copies",
        "vector",
    )


class _VectorBatch(NamedTuple):
    """A batch of one tile's vectors, stored both in full and as rotated blocks."""

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    blocks: list[np.ndarray]


def _to_vector_batch(rows: pa.RecordBatch, subspaces: Subspaces) -> _VectorBatch:
    vectors = as_matrix(rows["vector"])
    return _VectorBatch(
        rows["node"].to_numpy(),
        rows["copies"].to_numpy(),
        vectors,
        subspaces.split(vectors),
    )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _pairwise_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the dot product and both squared norms of each row pair. Dense pairs share one matrix product."""
    if len(i) * left.shape[1] > len(left) * len(right):
        return (left @ right.T)[i, j], _squared_norms(left)[i], _squared_norms(right)[j]
    left, right = left[i], right[j]
    return (
        np.einsum("ij,ij->i", left, right),
        _squared_norms(left),
        _squared_norms(right),
    )


def _link_similar_vectors(
    probe: _VectorBatch, build: _VectorBatch, block: int, subspaces: Subspaces
) -> pa.RecordBatch:
    """Match the two batches and return each linked vector's link count, with its union-find root as ``other``."""
    budgets = subspaces.budgets(build.vectors.shape[1])
    n_build = len(build.nodes)
    nodes = np.concatenate([build.nodes, probe.nodes])
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    # Append the squared norm as an extra coordinate so that one matrix product gives this block's distances.
    targets = np.column_stack(
        [-2 * build.blocks[block], _squared_norms(build.blocks[block])]
    ).T.copy()
    step = max(1, _COMPARISON_BATCH_SIZE // n_build)
    for start in range(0, len(probe.nodes), step):
        chunk = slice(start, start + step)
        points = probe.blocks[block][chunk]
        n_targets = min(start + step, n_build) if probe is build else n_build
        partial_dists = (
            np.column_stack([points, np.ones(len(points), points.dtype)])
            @ targets[:, :n_targets]
        )
        i, j = np.divmod(
            np.flatnonzero(
                partial_dists <= (budgets[block] - _squared_norms(points))[:, None]
            ),
            n_targets,
        )
        dot, probe_sq_norm, build_sq_norm = _pairwise_products(
            probe.vectors[chunk], build.vectors, i, j
        )
        is_linked = (
            dot / (np.sqrt(probe_sq_norm) * np.sqrt(build_sq_norm))
            >= subspaces.min_cosine
        )
        if probe is build:
            is_linked &= j < start + i
        i, j = i[is_linked], j[is_linked]
        for prev_block in range(block):
            dot, probe_sq_norm, build_sq_norm = _pairwise_products(
                probe.blocks[prev_block][chunk], build.blocks[prev_block], i, j
            )
            out_of_range = probe_sq_norm + build_sq_norm - 2 * dot > budgets[prev_block]
            i, j = i[out_of_range], j[out_of_range]
        np.add.at(link_counts, n_build + start + i, build.copies[j])
        np.add.at(link_counts, j, probe.copies[start + i])
        union_pairs(roots, n_build + start + i, j)
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _range_join(tiled: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Range-join each tile, buffering its bounded build side in memory and streaming its probe side."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_group_key(rows: pa.RecordBatch) -> list:
            return [rows[name][0].as_py() for name in ("tile", "visits", "block")]

        build, build_tile = None, None
        for (tile, is_probe, block), group in itertools.groupby(
            split_batches_by_key(batches, "tile", "visits"), get_group_key
        ):
            if not is_probe:
                build, build_tile = (
                    _to_vector_batch(pa.concat_batches(list(group)), subspaces),
                    tile,
                )
                yield _link_similar_vectors(build, build, block, subspaces)
            elif tile == build_tile:
                yield from (
                    _link_similar_vectors(
                        _to_vector_batch(rows, subspaces), build, block, subspaces
                    )
                    for rows in group
                )

    ordered = tiled.repartition("tile").sortWithinPartitions("tile", "visits")
    return ordered.mapInArrow(join_partition, "node long, other long, links long")


def embedding_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.9,
    block_dims: int = 8,
    cell_size: int = 8192,
    sample_size: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row.

    Two rows are linked if and only if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts the other directly linked rows, including duplicates. ``component_id`` is the minimum id
    in the connected component, and rows with that id are ``kept``. Vectors that are null, empty or all zero, or
    that contain a null or non-finite value, have no links. Vectors of different dimensions are never linked.

    Identical vectors are deduplicated first. Cells target ``cell_size`` vectors each, excluding probes, based on a
    sample of at most ``sample_size`` vectors. These two parameters, ``block_dims`` and ``seed`` affect only performance.
    """
    subspaces = Subspaces(min_cosine, block_dims, seed)
    vector = F.col(vector_col)
    key = row_key(id_col, vector_col)
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = is_true(is_finite & F.exists(vector, lambda value: value != 0))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        key.alias("key"),
        F.when(is_valid, vector).alias("vector"),
    )
    rows = materialize(rows)

    members = with_salted_aggregates(
        rows.dropna(subset="vector"),
        ["vector"],
        "row",
        node=(F.min, "row"),
        copies=(F.sum, F.lit(1)),
    )
    members, n_distinct = materialize_with_count(
        members, (F.col("row") == F.col("node")).cast("int")
    )
    distinct = members.filter("row = node").select("node", "copies", "vector")
    trees = _fit_trees(distinct, n_distinct, subspaces, cell_size, sample_size)
    routed = materialize(distinct.withColumn("places", _assign_cells(trees, subspaces)))
    links = materialize(_range_join(_assign_tiles(routed, cell_size), subspaces))

    components = with_component_min_key(members.select("key", "node", "copies"), links)
    with_counts = join_aggregated(
        components,
        links.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
        "left",
    )
    valid_rows = with_counts.select(
        "key", (F.col("copies") - 1 + or_zero("links")).alias("n_links"), "first"
    )
    invalid_rows = rows.filter("vector is null").select(
        "key", F.lit(0).alias("n_links"), F.col("key").alias("first")
    )
    results = valid_rows.unionByName(invalid_rows).dropDuplicates(["key"])
    component_id = F.col("first.id")
    is_representative = component_id.eqNullSafe(F.col("key.id"))
    return join_results(
        vectors,
        key,
        results.select(
            "key",
            "n_links",
            component_id.alias("component_id"),
            is_representative.alias("kept"),
        ),
    )
