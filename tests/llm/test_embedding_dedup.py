import math

import numpy as np
import pyarrow as pa
import pytest

from linkmeter.llm.embedding_dedup import embedding_groups
from linkmeter.llm.subspaces import CellTree, Subspaces
from tests.llm.corpus import (
    collect_and_verify_rows,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support.tables import collect_rows

ADDED_COLUMNS = ("n_links", "component_id", "kept")


def make_embeddings_df(spark, vectors, ids=None, value_type=pa.float64()):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(value_type))}
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def make_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Return a random unit vector for each input vector, with exactly the given cosine similarity to it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("length", "cell_size", "sample_size"),
    [(64, 8192, 1000), (20, 16, 150)],
    ids=["whole", "tiled"],
)
def test_links_and_components_match_brute_force(
    spread_spark, length, cell_size, sample_size
):
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(150, length))
    near_duplicates = make_vectors_at_cosine(base_vectors, 0.9001, rng)
    dense_cluster = make_vectors_at_cosine(base_vectors[[0] * 200], 0.9999, rng)
    vector_groups = [
        base_vectors,
        7 * near_duplicates,
        make_vectors_at_cosine(base_vectors, 0.8999, rng),
        make_vectors_at_cosine(near_duplicates[:50], 0.91, rng),
        dense_cluster,
        base_vectors[[1] * 40],
    ]
    vectors = rng.permutation(np.vstack(vector_groups)).astype(np.float32)
    input_df = make_embeddings_df(spread_spark, list(vectors), value_type=pa.float32())
    rows = collect_and_verify_rows(
        embedding_groups(input_df, cell_size=cell_size, sample_size=sample_size),
        input_df,
        *ADDED_COLUMNS
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = brute_force_components(len(vectors), lambda i, j: adjacency[i, j])
    for row in rows:
        vec_id = row["vec_id"]
        assert [row[name] for name in ADDED_COLUMNS] == [
            adjacency[vec_id].sum() - 1,
            min(components[vec_id]),
            vec_id == min(components[vec_id]),
        ]


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        (vec_id, vector, 0, vec_id, True)
        for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        (20, [1.0, 0.0], 4, 20, True),
        (20, [1.0, 0.0], 4, 20, True),
        (21, [1e300, -0.0], 4, 20, False),
        (22, [1e-300, 1e-301], 4, 20, False),
        (None, [1.0, 0.1], 4, 20, False),
        (22, [-1.0, 0.0], 0, 22, True),
        (23, [1.0, 0.0, 0.0], 0, 23, True),
        (None, [0.0, 1.0], 0, None, True),
    ]
    ids, vectors, *_ = zip(*cases)
    input_df = make_embeddings_df(spark, vectors, ids)
    rows = collect_and_verify_rows(embedding_groups(input_df), input_df, *ADDED_COLUMNS)
    assert sorted(
        repr(tuple(row[name] for name in ("vec_id", "embedding", *ADDED_COLUMNS)))
        for row in rows
    ) == sorted(map(repr, cases))


def test_deeper_cell_tree_reduces_candidate_pair_fraction():
    subspaces = Subspaces(0.9, 8, seed=0)
    points = subspaces.split(np.random.default_rng(0).normal(size=(8000, 64)))[0]
    budget = subspaces.budgets(64)[0]
    pair_fractions = [
        2 * len(CellTree(points, depth).reach(points[:500], budget)[0]) / 500 / 2**depth
        for depth in (4, 10)
    ]
    assert pair_fractions[0] < 0.7 and pair_fractions[1] < pair_fractions[0] / 3


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(embedding_groups(make_embeddings_df(spark, []))) == []
