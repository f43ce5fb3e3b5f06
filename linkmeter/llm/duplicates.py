"""Group duplicate rows by the connected components of the links between distinct values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.operators.graph import component_labels
from linkmeter.operators.skew import with_salted_aggregates

_SALT_BUCKETS = 512
# Distributed contraction continues until at most this many edges (16 bytes each) remain.
_LAST_STEP_EDGES = 2**18


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs into a union-find forest in place. ``roots`` maps each index to its root on entry and on exit.

    Tasks emit roots instead of matched pairs, which keeps their output linear in the input size.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [table["node"].to_numpy(), table["other"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_pairs(roots, *endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_components, "node long, label long")


def with_component_min_key(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``first``, the minimum ``key`` in the connected component of each row's ``node``.

    Each node's rows are salted, so neither a heavily duplicated value nor a large component becomes a hot key.
    """
    salted = members.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(_SALT_BUCKETS)))
    partials = salted.groupBy("node", "salt").agg(F.min("key").alias("least"))
    labels = component_labels(
        links.select("node", "other"), _label_in_single_partition, _LAST_STEP_EDGES
    )
    partials = partials.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    min_keys = with_salted_aggregates(
        partials, ["label"], "least", first=(F.min, "least")
    ).select("node", "salt", "first")
    return salted.join(min_keys, ["node", "salt"]).drop("salt")
