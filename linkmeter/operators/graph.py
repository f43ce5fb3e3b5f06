"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.scratch import materialize, materialize_with_count


def component_labels(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Assign each node in the ``(node, other)`` edges a component ``label``, the ID of a node in that component.

    Uses randomized contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration labels every node
    with the lowest-hashing node among itself and its neighbours, then merges nodes with the same label.
    This is expected to remove a constant fraction of the nodes each time, even on a long chain.

    The last iterations process few rows but run as many jobs as the first. Once at most ``finalize_threshold``
    edges remain, counting both directions, ``finalize`` labels the remaining graph in one step.
    """
    label_mappings = []
    for seed in itertools.count():
        both_directions = F.array(
            F.struct("node", "other"),
            F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
        )
        edges, n_edges = materialize_with_count(
            edges.filter(F.col("node") != F.col("other"))
            .select(F.inline(both_directions))
            .distinct()
        )
        if n_edges <= finalize_threshold:
            break
        node, other = (
            F.struct(F.xxhash64(col, F.lit(seed)), F.col(col).alias("name"))
            for col in ("node", "other")
        )
        mapping = materialize(
            edges.groupBy("node").agg(
                F.min(F.least(node, other))["name"].alias("label")
            )
        )
        label_mappings.append(mapping)
        labelled_edges = edges.join(mapping, "node").join(
            mapping.toDF("other", "other_label"), "other"
        )
        edges = labelled_edges.select("label", "other_label").toDF("node", "other")

    labels = materialize(finalize(edges)) if n_edges else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels
