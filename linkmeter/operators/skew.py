"""Skew-resistant ordered scans and joins that stay parallel when one key holds most of the rows.

A window sends each key to a single task. That is fine when time bounds a key's row count, as
with one sample per port and slot. A router, sender, group or snapshot has no such bound, so
ordered operations on those keys use this module.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, or_zero
from linkmeter.scratch import materialize, materialize_with_count

Aggregate = Callable[[ColumnOrName], Column]

_NUM_SALTS = 512
# A lookup table that is too large to broadcast is replicated once per salt, so it uses fewer salts.
_NUM_LOOKUP_SALTS = 16
_MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
_ROWS_PER_TASK = 2**19
# A key is considered hot if this many keys of its size would exceed _ROWS_PER_TASK.
_CROWDED_KEYS_PER_TASK = 8
# How to merge two partial results of each supported aggregate.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: or_zero(left) + or_zero(right),
    F.max: F.greatest,
    F.min: F.least,
}


def _preceding_rows_window(keys: Sequence[str], order: Sequence[ColumnOrName]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Aggregate,
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the ``F.sum``, ``F.max`` or ``F.min`` of ``value`` over each key's preceding rows.

    With no preceding rows, the sum is 0 and the min and max are null. ``order`` should be unique
    within a key, since tied rows cannot be split across partitions.

    The rows are range-partitioned evenly, regardless of key boundaries. Each partition is scanned
    independently, and a key that spans partitions then carries over the result from its earlier
    ones. Range boundaries come from sampling, so the partitions are materialized before being read twice.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order)
        .withColumn("_chunk", F.spark_partition_id())
        .withColumn(
            output_col,
            agg_func(value).over(_preceding_rows_window(["_chunk", *keys], order)),
        )
    )
    carryover = (
        partitioned.groupBy(
            F.struct(*keys).alias("_key"), F.col("_chunk").alias("_into")
        )
        .agg(agg_func(value).alias("_total"))
        .withColumn(
            "_total",
            agg_func("_total").over(_preceding_rows_window(["_key"], ["_into"])),
        )
        .filter("_total is not null")
    )
    join_condition = (F.struct(*keys) == F.col("_key")) & (
        F.col("_chunk") == F.col("_into")
    )
    # Only one key can span each partition boundary, so there are fewer rows to broadcast than partitions.
    joined = partitioned.join(F.broadcast(carryover), join_condition, "left")
    return joined.select(
        *rows.columns,
        _MERGE_FUNCTIONS[agg_func]("_total", output_col).alias(output_col),
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each key."""
    return with_preceding_aggregate(rows, keys, order, F.sum, F.lit(1), output_col)


def join_asof(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event for its key at or before its time, or to nulls if there is none.

    With ``forward``, match the earliest event at or after its time. The remaining event columns
    break timestamp ties in the same direction. Both sides are unioned into one ordered scan,
    which avoids a per-key cross product of rows and events.
    """
    event_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    combined = events.select(
        *keys, F.col(event_time_col).alias("_at"), F.struct(*event_cols).alias("_event")
    ).unionByName(
        rows.withColumns({"_at": F.col(time_col), "_row": F.xxhash64(*rows.columns)}),
        allowMissingColumns=True,
    )
    # Events have a null "_row", so on equal timestamps they sort first and count as preceding rows.
    order = [F.desc("_at") if forward else F.asc("_at"), F.asc_nulls_first("_row")]
    scanned = with_preceding_aggregate(
        combined, keys, order, F.min if forward else F.max, "_event", "_nearest"
    )
    return scanned.filter(F.col("_row").isNotNull()).select(*rows.columns, "_nearest.*")


def with_salted_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Aggregate, ColumnOrName],
) -> DataFrame:
    """Add the ``F.sum``, ``F.max`` or ``F.min`` of values over all rows of each non-null key.

    Rows are salted on ``salt_by``, which should vary within a key. Partial aggregates are computed
    per salt and merged per key, then joined back on the key and salt.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)))
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in totals.items())
    )
    key_window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in totals.items()
        }
    )
    return salted.join(merged, [*keys, "_salt"]).select(*rows.columns, *totals)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by key, sized for ``row_count`` narrow rows regardless of the session's shuffle partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / _ROWS_PER_TASK)), *keys
    )


def repartition_with_duplicates(
    rows: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``repartition_by_row_count`` to rows that may still have any number of duplicates per key.

    Deduplicating before the shuffle makes each task sort its entire input, so rows are counted per key and
    only hot keys go through ``deduplicate`` first. The caller must still deduplicate the result.
    """
    key_counts = rows.groupBy(*keys).count()
    row_count, max_key_count = key_counts.agg(
        or_zero(F.sum("count")), or_zero(F.max("count"))
    ).first()
    threshold = _ROWS_PER_TASK // _CROWDED_KEYS_PER_TASK
    if max_key_count > threshold:
        # There are only a few hot keys per task, so they are safe to broadcast.
        hot_keys = F.broadcast(
            materialize(
                key_counts.filter(F.col("count") > threshold).select(
                    F.struct(*keys).alias("_key")
                )
            )
        )
        join_condition = F.struct(*keys) == F.col("_key")
        deduplicated = deduplicate(rows.join(hot_keys, join_condition, "left_semi"))
        rows = rows.join(hot_keys, join_condition, "left_anti").union(
            deduplicated.select(*rows.columns)
        )
    return repartition_by_row_count(rows, keys, row_count)


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the broadcast size in bytes of a row of these columns, erring on the high side."""
    return F.octet_length(F.struct(*columns).cast("string")) + _ROW_OVERHEAD_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join rows to a much smaller lookup table with one row per key.

    The lookup is broadcast if it is small enough. Its size is measured unless ``at_most``, an upper bound on
    its total ``estimate_row_bytes``, is within the broadcast limit. A larger lookup is replicated once per
    salt, and the rows are salted on ``salt_by``, which should vary within a key.
    """
    size_bytes = at_most
    if size_bytes is None or size_bytes > _MAX_BROADCAST_BYTES:
        lookup, size_bytes = materialize_with_count(lookup, estimate_row_bytes("*"))
    if size_bytes <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), keys, how)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_LOOKUP_SALTS - 1)))
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_LOOKUP_SALTS)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_aggregated(
    rows: DataFrame, aggregated: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table with a similar row count that was just aggregated by the join keys.

    Adaptive query execution can split a hot key only if both sides come directly from the join's
    own shuffles. Rebalancing the smaller side first ensures this and exposes its actual size.
    """
    return rows.join(aggregated.hint("rebalance"), keys, how)
