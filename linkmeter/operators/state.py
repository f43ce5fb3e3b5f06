"""Shared helpers for the stored state of port and group accounts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, is_true, reusable
from linkmeter.functions.slots import month_allowance, month_of


def blank_state(accounts: DataFrame, state_columns: Iterable[str]) -> DataFrame:
    """Reset the state columns to null, as if the accounts had never been polled."""
    return accounts.drop(*state_columns).to(accounts.schema.toNullable())


def state_update(accounts: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite matching accounts with the values in ``updates``, including nulls. No rows are inserted."""
    updated_cols = [name for name in updates.columns if name != key]
    unchanged_cols = [name for name in accounts.columns if name not in updated_cols]
    return (
        accounts.join(
            updates.select(key, F.struct(*updated_cols).alias("_state")), key, "left"
        )
        .withColumn("_state", F.coalesce("_state", F.struct(*updated_cols)))
        .select(*unchanged_cols, "_state.*")
        .select(*accounts.columns)
    )


@reusable
def same_month(earlier: ColumnOrName, later: ColumnOrName, tz: str = "UTC") -> Column:
    return is_true(month_of(earlier, tz) == month_of(later, tz))


@reusable
def opening_balance(stored_at: str, tz: str = "UTC") -> Column:
    """Return the stored balance if it is from the slot's month, otherwise the full monthly allowance."""
    allowance = month_allowance(month_of("slot", tz))
    return F.when(
        same_month(stored_at, "slot", tz), F.col("contract_remain")
    ).otherwise(allowance)


@reusable
def month_so_far(key: str, time: str) -> WindowSpec:
    """Return a month-to-date window per account, including the current row.

    A charge never depends on the balance, so balances are running sums and need no recursion.
    """
    month_window = Window.partitionBy(key, "month_start").orderBy(time)
    return month_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def get_period_end_states(
    accounts: DataFrame,
    later: DataFrame,
    key: str,
    time: str,
    period_of: Callable[[Column], Column],
) -> DataFrame:
    """Return each account's last state per period, from its stored state and its ``later`` states.

    ``closed`` is false only for the latest state. A stored state with a null timestamp belongs to
    no period and is kept only if there is no later state.
    """
    states = accounts.select(*later.columns, F.lit(0).alias("_step")).union(
        later.withColumn("_step", F.lit(1))
    )
    with_next_time = states.withColumn(
        "_next", F.lead(time).over(Window.partitionBy(key).orderBy("_step", time))
    )
    next_time = F.col("_next")
    period_ends = with_next_time.filter(
        next_time.isNull() | (period_of(next_time) != period_of(F.col(time)))
    )
    return period_ends.select(
        key, next_time.isNotNull().alias("closed"), *later.drop(key).columns
    )
