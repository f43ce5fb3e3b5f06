"""Persistent account state for a fleet, read and updated by every accounting job."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.slots import month_of
from linkmeter.operators.groups import (
    advance_groups,
    get_state_before_last_cycle,
    cycles_to_reopen,
    group_speed,
)
from linkmeter.operators.history import history_rows
from linkmeter.operators.ports import advance_ports, port_ledger
from linkmeter.operators.samples import with_measured_rates
from linkmeter.operators.state import state_update
from linkmeter.plans.rate_store import RateStore
from linkmeter.scratch import materialize, materialize_with_count
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.schemas import GROUP_STATE_COLUMNS, PORT_STATE_COLUMNS
from linkmeter.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class AccountKind:
    name: str
    table: str
    key: str
    dated_by: str
    state_schema: str


PORTS = AccountKind(
    "port",
    "port_sources",
    "port_name",
    "changed_mod",
    f"port_name string, {PORT_STATE_COLUMNS}",
)
GROUPS = AccountKind(
    "group",
    "group_contracts",
    "group_id",
    "last_upd",
    f"group_id bigint, {GROUP_STATE_COLUMNS}",
)

# When ports and groups are backfilled separately, the state also holds a snapshot of the ports as of the
# last group update, and the groups' checkpoint in the sample archive.
MEMBERS = "group_members"
GROUP_PROGRESS = "progress_of_groups"
_OPENING_BALANCES_TABLE = "group_openings"
_OPENING_BALANCES_SCHEMA = (
    "group_id bigint, cycle timestamp, contract_remain bigint, last_upd timestamp"
)


@dataclass(frozen=True)
class AccountUpdate:
    """An account table and the new states computed for it by ``advance_ports`` or ``advance_groups``."""

    kind: AccountKind
    accounts: DataFrame
    states: DataFrame


class Books:
    """Stores the port and group tables in ``state``, their closed months in ``closed`` and rates in ``history``.

    An update is committed only when its state is published, so an interrupted update is safe to
    retry. The months it closes are published with the state and then copied to ``closed``.
    The next update repeats that copy first, in case it was interrupted.
    """

    def __init__(self, spark: SparkSession, output: str, tz: str = "UTC"):
        self._spark = spark
        self._output = output
        self._tz = tz
        self.state = SnapshotStore(spark, f"{output}/state")
        self.rates = RateStore(spark, output)

    def _archive(self, kind: AccountKind) -> PartitionedTable:
        schema = f"{kind.state_schema}, month_start date"
        return PartitionedTable(
            self._spark, f"{self._output}/closed/{kind.table}", schema, ["month_start"]
        )

    def posted(self, kind: AccountKind) -> DataFrame:
        return self.state.read(kind.table, kind.state_schema)

    def current(self, kind: AccountKind, inventory: DataFrame) -> DataFrame:
        """Return the current inventory merged with the last committed state, if any."""
        if not self.state.has(kind.table):
            return inventory
        return materialize(state_update(inventory, self.posted(kind), kind.key))

    def members(self, inventory: DataFrame) -> DataFrame:
        """Return the current ports with their state as of the last group update."""
        if not self.state.has(MEMBERS):
            return self.current(PORTS, inventory)
        return materialize(
            state_update(
                inventory, self.state.read(MEMBERS, PORTS.state_schema), PORTS.key
            )
        )

    def statement(self, kind: AccountKind) -> DataFrame:
        """Return each account's current state, plus its archived months flagged as ``closed``."""
        current_state = self.posted(kind)
        state_cols = current_state.drop(kind.key).columns
        return current_state.select(
            kind.key, F.lit(False).alias("closed"), *state_cols
        ).union(self._archive(kind).read().select(kind.key, F.lit(True), *state_cols))

    def balances(self, kind: AccountKind) -> DataFrame:
        """Project the statement onto the balance schema shared by ports and groups."""
        return self.statement(kind).select(
            F.lit(kind.name).alias("kind"),
            F.col(kind.key).cast("string").alias("account"),
            F.col(kind.dated_by).alias("as_of"),
            "closed",
            "contract_remain",
        )

    def _archive_closed_months(self, kind: AccountKind) -> None:
        if self.state.has(f"closed_{kind.table}"):
            closed_states = self.state.read(f"closed_{kind.table}", kind.state_schema)
            archive_rows = closed_states.withColumn(
                "month_start", month_of(kind.dated_by, self._tz)
            )
            self._archive(kind).insert_new(archive_rows, [kind.key, "month_start"])

    def _prepare(self, update: AccountUpdate) -> dict[str, DataFrame]:
        kind = update.kind
        states = materialize(update.states)
        return {
            kind.table: state_update(
                update.accounts, states.filter("not closed").drop("closed"), kind.key
            ),
            f"closed_{kind.table}": states.filter("closed").drop("closed"),
        }

    def post(
        self,
        *updates: AccountUpdate,
        alongside: Sequence[Callable[[], None]] = (),
        **extra_tables: DataFrame | None,
    ) -> None:
        """Commit the new state and any ``extra_tables`` once the concurrent writes in ``alongside`` succeed."""
        archive_tasks = [
            partial(self._archive_closed_months, update.kind) for update in updates
        ]
        prepare_tasks = [partial(self._prepare, update) for update in updates]
        prepared_tables = run_concurrently(
            self._spark, *prepare_tasks, *archive_tasks, *alongside
        )[: len(updates)]
        self.state.publish(**ChainMap(*prepared_tables), **extra_tables)
        run_concurrently(self._spark, *archive_tasks)

    def complete_last_posting(self) -> None:
        """Archive any months closed by an interrupted run. Used when there is nothing new to commit."""
        run_concurrently(
            self._spark,
            *(partial(self._archive_closed_months, kind) for kind in (PORTS, GROUPS)),
        )

    def post_cycles(
        self,
        ports: DataFrame,
        groups: DataFrame,
        samples: DataFrame,
        cycles: DataFrame,
        alongside: Sequence[Callable[[], None]] = (),
        **extra_tables: DataFrame,
    ) -> None:
        """Apply any number of poll cycles to the ``current`` ports and groups and the rate history in one commit.

        The latest cycle may be incomplete, so each group's opening balance for it is saved. A group is
        recomputed from that balance when more of its members' samples arrive for that cycle.
        """
        ledger, *_ = run_concurrently(
            self._spark,
            lambda: materialize(port_ledger(samples, ports, self._tz)),
            *alongside,
        )
        opening_balances = self.state.read(
            _OPENING_BALANCES_TABLE, _OPENING_BALANCES_SCHEMA
        )
        if self.state.has(_OPENING_BALANCES_TABLE):
            reopened_cycles, reopened_count = materialize_with_count(
                cycles_to_reopen(opening_balances, groups, ledger)
            )
            if reopened_count:
                groups = materialize(
                    state_update(groups, reopened_cycles.drop("cycle"), GROUPS.key)
                )
                cycles = cycles.union(reopened_cycles.select("cycle")).distinct()
        speeds, _ = run_concurrently(
            self._spark,
            lambda: materialize(group_speed(ledger, ports, groups, cycles)),
            lambda: self.rates.add(history_rows(with_measured_rates(ledger))),
        )
        unchanged_balances = opening_balances.join(
            speeds.select("group_id").distinct(), "group_id", "left_anti"
        )
        self.post(
            AccountUpdate(PORTS, ports, advance_ports(ledger, ports, self._tz)),
            AccountUpdate(GROUPS, groups, advance_groups(speeds, groups, self._tz)),
            **{
                _OPENING_BALANCES_TABLE: get_state_before_last_cycle(
                    speeds, self._tz
                ).union(unchanged_balances),
                MEMBERS: None,
                GROUP_PROGRESS: None,
            },
            **extra_tables,
        )
