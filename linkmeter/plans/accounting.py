"""Incremental jobs that update the stored accounts. All use the same ``Books`` layout.

Each tracks its progress with a ``Backlog``, so a run reads only new data instead of the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.columns import is_true
from linkmeter.functions.slots import TimestampLike, day_of, to_utc_datetime
from linkmeter.operators.groups import (
    advance_groups,
    group_speed,
    filter_group_members,
    stored_group_speed,
)
from linkmeter.operators.inventory import port_index
from linkmeter.operators.ports import (
    advance_ports,
    port_ledger,
    prefilter_new_readings,
    unaccounted_readings,
)
from linkmeter.operators.replies import (
    extract_poll_incidents,
    slot_align,
    pending_samples,
)
from linkmeter.operators.samples import (
    filter_complete_readings,
    get_poll_cycles,
    get_slot_samples,
)
from linkmeter.plans.books import (
    GROUP_PROGRESS,
    GROUPS,
    MEMBERS,
    PORTS,
    AccountKind,
    Books,
    AccountUpdate,
)
from linkmeter.scratch import discards_scratch, materialize, new_scratch_dir
from linkmeter.sources.backlog import Backlog
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.schemas import SCHEMAS
from linkmeter.sources.tables import Source, resolve_locations, read_table, read_tables
from linkmeter.sources.write_back import finish_swap, write_state

__all__ = [
    "poll_cycle_run",
    "inventory_write_back",
    "group_state_update",
    "accounting_catch_up",
    "group_catch_up",
    "fleet_catch_up",
]

_INCIDENT_KEY = ["slot", "routerip", "incident", "oid"]


def _insert_new_by_day(
    rows: DataFrame, path: str, timestamp_col: str, key: list[str]
) -> None:
    dated_rows = materialize(rows.withColumn("slot_date", day_of(timestamp_col)))
    PartitionedTable(
        rows.sparkSession, path, dated_rows.schema, ["slot_date"]
    ).insert_new(dated_rows, key)


def _get_port_watermarks(ports: DataFrame, *extra_key_cols: str) -> DataFrame:
    return ports.select(
        F.xxhash64("port_name", *extra_key_cols).alias("identity"),
        F.col("changed_mod").alias("posted"),
    )


def _positions(ports: DataFrame, groups: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return the identity hash and watermark of each port and group for a ``Backlog``.

    A group's hash includes whether it has members, since one that gains its first member has cycles to replay.
    """
    nonempty_groups = (
        filter_group_members(ports)
        .select("group_id", F.lit(True).alias("has_members"))
        .distinct()
    )
    identity = F.xxhash64("group_id", is_true(F.col("has_members")))
    return _get_port_watermarks(ports, *extra_key_cols).union(
        groups.join(nonempty_groups, "group_id", "left").select(identity, "last_upd")
    )


def _get_archive_cycles(readings: DataFrame) -> DataFrame:
    return get_poll_cycles(slot_align(filter_complete_readings(readings)))


@discards_scratch
def poll_cycle_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tz: str = "UTC",
    drop_missing: bool = False,
) -> DataFrame:
    """Apply the poller's replies to the port accounts, the group accounts and the rate history.

    Processes any number of pending cycles and skips those already applied. The latest cycle may be
    incomplete. Failed routers and counters returned as text are logged to ``incidents``.
    Returns the current state and closed months of every port.
    """
    output = output or new_scratch_dir(spark)
    store = Books(spark, output, tz)
    ports, interfaces, groups = read_tables(
        spark,
        source,
        "port_sources",
        "router_interfaces",
        "group_contracts",
        verify=True,
    )
    index = materialize(port_index(ports, interfaces))
    ports = store.current(PORTS, ports)
    groups = store.current(GROUPS, groups)
    watermarks = _positions(
        ports.join(index.drop("routerip"), "port_name", "left"),
        groups,
        "routerip",
        "snmpid",
    )
    backlog = Backlog(
        source, "poll_replies", watermarks, store.state, "progress_of_replies"
    )
    if backlog.is_empty:
        store.complete_last_posting()
    else:
        replies = slot_align(backlog.rows)
        store.post_cycles(
            ports,
            groups,
            pending_samples(replies, index, ports, drop_missing),
            get_poll_cycles(replies),
            alongside=[
                lambda: _insert_new_by_day(
                    extract_poll_incidents(replies),
                    f"{output}/incidents",
                    "slot",
                    _INCIDENT_KEY,
                )
            ],
            **backlog.progress,
        )
    return store.statement(PORTS).drop("changed")


def inventory_write_back(
    spark: SparkSession, source: Source, output: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Apply the poller's replies and write the new state back to the inventory's port and group tables.

    The inventory may be stored in files or a database, under the source's ``names``. Groups are written
    before ports: if the job fails between the two writes, the next run applies the cycles to ports only.
    Returns both tables, reread after the write.
    """
    source, output = resolve_locations(source), output or new_scratch_dir(spark)
    for kind in (GROUPS, PORTS):
        finish_swap(spark, source, kind.table)
    poll_cycle_run(spark, source, output, tz)
    write_state(
        source,
        {kind.table: Books(spark, output, tz).posted(kind) for kind in (GROUPS, PORTS)},
    )

    def read_accounts(kind: AccountKind) -> DataFrame:
        table = read_table(spark, source, kind.table, verify=True)
        return table.select(
            F.lit(kind.name).alias("kind"),
            F.col(kind.key).cast("string").alias("account"),
            "*",
        )

    accounts = read_accounts(PORTS).unionByName(
        read_accounts(GROUPS), allowMissingColumns=True
    )
    return accounts.drop("port_name", "group_id", "ifname", "ifip", "changed")


@discards_scratch
def group_state_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: TimestampLike = "2024-02-29 23:32:00",
    tz: str = "UTC",
) -> DataFrame:
    """Finalize one poll cycle by updating each group from its members' stored counters.

    Returns the group table. Reruns are idempotent.
    """
    store = Books(spark, output or new_scratch_dir(spark), tz)
    ports, groups = read_tables(
        spark, source, "port_sources", "group_contracts", verify=True
    )
    ports = store.current(PORTS, ports)
    groups = store.current(GROUPS, groups)
    up_to_date_groups = store.posted(GROUPS).filter(
        F.col("last_upd") >= to_utc_datetime(run_time)
    )
    speeds = stored_group_speed(
        ports, groups.join(up_to_date_groups, "group_id", "left_anti"), run_time
    )
    store.post(AccountUpdate(GROUPS, groups, advance_groups(speeds, groups, tz)))
    return store.state.read(GROUPS.table, SCHEMAS[GROUPS.table])


@discards_scratch
def accounting_catch_up(
    spark: SparkSession, source: Source, output: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Backfill the port accounts from the sample archive after an outage.

    Samples for ports missing from the inventory are written to ``unknown_ports``. Returns the
    current state and closed months of every port.
    """
    output = output or new_scratch_dir(spark)
    store = Books(spark, output, tz)
    ports = store.current(PORTS, read_table(spark, source, "port_sources", verify=True))
    backlog = Backlog(
        source,
        "counter_samples",
        _get_port_watermarks(ports),
        store.state,
        "progress_of_ports",
    )
    if backlog.is_empty:
        store.complete_last_posting()
        return store.statement(PORTS)
    pending_readings = materialize(unaccounted_readings(backlog.rows, ports))
    ledger = port_ledger(get_slot_samples(pending_readings.filter("known")), ports, tz)
    unmatched_readings = pending_readings.filter("not known").drop("known").distinct()
    store.post(
        AccountUpdate(PORTS, ports, advance_ports(ledger, ports, tz)),
        alongside=[
            lambda: _insert_new_by_day(
                unmatched_readings, f"{output}/unknown_ports", "poll_ts", ["sample_id"]
            )
        ],
        **({} if store.state.has(MEMBERS) else {MEMBERS: ports}),
        **backlog.progress,
    )
    return store.statement(PORTS)


@discards_scratch
def group_catch_up(
    spark: SparkSession, source: Source, output: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Backfill the group accounts by replaying the cycles missed during an outage.

    The replay starts from the member counters as of the last group update, so it can run before or
    after ``accounting_catch_up``. Returns the current state and closed months of every group.
    """
    store = Books(spark, output or new_scratch_dir(spark), tz)
    ports, groups = read_tables(
        spark, source, "port_sources", "group_contracts", verify=True
    )
    members = store.members(ports)
    groups = store.current(GROUPS, groups)
    backlog = Backlog(
        source,
        "counter_samples",
        _positions(members, groups),
        store.state,
        GROUP_PROGRESS,
    )
    if backlog.is_empty:
        store.complete_last_posting()
        return store.statement(GROUPS)
    ledger = materialize(
        port_ledger(
            get_slot_samples(prefilter_new_readings(backlog.rows, members)), members, tz
        )
    )
    speeds = group_speed(ledger, members, groups, _get_archive_cycles(backlog.rows))
    member_snapshot = {MEMBERS: advance_ports(ledger, members, tz).filter("not closed")}
    store.post(
        AccountUpdate(GROUPS, groups, advance_groups(speeds, groups, tz)),
        **member_snapshot,
        **backlog.progress,
    )
    return store.statement(GROUPS)


@discards_scratch
def fleet_catch_up(
    spark: SparkSession, source: Source, output: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Backfill ports, groups and rate history from the archive after an outage, in one pass and one commit.

    If ports or groups were last backfilled separately, the groups are caught up first. Returns the
    current balance of every port and group, plus the final balances of closed months.
    """
    store = Books(spark, output or new_scratch_dir(spark), tz)
    if store.state.has(MEMBERS):
        group_catch_up(spark, source, output, tz)
    ports, groups = read_tables(
        spark, source, "port_sources", "group_contracts", verify=True
    )
    ports = store.current(PORTS, ports)
    groups = store.current(GROUPS, groups)
    backlog = Backlog(
        source,
        "counter_samples",
        _positions(ports, groups),
        store.state,
        "progress_of_fleet",
    )
    if backlog.is_empty:
        store.complete_last_posting()
    else:
        new_samples = get_slot_samples(prefilter_new_readings(backlog.rows, ports))
        store.post_cycles(
            ports,
            groups,
            new_samples,
            _get_archive_cycles(backlog.rows),
            **backlog.progress,
        )
    return store.balances(PORTS).union(store.balances(GROUPS))
