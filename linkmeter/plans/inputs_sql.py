"""Shared SQL expressions and CTEs for the ``*_sql`` modules.

Those modules define a DuckDB reference query for each job, using views named after the input tables
and the job's default parameters. The queries favor readability over scalability; the tests
compare job output against them.
"""


def floor_to(ts: str, seconds: int | str = 300) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {seconds}) * {seconds})"


def day(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}))::DATE"


def month(ts: str) -> str:
    return f"date_trunc('month', {day(ts)})::DATE"


def monthly_allowance_sql(ts: str) -> str:
    return f"(day(last_day({day(ts)})) * 4320)::BIGINT"


def bps(octets: str) -> str:
    return f"({octets})::DOUBLE * 8 / 300"


def volume_sql(current: str, previous: str) -> str:
    return f"CASE WHEN {current} > {previous} AND {previous} > 0 THEN {current} - {previous} ELSE 0 END"


def dotted_ip_sql(address: str) -> str:
    parts = ", ".join(f"{address} // {256**power} % 256" for power in (3, 2, 1, 0))
    return (
        f"CASE WHEN {address} BETWEEN 0 AND 4294967295 THEN concat_ws('.', {parts}) END"
    )


def build_sample_ctes(condition: str = "true", prefix: str = "") -> str:
    """Build the ``kept``, ``deltas`` and ``loads`` CTEs over the samples that match ``condition``."""
    return f"""
{prefix}kept AS MATERIALIZED (
    SELECT *, {floor_to("poll_ts")} AS slot FROM counter_samples
    WHERE in_octets IS NOT NULL AND out_octets IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY port_name, slot ORDER BY poll_ts DESC, sample_id DESC) = 1),
{prefix}deltas AS (
    SELECT *, {day("slot")} AS slot_date, {month("slot")} AS month_start,
        in_octets - prev_in AS in_delta, out_octets - prev_out AS out_delta,
        {volume_sql("in_octets", "prev_in")} AS in_volume, {volume_sql("out_octets", "prev_out")} AS out_volume,
        CASE WHEN gap_s = 300 AND in_octets >= prev_in AND prev_in > 0 THEN in_delta END AS in_known,
        CASE WHEN gap_s = 300 AND out_octets >= prev_out AND prev_out > 0 THEN out_delta END AS out_known
    FROM (SELECT *, lag(slot) OVER w AS prev_slot, lag(in_octets) OVER w AS prev_in,
              lag(out_octets) OVER w AS prev_out, (epoch(slot) - epoch(prev_slot))::BIGINT AS gap_s
          FROM {prefix}kept WINDOW w AS (PARTITION BY port_name ORDER BY slot))),
{prefix}loads AS (
    SELECT *, greatest(in_known, out_known) AS octets, {bps("octets")} AS load_bps
    FROM {prefix}deltas WHERE in_known IS NOT NULL AND out_known IS NOT NULL)"""


SAMPLE_CTES = build_sample_ctes()

PORT_BUDGETS = f"""
charges AS (
    SELECT d.*, p.contract_speed,
        row_number() OVER (PARTITION BY port_name, month_start ORDER BY slot) > 1
            AND coalesce(greatest(in_delta, out_delta) * 8 > p.contract_speed::HUGEINT * 300, false) AS charged
    FROM deltas d JOIN port_sources p USING (port_name)),
budgets AS (
    SELECT *, ({monthly_allowance_sql("slot")} - 300 * sum(charged::INT) OVER m)::BIGINT AS contract_remain,
        sum(in_volume) OVER d AS input_day, sum(out_volume) OVER d AS output_day,
        sum(in_volume) OVER m AS input_period, sum(out_volume) OVER m AS output_period
    FROM charges
    WINDOW m AS (PARTITION BY port_name, month_start ORDER BY slot),
        d AS (PARTITION BY port_name, slot_date ORDER BY slot))"""

GROUP_MEMBERS = """
members AS (
    SELECT * FROM port_sources WHERE group_id IN (SELECT group_id FROM group_contracts WHERE group_id > 0))"""

GROUP_BUDGETS = f"""{GROUP_MEMBERS},
group_sums AS (
    SELECT group_id, c.slot, sum(in_delta) AS in_sum, sum(out_delta) AS out_sum, count(in_delta) AS members,
        count(in_delta) FILTER (d.slot < c.slot) AS carried, {month("c.slot")} AS cycle_month
    FROM (SELECT *, lead(slot) OVER (PARTITION BY port_name ORDER BY slot) AS next_slot FROM deltas) d
    JOIN members USING (port_name)
    JOIN (SELECT DISTINCT slot FROM kept) c ON c.slot >= d.slot AND c.slot < coalesce(next_slot, 'infinity')
    GROUP BY group_id, c.slot),
group_charges AS (
    SELECT s.*, {bps("greatest(in_sum, out_sum)")} AS last_speed,
        row_number() OVER (PARTITION BY group_id, cycle_month ORDER BY slot) > 1
            AND NOT coalesce(g.contract_speed::HUGEINT * 300 > greatest(in_sum, out_sum) * 8, false) AS charged
    FROM group_sums s JOIN group_contracts g USING (group_id)),
group_budgets AS (
    SELECT *, ({monthly_allowance_sql("slot")} - 300 * sum(charged::INT) OVER m)::BIGINT AS contract_remain
    FROM group_charges WINDOW m AS (PARTITION BY group_id, cycle_month ORDER BY slot))"""

PORT_MATCHES = """
matches AS (
    SELECT DISTINCT p.port_name, i.snmpid, p.routerip, p.ref_type
    FROM port_sources p JOIN router_interfaces i ON i.routerip = p.routerip
        AND (p.ref_type = 'ifname' AND i.ifname = p.ifname OR p.ref_type = 'ifip' AND i.ifip = p.ifip)
    WHERE i.snmpid IS NOT NULL),
port_index AS (SELECT port_name, routerip, min(snmpid) AS snmpid FROM matches GROUP BY ALL)"""


def build_reply_sample_ctes(void_failures: bool = True) -> str:
    """Build the CTEs for ``answered`` replies and the samples extracted from them (``kept``)."""
    return f"""{PORT_MATCHES},
answered AS (
    SELECT *, {floor_to("poll_ts")} AS slot FROM poll_replies
    QUALIFY count(failure) OVER (PARTITION BY routerip, slot) = 0 OR NOT {void_failures}),
winners AS (
    SELECT routerip, slot, poll_ts, v.oid, v.num
    FROM (SELECT *, unnest(varbinds) AS v, generate_subscripts(varbinds, 1) AS pos FROM answered)
    WHERE v.type_tag IS DISTINCT FROM 4
    QUALIFY row_number() OVER (
        PARTITION BY routerip, slot, v.oid ORDER BY poll_ts DESC, reply_id DESC, pos DESC) = 1),
kept AS (
    SELECT port_name, i.slot, greatest(i.poll_ts, o.poll_ts) AS poll_ts,
        coalesce(i.num, 0) AS in_octets, coalesce(o.num, 0) AS out_octets,
        i.num IS NULL OR o.num IS NULL AS coerced
    FROM port_index p
    JOIN winners i ON i.routerip = p.routerip AND i.oid = '.1.3.6.1.2.1.31.1.1.1.6.' || snmpid
    JOIN winners o ON o.routerip = p.routerip AND o.oid = '.1.3.6.1.2.1.31.1.1.1.10.' || snmpid
        AND o.slot = i.slot)"""


REPLY_SAMPLES = build_reply_sample_ctes()

SNAPSHOT_OBJECTS = """
objects AS MATERIALIZED (
    SELECT *, string_split(oid[2:], '.')::HUGEINT[] AS arcs FROM mib_values
    QUALIFY row_number() OVER (PARTITION BY routerip, snap_ts, oid ORDER BY value_id DESC) = 1)"""
