"""DuckDB reference queries for the accounting jobs, applying one sample or cycle at a time."""

from linkmeter.plans.inputs_sql import (
    GROUP_MEMBERS,
    REPLY_SAMPLES,
    SAMPLE_CTES,
    monthly_allowance_sql,
    bps,
    day,
    month,
    volume_sql,
)


def _period_total_sql(
    total_col: str, period_fn, counter_col: str, prev_counter_col: str
) -> str:
    prev_total = f"CASE WHEN {period_fn('s.changed_mod')} = {period_fn('n.slot')} THEN coalesce(s.{total_col}, 0) ELSE 0 END"
    return f"{prev_total} + {volume_sql(f'n.{counter_col}', f's.{prev_counter_col}')}"


def _group_balance_sql(cycle_ts: str, state_alias: str) -> str:
    return f"""CASE WHEN {month(f"{state_alias}.last_upd")} IS DISTINCT FROM {month(cycle_ts)} THEN {monthly_allowance_sql(cycle_ts)}
        WHEN {state_alias}.contract_speed::HUGEINT * 300 > octets * 8 THEN {state_alias}.contract_remain
        ELSE {state_alias}.contract_remain - 300 END"""


PORT_STATES = f"""
numbered AS MATERIALIZED (
    SELECT k.*, contract_speed, row_number() OVER (PARTITION BY port_name ORDER BY slot) AS step
    FROM kept k JOIN port_sources USING (port_name) WHERE changed_mod IS NULL OR slot > changed_mod),
states AS (
    SELECT port_name, 0::BIGINT AS step, input_last, output_last, input_p, output_p, changed, changed_mod,
        changed_mod_p, contract_remain, input_day, output_day, input_period, output_period
    FROM port_sources
    UNION ALL
    SELECT n.port_name, n.step, in_octets, out_octets, input_last, output_last, poll_ts, slot, changed_mod,
        CASE WHEN {month("changed_mod")} IS DISTINCT FROM {month("slot")} THEN {monthly_allowance_sql("slot")}
            WHEN 8 * CASE WHEN in_octets - input_last > out_octets - output_last THEN in_octets - input_last
                ELSE out_octets - output_last END > contract_speed::HUGEINT * 300 THEN contract_remain - 300
            ELSE contract_remain END,
        {_period_total_sql("input_day", day, "in_octets", "input_last")},
        {_period_total_sql("output_day", day, "out_octets", "output_last")},
        {_period_total_sql("input_period", month, "in_octets", "input_last")},
        {_period_total_sql("output_period", month, "out_octets", "output_last")}
    FROM states s JOIN numbered n ON n.port_name = s.port_name AND n.step = s.step + 1),
month_ends AS (
    SELECT port_name, lead(step) OVER w IS NOT NULL AS closed, * EXCLUDE (port_name, step) FROM states
    WINDOW w AS (PARTITION BY port_name ORDER BY step)
    QUALIFY NOT closed OR {month("lead(changed_mod) OVER w")} <> {month("changed_mod")})"""

PORT_STATE_AFTER_REPLIES = f"WITH RECURSIVE {REPLY_SAMPLES}, {PORT_STATES} SELECT * EXCLUDE (changed) FROM month_ends"

PORT_STATE_AFTER_ARCHIVE = (
    f"WITH RECURSIVE {SAMPLE_CTES}, {PORT_STATES} SELECT * FROM month_ends"
)

_RUN_TIME = "TIMESTAMPTZ '2024-02-29 23:32:00+00'"

GROUP_STATE_AFTER_CYCLE = f"""
WITH sums AS (
    SELECT group_id, sum(input_last - input_p) AS in_sum, sum(output_last - output_p) AS out_sum,
        CASE WHEN in_sum > out_sum THEN in_sum ELSE out_sum END AS octets
    FROM port_sources WHERE group_id > 0 GROUP BY group_id)
SELECT group_id, contract_speed, {bps("octets")} AS last_speed,
    {_group_balance_sql(_RUN_TIME, "g")} AS contract_remain, {_RUN_TIME} AS last_upd
FROM group_contracts g JOIN sums USING (group_id)
UNION ALL
SELECT * FROM group_contracts ANTI JOIN sums USING (group_id)"""

GROUP_STATE_AFTER_ARCHIVE = f"""
WITH RECURSIVE {SAMPLE_CTES}, {GROUP_MEMBERS},
changes AS (
    SELECT port_name, group_id, TIMESTAMPTZ '-infinity' AS slot,
        input_last - input_p AS in_delta, output_last - output_p AS out_delta
    FROM members
    UNION ALL
    SELECT port_name, group_id, slot, in_octets - lag(in_octets, 1, input_last) OVER w,
        out_octets - lag(out_octets, 1, output_last) OVER w
    FROM kept JOIN members USING (port_name) WHERE changed_mod IS NULL OR slot > changed_mod
    WINDOW w AS (PARTITION BY port_name ORDER BY slot)),
cycles AS MATERIALIZED (
    SELECT group_id, c.slot, row_number() OVER (PARTITION BY group_id ORDER BY c.slot) AS step,
        CASE WHEN sum(in_delta) > sum(out_delta) THEN sum(in_delta) ELSE sum(out_delta) END AS octets
    FROM (SELECT *, lead(slot) OVER (PARTITION BY port_name ORDER BY slot) AS next_slot FROM changes) d
    JOIN (SELECT DISTINCT slot FROM kept) c ON c.slot >= d.slot AND c.slot < coalesce(next_slot, 'infinity')
    JOIN group_contracts USING (group_id)
    WHERE last_upd IS NULL OR c.slot > last_upd GROUP BY group_id, c.slot),
states AS (
    SELECT group_id, 0::BIGINT AS step, contract_speed, last_speed, contract_remain, last_upd FROM group_contracts
    UNION ALL
    SELECT c.group_id, c.step, contract_speed, {bps("octets")}, {_group_balance_sql("slot", "s")}, slot
    FROM states s JOIN cycles c ON c.group_id = s.group_id AND c.step = s.step + 1)
SELECT group_id, lead(step) OVER w IS NOT NULL AS closed, last_speed, contract_remain, last_upd FROM states
WINDOW w AS (PARTITION BY group_id ORDER BY step)
QUALIFY NOT closed OR {month("lead(last_upd) OVER w")} <> {month("last_upd")}"""

BALANCES_AFTER_ARCHIVE = f"""
SELECT 'port' AS kind, port_name AS account, changed_mod AS as_of, closed, contract_remain
FROM ({PORT_STATE_AFTER_ARCHIVE})
UNION ALL
SELECT 'group', group_id::VARCHAR, last_upd, closed, contract_remain FROM ({GROUP_STATE_AFTER_ARCHIVE})"""
