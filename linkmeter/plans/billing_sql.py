"""DuckDB reference queries for the billing jobs."""

from linkmeter.plans.inputs_sql import (
    GROUP_BUDGETS,
    GROUP_MEMBERS,
    PORT_BUDGETS,
    SAMPLE_CTES,
    monthly_allowance_sql,
    bps,
    day,
    month,
    build_sample_ctes,
)


def _p95_sql(expr: str) -> str:
    return f"list_sort(list({expr}))[(95 * count(*) + 99) // 100]"


MONTHLY_STATEMENTS = f"""
WITH {SAMPLE_CTES}, {PORT_BUDGETS}
SELECT port_name, month_start, count(*) AS samples, sum(in_volume) AS input_period,
    sum(out_volume) AS output_period, count(*) FILTER (charged) AS bursts,
    arg_max(contract_remain, slot) AS contract_remain
FROM budgets GROUP BY ALL"""

PORT_RATES = f"""
WITH {SAMPLE_CTES}
SELECT port_name, slot, prev_slot, in_delta, out_delta, {bps("in_delta")} AS in_bps, {bps("out_delta")} AS out_bps,
    greatest(in_bps, out_bps) AS peak_bps,
    coalesce(greatest(in_delta, out_delta) * 8 > contract_speed::HUGEINT * 300, false) AS over_contract
FROM deltas LEFT JOIN port_sources USING (port_name)"""

PORT_BALANCES = f"WITH {SAMPLE_CTES}, {PORT_BUDGETS} SELECT port_name, slot, charged, contract_remain FROM budgets"

PAST_PORT_STATE = f"""
WITH {build_sample_ctes("poll_ts <= TIMESTAMPTZ '2024-02-29 22:00:00+00'")}, {PORT_BUDGETS}
SELECT port_name, in_octets AS input_last, out_octets AS output_last, prev_in AS input_p, prev_out AS output_p,
    slot AS changed_mod, prev_slot AS changed_mod_p, contract_remain,
    input_day, output_day, input_period, output_period
FROM budgets QUALIFY slot = max(slot) OVER (PARTITION BY port_name)"""

DAILY_VOLUMES = f"""
WITH {SAMPLE_CTES}
SELECT port_name, slot_date, count(*) AS samples, sum(in_volume) AS input_day, sum(out_volume) AS output_day
FROM deltas GROUP BY ALL"""

PERIOD_VOLUMES = f"""
WITH {SAMPLE_CTES},
placed AS (
    SELECT *, {day("slot + INTERVAL 330 MINUTE")} AS local_day,
        (make_date(year(local_day), month(local_day), 28) - to_months((day(local_day) < 28)::INT))::DATE
            AS period_start
    FROM deltas)
SELECT port_name, period_start, sum(in_volume) AS input_period, sum(out_volume) AS output_period,
    period_start < (SELECT max(period_start) FROM placed) AS closed
FROM placed GROUP BY port_name, period_start"""

RESTATED_DAYS = f"""
WITH {build_sample_ctes("landed_ts < TIMESTAMPTZ '2024-03-01 00:05:00+00'", "booked_")},
booked AS (
    SELECT port_name, slot_date, sum(in_volume) AS booked_in, sum(out_volume) AS booked_out
    FROM booked_deltas GROUP BY ALL)
SELECT port_name, slot_date, booked_in, booked_out, input_day, output_day,
    CASE WHEN booked_in IS NULL THEN 'inserted'
        WHEN booked_in = input_day AND booked_out = output_day THEN 'unchanged' ELSE 'updated' END AS action
FROM ({DAILY_VOLUMES}) LEFT JOIN booked USING (port_name, slot_date)"""

GROUP_SPEEDS = f"""
WITH {SAMPLE_CTES}, {GROUP_BUDGETS}
SELECT group_id, slot, {bps("in_sum")} AS in_bps, {bps("out_sum")} AS out_bps, last_speed, members, carried
FROM group_budgets"""

GROUP_BALANCES = f"""
WITH {SAMPLE_CTES}, {GROUP_BUDGETS}
SELECT group_id, slot, last_speed, charged, contract_remain FROM group_budgets"""

MEMBER_SHARES = f"""
WITH {SAMPLE_CTES}, {GROUP_MEMBERS},
monthly AS (
    SELECT port_name, month_start, group_id, sum(in_volume + out_volume) AS octets
    FROM deltas JOIN members USING (port_name) GROUP BY ALL)
SELECT *, sum(octets) OVER (PARTITION BY group_id, month_start) AS group_octets,
    octets::DOUBLE / nullif(group_octets, 0)::DOUBLE AS share,
    rank() OVER (PARTITION BY group_id, month_start ORDER BY octets DESC) AS place
FROM monthly"""

CHARGES_BY_CAUSE = f"""
WITH {SAMPLE_CTES}, {PORT_BUDGETS},
judged AS (
    SELECT *, 0 IN (prev_in, prev_out) AS zero,
        greatest(in_delta, out_delta) * 8 > contract_speed::HUGEINT * gap_s AS fast
    FROM charges WHERE charged)
SELECT port_name, month_start, count(*) FILTER (zero) AS after_zero,
    count(*) FILTER (NOT zero AND NOT fast) AS after_gap, count(*) FILTER (NOT zero AND fast) AS genuine,
    300 * (after_zero + after_gap) AS refund_s
FROM judged GROUP BY port_name, month_start"""

BURST_EPISODES = f"""
WITH {SAMPLE_CTES},
bursting AS (
    SELECT port_name, slot, load_bps,
        lag(slot) OVER (PARTITION BY port_name ORDER BY slot) IS DISTINCT FROM prev_slot AS opens
    FROM loads JOIN port_sources USING (port_name) WHERE octets * 8 > contract_speed::HUGEINT * 300)
SELECT port_name, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots,
    max(load_bps) AS peak_bps, avg(load_bps) AS mean_bps
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY port_name ORDER BY slot) AS episode FROM bursting)
GROUP BY port_name, episode"""

LOW_BALANCES = f"""
WITH accounts AS (
    SELECT 'port' AS kind, port_name AS account, changed_mod AS dated, contract_remain FROM port_sources
    UNION ALL
    SELECT 'group', group_id::VARCHAR, last_upd, contract_remain FROM group_contracts WHERE group_id > 0)
SELECT kind, account, {month("dated")} AS month_start, {monthly_allowance_sql("dated")} AS allowance_s, contract_remain,
    greatest(-contract_remain, 0) AS overdraft_s
FROM accounts WHERE contract_remain <= allowance_s / 5"""

PORT_PERCENTILES = f"""
WITH {SAMPLE_CTES}
SELECT port_name, month_start, count(*) AS slots, {bps(_p95_sql("in_known"))} AS in_p95,
    {bps(_p95_sql("out_known"))} AS out_p95, {bps(_p95_sql("octets"))} AS peak_p95,
    coalesce({_p95_sql("octets")} * 8 > contract_speed::HUGEINT * 300, false) AS over_contract
FROM loads JOIN port_sources USING (port_name) GROUP BY port_name, month_start, contract_speed"""

GROUP_PERCENTILES = f"""
WITH {SAMPLE_CTES}, {GROUP_MEMBERS},
speeds AS (
    SELECT group_id, month_start, slot, {bps("greatest(sum(in_known), sum(out_known))")} AS speed
    FROM loads JOIN members USING (port_name) GROUP BY ALL)
SELECT group_id, month_start, count(*) AS slots, {_p95_sql("speed")} AS p95_bps, max(speed) AS max_bps
FROM speeds GROUP BY ALL"""


def rebilled_balances_sql(terms_query: str) -> str:
    return f"""
WITH {SAMPLE_CTES}, {PORT_BUDGETS}, {GROUP_BUDGETS},
spans AS MATERIALIZED (
    SELECT *, coalesce(valid_from, '-infinity') AS since,
        coalesce(lead(valid_from) OVER (PARTITION BY port_name ORDER BY valid_from NULLS FIRST), 'infinity') AS until
    FROM ({terms_query}) SEMI JOIN port_sources USING (port_name)),
exceeding AS (
    SELECT 'port' AS kind, port_name AS account, slot,
        coalesce(greatest(in_delta, out_delta) * 8 > contract_speed::HUGEINT * 300, false) AS too_fast
    FROM deltas JOIN spans USING (port_name) WHERE slot >= since AND slot < until
    UNION ALL
    SELECT 'group', group_id::VARCHAR, c.slot,
        NOT coalesce(g.contract_speed::HUGEINT * 300 > greatest(sum(in_delta), sum(out_delta)) * 8, false)
    FROM (SELECT *, lead(slot) OVER (PARTITION BY port_name ORDER BY slot) AS next_slot FROM deltas) d
    JOIN spans USING (port_name) JOIN group_contracts g USING (group_id)
    JOIN (SELECT DISTINCT slot FROM kept) c ON c.slot >= greatest(d.slot, since) AND c.slot < least(next_slot, until)
    WHERE group_id > 0 GROUP BY group_id, g.contract_speed, c.slot),
months AS (
    SELECT kind, account, {month("slot")} AS month_start,
        (count(*) FILTER (too_fast) - arg_min(too_fast, slot)::INT)::BIGINT AS bursts, min(slot) AS opened
    FROM exceeding GROUP BY ALL),
today AS (
    SELECT 'port' AS kind, port_name AS account, month_start, arg_max(contract_remain, slot) AS remain_today
    FROM budgets GROUP BY ALL
    UNION ALL
    SELECT 'group', group_id::VARCHAR, cycle_month, arg_max(contract_remain, slot) FROM group_budgets GROUP BY ALL)
SELECT kind, account, month_start, bursts, {monthly_allowance_sql("opened")} - 300 * bursts AS contract_remain, remain_today
FROM months LEFT JOIN today USING (kind, account, month_start)"""
