"""DuckDB reference queries for the final results of the sample streaming jobs."""

from linkmeter.plans.inputs_sql import (
    GROUP_BUDGETS,
    PORT_BUDGETS,
    monthly_allowance_sql,
    bps,
    floor_to,
    build_sample_ctes,
)

_ON_TIME_SAMPLE_CTES = build_sample_ctes("landed_ts <= poll_ts + INTERVAL 3600 SECOND")

PORT_DAY_END_STATES = f"""
WITH {_ON_TIME_SAMPLE_CTES}, {PORT_BUDGETS}
SELECT port_name, slot_date, slot AS changed_mod, in_octets AS input_last, out_octets AS output_last,
    contract_remain, input_day, output_day, input_period, output_period
FROM budgets QUALIFY slot = max(slot) OVER (PARTITION BY port_name, slot_date)"""

GROUP_MONTH_END_STATES = f"""
WITH {_ON_TIME_SAMPLE_CTES}, {GROUP_BUDGETS}
SELECT group_id, cycle_month AS month_start, slot AS last_upd, last_speed, contract_remain
FROM group_budgets QUALIFY slot = max(slot) OVER (PARTITION BY group_id, cycle_month)"""

BUDGET_ALERTS = f"""
WITH {_ON_TIME_SAMPLE_CTES}, {PORT_BUDGETS}
SELECT port_name, month_start, used_percent, min(slot) AS slot, arg_min(contract_remain, slot) AS contract_remain
FROM (SELECT *, {monthly_allowance_sql("slot")} AS granted, unnest([5, 25, 80, 100]) AS used_percent FROM budgets)
WHERE (granted - contract_remain) * 100 >= granted * used_percent
GROUP BY port_name, month_start, used_percent"""

HOURLY_RATES = f"""
WITH {_ON_TIME_SAMPLE_CTES}
SELECT port_name, {floor_to("slot", 3600)} AS hour_start, count(*) AS samples,
    avg({bps("in_known")}) AS in_avg, avg({bps("out_known")}) AS out_avg,
    max({bps("in_known")}) AS in_max, max({bps("out_known")}) AS out_max
FROM deltas GROUP BY ALL"""
