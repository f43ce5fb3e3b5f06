"""DuckDB SQL equivalents of the reports on decoded poll replies."""

from linkmeter.plans.inputs_sql import REPLY_SAMPLES, floor_to

COUNTER_PAIRS = f"WITH {REPLY_SAMPLES} SELECT * EXCLUDE (poll_ts) FROM kept"

POLL_OUTCOMES = f"""
SELECT routerip, {floor_to("poll_ts")} AS slot, count(*) AS calls, count(failure) AS failed_calls,
    count(*) FILTER (error_status <> 0) AS error_replies,
    coalesce(sum(len(varbinds)), 0)::BIGINT AS varbind_count,
    coalesce(sum(len([v FOR v IN varbinds IF v.type_tag = 4])), 0)::BIGINT AS wrong_type,
    coalesce(sum(len([v FOR v IN varbinds IF v.type_tag IN (5, 128, 129, 130)])), 0)::BIGINT AS missing_values
FROM (SELECT DISTINCT ON (reply_id) * FROM poll_replies) GROUP BY ALL"""

CYCLE_HEALTH = f"""
WITH cycles AS (
    SELECT {floor_to("poll_ts")} AS slot, (epoch_us(max(poll_ts)) - epoch_us(min(poll_ts))) // 1000000 AS duration_s,
        list(DISTINCT routerip) AS heard,
        coalesce(list(DISTINCT routerip) FILTER (failure IS NOT NULL), []) AS failed
    FROM poll_replies GROUP BY ALL)
SELECT slot, duration_s,
    count(DISTINCT routerip) FILTER (routerip IN heard AND NOT routerip IN failed) AS routers_ok,
    count(DISTINCT routerip) FILTER (routerip IN failed) AS routers_failed,
    count(DISTINCT routerip) FILTER (NOT routerip IN heard) AS routers_silent,
    count(routerip) FILTER (routerip IN failed OR NOT routerip IN heard) AS ports_missed
FROM cycles LEFT JOIN port_sources ON routerip IS NOT NULL GROUP BY slot, duration_s"""

CLOCK_ERRORS = f"""
SELECT device, {floor_to("landed_ts", 3600)} AS hour_start, count(*) AS packets,
    count(*) FILTER (delay < -600) AS ahead, count(*) FILTER (delay > 600) AS behind,
    min(delay) AS min_delay_s, max(delay) AS max_delay_s
FROM (SELECT DISTINCT *, (epoch_us(landed_ts) - epoch_us(recv_ts)) // 1000000 AS delay FROM landed_packets)
GROUP BY ALL"""
