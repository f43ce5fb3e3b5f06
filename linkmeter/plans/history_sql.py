"""DuckDB reference queries for the history jobs."""

from linkmeter.plans.inputs_sql import SAMPLE_CTES, bps, floor_to


def _report_lines_sql(rates_query: str) -> str:
    return f"""
SELECT port_name, slot, in_bps, out_bps,
    printf('%s %2d %s,%8s,%8s ', strftime(clock, '%a %b'), day(clock), strftime(clock, '%H:%M:%S %Y'),
        coalesce(printf('%.2f', in_bps), 'nan'), coalesce(printf('%.2f', out_bps), 'nan')) AS line
FROM (SELECT *, make_timestamp(epoch_us(slot)) AS clock FROM ({rates_query}))"""


DEDUPLICATED_SAMPLES = f"WITH {SAMPLE_CTES} SELECT port_name, slot, poll_ts, in_octets, out_octets, routerip FROM kept"

RATE_HISTORY = f"""
WITH {SAMPLE_CTES}
SELECT port_name, slot, slot_date, {bps("in_known")} AS in_bps, {bps("out_known")} AS out_bps FROM deltas"""

LATEST_DAY_HISTORY = f"{RATE_HISTORY} QUALIFY slot_date = max(slot_date) OVER ()"

RESAMPLED_RATES = f"""
SELECT port_name, resolution_s, {floor_to("slot", "resolution_s")} AS bucket,
    avg(in_bps) AS in_avg, avg(out_bps) AS out_avg, count(in_bps) AS in_known, count(out_bps) AS out_known
FROM (SELECT *, unnest([1800, 7200, 86400]) AS resolution_s FROM ({RATE_HISTORY})) GROUP BY ALL"""

RECENT_RATES = f"""
WITH history AS MATERIALIZED (SELECT *, max(slot) OVER () AS newest FROM ({RATE_HISTORY})),
grid AS (
    SELECT port_name, newest - to_minutes(5 * unnest(range(12))) AS slot
    FROM (SELECT DISTINCT port_name, newest FROM history))
SELECT port_name, slot, in_bps, out_bps FROM grid LEFT JOIN history USING (port_name, slot)"""

ALL_REPORT_LINES = _report_lines_sql(RATE_HISTORY)

LAST_HOUR_LINES = _report_lines_sql(RECENT_RATES)


def fetched_rates_sql(start: str, end: str, resolution: int) -> str:
    return f"""
WITH chosen AS (SELECT unnest([300, 1800, 7200, 86400]) AS resolution_s ORDER BY abs(resolution_s - {resolution}), 1 LIMIT 1),
means AS MATERIALIZED (
    SELECT port_name, {floor_to("slot", "resolution_s")} AS bucket, avg(in_bps) AS in_bps, avg(out_bps) AS out_bps
    FROM ({RATE_HISTORY}), chosen GROUP BY ALL),
buckets AS (
    SELECT resolution_s, to_timestamp(unnest(range(epoch(TIMESTAMP '{start}')::BIGINT // resolution_s * resolution_s,
        epoch(TIMESTAMP '{end}')::BIGINT, resolution_s))) AS bucket FROM chosen)
SELECT port_name, resolution_s, bucket, in_bps, out_bps
FROM (SELECT DISTINCT port_name FROM means) CROSS JOIN buckets LEFT JOIN means USING (port_name, bucket)"""
