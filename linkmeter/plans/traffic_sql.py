"""DuckDB SQL equivalents of the traffic reports."""

from linkmeter.plans.inputs_sql import PORT_MATCHES, SAMPLE_CTES, SNAPSHOT_OBJECTS, bps

BUSIEST_PORTS = f"""
WITH {SAMPLE_CTES},
days AS (SELECT port_name, slot_date, sum(in_volume + out_volume) AS octets FROM deltas GROUP BY ALL)
SELECT slot_date, (row_number() OVER (PARTITION BY slot_date ORDER BY octets DESC, port_name))::INT AS place,
    port_name, octets, contract_speed
FROM days LEFT JOIN port_sources USING (port_name) WHERE octets > 0 QUALIFY place <= 10"""

ROUTER_VOLUMES = f"""
WITH {SAMPLE_CTES}
SELECT routerip, slot_date, count(DISTINCT port_name) AS ports,
    coalesce(sum(in_volume), 0) AS in_volume, coalesce(sum(out_volume), 0) AS out_volume
FROM deltas GROUP BY CUBE (routerip, slot_date)"""

BUSY_HOURS = f"""
WITH {SAMPLE_CTES},
traffic AS (
    SELECT routerip, slot_date, slot, sum(coalesce(in_known, 0) + coalesce(out_known, 0)) AS octets
    FROM deltas GROUP BY ALL),
candidates AS (
    SELECT e.routerip, e.slot_date, e.slot AS last_slot, sum(t.octets) AS total
    FROM traffic e JOIN traffic t
        ON t.routerip = e.routerip AND epoch(t.slot) BETWEEN epoch(e.slot) - 3300 AND epoch(e.slot)
    GROUP BY ALL)
SELECT routerip, slot_date, last_slot, {bps("total")} / 12 AS mean_bps FROM candidates
QUALIFY row_number() OVER (PARTITION BY routerip, slot_date ORDER BY total DESC, last_slot) = 1"""

LINK_UTILIZATION = f"""
WITH {SAMPLE_CTES}, {PORT_MATCHES}, {SNAPSHOT_OBJECTS},
speeds AS (
    SELECT port_name, snap_ts, num::DOUBLE * 1e6 AS link_bps
    FROM port_index p JOIN objects o ON o.routerip = p.routerip AND oid = '.1.3.6.1.2.1.31.1.1.1.15.' || snmpid),
timed AS MATERIALIZED (
    SELECT l.*, link_bps FROM loads l ASOF JOIN speeds s ON s.port_name = l.port_name AND l.slot >= s.snap_ts)
SELECT port_name, slot_date, count(*) AS slots,
    avg(load_bps / link_bps) AS mean_utilization, max(load_bps / link_bps) AS peak_utilization
FROM timed WHERE link_bps > 0 GROUP BY ALL"""

SAMPLE_GAPS = f"""
WITH {SAMPLE_CTES},
gaps AS (
    SELECT port_name, slot + INTERVAL 5 MINUTE AS gap_start,
        coalesce(lead(slot) OVER w - INTERVAL 5 MINUTE, max(slot) OVER ()) AS gap_end,
        ((epoch(gap_end) - epoch(slot)) / 300)::BIGINT AS missed_slots, lead(slot) OVER w IS NULL AS ongoing, routerip
    FROM kept WINDOW w AS (PARTITION BY port_name ORDER BY slot))
SELECT *, NOT EXISTS (
    SELECT 1 FROM kept k WHERE k.routerip = g.routerip AND k.slot BETWEEN gap_start AND gap_end) AS router_silent
FROM gaps g WHERE missed_slots > 0"""

UNBILLED_OCTETS = f"""
WITH {SAMPLE_CTES},
live AS (
    SELECT *, counter - lag(counter) OVER (PARTITION BY port_name, direction ORDER BY slot) AS rise
    FROM (SELECT port_name, slot, month_start, unnest(['in', 'out']) AS direction,
              unnest([in_octets, out_octets]) AS counter, unnest([in_volume, out_volume]) AS billed FROM deltas)
    WHERE counter > 0)
SELECT port_name, month_start, sum(if(rise > 0, rise, 0)) AS after_zero,
    sum(if(rise < {2**48 - 2**64}, rise + {2**64}, 0)) AS after_wrap,
    sum(if(rise BETWEEN {2**48 - 2**64} AND -1, counter, 0)) AS after_reset
FROM live WHERE rise <> billed GROUP BY ALL"""
