"""DuckDB reference queries for the inventory jobs."""

from linkmeter.plans.inputs_sql import (
    GROUP_MEMBERS,
    PORT_MATCHES,
    SNAPSHOT_OBJECTS,
    dotted_ip_sql,
)


def _load_counts_sql(table: str, is_rejected: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
    (SELECT count(*) FROM {table}) - count(*) AS rows_repeated,
    count(*) FILTER ({is_rejected}) AS rows_rejected, count(*) FILTER (({is_rejected}) IS NOT TRUE) AS rows_loaded
FROM (SELECT DISTINCT * FROM {table})"""


LOAD_COUNTS = " UNION ALL ".join(
    [
        _load_counts_sql(
            "port_sources", f"{dotted_ip_sql('routerip')} IS NULL OR contract_speed < 0"
        ),
        _load_counts_sql(
            "router_interfaces",
            f"{dotted_ip_sql('routerip')} IS NULL OR snmpid IS NULL",
        ),
        _load_counts_sql("devices", f"{dotted_ip_sql('ip')} IS NULL"),
        _load_counts_sql("group_contracts", "contract_speed < 0"),
    ]
)

PORT_PROBLEMS = f"""
WITH {PORT_MATCHES},
problems AS (
    SELECT port_name, 'no_router' AS problem FROM port_sources WHERE routerip IS NULL
    UNION ALL SELECT port_name, 'bad_ref' FROM port_sources WHERE coalesce(ref_type, '') NOT IN ('ifname', 'ifip')
    UNION ALL SELECT port_name, 'no_interface' FROM port_sources ANTI JOIN matches USING (port_name)
        WHERE routerip IS NOT NULL AND ref_type IN ('ifname', 'ifip')
    UNION ALL SELECT port_name, 'ambiguous' FROM matches GROUP BY port_name HAVING count(*) > 1
    UNION ALL SELECT port_name, 'shared_interface' FROM port_index
        QUALIFY count(*) OVER (PARTITION BY routerip, snmpid) > 1
    UNION ALL SELECT port_name, 'unknown_group' FROM port_sources ANTI JOIN group_contracts USING (group_id)
        WHERE group_id > 0
    UNION ALL SELECT port_name, 'no_speed' FROM port_sources WHERE coalesce(contract_speed, 0) <= 0)
SELECT port_name, problem, routerip FROM problems JOIN port_sources USING (port_name)"""

RESOLVED_PORTS = f"""
WITH {PORT_MATCHES}
SELECT *, snmpid = min(snmpid) OVER (PARTITION BY port_name) AS is_lowest FROM matches"""

POLLED_ROUTERS = f"""
SELECT routerip, {dotted_ip_sql("routerip")} AS device, coalesce(listed, 'load') AS snmp_ro, listed IS NULL AS defaulted, ports
FROM (SELECT routerip, count(*) AS ports, (SELECT min(snmp_ro) FROM devices WHERE ip = routerip) AS listed
      FROM port_sources WHERE routerip IS NOT NULL GROUP BY routerip)"""

POLL_REQUESTS = f"""
WITH {PORT_MATCHES},
ordered AS (
    SELECT routerip, '.1.3.6.1.2.1.31.1.1.1.' || counter || '.' || snmpid AS oid,
        row_number() OVER (PARTITION BY routerip ORDER BY port_name, snmpid, counter) - 1 AS n
    FROM (SELECT *, unnest([6, 10]) AS counter FROM matches))
SELECT routerip, (n // 20)::INT AS batch, device, snmp_ro, list(oid ORDER BY n) AS oid_list
FROM ordered JOIN ({POLLED_ROUTERS}) USING (routerip) GROUP BY ALL"""

REFRESHED_INTERFACES = f"""
WITH {SNAPSHOT_OBJECTS},
newest AS (SELECT * FROM objects QUALIFY snap_ts = max(snap_ts) OVER (PARTITION BY routerip)),
seen AS (
    SELECT routerip, try(decode(raw_bytes)) AS ifname, min(arcs[-1])::BIGINT AS seen_index FROM newest
    WHERE oid = '.1.3.6.1.2.1.31.1.1.1.1.' || arcs[-1] AND ifname <> '' GROUP BY ALL)
SELECT routerip, ifname, ifip, i.snmpid AS old_snmpid, coalesce(seen_index, i.snmpid) AS snmpid,
    CASE WHEN i.routerip IS NULL THEN 'inserted' WHEN seen_index IS NULL THEN 'unseen'
        WHEN seen_index = i.snmpid THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT DISTINCT * FROM router_interfaces) i FULL JOIN seen USING (routerip, ifname)"""

KNOWN_SENDERS = r"""
WITH senders AS (
    SELECT device, count(DISTINCT packet_id) AS packet_count, min(recv_ts) AS first_ts, max(recv_ts) AS last_ts,
        try_cast(string_split(device, '.') AS BIGINT[]) AS b,
        CASE WHEN regexp_full_match(device, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(b) <= 255
            THEN ((b[1] * 256 + b[2]) * 256 + b[3]) * 256 + b[4] END AS routerip
    FROM packets GROUP BY device)
SELECT device, routerip, packet_count, first_ts, last_ts,
    EXISTS (SELECT 1 FROM devices WHERE ip = s.routerip) AS in_devices,
    (SELECT count(*) FROM port_sources p WHERE p.routerip = s.routerip) AS ports
FROM senders s"""

ROUTER_SHARDS = f"""
WITH RECURSIVE {GROUP_MEMBERS},
routers AS (SELECT routerip, count(*) AS ports FROM port_sources WHERE routerip IS NOT NULL GROUP BY ALL),
ties AS MATERIALIZED (
    SELECT DISTINCT a.routerip, b.routerip AS other FROM members a JOIN members b USING (group_id)),
reachable AS (
    SELECT routerip, routerip AS other FROM routers
    UNION
    SELECT r.routerip, t.other FROM reachable r JOIN ties t ON t.routerip = r.other)
SELECT routerip, shard, count(*) OVER w AS shard_routers, (sum(ports) OVER w)::BIGINT AS shard_ports
FROM (SELECT routerip, min(other) AS shard FROM reachable GROUP BY ALL) JOIN routers USING (routerip)
WINDOW w AS (PARTITION BY shard)"""

HOPS_TO_CORE = """
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT DISTINCT a.routerip, b.routerip AS other FROM router_interfaces a JOIN router_interfaces b
        ON floor(a.ifip / 4) = floor(b.ifip / 4) AND a.routerip <> b.routerip),
routers AS MATERIALIZED (
    SELECT routerip, count(other) AS neighbours
    FROM (SELECT DISTINCT routerip FROM router_interfaces) LEFT JOIN links USING (routerip) GROUP BY ALL),
walks AS (
    (SELECT routerip, 0 AS hops FROM routers ORDER BY neighbours DESC, routerip LIMIT 1)
    UNION
    SELECT other, hops + 1 FROM walks JOIN links USING (routerip) WHERE hops < (SELECT count(*) FROM routers)),
distances AS MATERIALIZED (SELECT routerip, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT routerip, neighbours, hops,
    (SELECT min(other) FROM links l JOIN distances n ON n.routerip = l.other
     WHERE l.routerip = r.routerip AND n.hops = d.hops - 1) AS next_hop
FROM routers r LEFT JOIN distances d USING (routerip)"""
