"""DuckDB SQL equivalents of the MIB snapshot lookups and reports."""

from linkmeter.plans.inputs_sql import PORT_MATCHES, SNAPSHOT_OBJECTS, volume_sql

_VALUE_COLUMNS = "num, fnum, raw_bytes, txt"

_PROBE_ENTRY_CTES = r"""
entries AS MATERIALIZED (
    SELECT *, try_cast(string_split(trim(typed, '.'), '.') AS BIGINT[]) AS numbers,
        coalesce(regexp_full_match(trim(typed, '.'), '[0-9]+(\.[0-9]+)+') AND list_count(numbers) = len(numbers)
            AND numbers[1] <= 6 AND numbers[2] < 40, false) AS valid,
        CASE WHEN valid THEN numbers END AS arcs, '.' || array_to_string(arcs, '.') AS oid
    FROM (SELECT *, unnest(oid_list) AS typed, (generate_subscripts(oid_list, 1) - 1)::INT AS pos FROM mib_probes)),
sendable AS (
    SELECT * FROM entries WHERE len(oid_list) <= 60 QUALIFY bool_and(valid) OVER (PARTITION BY probe_id))"""


def _successors_sql(kind: str, repetitions_expr: str) -> str:
    return f"""
WITH {SNAPSHOT_OBJECTS}, {_PROBE_ENTRY_CTES},
asked AS MATERIALIZED (SELECT *, {repetitions_expr} AS wanted FROM sendable WHERE kind = '{kind}'),
found AS MATERIALIZED (
    SELECT probe_id, pos, (row_number() OVER (PARTITION BY probe_id, pos ORDER BY o.arcs))::INT AS repetition,
        o.oid, type_tag, {_VALUE_COLUMNS}
    FROM asked a JOIN objects o USING (routerip, snap_ts) WHERE o.arcs > a.arcs QUALIFY repetition <= wanted)
SELECT * FROM found
UNION ALL
SELECT probe_id, pos, (count(repetition) + 1)::INT, coalesce(arg_max(f.oid, repetition), a.oid), 130,
    NULL, NULL, NULL, NULL
FROM asked a LEFT JOIN found f USING (probe_id, pos)
GROUP BY probe_id, pos, a.oid, wanted HAVING count(repetition) < wanted"""


NORMALIZED_OIDS = (
    f"WITH {_PROBE_ENTRY_CTES} SELECT probe_id, pos, valid, oid, arcs FROM entries"
)

EXACT_VALUES = f"""
WITH {SNAPSHOT_OBJECTS}, {_PROBE_ENTRY_CTES}
SELECT probe_id, pos, oid, coalesce(type_tag, 129) AS type_tag, {_VALUE_COLUMNS}
FROM sendable LEFT JOIN objects USING (routerip, snap_ts, oid) WHERE kind = 'get'"""

NEXT_VALUES = f"SELECT * EXCLUDE (repetition) FROM ({_successors_sql('getnext', '1')})"

BULK_VALUES = _successors_sql(
    "getbulk",
    "CASE WHEN pos < coalesce(non_repeaters, 0) THEN 1 ELSE coalesce(max_repetitions, 50) END",
)

WALKED_VALUES = f"""
WITH {SNAPSHOT_OBJECTS}, {_PROBE_ENTRY_CTES},
roots AS (
    SELECT probe_id, routerip, snap_ts, CASE WHEN typed IN ('', '.') THEN '.1.3.6.1.2.1' ELSE oid END AS root
    FROM entries WHERE kind = 'walk' AND pos = 0),
walked AS (
    SELECT * FROM roots JOIN objects USING (routerip, snap_ts) WHERE starts_with(oid || '.', root || '.')
    QUALIFY oid <> root OR count(*) OVER (PARTITION BY probe_id) = 1)
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY arcs) AS seq, oid, type_tag, {_VALUE_COLUMNS}
FROM walked"""

WALK_LINES = f"""
SELECT probe_id, seq, oid, oid || ' = ' || CASE
    WHEN type_tag = 4 THEN 'STRING: ' || coalesce(try(decode(raw_bytes)), hex(raw_bytes), '')
    ELSE 'TYPE ' || type_tag || ': ' || coalesce(num, 0) END AS line
FROM ({WALKED_VALUES})"""

_WALK_CTES = """
pages AS (
    SELECT *, first_value(root_oid) OVER (PARTITION BY walk_id ORDER BY request_no) AS typed,
        CASE WHEN coalesce(typed, '') IN ('', '.') THEN '.1.3.6.1.2.1'
            WHEN typed[1] = '.' THEN typed ELSE '.' || typed END AS root,
        CASE WHEN varbinds IS NULL THEN 'timeout' WHEN len(varbinds) = 0 THEN 'empty'
            WHEN error_status = 2 THEN 'no_such_name' END AS page_stop
    FROM (SELECT DISTINCT ON (walk_id, request_no) * FROM walk_pages)),
steps AS (
    SELECT walk_id, routerip, root, request_no, 0 AS pos, NULL AS v, NULL AS oid, coalesce(page_stop, 'page') AS step
    FROM pages
    UNION ALL
    SELECT walk_id, routerip, root, request_no, pos, v, v.oid, CASE
        WHEN v.type_tag IN (128, 129, 130) THEN 'exception'
        WHEN starts_with(v.oid, root || '.') THEN if(v.oid = request_oid, 'not_increasing', 'accept')
        WHEN request_no = 1 AND pos = 1 THEN 'skip' WHEN v.oid = root THEN 'leaf' ELSE 'left_subtree' END
    FROM (SELECT *, unnest(varbinds) AS v, generate_subscripts(varbinds, 1) AS pos FROM pages)),
unskipped AS (
    SELECT *, step NOT IN ('page', 'accept') AS stops FROM steps
    QUALIFY pos = 0 OR NOT bool_or(step = 'skip') OVER (PARTITION BY walk_id, request_no)),
taken AS (
    SELECT * FROM unskipped
    QUALIFY sum(stops::INT) OVER (PARTITION BY walk_id ORDER BY request_no, pos) = stops::INT)"""

REFRESHED_OBJECTS = f"""
WITH {SNAPSHOT_OBJECTS}, {_WALK_CTES},
written AS (
    SELECT * FROM (
        SELECT routerip, oid, type_tag, num, fnum, raw_bytes, txt, NULL::BIGINT AS walk_id, 0 AS request_no, 0 AS pos
        FROM objects QUALIFY snap_ts = max(snap_ts) OVER (PARTITION BY routerip)
        UNION ALL
        SELECT routerip, v.*, walk_id, request_no, pos FROM taken WHERE step IN ('accept', 'leaf'))
    QUALIFY row_number() OVER (
        PARTITION BY routerip, oid ORDER BY walk_id DESC NULLS LAST, request_no DESC, pos DESC) = 1)
SELECT * EXCLUDE (request_no, pos) FROM written w WHERE NOT EXISTS (
    SELECT 1 FROM taken t
    WHERE (step IN ('left_subtree', 'no_such_name') OR t.v.type_tag = 130) AND t.routerip = w.routerip
        AND starts_with(w.oid, root || '.') AND (w.walk_id IS NULL OR t.walk_id > w.walk_id))"""

WALK_SUMMARIES = f"""
WITH {_WALK_CTES}
SELECT walk_id, coalesce(max(step) FILTER (stops), 'unfinished') AS status,
    count(DISTINCT request_no) AS pages_read, count(*) FILTER (step IN ('accept', 'leaf')) AS accepted,
    last(oid ORDER BY request_no, pos) FILTER (step IN ('accept', 'leaf')) AS last_oid
FROM taken GROUP BY walk_id"""

INTERFACE_ROWS = f"""
WITH {SNAPSHOT_OBJECTS},
cells AS (
    SELECT *, CASE array_to_string(arcs[:-2], '.')
        WHEN '1.3.6.1.2.1.31.1.1.1.1' THEN 'name' WHEN '1.3.6.1.2.1.31.1.1.1.18' THEN 'alias'
        WHEN '1.3.6.1.2.1.31.1.1.1.6' THEN 'in' WHEN '1.3.6.1.2.1.31.1.1.1.10' THEN 'out'
        WHEN '1.3.6.1.2.1.31.1.1.1.15' THEN 'speed' WHEN '1.3.6.1.2.1.2.2.1.8' THEN 'status'
        WHEN '1.3.6.1.2.1.2.2.1.6' THEN 'mac' END AS cell, try(decode(raw_bytes)) AS text
    FROM objects)
SELECT routerip, snap_ts, arcs[-1]::BIGINT AS snmpid,
    max(text) FILTER (cell = 'name') AS ifname, max(text) FILTER (cell = 'alias') AS ifalias,
    max(num) FILTER (cell = 'in') AS in_octets, max(num) FILTER (cell = 'out') AS out_octets,
    max(num) FILTER (cell = 'speed') AS speed_mbps, max(num) FILTER (cell = 'status') AS oper_status,
    rtrim(regexp_replace(lower(hex(max(raw_bytes) FILTER (cell = 'mac'))), '..', '\\0:', 'g'), ':') AS mac
FROM cells WHERE cell IS NOT NULL GROUP BY routerip, snap_ts, snmpid"""

_SNAPSHOT_PAIRS_CTE = """
successions AS (
    SELECT *, lag(snap_ts) OVER (PARTITION BY routerip ORDER BY snap_ts) AS prev_snap_ts
    FROM (SELECT DISTINCT routerip, snap_ts FROM mib_values) QUALIFY prev_snap_ts IS NOT NULL)"""

SNAPSHOT_CHANGES = f"""
WITH {SNAPSHOT_OBJECTS}, {_SNAPSHOT_PAIRS_CTE},
newer AS (SELECT * FROM successions JOIN objects USING (routerip, snap_ts)),
older AS (
    SELECT s.*, o.* EXCLUDE (routerip, snap_ts)
    FROM successions s JOIN objects o ON o.routerip = s.routerip AND o.snap_ts = s.prev_snap_ts)
SELECT routerip, snap_ts, oid, prev_snap_ts,
    CASE WHEN o.type_tag IS NULL THEN 'added' WHEN n.type_tag IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.type_tag AS old_tag, n.type_tag AS new_tag
FROM newer n FULL JOIN older o USING (routerip, snap_ts, prev_snap_ts, oid)
WHERE o.type_tag IS DISTINCT FROM n.type_tag OR n.type_tag NOT IN (65, 67, 70, 120, 121)
    AND (o.num IS DISTINCT FROM n.num OR o.fnum IS DISTINCT FROM n.fnum
         OR o.raw_bytes IS DISTINCT FROM n.raw_bytes OR o.txt IS DISTINCT FROM n.txt)"""

UNBILLED_TRAFFIC = f"""
WITH {PORT_MATCHES}, {_SNAPSHOT_PAIRS_CTE},
counters AS MATERIALIZED ({INTERFACE_ROWS}),
volumes AS (
    SELECT s.routerip, n.snmpid, prev_snap_ts AS from_ts, s.snap_ts AS to_ts,
        {volume_sql("n.in_octets", "o.in_octets")} AS in_volume, {volume_sql("n.out_octets", "o.out_octets")} AS out_volume
    FROM (SELECT * FROM successions QUALIFY snap_ts = max(snap_ts) OVER (PARTITION BY routerip)) s
    JOIN counters n ON n.routerip = s.routerip AND n.snap_ts = s.snap_ts
    JOIN counters o ON o.routerip = s.routerip AND o.snap_ts = prev_snap_ts AND o.snmpid = n.snmpid)
SELECT * FROM volumes ANTI JOIN port_index USING (routerip, snmpid) WHERE in_volume > 0 OR out_volume > 0"""
