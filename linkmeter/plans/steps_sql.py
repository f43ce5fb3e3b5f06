"""DuckDB SQL equivalents of the individual accounting steps."""

from linkmeter.plans.accounting_sql import PORT_STATE_AFTER_ARCHIVE, PORT_STATES
from linkmeter.plans.billing_sql import PORT_RATES
from linkmeter.plans.inputs_sql import (
    PORT_MATCHES,
    REPLY_SAMPLES,
    SAMPLE_CTES,
    monthly_allowance_sql,
    dotted_ip_sql,
    floor_to,
    month,
    build_reply_sample_ctes,
)
from linkmeter.plans.inventory_sql import POLL_REQUESTS


def _port_matches_sql(column: str) -> str:
    return f"""
WITH {PORT_MATCHES}
SELECT port_name, snmpid, m.routerip, {column} FROM matches m JOIN port_sources USING (port_name)
WHERE m.ref_type = '{column}'"""


STORED_PORTS = "SELECT * FROM port_sources"

DOTTED_INTERFACES = f"SELECT *, {dotted_ip_sql('routerip')} AS device, {dotted_ip_sql('ifip')} AS address FROM router_interfaces"

MATCHES_BY_NAME = _port_matches_sql("ifname")

MATCHES_BY_ADDRESS = _port_matches_sql("ifip")

COUNTER_OIDS = f"""
WITH {PORT_MATCHES}
SELECT routerip, port_name, snmpid, unnest(['in', 'out']) AS direction,
    '.1.3.6.1.2.1.31.1.1.1.' || unnest([6, 10]) || '.' || snmpid AS oid
FROM matches"""

REQUESTED_OIDS = f"SELECT routerip, batch, oid_list FROM ({POLL_REQUESTS})"

COUNTED_REPLIES = f"WITH {REPLY_SAMPLES} SELECT DISTINCT ON (reply_id) * EXCLUDE (failure) FROM answered"

RECEIVED_VALUES = f"""
SELECT reply_id, routerip, {floor_to("poll_ts")} AS slot, (generate_subscripts(varbinds, 1) - 1)::INT AS pos,
    unnest(varbinds, recursive := true)
FROM (SELECT DISTINCT ON (reply_id) * FROM poll_replies)"""

RECEIVED_NUMBERS = f"""
SELECT reply_id, routerip, slot, pos, oid, coalesce(num, 0) AS value, num IS NULL AS coerced
FROM ({RECEIVED_VALUES}) WHERE type_tag IS DISTINCT FROM 4"""

ALL_COUNTER_PAIRS = (
    f"WITH {build_reply_sample_ctes(void_failures=False)} SELECT * FROM kept"
)

SLOTTED_READINGS = f"SELECT *, {floor_to('poll_ts')} AS slot FROM counter_samples"

SHIFTED_COUNTERS = f"""
WITH {SAMPLE_CTES} SELECT port_name, slot, in_octets, out_octets, prev_slot, prev_in, prev_out FROM deltas"""

BILLED_DELTAS = f"WITH {SAMPLE_CTES} SELECT port_name, slot, in_delta, out_delta, in_volume, out_volume FROM deltas"

SLOT_RATES = f"SELECT port_name, slot, 300::BIGINT AS seconds, in_bps, out_bps, peak_bps FROM ({PORT_RATES})"

BURSTING_SLOTS = f"""
SELECT port_name, slot, peak_bps, contract_speed FROM ({PORT_RATES}) JOIN port_sources USING (port_name)
WHERE over_contract"""

STORED_ALLOWANCES = f"""
SELECT port_name, {month("changed_mod")} AS month_start, {monthly_allowance_sql("changed_mod")} AS allowance_s, contract_remain
FROM port_sources"""

LATEST_PORT_STATE = f"""
SELECT * EXCLUDE (closed) FROM ({PORT_STATE_AFTER_ARCHIVE}) WHERE NOT closed AND changed_mod IS NOT NULL"""

PORT_TABLE_AFTER_REPLIES = f"""
WITH RECURSIVE {REPLY_SAMPLES}, {PORT_STATES}
SELECT port_name, routerip, ref_type, ifname, ifip, group_id, contract_speed, s.* EXCLUDE (port_name, closed)
FROM port_sources JOIN month_ends s USING (port_name) WHERE NOT closed"""
