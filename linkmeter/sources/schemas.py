"""Declared schemas of the input tables."""

VARBIND_TYPE = "struct<oid string, type_tag int, num decimal(20,0), fnum double, raw_bytes binary, txt string>"

# Accounting state stored per port and per group; the other columns are configuration.
PORT_STATE_FIELDS = {
    "input_last": "decimal(20,0)",
    "output_last": "decimal(20,0)",
    "input_p": "decimal(20,0)",
    "output_p": "decimal(20,0)",
    "changed": "timestamp",
    "changed_mod": "timestamp",
    "changed_mod_p": "timestamp",
    "contract_remain": "bigint",
    "input_day": "decimal(38,0)",
    "output_day": "decimal(38,0)",
    "input_period": "decimal(38,0)",
    "output_period": "decimal(38,0)",
}
GROUP_STATE_FIELDS = {
    "last_speed": "double",
    "contract_remain": "bigint",
    "last_upd": "timestamp",
}

PORT_STATE_COLUMNS = ", ".join(map(" ".join, PORT_STATE_FIELDS.items()))
GROUP_STATE_COLUMNS = ", ".join(map(" ".join, GROUP_STATE_FIELDS.items()))

SCHEMAS = {
    "port_sources": f"""
        port_name string, routerip bigint, ref_type string, ifname string, ifip bigint,
        group_id bigint, contract_speed bigint, {PORT_STATE_COLUMNS}""",
    "router_interfaces": "routerip bigint, ifname string, ifip bigint, snmpid bigint",
    "devices": "ip bigint, snmp_ro string",
    "group_contracts": f"group_id bigint, contract_speed bigint, {GROUP_STATE_COLUMNS}",
    "port_terms": "port_name string, valid_from timestamp, contract_speed bigint, group_id bigint",
    "counter_samples": """
        sample_id bigint, port_name string, routerip bigint, poll_ts timestamp, landed_ts timestamp,
        in_octets decimal(20,0), out_octets decimal(20,0)""",
    "poll_replies": f"""
        reply_id bigint, routerip bigint, poll_ts timestamp, failure string, error_status int,
        varbinds array<{VARBIND_TYPE}>""",
    "poll_attempts": "call_id bigint, attempt int, device string, request_id bigint, sent_ts timestamp",
    "packets": "packet_id bigint, device string, dst_port int, recv_ts timestamp, payload binary",
    "landed_packets": """
        packet_id bigint, device string, dst_port int, recv_ts timestamp, payload binary, landed_ts timestamp""",
    "usm_users": """
        cred_id bigint, engine_id binary, user_name string, sec_level int, auth_proto string,
        priv_proto string, auth_pass string, priv_pass string, auth_key binary, priv_key binary""",
    "mib_values": """
        value_id bigint, routerip bigint, snap_ts timestamp, oid string, type_tag int,
        num decimal(20,0), fnum double, raw_bytes binary, txt string""",
    "mib_probes": """
        probe_id bigint, routerip bigint, snap_ts timestamp, kind string, oid_list array<string>,
        non_repeaters int, max_repetitions int""",
    "walk_pages": f"""
        walk_id bigint, request_no int, routerip bigint, root_oid string, request_oid string,
        error_status int, varbinds array<{VARBIND_TYPE}>""",
}

# Schema of the ``stream_trap_feed`` output, an optional input for the link jobs.
TRAP_FEED_SCHEMA = f"""
    packet_id bigint, device string, recv_ts timestamp, version int, pdu_type int, user_name string, protection string,
    trap_oid string, uptime bigint, varbinds array<{VARBIND_TYPE}>, batch_id bigint, recv_date date"""

INVENTORY_TABLES = ("port_sources", "router_interfaces", "devices", "group_contracts")
