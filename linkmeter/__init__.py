"""Traffic accounting and SNMP capture analytics for a fleet of routers, on Spark."""
