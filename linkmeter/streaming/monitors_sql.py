"""DuckDB reference query for the final result of the landing health monitor."""

from linkmeter.plans.inputs_sql import floor_to

ARRIVAL_STATS = f"""
SELECT {floor_to("landed_ts")} AS window_start, count(*) AS readings,
    count(*) - count(in_octets + out_octets) AS incomplete, count(*) FILTER (delay_us > 3600e6) AS late,
    max(delay_us) // 1000000 AS max_delay_s
FROM (SELECT *, epoch_us(landed_ts) - epoch_us(poll_ts) AS delay_us FROM counter_samples) GROUP BY ALL"""
