"""DuckDB reference query for the anomaly scores. The other model jobs are tested on their accuracy."""

from linkmeter.plans.inputs_sql import SAMPLE_CTES

ANOMALY_SCORES = f"""
WITH {SAMPLE_CTES},
timed AS (
    SELECT port_name, slot, load_bps, epoch(slot)::BIGINT // 3600 % 24 AS hour_of_day,
        slot < TIMESTAMPTZ '2024-02-29 00:00:00+00' AS training
    FROM loads),
medians AS (
    SELECT port_name, hour_of_day, median(load_bps) AS expected_bps FROM timed WHERE training
    GROUP BY ALL HAVING count(*) >= 12),
baselines AS (
    SELECT port_name, hour_of_day, expected_bps,
        greatest(1.4826 * median(abs(load_bps - expected_bps)), expected_bps / 10, 1) AS spread
    FROM timed JOIN medians USING (port_name, hour_of_day) WHERE training
    GROUP BY port_name, hour_of_day, expected_bps)
SELECT port_name, slot, load_bps, expected_bps, (load_bps - expected_bps) / spread AS score,
    CASE WHEN score > 5 THEN 'surge' WHEN score < -5 THEN 'drop' END AS anomaly
FROM timed JOIN baselines USING (port_name, hour_of_day) WHERE NOT training"""
