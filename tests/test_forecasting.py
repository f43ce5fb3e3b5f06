"""Tests for the machine learning jobs. Predictions are evaluated on held-out hours."""

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linkmeter.operators import models
from linkmeter.plans import forecasting
from linkmeter.plans.inputs import read_loads
from linkmeter.plans.inputs_sql import SAMPLE_CTES, floor_to
from linkmeter.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    utc_timestamp,
    collect_rows,
    query_rows,
)

HOURLY_LOAD_CTES = f"""{SAMPLE_CTES},
hours AS (
    SELECT port_name, {floor_to("slot", 3600)} AS hour_start, avg(load_bps) AS actual_bps, max(octets) AS most
    FROM loads GROUP BY ALL)"""

FORECAST_HOURS_SQL = f"""
WITH {HOURLY_LOAD_CTES},
trained AS (
    SELECT port_name, avg(actual_bps) AS mean FROM hours WHERE hour_start < TIMESTAMPTZ '2024-02-29 00:00:00+00'
    GROUP BY ALL HAVING count(*) >= 48 AND mean > 0)
SELECT port_name, hour_start, actual_bps, mean FROM hours JOIN trained USING (port_name)
WHERE hour_start >= TIMESTAMPTZ '2024-02-29 00:00:00+00'"""

BURST_LABELS_SQL = f"""
WITH {HOURLY_LOAD_CTES}
SELECT h.port_name, h.hour_start, h.most * 8 > contract_speed::HUGEINT * 300 AS burst
FROM hours h JOIN port_sources USING (port_name)
JOIN hours b ON b.port_name = h.port_name AND epoch(b.hour_start) = epoch(h.hour_start) - 3600
WHERE contract_speed > 0 AND h.hour_start >= TIMESTAMPTZ '2024-03-01 00:00:00+00'"""

DAILY_PROFILES_SQL = f"""
WITH {SAMPLE_CTES},
hours AS (SELECT port_name, epoch(slot)::BIGINT // 3600 % 24 AS clock, avg(load_bps) AS bps FROM loads GROUP BY ALL)
SELECT port_name, list(bps ORDER BY clock) AS shape FROM hours GROUP BY ALL HAVING count(*) = 24 AND sum(bps) > 0"""


def forecast_error_ratio(spark, source_dir: str) -> float:
    mean_by_port = {
        row["port_name"]: row["mean"]
        for row in query_rows(source_dir, FORECAST_HOURS_SQL)
    }
    forecasts = (
        forecasting.port_load_forecast(spark, source_dir).drop("hour_start").toPandas()
    )
    mean = forecasts["port_name"].map(mean_by_port)
    actual = forecasts["actual_bps"]
    return ((forecasts["forecast_bps"] - actual).abs() / mean).sum() / (
        (mean - actual).abs() / mean
    ).sum()


def area_under_roc(spark, source_dir: str) -> float:
    predictions = (
        forecasting.burst_risk_model(spark, source_dir).drop("hour_start").toPandas()
    )
    num_bursts = predictions["burst"].sum()
    return (
        predictions["risk"].rank()[predictions["burst"]].mean() - (num_bursts + 1) / 2
    ) / (len(predictions) - num_bursts)


def unexplained_variance_ratio(spark, source_dir: str) -> float:
    """Assert that the clusters are a k-means solution and return the ratio of within-cluster to total variance."""
    raw_profiles = {
        row["port_name"]: np.array(row["shape"])
        for row in query_rows(source_dir, DAILY_PROFILES_SQL)
    }
    assignments = forecasting.load_profile_clusters(spark, source_dir).toPandas()
    assert sorted(assignments["port_name"]) == sorted(raw_profiles)
    profiles = np.array(
        [
            raw_profiles[name] / raw_profiles[name].mean()
            for name in assignments["port_name"]
        ]
    )
    centroids = np.array(
        [
            profiles[assignments["cluster"] == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["cluster"]],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments["cluster"]).mean() >= 0.98
    return (assignments["distance"] ** 2).sum() / (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_forecast_covers_all_holdout_hours_of_trained_ports(on_every_fleet):
    def check(spark, source_dir):
        forecasts = collect_rows(forecasting.port_load_forecast(spark, source_dir))
        assert all(0 <= row.pop("forecast_bps") < float("inf") for row in forecasts)
        assert_same_rows(
            forecasts,
            query_rows(
                source_dir, f"SELECT * EXCLUDE (mean) FROM ({FORECAST_HOURS_SQL})"
            ),
        )

    on_every_fleet(check)


def test_forecast_outperforms_mean_baseline(spark, fleet):
    assert forecast_error_ratio(spark, fleet) <= 0.6


def test_burst_risk_model_scores_all_holdout_examples(on_every_fleet):
    def check(spark, source_dir):
        predictions = collect_rows(forecasting.burst_risk_model(spark, source_dir))
        assert all(0 <= row.pop("risk") <= 1 for row in predictions)
        assert_same_rows(predictions, query_rows(source_dir, BURST_LABELS_SQL))

    on_every_fleet(check)


def test_burst_risk_model_meets_auc_threshold(spark, fleet):
    assert area_under_roc(spark, fleet) >= 0.8


def test_models_run_after_session_uses_observation(spark, fleet):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert collect_rows(forecasting.burst_risk_model(session, fleet))
    assert collect_rows(forecasting.load_profile_clusters(session, fleet))


def test_predictions_have_no_target_leakage(spark, fleet):
    cutoff = utc_timestamp("2024-03-01")
    loads = read_loads(spark, fleet)
    ports = read_table(spark, fleet, "port_sources")
    factor = F.when(F.col("slot") >= cutoff, 9).otherwise(1)
    scaled_loads = loads.withColumns(
        {name: F.col(name) * factor for name in ("load_octets", "load_bps")}
    )

    def predict(input_loads):
        risks = models.burst_risk(
            models.build_burst_examples(input_loads, ports), cutoff
        ).where(F.col("hour_start") == cutoff)
        forecasts = models.load_forecast(input_loads, cutoff).drop("actual_bps")
        return {
            row["port_name"]: row["risk"] for row in collect_rows(risks)
        }, collect_rows(forecasts)

    (risks, forecasts), (scaled_risks, scaled_forecasts) = predict(loads), predict(
        scaled_loads
    )
    assert risks and risks == pytest.approx(scaled_risks, abs=1e-6)
    assert_same_rows(forecasts, scaled_forecasts)


def test_clusters_explain_most_daily_profile_variance(spark, fleet):
    assert unexplained_variance_ratio(spark, fleet) <= 0.35


@pytest.mark.parametrize("ports", [0, 1, 3])
def test_clustering_handles_fewer_profiles_than_clusters(spark, ports):
    profiles = spark.range(ports).selectExpr(
        "string(id) as port_name", "array_repeat(id % 2 + 1d, 24) as profile"
    )
    assert [
        row["distance"] for row in collect_rows(models.profile_clusters(profiles))
    ] == [0.0] * ports
