"""Jobs that fit models to historical port loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmeter.functions.slots import TimestampLike
from linkmeter.operators import models
from linkmeter.plans.inputs import read_loads
from linkmeter.sources.tables import Source, read_table

__all__ = [
    "port_load_forecast",
    "traffic_anomalies",
    "burst_risk_model",
    "load_profile_clusters",
]


def port_load_forecast(
    spark: SparkSession, source: Source, train_until: TimestampLike = "2024-02-29"
) -> DataFrame:
    """Forecast each port's hourly load from its daily seasonality, and return it with the actual load."""
    return models.load_forecast(read_loads(spark, source), train_until)


def traffic_anomalies(
    spark: SparkSession, source: Source, train_until: TimestampLike = "2024-02-29"
) -> DataFrame:
    """Flag surges and drops relative to each port's baseline load for that hour of day."""
    return models.traffic_anomalies(read_loads(spark, source), train_until)


def burst_risk_model(
    spark: SparkSession, source: Source, train_until: TimestampLike = "2024-03-01"
) -> DataFrame:
    """Predict, at the start of each hour, the probability that a port exceeds its contract speed in that hour."""
    examples = models.build_burst_examples(
        read_loads(spark, source), read_table(spark, source, "port_sources")
    )
    return models.burst_risk(examples, train_until)


def load_profile_clusters(
    spark: SparkSession, source: Source, clusters: int = 4
) -> DataFrame:
    """Cluster ports by daily load profile, such as office hours, evening, night or flat."""
    return models.profile_clusters(
        models.daily_profiles(read_loads(spark, source)), clusters
    )
