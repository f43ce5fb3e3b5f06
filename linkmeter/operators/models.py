"""Forecasting, anomaly detection, burst prediction and clustering on the output of ``compute_slot_loads``."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.counters import bit_rate, exceeds
from linkmeter.functions.slots import (
    HOUR_SECONDS,
    SLOT_SECONDS,
    TimestampLike,
    floor_to_hour,
    hour_of_day,
    to_utc_datetime,
)
from linkmeter.scratch import materialize, materialize_with_count

_HOURS = range(24)
_MIN_FORECAST_HOURS = 48
_MIN_BASELINE_LOADS = 12
# Scales a median absolute deviation to the standard deviation of normally distributed values.
_MAD_TO_SIGMA = 1.4826
_BURST_FEATURES = 8
_ANOMALY_THRESHOLD = 5


def _mean_load() -> Column:
    return bit_rate(F.sum("load_octets"), F.count("*") * SLOT_SECONDS)


def hourly_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy("port_name", floor_to_hour("slot").alias("hour_start")).agg(
        _mean_load().alias("actual_bps")
    )


def load_forecast(loads: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Return the actual and forecast load per port and hour from ``train_until`` onward.

    The forecast is the median for the same hour of day before ``train_until``, so it is robust to a
    single outage or surge. Hours of day with no training data fall back to the port's overall mean.
    """
    is_training = F.col("hour_start") < to_utc_datetime(train_until)
    training_bps = F.when(is_training, F.col("actual_bps"))
    port_window = Window.partitionBy("port_name")
    hour_window = Window.partitionBy("port_name", hour_of_day("hour_start"))
    with_stats = hourly_loads(loads).withColumns(
        {
            "hours": F.count(training_bps).over(port_window),
            "mean": F.avg(training_bps).over(port_window),
            "usual": F.median(training_bps).over(hour_window),
        }
    )
    return with_stats.filter(
        ~is_training & (F.col("hours") >= _MIN_FORECAST_HOURS) & (F.col("mean") > 0)
    ).select(
        "port_name",
        "hour_start",
        "actual_bps",
        F.coalesce("usual", "mean").alias("forecast_bps"),
    )


def traffic_anomalies(loads: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Compute robust z-scores for loads from ``train_until`` onward against each port's hour-of-day baseline."""
    is_training = F.col("slot") < to_utc_datetime(train_until)
    training_bps = F.when(is_training, F.col("load_bps"))
    expected = F.col("expected_bps")
    hour_window = Window.partitionBy("port_name", "hour")
    mad = F.median(F.abs(training_bps - expected)).over(hour_window)
    sigma = F.greatest(mad * _MAD_TO_SIGMA, expected / 10, F.lit(1.0))
    score = F.col("score")
    return (
        loads.withColumn("hour", hour_of_day("slot"))
        .withColumns(
            {
                "trained": F.count(training_bps).over(hour_window),
                "expected_bps": F.median(training_bps).over(hour_window),
            }
        )
        .filter(F.col("trained") >= _MIN_BASELINE_LOADS)
        .withColumn("score", (F.col("load_bps") - expected) / sigma)
        .filter(~is_training)
        .withColumn(
            "anomaly",
            F.when(score > _ANOMALY_THRESHOLD, "surge").when(
                score < -_ANOMALY_THRESHOLD, "drop"
            ),
        )
        .select("port_name", "slot", "load_bps", "expected_bps", "score", "anomaly")
    )


def build_burst_examples(loads: DataFrame, ports: DataFrame) -> DataFrame:
    """Build examples per port and hour, with a ``burst`` label and ``features`` from earlier hours only."""
    contracts = ports.filter(F.col("contract_speed") > 0).select(
        "port_name", "contract_speed"
    )
    # Cap at twice the contract speed: higher values add no signal and would dominate the fit.
    utilization = F.least(F.col("load_bps") / F.col("contract_speed"), F.lit(2.0))
    hourly_stats = (
        loads.join(contracts, "port_name")
        .groupBy("port_name", floor_to_hour("slot").alias("hour_start"))
        .agg(
            F.max(exceeds("load_octets", "contract_speed")).alias("burst"),
            F.max(utilization).alias("peak"),
            F.avg(utilization).alias("mean"),
            F.max_by(utilization, "slot").alias("last"),
        )
    )
    port_window = Window.partitionBy("port_name").orderBy(F.unix_seconds("hour_start"))

    def lag_hours(hours: int, col_name: str) -> Column:
        return F.max(col_name).over(
            port_window.rangeBetween(-hours * HOUR_SECONDS, -hours * HOUR_SECONDS)
        )

    prev_hour_peak = lag_hours(1, "peak")
    prev_day_peak = lag_hours(24, "peak")
    history_window = port_window.rangeBetween(Window.unboundedPreceding, -1)
    features = F.array(
        prev_hour_peak,
        F.least(prev_hour_peak, F.lit(1.0)),
        lag_hours(1, "mean"),
        lag_hours(1, "last"),
        F.coalesce(lag_hours(2, "peak"), prev_hour_peak),
        F.coalesce(prev_day_peak, prev_hour_peak),
        F.coalesce(prev_day_peak - lag_hours(25, "peak"), F.lit(0.0)),
        F.avg(F.col("burst").cast("double")).over(history_window),
    )
    examples = hourly_stats.withColumns(
        {"features": features, "peak_before": prev_hour_peak}
    ).dropna(subset="peak_before")
    return examples.select("port_name", "hour_start", "burst", "features")


def burst_risk(examples: DataFrame, train_until: TimestampLike) -> DataFrame:
    """Fit a logistic regression on examples before ``train_until`` and predict ``risk`` for the rest.

    Two synthetic examples act as a prior: a negative with all features at 0 and a positive with all
    features at 1. This lets the model fit even when the training data lacks one or both classes.
    """
    examples = materialize(examples)
    is_training = F.col("hour_start") < to_utc_datetime(train_until)
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.col("id").cast("double"), _BURST_FEATURES).alias("features"),
        F.col("id").alias("label"),
    )
    training = prior.union(
        examples.filter(is_training).select("features", F.col("burst").cast("bigint"))
    )
    vectors = training.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=1e-3, maxIter=15).fit(vectors)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    risk = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    return examples.filter(~is_training).select(
        "port_name", "hour_start", "burst", risk.alias("risk")
    )


def daily_profiles(loads: DataFrame) -> DataFrame:
    """Return each port's mean load for all 24 hours of the day, normalized by the mean of those values."""
    hourly_means = loads.groupBy("port_name", hour_of_day("slot").alias("hour")).agg(
        _mean_load().alias("bps")
    )
    raw_profiles = hourly_means.groupBy("port_name").agg(
        F.sort_array(F.collect_list(F.struct("hour", "bps")))["bps"].alias("day"),
        F.avg("bps").alias("level"),
    )
    valid_profiles = raw_profiles.filter(
        (F.size("day") == len(_HOURS)) & (F.col("level") > 0)
    )
    return valid_profiles.select(
        "port_name",
        F.transform("day", lambda bps: bps / F.col("level")).alias("profile"),
    )


def profile_clusters(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Cluster the profiles with k-means, keeping the lowest-cost model of ``num_runs`` initializations."""
    profiles, count = materialize_with_count(profiles)
    if count < 2:
        return profiles.select(
            "port_name", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            solver="row",
            predictionCol="cluster",
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectors
    )

    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = predictions.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids are small enough to broadcast: one row per cluster.
    return predictions.join(F.broadcast(centroids), "cluster").select(
        "port_name", "cluster", distance.alias("distance")
    )
