"""Per-port accounting of counters, burst allowance and traffic totals.

All operators resume from the state in the port table. To recompute from the samples alone, pass
``without_state(ports)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import is_true, or_zero
from linkmeter.functions.counters import exceeds, octet_total, peak
from linkmeter.functions.slots import (
    SLOT_SECONDS,
    day_of,
    from_epoch,
    month_allowance,
    month_of,
    floor_to_slot,
)
from linkmeter.operators.samples import counter_shift, guarded_delta, slot_range_aggs
from linkmeter.operators.skew import join_lookup, estimate_row_bytes
from linkmeter.operators.state import (
    blank_state,
    month_so_far,
    opening_balance,
    get_period_end_states,
    same_month,
)
from linkmeter.sources.schemas import PORT_STATE_FIELDS

# Maps each state column to its source ledger column in the port's latest sample.
_LATEST_SAMPLE_COLUMNS = {
    "input_last": "in_octets",
    "output_last": "out_octets",
    "input_p": "prev_in",
    "output_p": "prev_out",
    "changed": "poll_ts",
    "changed_mod": "slot",
    "changed_mod_p": "prev_slot",
}
# Port columns joined onto every ledger row.
_LEDGER_CONTEXT = (
    "group_id",
    "contract_speed",
    "contract_remain",
    "changed_mod",
    "input_last",
    "output_last",
    "input_p",
    "output_p",
)
_VOLUME_COLUMNS = {"input": "in_volume", "output": "out_volume"}
_MIN_TIME_SENTINEL = -(2**52)


def without_state(ports: DataFrame) -> DataFrame:
    return blank_state(ports, PORT_STATE_FIELDS)


def port_ledger(samples: DataFrame, ports: DataFrame, tz: str = "UTC") -> DataFrame:
    """Compute the traffic volume and burst charge for each unprocessed sample.

    Samples for unknown ports or at or before the port's watermark (``changed_mod``) are dropped, so
    reprocessing is idempotent. A sample is ``charged`` one slot of the allowance if it exceeds the
    contract speed, unless it is the port's first sample of the month.
    """
    watermark = F.col("changed_mod")
    new_samples = samples.join(
        ports.select("port_name", *_LEDGER_CONTEXT), "port_name"
    ).filter(watermark.isNull() | (F.col("slot") > watermark))
    deltas = counter_shift(
        new_samples,
        {
            "prev_slot": "changed_mod",
            "prev_in": "input_last",
            "prev_out": "output_last",
        },
    )
    is_burst = exceeds(peak("in_delta", "out_delta"), "contract_speed")
    return guarded_delta(deltas).withColumns(
        {
            "month_start": month_of("slot", tz),
            "charged": same_month("prev_slot", "slot", tz) & is_burst,
        }
    )


def port_burst_budget(ledger: DataFrame, tz: str = "UTC") -> DataFrame:
    """Set ``contract_remain`` to the running balance after each sample. The balance may be negative."""
    charge_count = F.count_if("charged").over(month_so_far("port_name", "slot"))
    return ledger.withColumn(
        "contract_remain",
        opening_balance("changed_mod", tz) - charge_count * SLOT_SECONDS,
    )


def budget_alerts(
    ledger: DataFrame, percents: Sequence[int], tz: str = "UTC"
) -> DataFrame:
    """Return the charges at which a port first reached each given percentage of its monthly allowance."""
    charges = port_burst_budget(ledger.filter("charged"), tz)
    allowance = month_allowance("month_start")
    used = (allowance - F.col("contract_remain")) * 100
    threshold = allowance * F.col("used_percent")
    return (
        charges.withColumn("used_percent", F.explode(F.lit(sorted(set(percents)))))
        .filter((used >= threshold) & (used - SLOT_SECONDS * 100 < threshold))
        .select("port_name", "month_start", "used_percent", "slot", "contract_remain")
    )


def monthly_statement(
    samples: DataFrame, ports: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Aggregate traffic, bursts and remaining allowance per port and month, ignoring stored state."""
    ledger = port_ledger(samples, without_state(ports), tz)
    monthly_totals = ledger.groupBy("port_name", "month_start").agg(
        F.count("*").alias("samples"),
        octet_total("in_volume").alias("input_period"),
        octet_total("out_volume").alias("output_period"),
        F.count_if("charged").alias("bursts"),
        *slot_range_aggs(),
    )
    return monthly_totals.withColumn(
        "contract_remain",
        month_allowance("month_start") - F.col("bursts") * SLOT_SECONDS,
    )


def day_end_states(ledger: DataFrame, ports: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return each port's state after its last sample of each day in the ledger."""
    daily_totals = ledger.groupBy(
        "port_name", "month_start", day_of("slot", tz).alias("slot_date")
    ).agg(
        *(
            F.max_by(name, "slot").alias(name)
            for name in _LATEST_SAMPLE_COLUMNS.values()
        ),
        *(octet_total(name).alias(name) for name in _VOLUME_COLUMNS.values()),
        F.count_if("charged").alias("charges"),
    )
    month_window = month_so_far("port_name", "slot")
    is_same_day = day_of("changed_mod", tz) == F.col("slot_date")
    is_same_month = same_month("changed_mod", "slot", tz)
    state = {name: F.col(source) for name, source in _LATEST_SAMPLE_COLUMNS.items()}
    state["contract_remain"] = (
        opening_balance("changed_mod", tz)
        - F.sum("charges").over(month_window) * SLOT_SECONDS
    )
    for direction, volume_col in _VOLUME_COLUMNS.items():
        day_col = f"{direction}_day"
        period_col = f"{direction}_period"
        state[day_col] = or_zero(F.when(is_same_day, F.col(day_col))) + F.col(
            volume_col
        )
        state[period_col] = or_zero(F.when(is_same_month, F.col(period_col))) + F.sum(
            volume_col
        ).over(month_window)

    with_stored_state = daily_totals.join(
        ports.select("port_name", *PORT_STATE_FIELDS), "port_name"
    )
    return with_stored_state.select(
        "port_name", *(state[name].alias(name) for name in PORT_STATE_FIELDS)
    )


def advance_ports(ledger: DataFrame, ports: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return every port's state after applying the ledger, plus a ``closed`` snapshot per completed month."""
    states = day_end_states(ledger, ports, tz)
    return get_period_end_states(
        ports, states, "port_name", "changed_mod", lambda ts: month_of(ts, tz)
    )


def source_state_latest(
    samples: DataFrame, ports: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Return the latest state of each port that has been polled at least once."""
    states = advance_ports(port_ledger(samples, ports, tz), ports, tz)
    return states.filter(~F.col("closed") & F.col("changed_mod").isNotNull()).drop(
        "closed"
    )


def prefilter_new_readings(
    readings: DataFrame,
    watermarks: DataFrame,
    key: str = "port_name",
    salt_by: str = "sample_id",
) -> DataFrame:
    """Drop most already processed readings to avoid shuffling them.

    ``watermarks`` holds each key's ``changed_mod``. Nearly all keys share one watermark, so older readings
    are matched only against lagging keys, and readings before the minimum watermark are not scanned.
    """
    watermark = F.coalesce(F.unix_seconds("changed_mod"), F.lit(_MIN_TIME_SENTINEL))
    min_watermark, median_watermark, size_bytes = watermarks.agg(
        F.min(watermark),
        F.percentile_approx(watermark, 0.5, 100),
        F.sum(estimate_row_bytes(key)),
    ).first()
    if median_watermark is None or median_watermark == _MIN_TIME_SENTINEL:
        return readings
    if min_watermark != _MIN_TIME_SENTINEL:
        readings = readings.filter(F.col("poll_ts") > from_epoch(min_watermark))
    lagging_keys = (
        watermarks.filter(watermark < median_watermark)
        .select(key, F.lit(True).alias("behind"))
        .distinct()
    )
    joined = join_lookup(
        readings, lagging_keys, [key], salt_by, "left", at_most=size_bytes
    )
    return joined.filter(
        (F.col("poll_ts") > from_epoch(median_watermark)) | F.col("behind")
    ).select(*readings.columns)


def unaccounted_readings(readings: DataFrame, ports: DataFrame) -> DataFrame:
    """Return readings after their port's watermark and those of unknown ports (``known`` is false) in one pass."""
    watermarks = ports.select("port_name", "changed_mod", F.lit(True).alias("known"))
    joined = join_lookup(readings, watermarks, ["port_name"], "sample_id", "left")
    is_processed = is_true(floor_to_slot("poll_ts") <= F.col("changed_mod"))
    return joined.filter(~is_processed).select(
        *readings.columns, is_true(F.col("known")).alias("known")
    )
