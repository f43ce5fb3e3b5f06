"""Tests that populating the rate store avoids unnecessary shuffles and repeated scans of the samples."""

import pytest

from linkmeter.plans import history
from tests.support.handmade import DAY, ROUTERS, sample
from tests.support.plans import count_shuffles, written_plans
from tests.support.tables import append_tables, utc_timestamp, collect_tuples

MIDNIGHTS = [86400 * day for day in range(1, 6)]


@pytest.fixture
def around_midnights(spark, tmp_path) -> str:
    """Write samples for three 8 bit/s ports, covering one slot before and two after each of five midnights."""
    poll_offsets = [
        midnight + offset for midnight in MIDNIGHTS for offset in (-300, 0, 300)
    ]
    samples = [
        sample(router, seconds, seconds)
        for router in ROUTERS
        for seconds in poll_offsets
    ]
    return append_tables(tmp_path, counter_samples=samples)


def test_history_write_limits_file_count_without_shuffling_rates(
    spread_spark, around_midnights, tmp_path
):
    with written_plans() as plans:
        stored_rates = history.rate_history_write(
            spread_spark, around_midnights, str(tmp_path / "store")
        )
    assert count_shuffles(plans, "in_bps") == 0
    assert len(stored_rates.inputFiles()) <= len(MIDNIGHTS) + int(
        spread_spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_tuples(
        stored_rates.filter("port_name = 'p1'"), "slot", "in_bps"
    ) == [
        (utc_timestamp(DAY, midnight + offset), bps)
        for midnight in MIDNIGHTS
        for offset, bps in ((-300, None), (0, 8), (300, 8))
    ]


def test_history_and_archives_are_populated_from_single_sample_scan(
    spread_spark, around_midnights, tmp_path
):
    store_path = str(tmp_path / "store")
    with written_plans() as plans:
        history.fill_rate_store(spread_spark, around_midnights, store_path)
    assert sum("sample_id" in plan for plan in plans) == 1
    for resolution in (300, 1800, 7200, 86400):
        rates = history.rate_range_fetch(
            spread_spark,
            store_path,
            utc_timestamp(DAY, 86400),
            utc_timestamp(DAY, 86700),
            resolution,
        )
        assert collect_tuples(rates, "port_name", "resolution_s", "in_bps") == [
            (f"p{n}", resolution, 8) for n in ROUTERS
        ]
