"""Tests that rebilling makes a single pass over the samples, however many sets of contract terms it compares."""

from linkmeter.plans import billing
from tests.support import handmade
from tests.support.handmade import DAY, sample
from tests.support.plans import count_shuffles, written_plans
from tests.support.tables import append_tables, utc_timestamp, collect_tuples

JANUARY_ALLOWANCE = 31 * 4320


def test_historical_and_current_terms_share_one_shuffle_and_window_pass(
    spread_spark, tmp_path
):
    samples = [sample(1, 300 * slot, 1 + 6000 * slot) for slot in range(5)]
    terms_history = [
        {"port_name": "p1", "valid_from": None, "contract_speed": 200, "group_id": 0},
        {
            "port_name": "p1",
            "valid_from": utc_timestamp(DAY, 900),
            "contract_speed": 80,
            "group_id": 1,
        },
    ]
    source = append_tables(
        tmp_path,
        **handmade.inventory(),
        counter_samples=samples,
        port_terms=terms_history
    )
    with written_plans() as plans:
        rebilled = billing.contract_change_rebill(spread_spark, source)
    assert count_shuffles(plans, "in_octets", "sample", "after") == 1
    assert sum("lag(in_octets" in plan for plan in plans) == 1
    assert collect_tuples(rebilled, "account", "bursts", "remain_today") == [
        ("1", 1, JANUARY_ALLOWANCE - 1200),
        ("p1", 2, JANUARY_ALLOWANCE - 1200),
    ]
