"""Tests that stored account state is independent of job scheduling and that runs read input incrementally."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from linkmeter.plans import accounting
from linkmeter.plans.books import GROUPS, Books
from linkmeter.sources import files
from linkmeter.sources.tables import Database, Locations, read_table
from tests.support.handmade import DAY, inventory, port, make_poll_reply, sample
from tests.support.tables import (
    append_tables,
    utc_timestamp,
    create_dataframe,
    stopping_at,
    collect_tuples,
)

CUSTOM_NAME_MAPPING = {
    "port_sources": "lines",
    "port_sources.port_name": "label",
    "group_contracts.group_id": "id",
}


def read_group_state(spark, output: str) -> list[tuple]:
    return collect_tuples(
        Books(spark, output).statement(GROUPS),
        "last_speed",
        "contract_remain",
        "last_upd",
    )


def test_partial_cycle_is_recomputed_when_remaining_replies_arrive(spark, tmp_path):
    output = str(tmp_path / "books")
    source = append_tables(tmp_path, **inventory())
    batches = [
        ([make_poll_reply(1, 301, 4000)], (80, 9000, utc_timestamp(DAY, 300))),
        ([make_poll_reply(2, 302, 4000)], (160, 8700, utc_timestamp(DAY, 300))),
        (
            [
                make_poll_reply(3, 303, 4000),
                make_poll_reply(1, 601, 4000),
                make_poll_reply(2, 602, 4000),
            ],
            (80, 8700, utc_timestamp(DAY, 600)),
        ),
    ]
    for replies, expected in batches:
        accounting.poll_cycle_run(
            spark, append_tables(tmp_path, poll_replies=replies), output
        )
        assert read_group_state(spark, output) == [expected]

    version = Books(spark, output).state.current()
    with mock.patch.object(
        accounting, "slot_align", side_effect=AssertionError("replies were read")
    ):
        accounting.poll_cycle_run(spark, source, output)
    assert Books(spark, output).state.current() == version


@pytest.mark.parametrize(
    "later_job",
    [accounting.group_catch_up, accounting.fleet_catch_up],
    ids=lambda job: job.__name__,
)
def test_group_catch_up_can_run_after_port_catch_up(spark, tmp_path, later_job):
    samples = [sample(1, 300, 7000), sample(1, 600, 13000), sample(1, 900, 13300)]
    output = str(tmp_path / "books")
    source = append_tables(tmp_path, **inventory(), counter_samples=samples)
    accounting.accounting_catch_up(spark, source, output)
    later_job(spark, source, output)
    assert read_group_state(spark, output) == [(8, 8400, utc_timestamp(DAY, 900))]


def test_old_samples_are_reread_only_for_late_data_or_new_ports(spark, tmp_path):
    def append_and_catch_up(**new_rows) -> tuple[list, list]:
        with mock.patch.object(
            accounting, "unaccounted_readings", wraps=accounting.unaccounted_readings
        ) as spy:
            state = accounting.accounting_catch_up(
                spark, append_tables(tmp_path, **new_rows), str(tmp_path / "books")
            )
        return spy.call_args.args[0], collect_tuples(
            state.dropna(subset="input_day"), "port_name", "input_day"
        )

    append_and_catch_up(
        **inventory(),
        counter_samples=[
            sample(4, 0, 1),
            sample(4, 300, 8),
            sample(1, 600, 1100),
            sample(1, 900, 1200),
        ],
    )
    readings, totals = append_and_catch_up(counter_samples=[sample(1, 1200, 1300)])
    assert (readings.count(), totals) == (1, [("p1", 300)])
    assert "GreaterThanOrEqual(poll_ts" in readings._jdf.queryExecution().simpleString()

    readings, totals = append_and_catch_up(
        counter_samples=[sample(2, 900, 1050, delay=9000)]
    )
    assert (readings.count(), totals) == (3, [("p1", 300), ("p2", 50)])
    readings, totals = append_and_catch_up(port_sources=[{"port_name": "p4"}])
    assert (readings.count(), totals) == (6, [("p1", 300), ("p2", 50), ("p4", 7)])


def create_custom_inventory_tables(spark) -> dict:
    """Build the inventory in a user-defined schema: custom names, unsigned numbers as decimals and an extra column."""
    locations = Locations("", names=CUSTOM_NAME_MAPPING)
    tables = {}
    for name, rows in inventory().items():
        df = create_dataframe(spark, name, rows)
        type_mapping = {"bigint": "decimal(20,0)", "decimal(38,0)": "decimal(31,0)"}
        columns = (
            F.col(column)
            .cast(type_mapping.get(dtype, dtype))
            .alias(locations.stored_name(name, column))
            for column, dtype in df.dtypes
        )
        tables[locations.stored_name(name)] = df.select(
            *columns, F.lit(5).alias("rack")
        )
    return tables


def assert_written_back(result) -> None:
    assert collect_tuples(
        result,
        "account",
        "contract_speed",
        "input_last",
        "contract_remain",
        "changed_mod",
        "last_upd",
    ) == [
        ("1", 160, None, 8700, None, utc_timestamp(DAY, 300)),
        ("p1", 80, 7000, 8700, utc_timestamp(DAY, 300), None),
        ("p2", 80, 1000, 9000, utc_timestamp(DAY), None),
        ("p3", 80, 1000, 9000, utc_timestamp(DAY), None),
    ]


def test_write_back_to_files_recovers_from_interrupted_swap(spread_spark, tmp_path):
    source = Locations(
        append_tables(tmp_path, poll_replies=[make_poll_reply(1, 301, 7000)]),
        str(tmp_path / "own"),
        names=CUSTOM_NAME_MAPPING,
    )
    tables = create_custom_inventory_tables(spread_spark)
    tables["lines"] = tables["lines"].withColumn(
        "changed_mod", F.lit(DAY).cast("timestamp_ntz")
    )
    for name, df in tables.items():
        df.write.parquet(f"{source.inventory}/{name}.parquet")
    with stopping_at(files, "move", after_calls=3):
        accounting.inventory_write_back(spread_spark, source)
    assert_written_back(accounting.inventory_write_back(spread_spark, source))
    lines = spread_spark.read.parquet(f"{source.inventory}/lines.parquet")
    assert (
        lines.dtypes == tables["lines"].dtypes
        and collect_tuples(lines, "rack") == [(5,)] * 3
    )


def test_writes_state_back_to_database(spark, tmp_path):
    # Use an in-memory Derby database embedded in the Spark session's JVM.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database("jdbc:derby:memory:write_back;create=true", connections=2)
    for name, df in create_custom_inventory_tables(spark).items():
        database.write(
            df.toDF(*map(str.upper, df.columns)),
            name,
            "LABEL VARCHAR(40)" if name == "lines" else None,
        )
    source = Locations(
        append_tables(tmp_path, poll_replies=[make_poll_reply(1, 301, 7000)]),
        database,
        names=CUSTOM_NAME_MAPPING,
    )
    assert_written_back(accounting.inventory_write_back(spark, source))


def test_overflow_error_names_table_and_column(spark, tmp_path):
    ports = create_dataframe(spark, "port_sources", [port(1)]).withColumn(
        "contract_speed", F.lit(str(2**63)).cast("decimal(20,0)")
    )
    ports.write.parquet(f"{tmp_path}/port_sources.parquet")
    with pytest.raises(
        Exception,
        match="port_sources: contract_speed has a value that does not fit bigint",
    ):
        read_table(spark, str(tmp_path), "port_sources", verify=True).collect()
