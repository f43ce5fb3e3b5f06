from __future__ import annotations

import os
from functools import partial

import pytest

from linkmeter.concurrency import run_concurrently
from linkmeter.session import build_session
from linkmeter.sources.schemas import SCHEMAS
from tests.support.fleet import generate_edge_case_fleet
from tests.support.tables import append_tables

# Simulate a cluster: keys span several partitions and automatic broadcast joins are disabled. The
# time zone has a half-hour UTC offset and puts much of the data on a different calendar date.
ADVERSE_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Australia/Adelaide",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark):
    session = spark.newSession()
    for name, value in ADVERSE_SPARK_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_fleet(sample_data) -> str:
    return os.path.join(sample_data, "sf0.001")


@pytest.fixture(scope="session")
def fleet(sample_data) -> str:
    return os.path.join(sample_data, "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows(spark) -> dict[str, list[dict]]:
    return generate_edge_case_fleet(seed=1)


@pytest.fixture(scope="session")
def awkward(awkward_rows, tmp_path_factory) -> str:
    return append_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def no_fleet(spark, tmp_path_factory) -> str:
    return append_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session")
def on_every_fleet(spark, spread_spark, fleet, awkward, no_fleet):
    """Return a function that runs ``check(session, data_dir)`` on the sample, edge-case and empty fleets."""

    def run(check) -> None:
        def run_check(session, data_dir: str) -> None:
            try:
                check(session, data_dir)
            except Exception as error:
                error.add_note(f"on the tables in {data_dir}")
                raise

        run_concurrently(
            spark,
            partial(run_check, spark, fleet),
            partial(run_check, spread_spark, awkward),
            partial(run_check, spark, no_fleet),
        )

    return run
