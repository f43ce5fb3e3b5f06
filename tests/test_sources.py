"""Tests for table readers, output stores and scratch storage."""

from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linkmeter.plans import inventory, inventory_sql
from linkmeter.scratch import materialize, new_scratch_dir, scratch_scope
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.schemas import INVENTORY_TABLES
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import (
    Database,
    Locations,
    SchemaMismatch,
    read_table,
    stream_table,
)
from tests.support.tables import (
    assert_same_rows,
    utc_timestamp,
    collect_column,
    query_rows,
)


def test_schema_mismatch_reports_missing_and_mistyped_columns(
    spark, small_fleet, tmp_path
):
    invalid_df = read_table(spark, small_fleet, "router_interfaces").drop("ifname")
    invalid_df.withColumn("snmpid", F.col("snmpid").cast("string")).write.parquet(
        f"{tmp_path}/router_interfaces.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="router_interfaces: ifname is missing; snmpid is string, not bigint",
    ):
        read_table(spark, str(tmp_path), "router_interfaces", verify=True)


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    spark.sql("select 'x' as note, string(null) as snmp_ro, 7 as IP").write.parquet(
        f"{tmp_path}/devices.parquet"
    )
    devices_df = read_table(spark, str(tmp_path), "devices", verify=True)
    assert (devices_df.dtypes, collect_column(devices_df, "ip")) == (
        [("ip", "bigint"), ("snmp_ro", "string")],
        [7],
    )


def test_timestamp_ntz_is_read_as_utc(spread_spark, tmp_path):
    spread_spark.sql(
        "select 1L as call_id, 0 as attempt, '' as device, 1L as request_id, timestamp_ntz'2024-01-01' as sent_ts"
    ).write.parquet(f"{tmp_path}/poll_attempts.parquet")
    attempts_df = read_table(spread_spark, str(tmp_path), "poll_attempts", verify=True)
    assert collect_column(attempts_df, "sent_ts") == [utc_timestamp("2024-01-01")]


def test_stream_table_fails_fast_when_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="packets"):
        stream_table(spark, str(tmp_path), "packets")


def test_inventory_loads_over_jdbc_in_parallel(spark, fleet, tmp_path):
    # Derby runs in memory, embedded in the Spark driver's JVM.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database("jdbc:derby:memory:inventory;create=true", connections=3)
    for table_name in INVENTORY_TABLES:
        df = read_table(spark, fleet, table_name)
        derby_cols = [
            F.col(name).cast(dtype.replace("(38,", "(31,")).alias(name.upper())
            for name, dtype in df.dtypes
        ]
        database.write(df.select(derby_cols), table_name)

    source = Locations(fleet, database)
    ports_df = read_table(spark, source, "port_sources")
    assert ports_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(ports_df, read_table(spark, fleet, "port_sources"))
    assert_same_rows(
        inventory.inventory_load(spark, source),
        query_rows(fleet, inventory_sql.LOAD_COUNTS),
    )


def test_database_repr_hides_credentials():
    # These are dummy credentials.
    assert "made-up" not in repr(
        Database("jdbc:example?password=made-up", {"password": "made-up"})
    )


def test_snapshot_store_prunes_only_versions_from_current_run(spark, tmp_path):
    previous_store = SnapshotStore(spark, str(tmp_path))
    previous_store.publish(numbers=spark.range(1), untouched=spark.range(9, 10))
    first_version = Path(previous_store.current())
    store = SnapshotStore(spark, str(tmp_path))
    for size in range(2, 7):
        store.publish(numbers=spark.range(size))
    assert first_version.is_dir() and len(list(tmp_path.glob("0*"))) == 4
    assert (
        store.read("numbers", "id bigint").count(),
        collect_column(store.read("untouched", "id bigint"), "id"),
    ) == (6, [9])


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    uncommitted_dir = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000" / "day=1"
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), uncommitted_dir / "part-00000.parquet")
    table = PartitionedTable(spark, str(tmp_path), "id bigint, day int", ["day"])
    table.insert_new(spark.range(2).withColumn("day", F.lit(1)), ["id"])
    assert sorted(collect_column(table.read(), "id")) == [0, 1]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_table_dir(materialize(spark.range(3)))
    assert (
        outer_dir.parent
        == scoped_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert outer_dir.exists() and not scoped_dir.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_spark)
