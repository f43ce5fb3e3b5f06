"""Write state back to existing inventory tables, preserving their names, types, rows and other columns."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from linkmeter.operators.state import state_update
from linkmeter.sources import files
from linkmeter.sources.tables import (
    Database,
    Locations,
    cast_or_fail,
    read_raw_table,
    table_path,
)

_MAX_KEY_LENGTH = 512


def _cast_to_stored_field(name: str, field: StructField, table: str) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(name), epoch).alias(
            field.name
        )
    return cast_or_fail(
        F.col(name), field.dataType, f"table {table}: {field.name}"
    ).alias(field.name)


def finish_swap(spark: SparkSession, source: Locations, table: str) -> None:
    """Complete a pending or interrupted table swap by moving the fully written new version into place."""
    if not isinstance(source.inventory, Database):
        path = table_path(source, table)
        if not files.exists(spark, path) and (
            versions := files.list_directory(spark, f"{path}.versions")
        ):
            files.move(spark, f"{path}.versions/{versions[-1]}/after", path)


def _swap_files(source: Locations, table: str, df: DataFrame) -> None:
    spark = df.sparkSession
    path = table_path(source, table)
    versions = files.list_directory(spark, f"{path}.versions")
    version_dir = f"{path}.versions/{int(versions[-1]) + 1 if versions else 0:010d}"
    df.write.parquet(f"{version_dir}/after")
    files.move(spark, path, f"{version_dir}/before")
    finish_swap(spark, source, table)


def _update_database(database: Database, table: str, updates: DataFrame) -> None:
    """Load a staging table in parallel from the executors, then apply it to the target in a single UPDATE."""
    (key, *state_columns), staging = (
        updates.columns,
        f"linkmeter_{uuid.uuid4().hex[:16]}",
    )
    is_string_key = isinstance(updates.schema[key].dataType, StringType)
    database.write(
        updates, staging, f"{key} VARCHAR({_MAX_KEY_LENGTH})" if is_string_key else None
    )
    match_clause = f"FROM {staging} WHERE {staging}.{key} = {table}.{key}"
    assignments = ", ".join(
        f"{name} = (SELECT {name} {match_clause})" for name in state_columns
    )
    try:
        database.execute(
            updates.sparkSession, f"CREATE INDEX {staging}_key ON {staging} ({key})"
        )
        database.execute(
            updates.sparkSession,
            f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})",
        )
    finally:
        database.execute(updates.sparkSession, f"DROP TABLE {staging}")


def write_state(source: Locations, states: Mapping[str, DataFrame]) -> None:
    """Update inventory tables sequentially from DataFrames containing their key and state columns.

    Parquet cannot be updated in place, so the table is rewritten and swapped in. The previous version
    is retained under ``<table>.parquet.versions``; the table's owner is responsible for expiring it.
    """
    for table, state in states.items():
        target = read_raw_table(state.sparkSession, source, table)
        fields = {field.name.lower(): field for field in target.schema}
        updates = state.select(
            *(
                _cast_to_stored_field(
                    name, fields[source.stored_name(table, name).lower()], table
                )
                for name in state.columns
            )
        )
        if isinstance(source.inventory, Database):
            _update_database(source.inventory, source.stored_name(table), updates)
        else:
            _swap_files(
                source, table, state_update(target, updates, updates.columns[0])
            )
