"""Readers for the input tables, from Parquet, JDBC or a streaming file source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from linkmeter.sources import files
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.schemas import INVENTORY_TABLES, SCHEMAS

# Numeric partition column of each table, used for parallel JDBC reads.
_SPLIT_COLUMNS = {
    "port_sources": "routerip",
    "router_interfaces": "routerip",
    "devices": "ip",
    "group_contracts": "group_id",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has an incompatible type."""


@dataclass(frozen=True)
class Database:
    """A JDBC database that holds the inventory tables. The URL and credentials are excluded from ``repr``."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def read(self, spark: SparkSession, table: str, partition_col: str) -> DataFrame:
        """Read a table or aliased subquery in parallel, range-partitioned on a numeric column."""
        reader = (
            spark.read.format("jdbc")
            .options(url=self.url, fetchsize=10_000)
            .options(**self.properties)
        )
        bounds_query = f"(SELECT MIN({partition_col}) AS low_end, MAX({partition_col}) AS high_end FROM {table}) bounds"
        lower_bound, upper_bound = reader.load(dbtable=bounds_query).first()
        return reader.load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.connections,
        )

    def write(
        self, rows: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Create a staging table, from which the database can update the target in a single transaction."""
        writer = rows.write.format("jdbc").options(
            url=self.url, numPartitions=self.connections
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.options(**self.properties).save(dbtable=table)

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows. A prior read or write must have loaded the JDBC classes."""
        connection_props = spark._jvm.java.util.Properties()
        connection_props.update(self.properties)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, connection_props
        )
        try:
            connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()


@dataclass(frozen=True)
class Locations:
    """A source whose tables are stored in multiple locations or under custom names.

    ``names`` maps ``"table"`` and ``"table.column"`` to their names in an existing inventory. Three fields
    point to upstream job outputs: ``compacted`` is a catalog table from ``sample_compact``, which
    reports read instead of the raw archive; ``trap_feed`` is the output of ``stream_trap_feed``, which the
    link jobs read instead of the capture; ``refreshed`` is the output of ``walk_snapshot_refresh``,
    whose snapshots are unioned with the nightly ones.
    """

    measurements: str
    inventory: str | Database | None = None
    compacted: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    trap_feed: str | None = None
    refreshed: str | None = None

    def stored_name(self, table: str, column: str | None = None) -> str:
        return (
            self.names.get(f"{table}.{column}", column)
            if column
            else self.names.get(table, table)
        )


# A plain string is a directory that holds every table as a file or subdirectory named ``<name>.parquet``.
Source = str | Locations


def resolve_locations(source: Source) -> Locations:
    return source if isinstance(source, Locations) else Locations(source)


def _get_table_location(source: Source, name: str) -> str | Database:
    source = resolve_locations(source)
    return (
        source.inventory
        if source.inventory and name in INVENTORY_TABLES
        else source.measurements
    )


def table_path(source: Source, name: str) -> str:
    return f"{_get_table_location(source, name)}/{resolve_locations(source).stored_name(name)}.parquet"


def cast_or_fail(value: Column, dtype: DataType, label: str) -> Column:
    """Cast ``value`` to ``dtype``, failing the job with an error prefixed by ``label`` if a value does not fit."""
    error = F.raise_error(
        F.lit(f"{label} has a value that does not fit {dtype.simpleString()}")
    )
    return F.when(
        value.isNull() | value.try_cast(dtype).isNotNull(), value.try_cast(dtype)
    ).otherwise(error)


def _is_integral_type(dtype: DataType) -> bool:
    return isinstance(dtype, IntegralType) or (
        isinstance(dtype, DecimalType) and dtype.scale == 0
    )


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    """Return whether the expected type can represent every value of the actual type."""
    if isinstance(expected, DecimalType) and isinstance(actual, DecimalType):
        return actual.scale == expected.scale and actual.precision <= expected.precision
    if isinstance(expected, LongType | DecimalType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, TimestampType):
        return isinstance(actual, TimestampType | TimestampNTZType)
    return actual.simpleString() == expected.simpleString()


def _validate_stored_fields(
    stored_schema: StructType, source: Locations, name: str
) -> dict[str, StructField]:
    """Map each declared column to its stored field, raising ``SchemaMismatch`` if any is missing or incompatible."""
    stored_fields = {column.name.lower(): column for column in stored_schema}
    fields, errors = {}, []
    for column in StructType.fromDDL(SCHEMAS[name]):
        stored_name = source.stored_name(name, column.name)
        expected = column.dataType
        fields[column.name] = actual = stored_fields.get(stored_name.lower())
        if actual is None:
            errors.append(f"{stored_name} is missing")
        elif not (
            _can_upcast(actual.dataType, expected)
            or (_is_integral_type(actual.dataType) and _is_integral_type(expected))
        ):
            errors.append(
                f"{stored_name} is {actual.dataType.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"table {source.stored_name(name)}: {'; '.join(errors)}")
    return fields


def read_raw_table(spark: SparkSession, source: Locations, name: str) -> DataFrame:
    """Read all columns of a table with their stored names and types."""
    location = _get_table_location(source, name)
    if isinstance(location, Database):
        return location.read(
            spark,
            source.stored_name(name),
            source.stored_name(name, _SPLIT_COLUMNS[name]),
        )
    return spark.read.parquet(table_path(source, name))


def _read_and_cast(spark: SparkSession, source: Locations, name: str) -> DataFrame:
    df, expected_schema = read_raw_table(spark, source, name), StructType.fromDDL(
        SCHEMAS[name]
    )
    fields = _validate_stored_fields(df.schema, source, name)
    if not isinstance(_get_table_location(source, name), Database):
        # The Parquet reader upcasts where possible and treats timezone-naive timestamps as UTC.
        for column in expected_schema:
            if _can_upcast(fields[column.name].dataType, column.dataType):
                fields[column.name] = StructField(
                    fields[column.name].name, column.dataType
                )
        df = spark.read.schema(StructType(list(fields.values()))).parquet(
            table_path(source, name)
        )

    def cast_column(column: StructField) -> Column:
        actual = fields[column.name]
        label = f"table {source.stored_name(name)}: {actual.name}"
        return (
            df[actual.name]
            if actual.dataType == column.dataType
            else cast_or_fail(df[actual.name], column.dataType, label)
        )

    return df.select(
        *(cast_column(column).alias(column.name) for column in expected_schema)
    )


def refreshed_snapshot_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    schema = f"{SCHEMAS['mib_values']}, snap_epoch bigint"
    return PartitionedTable(
        spark, f"{output_dir}/mib_values.parquet", schema, ["snap_epoch"]
    )


def read_table(
    spark: SparkSession, source: Source, name: str, verify: bool = False
) -> DataFrame:
    """Read an input table with its declared schema. Timezone-naive timestamps in files are treated as UTC.

    Parquet reads a missing column as null. ``verify`` validates the stored schema first and raises
    ``SchemaMismatch`` instead; every job that modifies stored state enables it. Tables in a database or
    with custom names are always validated. Validation accepts any integral type for integer columns, such
    as the decimals that unsigned columns are read as, and only out-of-range values raise an error.
    """
    source = resolve_locations(source)
    if (
        verify
        or source.names
        or isinstance(_get_table_location(source, name), Database)
    ):
        df = _read_and_cast(spark, source, name)
    else:
        df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))
    if name == "mib_values" and source.refreshed:
        return df.union(
            refreshed_snapshot_table(spark, source.refreshed).read().select(*df.columns)
        )
    return df


def read_tables(
    spark: SparkSession, source: Source, *names: str, verify: bool = False
) -> list[DataFrame]:
    return [read_table(spark, source, name, verify) for name in names]


def stream_table(
    spark: SparkSession, source: Source, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files of an input table as they arrive, oldest first."""
    source_dir = _get_table_location(source, name)
    if not files.exists(spark, f"{source_dir}/{name}.parquet"):
        raise FileNotFoundError(f"there is no table {name} in {source_dir}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern: a plain path must be a directory, but a glob can also match a single file.
    return reader.parquet(f"{source_dir}/{{{name}.parquet}}")
