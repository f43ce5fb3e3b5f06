"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.sources import files

_scope_tables: ContextVar[list[str]] = ContextVar("scope_tables")


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="linkmeter-", ignore_cleanup_errors=True)


def new_scratch_dir(spark: SparkSession) -> str:
    """An unused location under ``spark.checkpoint.dir``.

    Only a session on a single machine may have no such folder. It then gets a temporary one
    that lasts as long as the process.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_temp_dir().name
    return f"{base_dir.rstrip('/')}/linkmeter-{uuid.uuid4().hex}"


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a path for an intermediate table, registered for cleanup when the current ``scratch_scope`` exits."""
    path = new_scratch_dir(spark)
    _scope_tables.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for reuse or to keep a nondeterministic result stable across retries.

    The result is written to Parquet rather than checkpointed. A checkpoint inherits the optimizer's
    size estimate, which compounds in a loop and can be far too low for a micro-batch. A Parquet table
    reports its actual size, so it is broadcast only if it is small enough.
    """
    spark = df.sparkSession
    path = new_scratch_table_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, or the sum of a per-row ``weight``.

    An ``Observation`` would avoid the extra scan, but in Spark 4.1 it leaves the session
    unserializable, which prevents the caller from applying fitted models.
    """
    materialized_df = materialize(df)
    (total,) = materialized_df.agg(F.sum(F.lit(weight))).first()
    return materialized_df, total or 0


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track tables materialized inside the block and delete them on exit."""
    token = _scope_tables.set(table_paths := [])
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for path in table_paths:
            files.delete_owned_path(spark, path)


def discards_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables on exit. Its result must be read from its written output."""

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper
