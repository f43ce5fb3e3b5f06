"""Helpers for capturing and inspecting the physical plans of a job's writes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def count_shuffles(plans: list[str], *columns: str) -> int:
    """Count the shuffle exchanges whose input includes any of the given columns."""
    return len(
        re.findall(rf"\) Exchange\nInput .*\b(?:{'|'.join(columns)})#", "".join(plans))
    )
