"""Text exports. Each is written as a new version, so an interrupted write leaves the previous export intact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkmeter.sources.snapshots import SnapshotStore


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, preserving row order, and return a DataFrame that reads the export back.

    Device text may be empty or contain line breaks, quotes and control characters. JSON preserves all
    of these and, unlike quoted CSV, remains splittable for parallel reads.
    """
    with SnapshotStore(df.sparkSession, path).new_version() as version_dir:
        df.write.json(version_dir)
    return df.sparkSession.read.schema(df.schema).json(version_dir, mode="FAILFAST")


def export_tab_separated(df: DataFrame, path: str) -> None:
    """Write TSV for use with ``grep`` and ``cut``, preserving whitespace and quoting fields only when needed."""
    with SnapshotStore(df.sparkSession, path).new_version() as version_dir:
        df.write.csv(
            version_dir,
            sep="\t",
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
