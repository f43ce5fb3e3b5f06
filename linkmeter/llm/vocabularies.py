"""Helpers for locating and reading pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{directory.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a local file or Spark-readable URL. The job ships the bytes to executors, so they need no local copy."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()
