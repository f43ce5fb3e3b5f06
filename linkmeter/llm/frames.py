"""Helpers for reading input columns and joining results back, regardless of the DataFrame's other columns."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text_col: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_col: str, *content_cols: ColumnOrName) -> Column:
    """Build a join key from the row's id and a hash of the columns that the result depends on.

    The key is never null, distinguishes different rows that share an id, and distributes duplicates with
    distinct ids across all partitions. Keys sort by id, with null ids last.
    """
    row_id = F.col(id_col)
    return F.struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        F.xxhash64(*content_cols).alias("digest"),
    )


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def _flatten_struct(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    return df.withColumns({name: F.col(struct_col)[name] for name in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    struct_col = temp_column_name()
    with_struct = df.withColumn(struct_col, struct)
    return _flatten_struct(
        with_struct, struct_col, with_struct.schema[struct_col].dataType.names
    )


def join_results(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on its ``key`` column and add its remaining columns to ``df``."""
    key_col = temp_column_name()
    struct_col = temp_column_name()
    fields = [name for name in results.columns if name != "key"]
    # Compute the join key as its own column before the shuffle, so texts are only shuffled if selected downstream.
    packed = results.select(
        F.col("key").alias(key_col), F.struct(*fields or ["key"]).alias(struct_col)
    )
    return _flatten_struct(
        df.withColumn(key_col, key).join(packed, key_col, how).drop(key_col),
        struct_col,
        fields,
    )


def lookup_rows(df: DataFrame, key: Column, lookup_keys: DataFrame) -> DataFrame:
    """Deduplicate ``df`` by key and inner-join it to ``lookup_keys``, adding the latter's non-key columns."""
    # Cast to the exact type of the stored keys so that the join can reuse the deduplication shuffle.
    key_col = temp_column_name()
    key = key.cast(lookup_keys.schema["key"].dataType)
    return join_results(
        df.withColumn(key_col, key).dropDuplicates([key_col]),
        F.col(key_col),
        lookup_keys,
        "inner",
    ).drop(key_col)
