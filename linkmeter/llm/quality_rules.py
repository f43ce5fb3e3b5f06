"""Quality rules: remove boilerplate lines shared across a host's documents and flag documents with too little content.

Only line hashes and sizes are shuffled. Counts are grouped by both host and line, so a large host
is spread across all tasks, and very common lines are partially aggregated within each task first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import is_true, or_zero
from linkmeter.llm.batches import configure_arrow_batch_size
from linkmeter.llm.frames import (
    row_key,
    sanitize_text,
    temp_column_name,
    join_results,
    word_count,
)
from linkmeter.llm.text_counts import text_counts
from linkmeter.operators.skew import join_lookup
from linkmeter.scratch import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than ``line_documents`` of its host's documents, regardless of host size.
    Short lines recur by chance, so they must also occur in more than ``line_share`` of those documents. A line is
    long if it has at least ``long_line_words`` words that are not all numbers or, since some scripts do not use
    spaces, at least ``long_line_letters`` letters.

    A document needs ``min_words`` words before and after removal, must retain ``min_kept_share`` of its words, and
    may have at most ``max_repeat_percent`` of them in repeated windows.
    """

    line_documents: int = 5
    line_share: float = 0.01
    min_words: int = 10
    min_kept_share: float = 0.2
    max_repeat_percent: int = 20
    long_line_words: int = 5
    long_line_letters: int = 30

    def words_needed(self, n_words: Column) -> Column:
        return F.greatest(F.lit(self.min_words), self.min_kept_share * n_words)


def normalised_line(line: Column) -> Column:
    """Lowercase a line, strip non-alphanumerics and replace each number with 0 to ignore dates, counters and layout."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", ""), r"\p{N}+", "0"
    )


def _is_long_line(line: Column, limits: QualityThresholds) -> Column:
    letter_pattern = r"\P{L}*+\p{L}"
    word_pattern = r"[^\p{L}\p{N}]*+[\p{L}\p{N}]\S*+"
    min_words_pattern = (
        f"^(?={letter_pattern})(?:{word_pattern}){{{limits.long_line_words}}}"
    )
    return line.rlike(min_words_pattern) | line.rlike(
        f"^(?:{letter_pattern}){{{limits.long_line_letters}}}"
    )


def _sum_line_words(lines: Column) -> Column:
    return F.aggregate(lines["words"], F.lit(0).cast("long"), lambda acc, x: acc + x)


def _frequent_lines(
    docs: DataFrame, key: Column, host: Column, text: Column, limits: QualityThresholds
) -> DataFrame:
    """Return each ``key`` that has frequent ``lines``, along with its ``host``.

    ``size`` is the document's word count, and ``shared`` is the word count of its distinct frequent lines.
    """

    def profile_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.xxhash64(normalised_line(line)).alias("line"),
            word_count(line).cast("int").alias("words"),
            _is_long_line(line, limits).alias("long"),
        )

    content_lines = F.filter(
        F.transform(F.split(text, "\n"), profile_line),
        lambda profile: profile["line"] != F.xxhash64(F.lit("")),
    )
    profiles = docs.select(
        key.alias("key"), F.xxhash64(host).alias("host"), content_lines.alias("lines")
    )
    profiles = materialize(profiles.withColumn("size", _sum_line_words(F.col("lines"))))
    lines = profiles.select("key", "host", "size", F.inline("lines"))
    host_sizes = profiles.groupBy("host").agg(
        F.count_distinct("key.digest").alias("host_documents")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("key.digest").alias("documents"),
        (2 * F.count_if("long") >= F.count("*")).alias("long"),
    )
    frequent_lines = (
        join_lookup(
            line_counts.filter(F.col("documents") > limits.line_documents),
            host_sizes,
            ["host"],
            "line",
        )
        .filter(
            F.col("long")
            | (F.col("documents") > limits.line_share * F.col("host_documents"))
        )
        .select("host", "line")
    )
    matches = join_lookup(lines, frequent_lines, ["host", "line"], "key", "left_semi")
    matches = matches.groupBy("key", "host", "size").agg(
        F.collect_set(F.struct("number", "line", "words")).alias("lines")
    )
    distinct_lines = F.array_distinct(
        F.transform("lines", lambda profile: profile.dropFields("number"))
    )
    return materialize(matches.withColumn("shared", _sum_line_words(distinct_lines)))


def _select_canonical_docs(
    frequent_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """For each line that is frequent only due to near duplicates, return the canonical text's digest as ``keeper``.

    Documents are ranked the same way for every line, so the group member with the most shared words keeps all of
    its text. A near duplicate consists mostly of frequent lines and is barely longer than that member's shared text.
    """
    doc_lines = frequent_lines.select(
        "key", "host", "size", "shared", F.explode("lines.line").alias("line")
    )
    size, shared = F.col("size"), F.col("shared")
    canonical_docs = doc_lines.groupBy("host", "line").agg(
        F.min(F.struct(-shared, size, "key", shared)).alias("fullest")
    )
    is_near_duplicate = (2 * shared > size) & (
        size - F.col("fullest.shared") < limits.words_needed(size)
    )
    return (
        join_lookup(doc_lines, canonical_docs, ["host", "line"], "key")
        .groupBy("host", "line", F.col("fullest.key.digest").alias("keeper"))
        .agg(
            F.count_distinct(F.when(~is_near_duplicate, F.col("key.digest"))).alias(
                "others"
            )
        )
        .filter(F.col("others") + 1 <= limits.line_documents)
        .drop("others")
    )


def _find_lines_to_remove(
    frequent_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """For each ``key`` with lines to remove, return their zero-based ``numbers`` and total ``words``."""
    lines = frequent_lines.select("key", "host", F.inline("lines"))
    removed_lines = F.sort_array(F.collect_list(F.struct("number", "words")))
    return (
        join_lookup(
            lines,
            _select_canonical_docs(frequent_lines, limits),
            ["host", "line"],
            "key",
            "left",
        )
        .filter(~is_true(F.col("keeper") == F.col("key.digest")))
        .groupBy("key")
        .agg(
            removed_lines["number"].alias("numbers"),
            _sum_line_words(removed_lines).alias("words"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    )


def apply_quality_rules(
    docs: DataFrame,
    host_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``BASE_COUNTS``, the text without boilerplate, and quality flags to every row.

    ``clean_text`` omits ``n_removed_lines`` lines containing ``n_removed_words`` words. ``base_failed`` marks text
    that is too short or too repetitive before removal, ``depleted`` marks text with too few words left after
    removal, and ``kept`` marks text that passes both checks. Null or empty text counts as too short.

    Documents with identical text are counted once, so exact duplicates and repeated rows do not make a line
    boilerplate. Lines that are frequent only due to a group of near duplicates are retained in one of its texts.
    Null is treated as a regular host. Lines without letters or digits are never removed.
    """
    text = sanitize_text(text_col)
    host = F.col(host_col)
    key = row_key(id_col, host, text)
    counts_col = temp_column_name()
    boilerplate_col = temp_column_name()
    boilerplate = _find_lines_to_remove(
        _frequent_lines(docs, key, host, text, limits), limits
    ).select("key", F.struct("numbers", "words").alias(boilerplate_col))

    n_words = F.col(counts_col)["n_words"]
    n_removed_words = or_zero(F.col(boilerplate_col)["words"])
    base_failed = (n_words < limits.min_words) | (
        100 * F.col(counts_col)["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    depleted = (n_removed_words > 0) & (
        n_words - n_removed_words < limits.words_needed(n_words)
    )
    result_columns = {name: F.col(counts_col)[name] for name in BASE_COUNTS} | {
        "clean_text": _remove_lines(text, F.col(boilerplate_col)["numbers"]),
        "n_removed_lines": or_zero(
            F.array_size(F.col(boilerplate_col)["numbers"])
        ).cast("long"),
        "n_removed_words": n_removed_words,
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    configure_arrow_batch_size(docs.sparkSession)
    docs_with_counts = docs.withColumn(counts_col, text_counts(text))
    return (
        join_results(docs_with_counts, key, boilerplate)
        .withColumns(result_columns)
        .drop(counts_col, boilerplate_col)
    )
