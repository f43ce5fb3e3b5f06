"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the corpus directory. All stages but the last preserve the columns of ``docs``. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.llm import byte_bpe
from linkmeter.llm.mixing import mix_sources
from linkmeter.llm.quality_classifier import fit_quality_classifier, score_quality
from linkmeter.llm.quality_rules import apply_quality_rules
from linkmeter.llm.queries import (
    BYTE_RANKS,
    DECISION_THRESHOLD,
    QUALITY_FOLD,
    SOURCE_WEIGHTS,
    labelled_texts,
    read_corpus,
)
from linkmeter.llm.simhash import drop_near_duplicates
from linkmeter.llm.vocabularies import vocabulary_path
from linkmeter.scratch import materialize


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original`` so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", "source", F.struct("*").alias("original"))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are null, short, repetitive or lose too much text."""
    passed_df = apply_quality_rules(_set_aside(docs), host_col="source").filter("kept")
    cleaned_df = passed_df.select(
        F.col("original").withField("text", F.col("clean_text")).alias("cleaned")
    )
    return _refresh_char_counts(cleaned_df.select("cleaned.*"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled subset of ``docs`` and keep documents that meet the threshold.

    Texts without words are dropped. If there are no negative labels, all other documents are kept.
    """
    model = fit_quality_classifier(
        labelled_texts(
            docs, read_corpus(spark, sf_dir, "labels"), "quality", QUALITY_FOLD
        )
    )
    return (
        score_quality(_set_aside(docs), model)
        .filter(F.col("score") >= DECISION_THRESHOLD)
        .select("original.*")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest ID in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. Each document appears up to three times, truncated to its sampled word count."""
    return _refresh_char_counts(mix_sources(docs, SOURCE_WEIGHTS).documents())


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode back to the text. Null text has no tokens."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path(BYTE_RANKS))
    round_trip = byte_bpe.decode("token_ids", ranks) == F.coalesce(
        "text", F.lit("")
    ).cast("binary")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return byte_bpe.encode(docs, ranks).select(
        "doc_id", "source", n_tokens, "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_duplicates),
    ("source_mix", source_mix),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing intermediate results in shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
