"""Jobs that run the operators on a corpus directory with production settings and compact results.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.columns import is_true
from linkmeter.llm import byte_bpe
from linkmeter.llm.embedding_dedup import embedding_groups
from linkmeter.llm.lm_scoring import fit_language_model, score_texts
from linkmeter.llm.mixing import mix_sources
from linkmeter.llm.quality_classifier import fit_quality_classifier, score_quality
from linkmeter.llm.quality_rules import BASE_COUNTS, apply_quality_rules
from linkmeter.llm.simhash import simhash_groups
from linkmeter.llm.token_counts import count_tokens
from linkmeter.llm.toxicity import GENERAL_TERMS, fit_toxicity, score_toxicity
from linkmeter.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from linkmeter.llm.vocabularies import vocabulary_path
from linkmeter.operators.skew import join_lookup

__all__ = [
    "language_model_scores",
    "url_verdicts",
    "token_counts",
    "toxicity_scores",
    "byte_pair_digests",
    "source_mix",
    "quality_verdicts",
    "quality_scores",
    "simhash_components",
    "embedding_components",
]

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
DECISION_THRESHOLD = 0.7


class HoldoutFold(NamedTuple):
    """The documents held out from training, selected by a checksum of their id."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return is_true(checksum % self.modulus == self.remainder).alias("held_out")


LANGUAGE_FOLD = HoldoutFold(5, 1)
TOXICITY_FOLD = HoldoutFold(3, 1)
QUALITY_FOLD = HoldoutFold(4, 2)


def read_corpus(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, fold: HoldoutFold
) -> DataFrame:
    """Return the labelled texts outside the holdout fold. Conflicting labels resolve to the maximum."""
    train_labels = (
        labels.filter(~fold.held_out())
        .groupBy("doc_id")
        .agg(F.max(label).alias(label))
        .dropna()
    )
    return join_lookup(docs.select("doc_id", "text"), train_labels, ["doc_id"], "text")


def _predictions(
    scored: DataFrame, fold: HoldoutFold, *extra_columns: Column
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", fold.held_out(), "score", predicted, *extra_columns)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on four fifths of the corpus."""
    docs = read_corpus(spark, source, "documents")
    model = fit_language_model(docs.filter(~LANGUAGE_FOLD.held_out()))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id",
        LANGUAGE_FOLD.held_out(),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to its similarity to URLs that match a rule."""
    verdicts = filter_urls(read_corpus(spark, source, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus(spark, source, "documents"),
        vocabulary_path(PIECE_MODEL, tokenizer_dir),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity using common insults and terms learned from two thirds of the labels."""
    docs = read_corpus(spark, source, "documents")
    labels = read_corpus(spark, source, "labels")
    model = fit_toxicity(
        labelled_texts(docs, labels, "toxic", TOXICITY_FOLD), known_terms=GENERAL_TERMS
    )
    scored = score_toxicity(docs, model)
    return _predictions(scored, TOXICITY_FOLD, F.size("matches").alias("n_matches"))


def byte_pair_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, vocabulary_path(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.encode(read_corpus(spark, source, "documents"), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(byte_bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    usage = mix_sources(read_corpus(spark, source, "documents"), SOURCE_WEIGHTS).usage
    return usage.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report which documents pass the quality rules, treating each source as a host."""
    verdicts = apply_quality_rules(
        read_corpus(spark, source, "documents"), host_col="source"
    )
    return verdicts.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a classifier trained on three quarters of the labels."""
    docs = read_corpus(spark, source, "documents")
    labels = read_corpus(spark, source, "labels")
    model = fit_quality_classifier(
        labelled_texts(docs, labels, "quality", QUALITY_FOLD)
    )
    return _predictions(score_quality(docs, model), QUALITY_FOLD)


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return simhash_groups(read_corpus(spark, source, "documents")).select(
        "doc_id", "fingerprint", "component_id"
    )


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group."""
    return embedding_groups(read_corpus(spark, source, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )
