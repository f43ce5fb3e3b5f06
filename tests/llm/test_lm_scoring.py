import math
from collections import Counter

import numpy as np
import pytest

from linkmeter.llm.bloom import LogFrequencyCode
from linkmeter.llm.lm_scoring import fit_language_model, score_texts
from tests.llm.corpus import (
    collect_and_verify_rows,
    documents,
    ascii_lower,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    split_words,
)
from tests.support.tables import collect_column, collect_rows

ADDED_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [None, *split_words(ascii_lower(text)), None]
    return [
        [tuple(tokens[i - n : i + 1]) for n in range(min(order, i + 1))]
        for i in range(1, len(tokens))
    ]


def log2_bucket_midpoint(count: int) -> float:
    """Return the midpoint of the log2 bucket containing ``count``, or 0 for a zero count."""
    return count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2


def test_bloom_filter_never_underestimates_and_rarely_overestimates_quantized_counts():
    keys = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    counts = np.concatenate([np.arange(20_000) % 50 + 1, np.zeros(20_000, int)])
    counts[0] = 2**40
    codec = LogFrequencyCode(base=2)
    filter_bytes = np.frombuffer(codec.build(keys[:20_000], counts[:20_000]), np.uint8)
    estimates = codec.read(
        keys,
        filter_bytes,
        np.zeros(len(keys), int),
        np.full(len(keys), len(filter_bytes)),
    )
    expected = np.array([log2_bucket_midpoint(int(count)) for count in counts])
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.015


@pytest.mark.parametrize(
    ("order", "max_broadcast_bytes"),
    [(2, 2**30), (3, 0)],
    ids=["broadcast", "shuffled"],
)
def test_scores_match_reference_with_quantized_counts(
    spread_spark, order, max_broadcast_bytes
):
    docs_df = make_edge_case_documents(
        spread_spark,
        *(generate_text(seed, 200) for seed in range(12)),
        generate_text(50, 30_000),
    )
    train_df = docs_df.filter("doc_id % 3 != 1")
    model = fit_language_model(
        train_df, order=order, code=LogFrequencyCode(2, 64, 24), shard_text_bytes=20_000
    )
    counts = Counter(
        ngram
        for text in collect_column(train_df, "text")
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    assert (model.train_tokens, model.vocabulary) == (
        sum(unigram_counts),
        len(unigram_counts),
    ) and model.n_shards > 10
    smoothed_total = sum(unigram_counts) + (len(unigram_counts) + 1) / 2

    def compute_probability(ngrams: list[tuple]) -> float:
        probability = (log2_bucket_midpoint(counts[ngrams[0]]) + 0.5) / smoothed_total
        for ngram in ngrams[1:]:
            context_count = log2_bucket_midpoint(counts[ngram[:-1]])
            estimated_successors = 8 * max(context_count, 1) ** 0.75
            probability = (
                log2_bucket_midpoint(counts[ngram]) + estimated_successors * probability
            ) / (context_count + estimated_successors)
        return probability

    scored_df = score_texts(docs_df, model, max_broadcast_bytes=max_broadcast_bytes)
    assert ("Exchange" in get_query_plan(scored_df)) == (max_broadcast_bytes == 0)
    for row in collect_and_verify_rows(scored_df, docs_df, *ADDED_COLUMNS):
        ngrams_per_token = extract_ngrams(row["text"], order)
        token_counts = [counts[ngrams[0]] for ngrams in ngrams_per_token]
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams_per_token),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )
        assert row["score"] == pytest.approx(
            sum(math.log10(compute_probability(ngrams)) for ngrams in ngrams_per_token)
        )


def test_word_order_affects_score_but_not_unigram_baseline(spark):
    model = fit_language_model(
        documents(spark, ["the link is up", "the link is down"] * 20)
    )
    ordered_row, reversed_row = collect_rows(
        score_texts(documents(spark, ["The link is up", "up is link the"]), model)
    )
    assert ordered_row["base_score"] == pytest.approx(
        4 * math.log10(40.5 / 203.5) + math.log10(20.5 / 203.5)
    )
    assert reversed_row["base_score"] == pytest.approx(ordered_row["base_score"])
    assert ordered_row["score"] > ordered_row["base_score"] > reversed_row["score"]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**30, 0], ids=["broadcast", "shuffled"]
)
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, max_broadcast_bytes):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert (
        collect_rows(
            score_texts(empty_df, model, max_broadcast_bytes=max_broadcast_bytes)
        )
        == []
    )
    (row,) = collect_rows(
        score_texts(
            documents(spark, ["a b"]), model, max_broadcast_bytes=max_broadcast_bytes
        )
    )
    assert [row[name] for name in ADDED_COLUMNS] == [3, 0, 0, 0]
