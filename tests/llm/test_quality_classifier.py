import numpy as np
import pyarrow as pa
import pytest

from linkmeter.llm.quality_classifier import (
    FourierMap,
    fit_quality_classifier,
    fit_isotonic,
    score_quality,
)
from tests.llm.corpus import (
    collect_and_verify_rows,
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    split_words,
)
from tests.support.tables import collect_column, collect_rows


def example(seed: int) -> tuple[str, int]:
    """Return a synthetic text and its quality label. Negative examples are deliberately corrupted."""
    text = generate_text(seed, 30 + seed * 13 % 400)
    words = text.split()
    corrupted_texts = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:3] * 50),
        " | ".join(words),
    ]
    return (corrupted_texts[seed // 3 % 4], 0) if seed % 3 == 0 else (text, 1)


def make_labelled_documents(spark, seeds):
    texts, labels = zip(*map(example, seeds))
    return documents(
        spark,
        [*texts, None, "unlabelled"],
        quality=pa.array([*labels, 0, None], pa.int32()),
    )


@pytest.fixture(scope="module")
def model(spread_spark):
    return fit_quality_classifier(make_labelled_documents(spread_spark, range(300)))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 4.0])
    ((_, features),) = FourierMap.draw(scales, 20_000, seed=1).apply(
        pa.array(list(points))
    )
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features[:, :-1] @ features[:, :-1].T, kernel, atol=0.04)


def test_isotonic_regression_pools_non_monotonic_bins():
    scores, probabilities = fit_isotonic(
        [0, 1, 2, 3, 4], [0.1, 0.5, 0.8, 0.1, 0.9], [1, 1, 1, 2, 5]
    )
    assert (list(scores), list(probabilities)) == (
        pytest.approx([0, 2.25, 4]),
        pytest.approx([0.1, 0.375, 0.9]),
    )


def test_held_out_accuracy_meets_threshold(spark, model):
    scored_rows = collect_rows(
        score_quality(
            make_labelled_documents(spark, range(1000, 1200)).dropna(subset="quality"),
            model,
        )
    )
    assert (
        np.mean([(row["score"] >= 0.7) == row["quality"] for row in scored_rows])
        >= 0.98
    )


def test_multi_partition_fit_matches_single_partition_fit(spark, model):
    single_partition_model = fit_quality_classifier(
        make_labelled_documents(spark, range(300)).coalesce(1)
    )
    np.testing.assert_allclose(single_partition_model.weights, model.weights, atol=1e-8)
    assert (np.diff(model.raw_scores) > 0).all() and (
        np.diff(model.probabilities) >= 0
    ).all()


def test_scores_edge_case_and_long_texts_without_shuffle(spark, model):
    docs_df = make_edge_case_documents(
        spark, generate_text(1, 100), generate_text(2, 400_000)
    )
    scored_df = score_quality(docs_df, model)
    assert "Exchange" not in get_query_plan(scored_df)
    for row in collect_and_verify_rows(scored_df, docs_df, "score"):
        assert 0 <= row["score"] <= bool(split_words(row["text"]))
    assert collect_rows(score_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([1], 1), ([0, 0], 0)], ids=["none", "good", "bad"]
)
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, labels, score):
    model = fit_quality_classifier(
        documents(
            spark, ["same text"] * len(labels), quality=pa.array(labels, pa.int32())
        )
    )
    assert (
        collect_column(
            score_quality(documents(spark, [generate_text(0, 50), "###"]), model),
            "score",
        )
        == [score] * 2
    )
