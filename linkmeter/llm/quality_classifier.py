"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate a Gaussian kernel, which makes
the fit linear. Each partition accumulates the normal equations for its rows, so training uses all
labelled rows while only a fixed-size matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.llm.batches import (
    to_list_array,
    apply_text_udf,
    configure_arrow_batch_size,
)
from linkmeter.llm.frames import sanitize_text
from linkmeter.llm.text_counts import count_texts
from linkmeter.scratch import materialize

# Counts used as ratio features, mapped to their denominators.
_RATIO_DENOMINATORS = {
    "n_symbols": "word_chars",
    "n_capitals": "word_chars",
    "n_digits": "word_chars",
    "n_punctuation": "word_chars",
    "n_exclamations": "word_chars",
    "n_repeat_words": "n_words",
    "n_distinct_words": "n_words",
    "n_top_word": "n_words",
    "n_short_words": "n_words",
    "n_lines": "n_words",
    "n_dup_lines": "n_lines",
}
_N_STATISTICS = len(_RATIO_DENOMINATORS) + 2
# Prevents a statistic with low training variance from turning a small difference into a large distance.
_MIN_STDDEV = 0.05
_CALIBRATION_BINS = 500
_BATCH_ROWS = 2048


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    """Compute variance-stabilized statistics: log word count, log mean word length and square roots of ratios."""
    counts = count_texts(texts)

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    log_lengths = np.log1p([counts["n_words"], ratio("word_chars", "n_words")])
    return _matrix_to_list_array(
        np.vstack(
            [
                log_lengths,
                np.sqrt(
                    [ratio(num, denom) for num, denom in _RATIO_DENOMINATORS.items()]
                ),
            ]
        ).T
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, n_features: int, seed: int) -> FourierMap:
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(length_scales), n_features // 2)
        )
        return cls(normal_samples / length_scales[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def apply(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and feature matrix for each batch of rows."""
        points = (
            statistics.flatten()
            .to_numpy()
            .reshape(len(statistics), len(self.frequencies))
        )
        for start in range(0, len(points), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            angles = points[rows] @ self.frequencies
            features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
                angles.shape[1]
            )
            yield rows, np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over the features, and the monotonic calibration curve from ridge score to probability."""

    features: FourierMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def _normal_equations(examples: DataFrame, features: FourierMap) -> np.ndarray:
    """Compute ``Z'Z`` with ``Z'y`` as the last column. Matrix rows are reduced independently, in parallel."""
    size = features.size
    schema = "row long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            for rows, values in features.apply(batch["statistics"]):
                sums += values.T @ np.column_stack(
                    [values, batch["label"].to_numpy()[rows]]
                )
        if sums.any():
            yield pa.record_batch(
                {"row": np.arange(size), "sums": _matrix_to_list_array(sums)}
            )

    def sum_row(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            batch["sums"].flatten().to_numpy().reshape(-1, size + 1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "sums": [sums]})

    equations = np.zeros((size, size + 1))
    for row, sums in (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(sum_row, schema)
        .collect()
    ):
        equations[row] = sums
    return equations


def fit_isotonic(
    scores: Sequence[float], positive_rates: Sequence[float], counts: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on bins sorted by score. Return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for score, positive_rate, count in zip(scores, positive_rates, counts):
        pool = np.array([score * count, positive_rate * count, count])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positive_counts, sizes = np.transpose(pools)
    return score_sums / sizes, positive_counts / sizes


def fit_quality_classifier(
    labelled: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    n_features: int = 512,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on all labelled rows, including duplicates. Label 1 means good quality.

    ``bandwidth`` is the kernel width in standard deviations of the statistics. Calibration uses each row's
    leave-one-out score, which has a closed form for ridge regression, so no holdout set is needed.
    With a single class the model always predicts that class, and with no labels it always predicts good.
    """
    configure_arrow_batch_size(labelled.sparkSession)
    label = (F.col(label_col).cast("int") == 1).cast("double")
    statistics = apply_text_udf(
        _compute_text_statistics, "array<double>", sanitize_text(text_col)
    )
    examples = materialize(
        labelled.filter(label.isNotNull()).select(
            statistics.alias("statistics"), label.alias("label")
        )
    )
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(_N_STATISTICS))
    ).first()
    length_scales = bandwidth * np.array(
        [max(stddev or 0, _MIN_STDDEV) for stddev in stddevs]
    )
    features = FourierMap.draw(length_scales, n_features, seed)

    equations = _normal_equations(examples, features)
    # Avoid LU decomposition: multithreaded LU in OpenBLAS 0.3.30 deadlocks after a fork, such as launching the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in features.apply(batch["statistics"]):
                labels = batch["label"].to_numpy()[rows]
                leverage = np.einsum("ij,ij->i", values @ inverse, values)
                yield pa.record_batch(
                    {
                        "raw": (values @ weights - leverage * labels) / (1 - leverage),
                        "label": labels,
                    }
                )

    bin_index = F.floor(
        F.least(F.greatest("raw", F.lit(0.0)), F.lit(1.0)) * _CALIBRATION_BINS
    )
    bins = examples.mapInArrow(score_leave_one_out, "raw double, label double").groupBy(
        bin_index.alias("bin")
    )
    bins = sorted(
        bins.agg(F.avg("raw"), F.avg("label"), F.count("*")).drop("bin").collect()
    )
    return QualityModel(
        features, weights, *fit_isotonic(*zip(*bins or [(0.0, 1.0, 1)]))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is good. Text without words scores 0. Requires no shuffle."""

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = _compute_text_statistics(texts)
        raw_scores = np.concatenate(
            [values @ model.weights for _, values in model.features.apply(statistics)]
        )
        has_words = pc.list_element(statistics, 0).to_numpy() > 0
        return pa.array(
            np.interp(raw_scores, model.raw_scores, model.probabilities).clip(0, 1)
            * has_words
        )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "score", apply_text_udf(score_batch, "double", sanitize_text(text_col))
    )
