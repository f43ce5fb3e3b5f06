"""Rule-based URL classification, with a fallback model trained on the URLs that match a rule.

Two character-level models are fitted, one on allowed and one on blocked addresses. Each is a
variable-order Markov model: a context is used only if it meets a minimum count, and is interpolated
with shorter contexts by Witten-Bell smoothing. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.llm.frames import ascii_lower, row_key, sanitize_text, join_results
from linkmeter.operators.skew import join_lookup
from linkmeter.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# The alphabet is printable ASCII, one placeholder for all other characters, and start and end markers.
_START, _END, _OTHER = "\x02", "\x03", "\x1a"
_ALPHABET_SIZE = 97
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Next-symbol counts per context and class, and a linear calibration from score to log-odds of blocking."""

    contexts: DataFrame
    order: int
    slope: float
    intercept: float


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host (from the first ``://`` to ``/``, ``?`` or ``#``) and path (up to ``?`` or ``#``)."""
    pattern = r"://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(
        url, pattern, 2
    )


def _strip_scheme(url: Column) -> Column:
    """Return the model input: the host and everything after it, including the query and fragment."""
    host, _ = host_and_path(url)
    return F.concat(host, F.regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1)).alias(
        "address"
    )


def apply_rules(
    urls: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict`` (null if none match).

    Ties go to the rule listed first. Host and path are empty if the URL is null or
    has no ``://``.
    """
    host, path = host_and_path(sanitize_text(url_col))
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return urls.withColumns({"host": host, "path": path}).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _symbol_ngrams(order: int) -> Column:
    """Explode ``address`` into n-grams, each holding a symbol and the ``order`` symbols before it."""
    padded = F.concat(
        F.lit(_START * order),
        F.regexp_replace("address", "[^ -~]", _OTHER),
        F.lit(_END),
    )
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)
    ).alias("window")


def _with_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per ``context`` of its last ``symbol``, with lengths 0 to ``order``."""
    contexts = [
        F.substring("window", order + 1 - depth, depth) for depth in range(order + 1)
    ]
    return ngrams.withColumns(
        {
            "symbol": F.substring("window", -1, 1),
            "context": F.explode(F.array(*contexts)),
        }
    )


def _count_contexts(
    ngram_counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Aggregate the ``next`` symbol counts and their ``total`` for each context and class."""
    transitions = _with_contexts(ngram_counts, order).groupBy("context", "symbol")
    transitions = transitions.agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )

    def collect_counts(verdict: str) -> Column:
        counts = F.map_from_entries(
            F.collect_list(F.when(F.col(verdict) > 0, F.struct("symbol", verdict)))
        )
        return F.when(
            F.sum(verdict) >= min_context_count,
            F.struct(counts.alias("next"), F.sum(verdict).alias("total")),
        )

    contexts = transitions.groupBy("context").agg(
        *(collect_counts(verdict).alias(verdict) for verdict in VERDICTS)
    )
    return contexts.dropna(how="all", subset=list(VERDICTS))


def _log_probability(verdict: str) -> Column:
    """Compute an n-gram's log probability by Witten-Bell interpolation over its contexts, shortest first."""
    counts = F.col(verdict)
    denominator = counts["total"] + F.size(counts["next"])
    step = F.struct(
        F.length("context").alias("depth"),
        (
            F.coalesce(F.try_element_at(counts["next"], "symbol"), F.lit(0))
            / denominator
        ).alias("own"),
        (F.size(counts["next"]) / denominator).alias("escape"),
    )
    steps = F.sort_array(F.collect_list(F.when(counts.isNotNull(), step)))
    uniform = F.lit(1 / _ALPHABET_SIZE)
    return F.log(
        F.aggregate(steps, uniform, lambda acc, x: x["own"] + x["escape"] * acc)
    )


def _log_ratios(addresses: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Compute the mean per-symbol ``log_ratio`` for ``(key, address)`` rows. Positive values favour blocking.

    URLs share most of their n-grams, so smoothing is computed once per distinct n-gram.
    """
    ngrams = addresses.select("key", _symbol_ngrams(order))
    ngram_contexts = _with_contexts(ngrams.select("window").distinct(), order)
    ratios = (
        join_lookup(ngram_contexts, contexts, ["context"], "window", "left")
        .groupBy("window")
        .agg((_log_probability(BLOCK) - _log_probability(ALLOW)).alias("log_ratio"))
    )
    return (
        join_lookup(ngrams, ratios, ["window"], "key")
        .groupBy("key")
        .agg(F.avg("log_ratio").alias("log_ratio"))
    )


def _calibrate(scores: DataFrame) -> tuple[float, float]:
    """Fit the log-odds slope and intercept, assuming normally distributed class scores with a shared variance."""
    moments = scores.groupBy("verdict").agg(
        F.count("*"), F.avg("log_ratio"), F.var_pop("log_ratio")
    )
    stats = {verdict: values for verdict, *values in moments.collect()}
    (n_allow, mean_allow, var_allow), (n_block, mean_block, var_block) = (
        stats.get(v, (0, 0, 0)) for v in VERDICTS
    )
    if min(n_allow, n_block) < 2 or mean_block <= mean_allow:
        return 1.0, 0.0
    pooled_variance = (n_allow * var_allow + n_block * var_block) / (
        n_allow + n_block - 2
    )
    slope = (mean_block - mean_allow) / max(pooled_variance, _MIN_VARIANCE)
    return slope, math.log(n_block / n_allow) - slope * (mean_allow + mean_block) / 2


def fit_url_model(
    examples: DataFrame,
    order: int = 4,
    min_context_count: int = 3,
    url_col: str = "url",
) -> UrlModel:
    """Fit the allow and block models on all distinct pairs of full address and ``verdict``.

    Calibration scores a 20% holdout set using counts from the remaining addresses. If the holdout has
    fewer than two examples of either class, or the classes are not separated, scores are left uncalibrated.
    """
    addresses = examples.filter(F.col("verdict").isin(*VERDICTS))
    addresses = addresses.select(
        _strip_scheme(sanitize_text(url_col)), "verdict"
    ).distinct()
    addresses = materialize(
        addresses.withColumn("aside", F.xxhash64("address") % _CALIBRATION_FOLDS == 0)
    )
    ngram_counts = materialize(
        addresses.select("verdict", "aside", _symbol_ngrams(order))
        .groupBy("window", "aside")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
    )
    holdout = addresses.filter("aside").select(
        F.struct(F.xxhash64("address"), "verdict").alias("key"), "address"
    )
    scores = _log_ratios(
        holdout,
        _count_contexts(ngram_counts.filter("not aside"), order, min_context_count),
        order,
    )
    slope, intercept = _calibrate(scores.select("key.verdict", "log_ratio"))
    return UrlModel(
        _count_contexts(ngram_counts, order, min_context_count), order, slope, intercept
    )


def filter_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` to every row.

    Rules take precedence. An unmatched URL is blocked if its probability is strictly greater than
    ``block_threshold``. If no ``model`` is given, one is fitted on the URLs that match a rule; if
    none match, all are allowed. A null or unparsable URL is scored as an empty address.
    """
    model = model or fit_url_model(apply_rules(urls, rules, url_col), url_col=url_col)
    key = row_key(id_col, sanitize_text(url_col))
    addresses = urls.select(key.alias("key"), _strip_scheme(sanitize_text(url_col)))
    log_odds = model.slope * F.col("log_ratio") + model.intercept
    scores = _log_ratios(addresses, model.contexts, model.order)
    scores = scores.withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    urls_with_rules = apply_rules(join_results(urls, key, scores), rules, url_col)
    return urls_with_rules.withColumn("verdict", F.coalesce("verdict", model_verdict))
