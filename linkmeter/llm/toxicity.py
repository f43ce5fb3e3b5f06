"""Toxicity scoring with a lexicon learned from labelled data, fuzzy matching and context weighting.

Each match is weighted by its term's reliability. The weight is reduced if the term is misspelled, quoted
or reported, and increased if it addresses the reader. A logistic model maps the total weight to a score.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.llm.batches import (
    EncodedWords,
    sizes_to_offsets,
    to_list_array,
    apply_text_udf,
    configure_arrow_batch_size,
    to_struct_array,
    dictionary_encode_words,
)
from linkmeter.llm.frames import sanitize_text, with_struct_fields
from linkmeter.llm.levenshtein import LexiconAutomaton
from linkmeter.scratch import materialize

# Common insults in English, German, Spanish and French, to seed the lexicon when labels are scarce.
GENERAL_TERMS = tuple(
    """asshole bastard bitch cretin dumbass idiot imbecile jackass loser moron scum scumbag stupid
    abschaum arschloch dummkopf trottel vollidiot
    cabrón estúpido gilipollas idiota imbécil pendejo
    abruti connard connasse crétin imbécile salaud""".split()
)

_SEPARATORS = r"[-,.:;?/()\[\]]"
_QUOTES = "\"'`«»‘’‚“”„"
_TRIM_CHARS = string.punctuation + _QUOTES + "¡¿…"
# Cue words indicating that a term is mentioned or reported rather than used, or is addressed to the reader.
_REPORTING_WORDS = (
    "called",
    "means",
    "quote",
    "quoted",
    "reported",
    "said",
    "says",
    "slur",
    "term",
    "word",
    "wrote",
)
_SECOND_PERSON_WORDS = ("you", "you're", "your", "yourself")
_QUOTED_FACTOR = 0.2
_REPORTED_FACTOR = 0.4
_ADDRESSED_FACTOR = 1.5
_MISSPELLED_FACTOR = 0.8
_CUE_REACH, _QUOTE_REACH = 4, 24
_STEM_LENGTHS = range(5, 9)

_MATCHES_SCHEMA = "array<struct<position int, spelling string, term string, edits int, weight double>>"
# Prior logistic coefficients for the intercept, log(1 + evidence) and log(words / typical words).
_PRIOR_COEFFICIENTS = (-3.0, 8.0, 0.0)
_TYPICAL_WORDS = 200
_CURVE_RIDGE, _NEWTON_STEPS = 0.5, 50


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their exact and fuzzy match weights, and an allowlist of harmless spelling variants."""

    terms: Sequence[str]
    weights: Sequence[float]
    misspelled_weights: Sequence[float]
    harmless: Sequence[str] = ()
    curve: Sequence[float] = _PRIOR_COEFFICIENTS
    max_edits: int = 1


def _tokenize(texts: pa.Array) -> tuple[EncodedWords, pa.Array]:
    """Return the encoded raw words and their vocabulary, lowercased and trimmed of surrounding punctuation."""
    words = dictionary_encode_words(pc.replace_substring_regex(texts, _SEPARATORS, " "))
    return words, pc.utf8_lower(pc.utf8_trim(words.distinct, _TRIM_CHARS))


def _normalised_words(texts: pa.Array) -> pa.Array:
    words, vocab = _tokenize(texts)
    return to_list_array(vocab.take(words.codes), sizes_to_offsets(words.sizes))


def _context_factors(
    words: EncodedWords, vocab: pa.Array, positions: np.ndarray
) -> np.ndarray:
    """Return a weight multiplier for each match position, based on nearby words in the same text."""
    offsets = sizes_to_offsets(words.sizes)
    text_start = offsets[words.owners[positions]]
    text_end = offsets[words.owners[positions] + 1] - 1

    def find_nearest_cues(
        is_cue: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the previous and next cue positions for each match, and whether the match is itself a cue."""
        mask = is_cue.to_numpy(zero_copy_only=False)[words.codes]
        cues = np.concatenate([[-1], np.flatnonzero(mask), [len(mask)]])
        return (
            cues[np.searchsorted(cues, positions) - 1],
            cues[np.searchsorted(cues, positions, "right")],
            mask[positions],
        )

    def has_nearby_cue(cue_words: Sequence[str]) -> np.ndarray:
        before, after, _ = find_nearest_cues(pc.is_in(vocab, pa.array(cue_words)))
        return (before >= np.maximum(text_start, positions - _CUE_REACH)) | (
            after <= np.minimum(text_end, positions + _CUE_REACH)
        )

    prev_open, _, opens_quote = find_nearest_cues(
        pc.match_substring_regex(words.distinct, f"^[{_QUOTES}].")
    )
    prev_close, next_close, closes_quote = find_nearest_cues(
        pc.match_substring_regex(words.distinct, f"[{_QUOTES}]!*$")
    )
    prev_open = np.where(opens_quote, positions, prev_open)
    next_close = np.where(closes_quote, positions, next_close)
    has_open_quote = (prev_open >= np.maximum(text_start, positions - _QUOTE_REACH)) & (
        prev_close < prev_open
    )
    is_quoted = has_open_quote & (
        next_close <= np.minimum(text_end, positions + _QUOTE_REACH)
    )
    factors = np.where(
        is_quoted,
        _QUOTED_FACTOR,
        np.where(has_nearby_cue(_SECOND_PERSON_WORDS), _ADDRESSED_FACTOR, 1),
    )
    return factors * np.where(has_nearby_cue(_REPORTING_WORDS), _REPORTED_FACTOR, 1)


def _match_lexicon(model: ToxicityModel, text: Column) -> Column:
    """Return a struct of ``n_words``, the lexicon ``matches`` and their total weight, ``evidence``."""
    automaton = LexiconAutomaton(model.terms, model.max_edits)
    terms = pa.array(model.terms, pa.string())
    allowlist = pa.array(model.harmless, pa.string())
    weights = np.array([model.weights, model.misspelled_weights], float)

    def find_matches(texts: pa.Array) -> pa.Array:
        words, vocab = _tokenize(texts)
        term_ids, edits = automaton.match(vocab)
        matched = np.flatnonzero(term_ids >= 0)
        term_ids[
            matched[
                pc.is_in(vocab.take(matched), allowlist).to_numpy(zero_copy_only=False)
            ]
        ] = -1
        positions = np.flatnonzero(term_ids[words.codes] >= 0)
        codes = words.codes[positions]
        text_ids = words.owners[positions]
        match_weights = weights[
            np.minimum(edits[codes], 1), term_ids[codes]
        ] * _context_factors(words, vocab, positions)
        matches = to_struct_array(
            position=(positions - sizes_to_offsets(words.sizes)[text_ids]).astype(
                np.int32
            ),
            spelling=vocab.take(codes),
            term=terms.take(term_ids[codes]),
            edits=edits[codes],
            weight=match_weights,
        )
        return to_struct_array(
            n_words=words.sizes,
            evidence=np.bincount(text_ids, match_weights, len(texts)).astype(float),
            matches=to_list_array(
                matches, sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
            ),
        )

    return apply_text_udf(
        find_matches, f"n_words long, evidence double, matches {_MATCHES_SCHEMA}", text
    )


def _learn_toxic_terms(
    examples: DataFrame, min_llr: float, min_odds_ratio: float
) -> dict[str, float]:
    """Return the words significantly overrepresented in toxic texts, each with its smoothed toxic rate.

    A word's toxic document frequency is capped at its number of distinct neighbour pairs in toxic texts.
    Otherwise every rare word in a heavily duplicated toxic text would become a term. Words too rare to be
    significant alone are pooled by stem (shared prefix), if that stem occurs in multiple distinct toxic texts.
    """
    words = apply_text_udf(
        _normalised_words, "array<string>", F.col("text"), bulky=True
    )
    texts = examples.select(
        "toxic", F.xxhash64("text").alias("digest"), words.alias("words")
    )
    doc_frequencies = materialize(
        texts.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    total_toxic, total_clean = doc_frequencies.agg(
        F.sum("toxic"), F.sum("clean")
    ).first()
    if not total_toxic or not total_clean:
        return {}
    neighbours = F.xxhash64(
        F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1)
    )
    context_counts = (
        texts.filter("toxic")
        .select("digest", "words", F.posexplode_outer("words").alias("at", "word"))
        .groupBy("word")
        .agg(
            F.count_distinct(neighbours).alias("variety"),
            F.min("digest").alias("low"),
            F.max("digest").alias("high"),
        )
    )
    counts = materialize(
        doc_frequencies.join(context_counts, "word", "left").withColumn(
            "toxic", F.least("toxic", "variety")
        )
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / ((toxic + clean) * expected_rate))
        ).otherwise(0)
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    meets_odds_ratio = (toxic + 0.5) / (clean + 0.5) * (
        total_clean / total_toxic
    ) >= min_odds_ratio
    is_significant = (log_likelihood_ratio >= min_llr) & meets_odds_ratio

    stems = F.array_distinct(
        F.array(*(F.substring("word", 1, length) for length in _STEM_LENGTHS))
    )
    stemmed = counts.filter(F.length("word") >= min(_STEM_LENGTHS)).withColumn(
        "stem", F.explode(stems)
    )
    stem_counts = stemmed.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"),
        F.sum(clean).alias("clean"),
        (F.min("low") < F.max("high")).alias("several_texts"),
    )
    significant_stems = stem_counts.filter(
        is_significant & F.col("several_texts")
    ).select("stem")
    stem_terms = (
        stemmed.filter((toxic > 0) & meets_odds_ratio)
        .join(significant_stems, "stem", "left_semi")
        .drop("stem")
    )
    terms = counts.filter(is_significant).unionByName(stem_terms).distinct()
    ranked = sorted(
        terms.select(
            -log_likelihood_ratio, "word", toxic / (toxic + clean + 1)
        ).collect()
    )
    return {word: weight for _, word, weight in ranked}


def _fit_spelling_variants(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Allowlist spelling variants found mostly in clean texts, and downweight other fuzzy matches of their terms."""
    fuzzy_matches = examples.select(
        "toxic", F.inline(_match_lexicon(model, F.col("text"))["matches"])
    ).filter("edits > 0")
    is_harmless = F.avg(F.col("toxic").cast("int")) <= 0.5
    spellings = materialize(
        fuzzy_matches.groupBy("term", "spelling").agg(is_harmless.alias("harmless"))
    )
    precision = dict(
        spellings.groupBy("term")
        .agg(1 - F.count_if("harmless") / (F.count("*") + 1))
        .collect()
    )
    allowlist = spellings.filter("harmless").select("spelling")
    return replace(
        model,
        misspelled_weights=[
            weight * precision.get(term, 1)
            for term, weight in zip(model.terms, model.misspelled_weights)
        ],
        harmless=sorted(spelling for (spelling,) in allowlist.collect()),
    )


def _calibration_features() -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p("evidence"),
        F.log((F.col("n_words") + 1) / _TYPICAL_WORDS),
    ]


def _fit_calibration(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on all examples, binned by their rounded log-scale features."""
    features = F.array(*(F.round(value, 1) for value in _calibration_features())).alias(
        "inputs"
    )
    bins = with_struct_fields(examples, _match_lexicon(model, F.col("text"))).groupBy(
        features
    )
    bins = sorted(bins.agg(F.count_if("toxic"), F.count("*")).collect())
    if not bins:
        return model
    features, toxic, total = (np.array(values, float) for values in zip(*bins))
    coefs = np.zeros(len(_PRIOR_COEFFICIENTS))
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (total * predicted - toxic) + _CURVE_RIDGE * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * total * predicted * (1 - predicted)
        ) @ features + _CURVE_RIDGE * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return replace(model, curve=coefs.tolist())


def fit_toxicity(
    labelled_docs: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    known_terms: Sequence[str] = (),
    max_edits: int = 1,
    min_llr: float = 8.0,
    min_odds_ratio: float = 10.0,
) -> ToxicityModel:
    """Fit the lexicon and calibration on all labelled rows, where 1 means toxic. Rows are not deduplicated.

    A word becomes a term if its log-likelihood ratio, or that of its stem, is at least ``min_llr``
    and its odds of appearing in a toxic text are at least ``min_odds_ratio`` times the baseline.
    ``known_terms`` are added with full weight. The model sent to tasks contains every term and
    every allowlisted spelling. No terms are learned unless both classes are present.
    """
    configure_arrow_batch_size(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        sanitize_text(text_col).alias("text"),
        (F.col(label_col).cast("int") == 1).alias("toxic"),
    )
    examples = materialize(examples.dropna())
    lexicon = _learn_toxic_terms(examples, min_llr, min_odds_ratio)
    lexicon |= {term.lower(): 1.0 for term in known_terms}
    weights = list(lexicon.values())
    model = ToxicityModel(
        list(lexicon),
        weights,
        [_MISSPELLED_FACTOR * w for w in weights],
        max_edits=max_edits,
    )
    return _fit_calibration(_fit_spelling_variants(model, examples), examples)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, along with ``n_words``, ``evidence`` and ``matches``.

    Each match contains the word's zero-based position, spelling, lexicon term, edit distance and
    weight. A text without words scores 0. No shuffle is required.
    """
    configure_arrow_batch_size(docs.sparkSession)
    log_odds = sum(
        coef * feature for coef, feature in zip(model.curve, _calibration_features())
    )
    score = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
    return with_struct_fields(
        docs, _match_lexicon(model, sanitize_text(text_col))
    ).withColumn("score", score)
