"""Tests for toxicity scoring. All insults and messages are synthetic test data."""

import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmeter.llm.levenshtein import LexiconAutomaton
from linkmeter.llm.queries import toxicity_scores
from linkmeter.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_and_verify_rows,
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
)
from tests.support.tables import collect_column, collect_rows

INSULTS = ["idiot", "moron", "trash"]
TERMS = st.text("abé😀", min_size=1, max_size=10)
WORDS = st.text("abé😀z", max_size=11)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=150)
@given(st.lists(TERMS, max_size=6), st.lists(WORDS, max_size=40), st.integers(0, 2))
def test_automaton_matches_brute_force_search(terms, words, max_edits):
    words += [term[1:] + "z" for term in terms] + [
        term[:2] + term[3:] for term in terms
    ]
    term_indices, edits = LexiconAutomaton(terms, max_edits).match(
        pa.array(words, pa.string())
    )
    for word, *result in zip(words, edits, term_indices):
        distances = [
            (edit_distance(word, term), term_index)
            for term_index, term in enumerate(terms)
        ]
        candidates = [
            pair
            for pair in distances
            if pair[0] <= min(max_edits, len(terms[pair[1]]) // 4)
        ]
        assert tuple(result) == min(candidates, default=(-1, -1))


def generate_text_with_words(seed: int, *extra_words: str) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 60).split(" ")
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spread_spark):
    toxic = [
        generate_text_with_words(
            seed, *random.Random(seed).sample(INSULTS, 1 + seed % 2)
        )
        for seed in range(50)
    ]
    toxic += [generate_text_with_words(99, "idiot", "pumpkin")] * 30
    clean = [
        generate_text_with_words(seed, *["crash"] * (seed % 20 == 0))
        for seed in range(100, 500)
    ]
    labels = pa.array([1] * len(toxic) + [0] * (len(clean) + 1) + [None], pa.int32())
    return fit_toxicity(
        documents(
            spread_spark, [*toxic, *clean, None, "unlabelled idiot"], toxic=labels
        )
    )


def test_learned_lexicon_is_not_biased_by_duplicates(model):
    assert sorted(model.terms) == INSULTS and model.harmless == ["crash"]


def test_detects_misspelled_abuse_without_flagging_quotations(spark, model):
    abusive = [
        "You are an IDIOT!",
        "you idi0t",
        "shut up, mor*n, you tr4sh",
        'The "plan" is trash and "done", you moron',
    ]
    clean = [
        'She said "you are an idiot" and left.',
        "The word “moron” is rude.",
        "Did you see the crash?",
        "Hello.",
    ]
    scores = {
        row["text"]: row
        for row in collect_rows(
            score_toxicity(documents(spark, abusive + clean), model)
        )
    }
    assert (
        min(scores[text]["score"] for text in abusive)
        > 0.7
        > 0.3
        > max(scores[text]["score"] for text in clean)
    )
    (match,) = scores["you idi0t"]["matches"]
    assert [match[name] for name in ("position", "spelling", "term", "edits")] == [
        1,
        "idi0t",
        "idiot",
        1,
    ]


def test_context_does_not_leak_across_documents(spark, model):
    texts = ['you said "hello', "idiot", 'there" you', "idiot"]
    evidence = collect_column(
        score_toxicity(documents(spark, texts).coalesce(1), model), "evidence"
    )
    assert evidence[1] == evidence[3] == model.weights[model.terms.index("idiot")]


def test_scores_edge_case_and_long_texts_without_truncation_or_shuffle(spark, model):
    docs = make_edge_case_documents(spark, "fine", generate_text(1, 400_000) + " idiot")
    scored_df = score_toxicity(docs, model)
    assert "Exchange" not in get_query_plan(scored_df)
    for row in collect_and_verify_rows(
        scored_df, docs, "score", "n_words", "evidence", "matches"
    ):
        assert 0 <= row["score"] <= 1 and (row["score"] == 0) == (
            not (row["text"] or "").strip()
        )
        assert [match["position"] for match in row["matches"]] == [400_000] * (
            row["n_words"] > 400_000
        )


def test_uses_only_known_terms_without_labels(spark):
    empty_df = documents(spark, [], toxic=pa.array([], pa.int32()))
    model = fit_toxicity(empty_df, known_terms=["Idiot"])
    known_term_score, unknown_term_score = collect_column(
        score_toxicity(documents(spark, ["what an idiiot", "what a moron"]), model),
        "score",
    )
    assert known_term_score > 0.7 > unknown_term_score
    assert collect_rows(score_toxicity(empty_df, fit_toxicity(empty_df))) == []


def test_large_lexicon_retains_all_terms_and_harmless_spellings(spark):
    terms = [*map("".join, itertools.product("abcdefghijklmnopqr", repeat=3)), "idiot"]
    spellings = [
        "idiot"[:i] + chr(0x4E00 + n) + "idiot"[i + 1 :]
        for i in range(5)
        for n in range(20_001)
    ]
    toxic = [
        " ".join(random.Random(seed).sample(terms, len(terms))) for seed in range(10)
    ]
    model = fit_toxicity(
        documents(spark, [*toxic, " ".join(spellings)], toxic=pa.array([1] * 10 + [0]))
    )
    assert (len(model.terms), len(model.harmless)) == (5833, 100_005)
    assert set(model.terms) == set(terms) and set(model.harmless) == set(spellings)


def test_learns_rare_terms_by_stem_excluding_single_document_and_clean_stems(spark):
    suffixes = ["ado", "ette", "ismo", "ung", "ible", "esque"]
    toxic = [
        generate_text_with_words(seed, f"grobn{suffix}", f"plant{suffix}")
        for seed, suffix in enumerate(suffixes)
    ]
    toxic += [generate_text_with_words(9, *(f"melon{suffix}" for suffix in suffixes))]
    clean = [generate_text_with_words(seed, "plants") for seed in range(100, 200)]
    model = fit_toxicity(
        documents(
            spark, toxic + clean, toxic=pa.array([1] * len(toxic) + [0] * len(clean))
        )
    )
    assert sorted(model.terms) == sorted(f"grobn{suffix}" for suffix in suffixes)


def test_job_detects_common_insults_absent_from_labelled_data(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": ["you moron", "hello"]}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table({"doc_id": [2], "toxic": [0]}), tmp_path / "labels.parquet")
    assert collect_column(
        toxicity_scores(spark, str(tmp_path)).orderBy("doc_id"), "predicted"
    ) == [1, 0]
