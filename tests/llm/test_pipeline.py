"""End-to-end tests for the pipeline stages and the jobs that train on the sample corpus's labels."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkmeter.llm import queries
from linkmeter.llm.__main__ import main
from linkmeter.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import collect_rows, read_table_rows


@pytest.fixture
def sample_corpus(sample_data) -> str:
    return f"{sample_data}/sf0.1"


def test_each_stage_processes_full_output_of_previous_stage(
    spread_spark, tokenizer_dir, tmp_path
):
    clean_texts = {
        doc_id: generate_text(doc_id, 100 + doc_id * 7 % 500) for doc_id in range(120)
    } | {120: generate_text(120, 20_000)}
    # These texts are synthetic and deliberately corrupted.
    corrupted_texts = {
        doc_id: "### ".join(generate_text(doc_id, 200).split())
        for doc_id in range(200, 240)
    }
    duplicate_texts = {
        300: clean_texts[5],
        301: clean_texts[70] + " Appended.",
        302: clean_texts[6].replace("\n", " "),
    }
    invalid_texts = dict(enumerate([*EDGE_CASE_TEXTS[:8], *EDGE_CASE_TEXTS[9:]], 400))
    rows = [
        (doc_id, text and text + "\nSubscribe to our newsletter")
        for doc_id, text in (clean_texts | corrupted_texts | duplicate_texts).items()
    ]
    ids, texts = zip(*rows, rows[7], *invalid_texts.items())
    sources = [
        None if doc_id % 10 == 0 else "web" if doc_id % 10 > 1 else "books"
        for doc_id in ids
    ]
    labels = {
        "doc_id": [*clean_texts, *corrupted_texts],
        "quality": [1] * len(clean_texts) + [0] * len(corrupted_texts),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    docs_df = with_conflicting_columns(
        documents(
            spread_spark, texts, ids, sources, n_chars=pa.nulls(len(ids), pa.int64())
        )
    )

    outputs, schema = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spread_spark, docs_df, str(tmp_path)))
        outputs.append(collect_rows(docs_df))
    rule_filtered, classified, deduplicated, mixed, encoded = outputs

    assert {
        row["doc_id"]: row["text"] for row in rule_filtered
    } == clean_texts | corrupted_texts | duplicate_texts
    assert sorted(row["doc_id"] for row in classified) == sorted(
        [*clean_texts, *duplicate_texts, 7]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(clean_texts)
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == row["kept"] == "theirs"
        for row in mixed
    )
    assert sum(len(split_words(row["text"])) for row in mixed) == sum(
        len(split_words(text)) for text in clean_texts.values()
    )
    assert set(
        Counter(row["doc_id"] for row in mixed if row["source"] == "books").values()
    ) == {3}
    assert sorted(row["doc_id"] for row in encoded) == sorted(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, sample_corpus, tokenizer_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_corpus}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("job", "label", "modulus", "remainder", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.9),
        (queries.quality_scores, "quality", 4, 2, 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_recall_meets_threshold(
    spark, sample_corpus, job, label, modulus, remainder, least_recall
):
    scores_by_id = {
        row["doc_id"]: row for row in collect_rows(job(spark, sample_corpus))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % modulus == remainder)
        for doc_id, row in scores_by_id.items()
    )
    held_out = [
        row
        for row in read_table_rows(sample_corpus, "labels")
        if scores_by_id[row["doc_id"]]["held_out"]
    ]
    for label_value in (0, 1):
        is_correct = [
            scores_by_id[row["doc_id"]]["predicted"] == label_value
            for row in held_out
            if row[label] == label_value
        ]
        assert np.mean(is_correct) >= least_recall


def test_job_runs_from_cli(spark, sample_data, tmp_path):
    main(
        [
            "language_model_scores",
            "--source",
            f"{sample_data}/sf0.001",
            "--result",
            f"{tmp_path}/scores.parquet",
        ]
    )
    scores = read_table_rows(str(tmp_path), "scores")
    docs = read_table_rows(f"{sample_data}/sf0.001", "documents")
    train_docs = [doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 5 != 1]
    assert len(scores) == len(docs) and sum(
        not row["held_out"] for row in scores
    ) == len(train_docs)
    assert {row["train_tokens"] for row in scores} == {
        sum(len(split_words(doc["text"])) + 1 for doc in train_docs)
    }
