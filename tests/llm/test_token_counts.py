import random

import pytest
import sentencepiece
import tokenizers

from linkmeter.llm.token_counts import count_tokens
from linkmeter.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_verify_rows,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support.tables import collect_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def load_reference_token_counter(path: str):
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(processor.encode(text))


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_unchunked_reference(spread_spark, name):
    rng = random.Random(0)
    fragments = [text[:70] for text in EDGE_CASE_TEXTS[1:]]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(25)]
    docs = make_edge_case_documents(
        spread_spark,
        generate_text(0, 20_000),
        "😀é𐍈" * 300,
        "x" + " " * 1500 + "y",
        *random_texts,
    )
    counts_df = count_tokens(
        docs, vocabulary_path(name), chunk_bytes=101, overlap_bytes=37
    )
    reference_counter = load_reference_token_counter(vocabulary_path(name))
    for row in collect_and_verify_rows(
        counts_df, docs, "n_bytes", "n_tokens", "n_chunks"
    ):
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (
            len(text.encode()),
            reference_counter(text),
        )


def test_overlap_increases_only_for_text_with_chunk_boundary_mismatch(spark):
    base_text = generate_text(0, 2000)
    long_run_text = base_text[:5000] + "-" * 150 + base_text[5000:]
    path = vocabulary_path(SENTENCEPIECE_MODEL)
    rows = collect_rows(
        count_tokens(
            documents(spark, [base_text, long_run_text]),
            path,
            chunk_bytes=101,
            overlap_bytes=37,
        )
    )
    chunk_sizes = {row["text"]: row["n_bytes"] / row["n_chunks"] for row in rows}
    assert chunk_sizes == pytest.approx(
        {base_text: 101, long_run_text: 2 * 8 * 37}, rel=0.06
    )
    assert all(
        row["n_tokens"] == load_reference_token_counter(path)(row["text"])
        for row in rows
    )


def test_empty_input_with_tokenizer_url(spark):
    assert (
        collect_rows(
            count_tokens(
                documents(spark, []), f"file://{vocabulary_path(SENTENCEPIECE_MODEL)}"
            )
        )
        == []
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The synthetic text deliberately contains invalid UTF-8.
    (row,) = collect_rows(
        count_tokens(
            spark.sql("select 1 as doc_id, string(x'61ff62') as text"),
            vocabulary_path(SENTENCEPIECE_MODEL),
        ).drop("text")
    )
    assert row["n_tokens"] == load_reference_token_counter(
        vocabulary_path(SENTENCEPIECE_MODEL)
    )("a\ufffdb")
