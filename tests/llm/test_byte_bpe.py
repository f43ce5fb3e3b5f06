import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from linkmeter.llm import byte_bpe
from linkmeter.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_verify_rows,
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
)
from tests.support.tables import collect_column, collect_rows

SINGLE_BYTE_VOCAB = {bytes([value]): value for value in range(256)}


@pytest.mark.parametrize(
    ("name", "max_broadcast_bytes"),
    [("byte_bpe_50k", 2**26), ("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 3000)],
    ids=["all_repeated_words_broadcast", "none_broadcast", "some_broadcast"],
)
def test_token_ids_match_tiktoken_and_round_trip(
    spread_spark, tokenizer_dir, name, max_broadcast_bytes
):
    ranks = byte_bpe.read_ranks(
        spread_spark, vocabulary_path(f"{name}.tiktoken", tokenizer_dir)
    )
    reference_tokenizer = tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(0)
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[1:])))
    random_texts = ["".join(rng.choices(alphabet, k=500)) for _ in range(20)]
    concatenated_tokens = b"".join(rng.choices(list(ranks), k=5000)).decode(
        errors="replace"
    )
    docs_df = make_edge_case_documents(
        spread_spark,
        generate_text(0, 300),
        generate_text(1, 10_000),
        "a" * 200_001,
        "ab" * 777,
        concatenated_tokens,
        *random_texts,
    )

    encoded_df = byte_bpe.encode(
        docs_df, ranks, max_broadcast_bytes=max_broadcast_bytes
    )
    assert "Exchange" not in get_query_plan(encoded_df)
    decoded_df = encoded_df.withColumn("decoded", byte_bpe.decode("token_ids", ranks))
    for row in collect_and_verify_rows(decoded_df, docs_df, "token_ids", "decoded"):
        assert row["token_ids"] == reference_tokenizer.encode_ordinary(
            row["text"] or ""
        )
        assert row["decoded"] == (row["text"] or "").encode()


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    ranks = SINGLE_BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 99_999}
    words_df = documents(spark, ["abc", "abd", "aaa", "aaaab", "z", ""])
    ids = collect_column(
        words_df.select(byte_bpe.word_ids(F.col("text"), ranks).alias("ids")), "ids"
    )
    assert ids == [[99_999], [257, 100], [258, 97], [258, 97, 257], [122], []]


def test_decoding_keeps_partial_characters_and_replaces_unknown_ids(spark):
    token_ids_df = spark.createDataFrame(
        [([0xC3],), ([97, 999, None, -1],), ([],), (None,)], "ids array<int>"
    )
    decoded = collect_column(
        token_ids_df.select(byte_bpe.decode("ids", SINGLE_BYTE_VOCAB).alias("bytes")),
        "bytes",
    )
    assert decoded == [b"\xc3", "a\ufffd\ufffd\ufffd".encode(), b"", None]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(byte_bpe.encode(documents(spark, []), SINGLE_BYTE_VOCAB)) == []


def test_rank_file_must_cover_every_byte(spark, tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        byte_bpe.read_ranks(spark, str(tmp_path / "short.tiktoken"))
