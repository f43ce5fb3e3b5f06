import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkmeter.llm.mixing import mix_sources, permute_index
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    split_words,
)
from tests.support.tables import assert_same_rows, collect_column, collect_rows

# 8,000 words in total. In code point order with nulls last, the weights 5, 2, 1, 5 map to "B", "a", "é" and null.
# "B" and null are capped at three times their size, and the other two split the remaining 5,702 words 2:1.
SOURCE_SIZES = {"a": 3000, "B": 200, None: 566, "é": 4234}
TARGET_SIZES = {"B": 600, None: 1698, "a": 5702 * 2 / 3, "é": 5702 / 3}


@pytest.fixture(scope="module")
def numbered(spread_spark):
    """Build documents of varying length in which every word is globally unique."""
    texts, sources = [], []
    for source, size in SOURCE_SIZES.items():
        words = [f"{source}-{i}" for i in range(size)]
        while words:
            length = 1 + len(texts) * 37 % 150
            texts.append(" " + " \n".join(words[:length]) + "\t")
            sources.append(source)
            words = words[length:]
    return documents(spread_spark, texts, sources=sources)


@pytest.fixture(scope="module")
def mix(numbered):
    return mix_sources(numbered, (5, 2, 1), block_words=16, shard_blocks=100)


def test_permute_index_is_bijective_and_depends_on_seed(spark):
    indexes_df = spark.sql(
        "select n, seed, explode(sequence(0, n - 1)) as i from values (1, 0), (2, 0), (97, 0), (97, 1) t(n, seed)"
    )
    permuted_rows = collect_rows(
        indexes_df.withColumn(
            "to", permute_index(F.col("i"), F.col("n"), F.col("seed"))
        )
    )
    permutations = {}
    for row in permuted_rows:
        permutations.setdefault((row["n"], row["seed"]), []).append(row["to"])
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert list(range(97)) != permutations[97, 0] != permutations[97, 1]


def test_sampled_word_counts_match_capped_source_targets(mix):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(mix.usage)
    )
    words_per_source = Counter()
    for row in collect_rows(mix.usage):
        assert (row["source_size"], row["target"]) == (
            SOURCE_SIZES[row["source"]],
            pytest.approx(TARGET_SIZES[row["source"]]),
        )
        epochs = row["target"] // row["source_size"]
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        words_per_source[row["source"]] += row["taken"]
    assert words_per_source == {
        source: round(target) for source, target in TARGET_SIZES.items()
    }


def test_blocks_and_documents_match_usage_counts(mix):
    blocks = collect_rows(mix.blocks())
    mixed_rows = collect_rows(mix.documents())
    assert sorted(block["shard"] * 100 + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block["words"] != 16 for block in blocks) <= 3 * len(SOURCE_SIZES)
    block_word_counts = Counter()
    for block in blocks:
        words = [
            word
            for passage in block["passages"]
            for word in split_words(passage["text"])
        ]
        assert len(words) == block["words"] and all(
            word.startswith(f"{block['source']}-") for word in words
        )
        block_word_counts.update(words)
    assert (
        block_word_counts
        == Counter(word for row in mixed_rows for word in split_words(row["text"]))
        and max(block_word_counts.values()) == 3
    )
    words_per_doc = Counter(
        row["doc_id"] for row in mixed_rows for _ in split_words(row["text"])
    )
    assert words_per_doc == +Counter(
        {row["id"]: row["taken"] for row in collect_rows(mix.usage)}
    )

    blocks_per_shard = Counter(
        block["shard"] for block in blocks if block["source"] == "a"
    )
    assert (
        all(30 < blocks_per_shard[shard] < 65 for shard in range(5))
        and len(set(blocks_per_shard.values())) > 2
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(numbered, mix):
    def collect_passages(seed: int) -> list[dict]:
        shuffled_df = numbered.repartition(5).sortWithinPartitions(F.desc("text"))
        return collect_rows(
            mix_sources(
                shuffled_df, (5, 2, 1), block_words=16, shard_blocks=100, seed=seed
            ).passages.drop("row")
        )

    expected = collect_rows(mix.passages.drop("row"))
    assert_same_rows(collect_passages(0), expected)
    assert sorted(map(repr, collect_passages(1))) != sorted(map(repr, expected))


def test_single_epoch_of_named_source_returns_rows_unchanged(spark):
    docs_df = make_edge_case_documents(
        spark, generate_text(0, 50), generate_text(1, 100_000)
    )
    mixture = mix_sources(docs_df, {"web": 1, "absent": 9}, max_epochs=1)
    assert_same_rows(
        mixture.documents(),
        [
            row
            for row in collect_rows(docs_df)
            if row["source"] and split_words(row["text"])
        ],
    )
    assert sorted(collect_column(mixture.usage, "size")) == sorted(
        len(split_words(text)) for text in collect_column(docs_df, "text")
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_documents", "no_words"])
def test_empty_input_produces_empty_mix(spark, texts):
    mixture = mix_sources(documents(spark, texts), (5, 2, 1))
    assert [(row["target"], row["taken"]) for row in collect_rows(mixture.usage)] == [
        (0, 0)
    ] * len(texts)
    assert collect_rows(mixture.documents()) == []
