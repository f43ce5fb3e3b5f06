"""Small synthetic test corpora, including edge cases and deliberately corrupted texts."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.tables import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS\n",
    "ÉCOLE école Straße İi 😀😀 日本語の文章 𐍈",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00nul",
    "a\r\nb\r\na\r\n\n\nb\r\na",
    "it's we'll <s></s> <|endoftext|> ▁ 12345 #*$%&|<> !!!   \n\n  end  ",
    "go " * 40,
    "=" * 3001,
]
# Names that the operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "key score n_words n_tokens host path verdict rule kept node row size word count a.b `q`".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of synthetic words with skewed frequencies: a few are common and most are rare."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu ün".split()
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, n_words, words_per_line)
    )


def documents(spark, texts, ids=None, sources=None, **extra_columns) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            ["web"] * len(texts) if sources is None else sources, pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(spark, *texts: str) -> DataFrame:
    """Build documents from ``texts`` and the edge cases, plus a duplicate row, a duplicate ID and a row with null ID and source."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [*range(len(texts)), 0, 1, None]
    sources = ["web"] * (len(texts) + 2) + [None]
    return with_conflicting_columns(
        documents(
            spark,
            [*texts, texts[0], generate_text(901, 30), generate_text(902, 30)],
            ids,
            sources,
        )
    )


def collect_and_verify_rows(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> list[dict]:
    """Collect the result and assert that it preserves every input row, apart from the added columns."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    rows = collect_rows(result_df)
    passthrough_columns = [
        name for name in input_df.columns if name not in added_columns
    ]
    assert sorted(
        repr([row[name] for name in passthrough_columns]) for row in rows
    ) == sorted(
        repr([row[name] for name in passthrough_columns])
        for row in collect_rows(input_df)
    )
    return rows


def brute_force_components(n_nodes: int, has_edge) -> list[frozenset[int]]:
    """Return the connected component of each node by checking every pair."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for i in range(n_nodes):
        for j in range(i):
            if j not in components[i] and has_edge(i, j):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def get_query_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()
