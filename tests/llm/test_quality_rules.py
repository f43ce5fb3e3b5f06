from collections import Counter

from linkmeter.llm.quality_rules import (
    BASE_COUNTS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    collect_and_verify_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.tables import collect_column, collect_rows

ADDED_COLUMNS = (
    *BASE_COUNTS,
    "clean_text",
    "n_removed_lines",
    "n_removed_words",
    "base_failed",
    "depleted",
    "kept",
)


def compute_base_counts(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_base_counts_match_reference(spread_spark):
    boundary_text = "a b c d e " * 2 + " ".join(f"w{i}" for i in range(40))
    texts = [
        generate_text(0, 100),
        generate_text(1, 400_000),
        generate_text(2, 9),
        generate_text(2, 10),
        boundary_text,
        boundary_text[:-4],
        "a b c d e",
    ]
    docs_df = make_edge_case_documents(spread_spark, *texts)
    rows = collect_and_verify_rows(
        apply_quality_rules(docs_df, "source"), docs_df, *ADDED_COLUMNS
    )
    for row in rows:
        assert [row[name] for name in BASE_COUNTS] == compute_base_counts(row["text"])
        assert (
            row["clean_text"] == (row["text"] or "")
            and row["kept"] != row["base_failed"]
        )
    kept_by_text = {row["text"]: row["kept"] for row in rows}
    assert [kept_by_text[text] for text in [*texts, None]] == [
        True,
        True,
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(
    spread_spark,
):
    def make_footer(index: int) -> str:
        return (
            f"Page {index * 7}, all rights  RESERVED by the people who run this site"
            + "." * index
        )

    bodies = [generate_text(seed, 40) for seed in range(20)]
    cases = [
        ("shop", f"{make_footer(n)}\n{bodies[n]}\n\n--", f"{bodies[n]}\n\n--", True)
        for n in range(5)
    ]
    cases += [("shop", f"Just this\n{make_footer(9)}", "Just this", False)]
    cases += [
        (None, f"{bodies[n]}\nHome\nhome!", bodies[n], True) for n in range(6, 12)
    ]
    # A line in five documents does not exceed the threshold, and exact duplicates count once.
    cases += [
        (
            "blog",
            f"{bodies[n]}\n{make_footer(1)}",
            f"{bodies[n]}\n{make_footer(1)}",
            True,
        )
        for n in [12, 13, 14, 15] + [16] * 30
    ]
    hosts, texts, _, _ = zip(*cases)
    result_df = apply_quality_rules(
        documents(spread_spark, texts, sources=hosts), "source"
    ).orderBy("doc_id")
    rows = collect_rows(result_df)
    assert [
        (row["source"], row["text"], row["clean_text"], row["kept"]) for row in rows
    ] == cases
    assert [
        (row["n_removed_lines"], row["n_removed_words"], row["depleted"])
        for row in rows[4:7]
    ] == [
        (1, 12, False),
        (1, 12, True),
        (2, 2, False),
    ]


def test_boilerplate_in_large_host_must_also_exceed_line_share(spark):
    texts = [
        generate_text(seed, 24) + "\nCommon" * (seed < 11) + "\nRare" * (seed < 10)
        for seed in range(100)
    ]
    clean_texts = collect_column(
        apply_quality_rules(
            documents(spark, texts), "source", limits=QualityThresholds(line_share=0.1)
        ),
        "clean_text",
    )
    assert sorted(clean_texts) == sorted(text.replace("\nCommon", "") for text in texts)


def test_removes_long_repeated_lines_from_large_host_even_below_line_share(
    spread_spark,
):
    # The notices are synthetic test data.
    notices = (
        "Sign up for our newsletter\nPublished under licence version 2.1\n"
        + "無断転載を禁じます" * 4
    )
    bodies = [
        generate_text(seed, 24) + "\nThank you.\n1 2 3 4 5" * (seed < 8)
        for seed in range(1000)
    ]
    texts = [f"{body}\n{notices}" for body in bodies[:6]] + bodies[6:] + [notices]
    rows = collect_rows(
        apply_quality_rules(documents(spread_spark, texts), "source").orderBy("doc_id")
    )
    assert [(row["clean_text"], row["kept"]) for row in rows] == [
        (body, True) for body in bodies
    ] + [("", False)]


def test_keeps_one_near_duplicate_with_only_boilerplate_removed(spread_spark):
    original = generate_text(0, 120)
    footer = "\nSign up for our newsletter"
    near_duplicates = [
        original.replace(line, f"{line} edited") for line in original.split("\n")
    ]
    unrelated_texts = [generate_text(seed, 120) for seed in range(1, 7)]
    texts = [
        text + footer
        for text in [
            f"{original}\n{original}",
            *near_duplicates,
            original,
            *unrelated_texts,
        ]
    ]
    filtered_df = apply_quality_rules(documents(spread_spark, texts), "source").filter(
        "kept"
    )
    assert sorted(collect_column(filtered_df, "clean_text")) == sorted(
        [original, *unrelated_texts]
    )


def test_template_heavy_pages_are_not_near_duplicates(spark):
    template = generate_text(0, 96)
    bodies = [generate_text(seed, 48) for seed in range(1, 9)]
    texts = [template, *(f"{template}\n{body}" for body in bodies)]
    filtered_df = apply_quality_rules(documents(spark, texts), "source").filter("kept")
    assert sorted(collect_column(filtered_df, "clean_text")) == sorted(bodies)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(apply_quality_rules(documents(spark, []), "source")) == []
