"""Tests for URL filtering. All URLs are synthetic test data."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from linkmeter.llm.queries import URL_RULES
from linkmeter.llm.url_filter import ALLOW, BLOCK, Rule, apply_rules, filter_urls
from tests.llm.corpus import (
    collect_and_verify_rows,
    get_query_plan,
    with_conflicting_columns,
)
from tests.support.tables import collect_column, collect_rows

ADDED_COLUMNS = ("host", "path", "rule", "verdict", "log_ratio", "block_probability")
URL_RULE_CASES = {
    "https://WWW.Example.ORG/en/23?x=/es/": (
        "www.example.org",
        "/en/23",
        "org/",
        ALLOW,
    ),
    "https://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "http://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/", BLOCK),
    "http://a.example.org/ES/": ("a.example.org", "/ES/", "org/", ALLOW),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
    "ftp://com/de/x://y": ("com", "/de/x://y", "com/de/", BLOCK),
    "http://É.example.com/fr/\n1": ("É.example.com", "/fr/\n1", "com/fr/", ALLOW),
    "http://example.org?to=/es/": ("example.org", "", None, None),
    "http://example.org:80/": ("example.org:80", "/", None, None),
    "http://cyborg/": ("cyborg", "/", None, None),
    "example.org/en/1": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls, ids=None):
    ids = pa.array(range(len(urls)) if ids is None else ids, pa.int64())
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"page_id": ids, "url": pa.array(urls, pa.string())})
        )
    )


def extract_address(row: dict) -> str:
    return row["host"] + (row["url"] or "").partition("://")[2][len(row["host"]) :]


def extract_char_ngrams(address: str) -> list[str]:
    padded = "\x02" * 4 + re.sub("[^ -~]", "\x1a", address) + "\x03"
    return [padded[i : i + 5] for i in range(len(padded) - 4)]


def fit_witten_bell(addresses: set[str]):
    counts_by_context = defaultdict(Counter)
    for ngram in (
        ngram for address in addresses for ngram in extract_char_ngrams(address)
    ):
        for context_length in range(5):
            counts_by_context[ngram[4 - context_length : 4]][ngram[4]] += 1

    def log_probability(ngram: str) -> float:
        probability = 1 / 97
        for counts in (
            counts_by_context[ngram[4 - context_length : 4]]
            for context_length in range(5)
        ):
            if counts.total() >= 3:
                probability = (counts[ngram[4]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return log_probability


def test_longest_matching_rule_takes_precedence(spark):
    rows = collect_rows(apply_rules(pages(spark, list(URL_RULE_CASES)), URL_RULES))
    assert {
        row["url"]: tuple(row[name] for name in ADDED_COLUMNS[:4]) for row in rows
    } == URL_RULE_CASES


def test_unmatched_urls_are_classified_by_model_trained_on_matched_urls(spread_spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["library", "physics", "garden", "history"],
        BLOCK: ["win-big", "free-spins", "x-jackpot"],
    }

    def generate_url(verdict: str, domain: str) -> str:
        return "http://{}.{}/{}/{}".format(
            rng.choice(topics[verdict]), domain, *rng.choices(topics[verdict], k=2)
        )

    unmatched_urls = {
        generate_url(verdict, "other.test"): verdict
        for verdict in topics
        for _ in range(20)
    }
    urls = [
        generate_url(verdict, f"{verdict}.test")
        for verdict in topics
        for _ in range(150)
    ]
    urls += [
        *unmatched_urls,
        *URL_RULE_CASES,
        generate_url(BLOCK, "allow.test"),
        "http://long.test/" + "garden😀/" * 20_000,
    ]
    input_df = pages(
        spread_spark,
        [*urls, urls[0], urls[-3], urls[200]],
        [*range(len(urls)), 0, 0, None],
    )
    classified_df = filter_urls(
        input_df, [Rule(verdict, f"{verdict}.test", "/") for verdict in topics]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(classified_df)
    )
    rows = collect_and_verify_rows(classified_df, input_df, *ADDED_COLUMNS)

    allow_log_prob, block_log_prob = (
        fit_witten_bell(
            {extract_address(row) for row in rows if row["rule"] == f"{verdict}.test/"}
        )
        for verdict in topics
    )
    for row in rows:
        ngram_counts = Counter(extract_char_ngrams(extract_address(row)))
        expected = (
            sum(
                count * (block_log_prob(ngram) - allow_log_prob(ngram))
                for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )
        assert row["log_ratio"] == pytest.approx(expected)
        model_verdict = BLOCK if row["block_probability"] > 0.5 else ALLOW
        assert row["verdict"] == (
            row["rule"].removesuffix(".test/") if row["rule"] else model_verdict
        )
        assert row["verdict"] == unmatched_urls.get(row["url"], row["verdict"])


def test_classification_uses_query_string_and_fragment(spark):
    verdict_by_suffix = {
        "?q=library": ALLOW,
        "#history": ALLOW,
        "?q=jackpot": BLOCK,
        "#free-spins": BLOCK,
    }
    matched_urls = [
        f"http://{verdict}.test/{n}{suffix}"
        for suffix, verdict in verdict_by_suffix.items()
        for n in range(30)
    ]
    unmatched_urls = {
        f"http://site.test/1{suffix}": verdict
        for suffix, verdict in verdict_by_suffix.items()
    }
    rules = [Rule(verdict, f"{verdict}.test", "/") for verdict in (ALLOW, BLOCK)]
    classified_df = filter_urls(
        pages(spark, [*matched_urls, *unmatched_urls]), rules
    ).where("rule is null")
    assert {
        row["url"]: row["verdict"] for row in collect_rows(classified_df)
    } == unmatched_urls


@pytest.mark.parametrize(
    "urls", [[], ["http://a.test/", None]], ids=["no_pages", "no_rule_fits"]
)
def test_allows_all_urls_without_training_data(spark, urls):
    assert collect_column(filter_urls(pages(spark, urls), URL_RULES), "verdict") == [
        ALLOW
    ] * len(urls)
