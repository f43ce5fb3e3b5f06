import random
from unittest import mock

import pytest
import xxhash

from linkmeter.llm import duplicates, simhash
from tests.llm.corpus import (
    collect_and_verify_rows,
    brute_force_components,
    documents,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support.tables import collect_rows


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(
    spread_spark,
):
    near_duplicates = [
        apply_random_edits(generate_text(seed % 4, 400), seed, seed // 8)
        for seed in range(60)
    ]
    docs = make_edge_case_documents(
        spread_spark,
        *near_duplicates,
        near_duplicates[0].upper(),
        generate_text(9, 20_000),
        "five words tie some bits",
    )
    rows = collect_and_verify_rows(
        simhash.simhash_groups(docs), docs, "fingerprint", "component_id"
    )
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    groups = brute_force_components(
        len(rows), lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    assert any(len({fingerprints[member] for member in group}) > 3 for group in groups)
    for row, fingerprint, group in zip(rows, fingerprints, groups):
        min_doc_id = min(
            (
                rows[member]["doc_id"]
                for member in group
                if rows[member]["doc_id"] is not None
            ),
            default=None,
        )
        assert (row["fingerprint"], row["component_id"]) == (
            f"{fingerprint:016x}",
            min_doc_id,
        )

    deduplicated_rows = collect_rows(simhash.drop_near_duplicates(docs))
    input_rows = collect_rows(docs)
    assert all(row in input_rows for row in deduplicated_rows)
    expected = [rows[min(group)]["component_id"] for group in set(groups)]
    assert sorted(str(row["doc_id"]) for row in deduplicated_rows) == sorted(
        map(str, expected)
    )


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(4, 2), (4, 3), (4, 5), (1, 1)]
)
def test_hamming_link_components_match_brute_force_across_segment_counts_with_skewed_buckets(
    spread_spark, max_distance, n_segments
):
    rng, values = random.Random(n_segments), {0, 2**63, 2**64 - 1}
    for distance in [max_distance, max_distance + 1] * 100:
        base_value = rng.getrandbits(64)
        values |= {
            base_value,
            base_value ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    values = sorted(
        values | {0xABCDEF0123 << 24 | rng.getrandbits(24) for _ in range(120)}
    )
    signed = [value - (value >> 63 << 64) for value in values]
    nodes = spread_spark.createDataFrame([(value,) for value in signed], "node long")
    with mock.patch.object(simhash, "_TILE", 16):
        edges = {
            frozenset(row.values())
            for row in collect_rows(
                simhash.hamming_links(nodes, max_distance, n_segments)
            )
        }
    components = brute_force_components(
        len(values), lambda i, j: frozenset((signed[i], signed[j])) in edges
    )
    assert components == brute_force_components(
        len(values), lambda i, j: (values[i] ^ values[j]).bit_count() <= max_distance
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster = [(1 << i | 1 << j,) for i in range(60) for j in range(i)]
    assert simhash.hamming_links(
        spark.createDataFrame(cluster, "node long"), 4, 5
    ).count() < 15 * len(cluster)


def test_segment_count_decreases_with_corpus_size():
    assert [simhash.choose_segment_count(10**power, 4) for power in (3, 8, 11)] == [
        5,
        3,
        2,
    ]


def test_chain_exceeding_final_step_edge_limit_uses_distributed_contraction(
    spread_spark,
):
    members = spread_spark.range(600).selectExpr(
        "id as key", "xxhash64(id div 2) as node"
    )
    edges = (
        spread_spark.range(299)
        .filter("id != 99")
        .selectExpr("xxhash64(id) as node", "xxhash64(id + 1) as other")
    )
    with mock.patch.object(duplicates, "_LAST_STEP_EDGES", 200):
        rows = collect_rows(duplicates.with_component_min_key(members, edges))
    assert sorted((row["key"], row["first"]) for row in rows) == [
        (key, 200 * (key >= 200)) for key in range(600)
    ]


def test_empty_input(spark):
    assert collect_rows(simhash.simhash_groups(documents(spark, []))) == []
