"""Test that near-duplicate groups match a brute-force pairwise comparison, regardless of block size."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents,
    random_text,
    read_snapshot_rows,
    with_conflicting_columns,
)
from tests.support.comparison import collect_rows
from tests.support.inputs import table
from tierhouse.llm.arrays import mix64
from tierhouse.llm.jobs import near_duplicate_groups
from tierhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tierhouse.llm.rare_shingles import rare_shingle_buckets
from tierhouse.llm.superminhash import SIGNATURE_SIZE, compute_signatures
from tierhouse.llm.union_find import find_connected_components


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def reference_near_duplicates(texts, shingle_size):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    shingle_sets = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    component_ids = reference_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in sorted(shingle_sets)
    ]


def reference_signature(hashes, size):
    """Compute a SuperMinHash signature by evaluating every slot for every element, without early stopping."""
    signature = [2**64 - 1] * size
    for element in hashes.reshape(-1, 1):
        slots = list(range(size))
        for rank in range(size):
            random_bits = int(mix64(element, rank)[0])
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | random_bits & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    hashes = mix64(np.arange(210, dtype=np.uint64))
    offsets = np.array([0, 1, 1, 3, 10, 210])
    expected = [
        reference_signature(doc_hashes, 16)
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    assert compute_signatures(hashes, offsets, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = mix64(np.arange(50_000, dtype=np.uint64)).reshape(-1, 50)
    offsets = np.arange(0, 45_001, 45)
    left, right = (
        compute_signatures(subsets.ravel(), offsets)
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * (0.8 * 0.2 / SIGNATURE_SIZE)


def test_connected_components_merges_chains_and_stars_across_iterations(spark):
    chain = random.Random(0).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 480)),
        (900, 901),
    ]
    components_df = find_connected_components(
        table(spark, "a bigint, b bigint", *edges), links_per_task=50
    )
    assert dict(components_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_job_matches_reference_groups(spark, small_snapshot):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_snapshot_rows(small_snapshot, "documents")
    }
    assert collect_rows(
        near_duplicate_groups(spark, small_snapshot)
    ) == reference_near_duplicates(texts, 2)


@pytest.mark.parametrize("paired_blocks", [1, 1000])
def test_preserves_edges_across_blocks_of_large_group(spark, paired_blocks):
    rng = random.Random(1)
    base_words = random_text(60, 1).split()
    chain_words = random_text(200, 2).split()
    variants = [
        " ".join(word if rng.random() > 0.07 else "changed" for word in base_words)
        for _ in range(150)
    ]
    texts = [
        *variants,
        *(" ".join(chain_words[i : i + 60]) for i in range(0, 140, 5)),
        *variants[:1] * 30,
    ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One",
        "one ",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "p q r s t",
        "p q r s t u",
        "p q r s v",
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(
        shingle_words=2, block_bytes=10_000, paired_blocks=paired_blocks
    )
    assert collect_rows(
        find_near_duplicates(make_documents(spark, texts), config)
    ) == reference_near_duplicates(dict(enumerate(texts)), 2)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_similar_sets_share_rare_shingle_bucket(spark, threshold):
    rng = random.Random(2)
    shingle_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(300)
    ]
    buckets = [set() for _ in shingle_sets]
    for row in rare_shingle_buckets(
        make_documents(spark, map(" ".join, shingle_sets)), 1, threshold
    ).collect():
        buckets[row.doc_id].add(row.bucket)
    pairs = combinations(zip(shingle_sets, buckets, strict=True), 2)
    shared_buckets = [
        buckets_a & buckets_b
        for (a, buckets_a), (b, buckets_b) in pairs
        if len(a & b) >= threshold * len(a | b)
    ]
    assert shared_buckets and all(shared_buckets)


def test_buckets_only_near_duplicates_among_templated_pages(spark):
    pages = [f"{random_text(85, 0)} {random_text(15, seed)}" for seed in range(1, 200)]
    buckets_df = rare_shingle_buckets(
        make_documents(spark, [*pages, f"{pages[7]} again"]), 5, Fraction(4, 5)
    )
    assert {row.doc_id for row in buckets_df.collect()} == {7, 199}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    long_text = random_text(200_000, 1)
    rows = [
        (9, long_text),
        (-4, "A new start " + long_text),
        (5, long_text[:20_000]),
        (5, long_text[:20_000]),
        (6, None),
        (None, "a"),
    ]
    input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, *rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[1],
        rows[2],
        rows[4],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
