"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute-force results."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from ledgerloom.llm import simhash
from ledgerloom.llm.components import group_roots
from ledgerloom.llm.steps import saved
from ledgerloom.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, split_words
from tests.support import get_physical_plan, collect_sorted_rows


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    bits = [
        2 * sum(hash_value >> bit & 1 for hash_value in hashes) > len(hashes)
        for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_transitive_closure_of_near_duplicate_pairs(frame):
    generator, texts = TextGenerator(), [*EDGE_CASE_TEXTS, "ONE", "two WORDS"]
    for _ in range(5):
        texts.append(generator.prose(400))
        for _ in range(12):
            texts.append(generator.edited(texts[-1], 1))
    texts += [texts[-1]] * 30 + [generator.prose(20_000)]
    fingerprints = [fingerprint(text) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[group]) > 2
        for doc_id, group in enumerate(groups)
    )

    docs_df = frame(
        [*enumerate(texts), (3, texts[3]), (None, "one"), (None, "all alone")]
    )
    null_id_rows = sorted(
        [(None, fingerprints[3], 3), (None, fingerprint("all alone"), None)]
    )
    expected = null_id_rows + list(zip(range(len(texts)), fingerprints, groups))
    assert collect_sorted_rows(simhash.near_duplicate_groups(docs_df)) == expected


@pytest.mark.parametrize("max_distance, crowd", [(1, 256), (2, 4), (5, 20)])
def test_finds_all_near_duplicate_pairs_in_skewed_segments(spark, max_distance, crowd):
    rng = random.Random(1)
    base_fingerprint = 0xF00DFEED0BADCAFE
    bit_positions = [0, 1, 2, 3, 17, 31, 32, 40, 63]
    bit_flips = [rng.sample(bit_positions, i % 5) for i in range(90)]
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint BIGINT"
    )
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    expected = {pair for pair in pairs if hamming_distance(*pair) <= max_distance}
    assert (
        set(
            collect_sorted_rows(
                simhash.find_near_duplicate_pairs(fingerprints_df, max_distance, crowd)
            )
        )
        == expected
    )


def test_signatures_are_not_broadcast_for_small_fingerprint_table(spark):
    fingerprints_df = saved(spark.range(100).toDF("fingerprint"))
    plan = get_physical_plan(simhash.find_near_duplicate_pairs(fingerprints_df, 2))
    assert re.findall(r"(\w+Join) \[signature#\d+L\]", plan) == ["SortMergeJoin"]


def test_grouping_does_not_broadcast_signatures(frame, monkeypatch):
    plans = []

    def group_roots_spy(edges_df):
        edges_df.collect()
        plans.append(get_physical_plan(edges_df))
        return group_roots(edges_df)

    monkeypatch.setattr(simhash, "group_roots", group_roots_spy)
    groups_df = simhash.near_duplicate_groups(frame([(1, "a b"), (2, "A B"), (3, "c")]))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert set(re.findall(r"(\w+Join) \[signature#\d+L\]", plans[0])) == {
        "SortMergeJoin"
    }


def test_document_and_group_tables_are_not_broadcast(frame, monkeypatch):
    plans = []

    def capture_plan_and_save(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return saved(df)

    monkeypatch.setattr(simhash, "saved", capture_plan_and_save)
    monkeypatch.setattr(
        simhash, "saved_result", lambda spark, build: capture_plan_and_save(build())
    )
    groups_df = simhash.near_duplicate_groups(frame([(1, "a b"), (2, "A B"), (3, "c")]))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    joins = re.findall(r"(\w+Join) \[(fingerprint|root)#\d+L\]", "".join(plans))
    assert set(joins) == {("SortMergeJoin", "fingerprint"), ("SortMergeJoin", "root")}


def test_connected_components_merge_across_partitions(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    pairs = sorted(map(sorted, zip(chain, chain[1:])))
    edges_df = create_small_dataframe(spark, pairs, "low BIGINT, high BIGINT")
    assert collect_sorted_rows(group_roots(edges_df, links_per_task=16)) == [
        (n, -20) for n in range(-19, 20)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    docs_df = frame(
        [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (4, ""), (5, "c"), (None, "c")]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (1, "A B"),
        (3, None),
        (5, "c"),
    ]


def test_empty_input_returns_no_groups(frame):
    assert simhash.near_duplicate_groups(frame([])).collect() == []
