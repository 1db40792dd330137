"""Test line deduplication against a brute-force pairwise reference."""

import random
import re
from fractions import Fraction

import pytest

from ledgerloom.llm import line_dedup
from ledgerloom.llm.steps import saved
from ledgerloom.session import settings
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, split_words
from tests.support import get_physical_plan, collect_sorted_rows, stages_run


def deduplicate_lines_reference(texts, threshold):
    seen_word_sets = []
    for doc_id, text in enumerate(texts):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = set(split_words(line))
            if not words or all(
                len(words & seen) < threshold * len(words | seen)
                for seen in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("threshold, heavy_list", [("0.8", 1024), ("0.55", 4)])
def test_near_duplicate_removal_matches_reference(
    frame, monkeypatch, threshold, heavy_list
):
    monkeypatch.setattr(line_dedup, "HEAVY_LIST", heavy_list)
    monkeypatch.setattr(line_dedup, "HEAVY_LIST_SAMPLING", 2)
    generator = TextGenerator()
    originals = [
        generator.prose(num_words) for num_words in [*range(1, 30), 60, 150, 400]
    ]
    originals += [originals[20]] * 16
    lines = [
        generator.edited(generator.choice(originals), generator.randrange(7))
        for _ in range(900)
    ]
    long_line = " ".join(map(str, range(20_000)))
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        "b a d c e\xa0f g\x1ch\x85i",
        long_line,
        generator.edited(long_line, 9),
    ]

    deduped_df = line_dedup.remove_repeated_lines(
        frame(enumerate(texts)), float(threshold)
    )
    expected = list(deduplicate_lines_reference(texts, Fraction(threshold)))
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "lines_removed") == expected
    )


def test_threshold_is_inclusive_and_edge_case_rows_preserve_columns(frame):
    first_doc = (1, "a b c d e\n\na b c d\n\na b c")
    docs = frame(
        [first_doc, first_doc, (1, "a"), (2, "e d c b a a"), (None, "a b c d e")]
    )
    deduped_df = line_dedup.remove_repeated_lines(
        docs.withColumnRenamed("level", "lines_removed")
    )
    assert deduped_df.columns == [*docs.columns[:-1], "lines_removed"]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "lines_removed", "row"
    ) == [
        (None, "a b c d e", 0, "extra"),
        (1, "a b c d e\n\n\na b c", 1, "extra"),
        (2, "", 1, "extra"),
    ]


def test_rarity_lookup_uses_subquery_without_per_row_copy(frame):
    plan = get_physical_plan(
        line_dedup._word_sets(frame([(1, "a")]), line_dedup._JaccardBounds(4, 5))
    )
    assert "Subquery" in plan and " AS levels#" not in plan


def test_non_candidate_line_text_is_not_shuffled(spark, frame, monkeypatch):
    monkeypatch.setattr(line_dedup, "RARITY_CELLS", 1024)
    rng = random.Random(0)
    # Long random words, which would dominate the shuffle size if they were shuffled.
    texts = ["a b c d e", "a b c d", *[rng.randbytes(5_000).hex() for _ in range(100)]]
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), stages_run(spark) as stages:
        assert collect_sorted_rows(
            line_dedup.repeated_lines(frame(enumerate(texts)))
        ) == [(1, 0)]
    assert (
        0
        < sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, texts)) / 5
    )


def test_prefix_contains_rarest_word(frame):
    docs = frame((doc_id, f"a b c rare{doc_id}") for doc_id in range(40))
    prefixes = collect_sorted_rows(
        line_dedup._word_sets(docs, line_dedup._JaccardBounds(4, 5)), "prefix"
    )
    assert len({token for ([token],) in prefixes}) == 40


def test_all_words_are_counted_in_tokenization_stage(frame, monkeypatch):
    plans = []
    monkeypatch.setattr(
        line_dedup, "saved", lambda df: plans.append(get_physical_plan(df)) or df
    )
    monkeypatch.setattr(line_dedup, "RARITY_CELLS", 1024)
    docs = frame([(1, "a a b\na a b"), (2, "a a a\nb c")])
    [(xor_masks,)] = (
        docs.sparkSession.range(1).select(line_dedup._rarity_levels(docs)).collect()
    )
    levels = [(mask >> 56 & 255) ^ bucket // 4 for bucket, mask in enumerate(xor_masks)]
    assert sorted(levels) == [0] * 1021 + [3, 6, 9]
    assert plans[0].rindex("Generate") < plans[0].index("Union")


def test_verification_resplits_only_candidate_documents(frame, monkeypatch):
    split_doc_ids, split_lines = [], line_dedup._lines

    def split_lines_spy(docs):
        split_doc_ids.append(collect_sorted_rows(docs, "doc_id"))
        return split_lines(docs)

    monkeypatch.setattr(line_dedup, "_lines", split_lines_spy)
    monkeypatch.setattr(line_dedup, "RARITY_CELLS", 1024)
    texts = ["a b c d e", "f\na b c d", *[f"word{i}" for i in range(40)]]
    assert collect_sorted_rows(line_dedup.repeated_lines(frame(enumerate(texts)))) == [
        (1, 1)
    ]
    assert split_doc_ids[-1] == [(0,), (1,)]


def test_candidate_filter_shuffles_once_into_bounded_partitions_without_sorting(
    spark, frame, monkeypatch
):
    plans = []

    def saved_spy(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return saved(df)

    monkeypatch.setattr(line_dedup, "saved", saved_spy)
    monkeypatch.setattr(line_dedup, "RARITY_CELLS", 1024)
    monkeypatch.setattr(line_dedup, "PREFIX_WORDS_PER_TASK", 2)
    num_cores = spark.sparkContext.defaultParallelism
    docs = frame((doc_id, f"word{doc_id}") for doc_id in range(4 * num_cores))
    assert collect_sorted_rows(line_dedup.repeated_lines(docs)) == []
    filter_plan = next(plan for plan in plans if "bit_count" in plan)
    assert "Sort" not in filter_plan
    reused_partition_counts = re.findall(
        r"ReusedExchange .* hashpartitioning\(list#\d+L, (\d+)\)", filter_plan
    )
    assert reused_partition_counts == [str(2 * num_cores + 1)]


def test_empty_input_returns_no_rows(frame):
    assert line_dedup.remove_repeated_lines(frame([])).collect() == []
