"""Tests for quality counts against a Python reference and for the false rejection rate bound."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import quality
from ledgerloom.sources.tables import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, split_words
from tests.support import get_physical_plan, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference_without_shuffle(frame):
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        "x\n \nx\n \nx \n<#>|",
    ]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [
        " ".join(unique_words + unique_words[:num_repeated])
        for num_repeated in (20, 21)
    ]
    texts += [TextGenerator(size, "a b").prose(size) for size in (30, 200)] + [
        TextGenerator().prose(60_000)
    ]
    counts_df = quality.text_counts(frame(enumerate(texts)))
    expected = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(counts_df, "doc_id", *quality.BASE_COUNTS, "base_failed")
        == expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 59), (3, 200), (1400, 30_000)]
    cdf = quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
    actual = collect_sorted_rows(
        create_small_dataframe(spark, cases, "k BIGINT, n BIGINT").select("k", cdf)
    )
    expected = [
        sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
        for k, n in cases
    ]
    assert [probability for _, probability in actual] == pytest.approx(
        expected, rel=1e-8
    )


def test_certification_requires_more_positive_labels_with_more_strata(spark):
    def get_cutoffs(rows):
        holdout_df = create_small_dataframe(
            spark, rows, "stratum STRING, good BOOLEAN, level INT"
        )
        return collect_sorted_rows(
            quality.certified_levels(holdout_df, 0.05, 0.05), "stratum", "max_level"
        )

    # 59 is the minimum number of positive labels: 0.95 ** 59 is just below 0.05.
    minimal_rows = [("a", True, 2)] * 59 + [("a", False, 20)]
    overlapping_rows = [("b", True, 2)] * 180 + [("b", True, 9)] * 20
    overlapping_rows += [("b", False, 5)] * 500 + [("b", False, 12)]
    assert get_cutoffs(minimal_rows) == [("a", 19)]
    assert get_cutoffs(minimal_rows + overlapping_rows) == [("b", 11)]


def test_rejects_low_quality_documents_only_in_certified_strata(frame):
    generator = TextGenerator()
    uppercase = generator.prose(80).upper()
    spam = generator.prose(80).replace(" ", "$$$ ")
    docs = [(doc_id, generator.prose(80), None) for doc_id in range(200)]
    docs += [(200 + i, generator.prose(80).upper(), None) for i in range(10)]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _, _ in docs] + [
        (0, 0),
        (None, 1),
        (1, None),
    ]
    unlabeled = [
        (300, uppercase, None),
        (300, uppercase, None),
        (301, spam, None),
        (302, uppercase, "rare"),
    ]
    unlabeled += [(303, None, None), (None, generator.prose(80), None)]
    result_df = quality.quality_verdicts(
        frame(docs + unlabeled, DOCUMENT_SCHEMA), frame(labels, LABEL_SCHEMA)
    )
    assert result_df.count() == len(docs + unlabeled)
    rejected = collect_sorted_rows(result_df.where("NOT kept"), "doc_id", "base_failed")
    assert rejected == [
        (doc_id, False) for doc_id in [*range(200, 210), 300, 300, 301]
    ] + [(303, True)]
    assert result_df.where("doc_id = 301").first().worst_rule == "symbols"


def test_empty_input_returns_no_rows(frame):
    assert (
        quality.quality_verdicts(
            frame([], DOCUMENT_SCHEMA), frame([], LABEL_SCHEMA)
        ).collect()
        == []
    )
