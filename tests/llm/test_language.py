"""Test Kneser-Ney estimates against a reference implementation, and predictions on unseen text."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import language, queries
from tests.llm.texts import TextGenerator
from tests.support import collect_sorted_rows

LABELED_TEXT_SCHEMA = "lang STRING, text STRING"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ba de fi go hu ka le", "bb": "stro ün wyx ach le vez"}


def grams(text):
    padded = "   " + re.sub(r"[\W\d_]", " ", text.lower()) + " "
    return [
        padded[i : i + 4]
        for i in range(len(padded) - 3)
        if padded[i + 2 : i + 4] != "  "
    ]


def train_reference_model(texts):
    counts = {4: Counter(ngram for text in texts for ngram in grams(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (
            1 + sum(count == n for count in order_counts.values()) for n in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        discounted_count = max(order_counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def corpus():
    generators = {
        lang: TextGenerator(0, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = [
        (lang, generator.prose(12))
        for lang, generator in generators.items()
        for _ in range(400)
    ]
    return rows + rows[:3] + [(None, "zzz"), ("aa", None), ("cc", "123")]


@pytest.fixture(scope="module")
def identifier(frame, corpus):
    return language.train_identifier(
        frame(corpus, LABELED_TEXT_SCHEMA), rejection_rate=0.05
    )


def test_entropy_matches_reference_model(frame, corpus, identifier):
    text = "Bade, qfigo  HÜ!"
    probability = train_reference_model(
        [text for lang, text in corpus if lang == "aa" and text]
    )
    expected = -sum(math.log2(probability(ngram)) for ngram in grams(text)) / len(
        grams(text)
    )
    actual = language.identify_languages(frame([(1, text)]), identifier).first()
    assert (actual.lang_pred, actual.entropy) == ("aa", pytest.approx(expected))


def test_rejects_unknown_languages_and_marks_text_without_letters_undetermined(
    frame, identifier
):
    aa_text = TextGenerator(5, SYLLABLES["aa"]).prose(300)
    long_bb_text = TextGenerator(6, SYLLABLES["bb"]).prose(80_000)
    rows = [
        (None, aa_text),
        (1, aa_text),
        (1, aa_text),
        (2, long_bb_text),
        (3, "щука \U00010400"),
    ]
    rows += [(4, None), (5, ""), (6, "12 + ́")]
    actual = collect_sorted_rows(
        language.identify_languages(frame(rows), identifier).drop("entropy")
    )
    assert [(lang, rejected) for _, lang, _, rejected in actual[:4]] == [
        *[("aa", False)] * 3,
        ("bb", False),
    ]
    assert all(0.99 < score <= 1 for _, _, score, _ in actual[:4])
    assert actual[4][1] in SYLLABLES and actual[4][3]
    assert actual[5:] == [(doc_id, "und", 0.0, True) for doc_id in (4, 5, 6)]


def test_model_probabilities_sum_to_one(identifier):
    context = language.extract_ngrams(["le"])[0][4] << language.SYMBOL_BITS
    continuations = context + np.arange(1, 1 << language.SYMBOL_BITS, dtype=np.uint64)
    totals = [
        sum(probabilities) for probabilities in identifier.probabilities(continuations)
    ]
    assert totals == pytest.approx([1, 1], 1e-4)


@pytest.mark.parametrize("held_grams", [0, 400])
def test_models_exceeding_in_memory_limit_give_same_results(
    frame, corpus, identifier, held_grams
):
    capped_identifier = language.train_identifier(
        frame(corpus, LABELED_TEXT_SCHEMA), 0.05, held_grams
    )
    num_in_memory = sum(
        len(model.weights.hashes) for model in capped_identifier.models.values()
    )
    assert (
        capped_identifier.whole_table is not None
        and held_grams / 2 <= num_in_memory <= held_grams
    )
    assert capped_identifier.sharpness == identifier.sharpness
    assert capped_identifier.max_entropy == pytest.approx(identifier.max_entropy)

    texts = [text for _, text in corpus[::100]] + [
        "le",
        "щука \U00010400 한국어",
        "",
        None,
    ]
    docs = frame([*enumerate(texts), (0, texts[0]), (None, "Bade, qfigo  HÜ!")])
    expected = [
        pytest.approx(row)
        for row in collect_sorted_rows(language.identify_languages(docs, identifier))
    ]
    assert (
        collect_sorted_rows(language.identify_languages(docs, capped_identifier))
        == expected
    )


def test_empty_training_set_predicts_undetermined(frame):
    empty_identifier = language.train_identifier(frame([], LABELED_TEXT_SCHEMA))
    assert collect_sorted_rows(
        language.identify_languages(frame([(1, "a")]), empty_identifier)
    ) == [(1, "und", 0.0, None, True)]
    assert language.identify_languages(frame([]), empty_identifier).collect() == []


def test_held_out_accuracy_exceeds_97_percent(spark, small_dir):
    predictions = queries.predicted_languages(spark, small_dir).where("held_out")
    labeled_predictions = predictions.join(
        queries.read(spark, small_dir, "documents"), "doc_id"
    )
    assert (
        labeled_predictions.agg(F.avg(F.expr("int(lang = lang_pred)"))).first()[0]
        > 0.97
    )
