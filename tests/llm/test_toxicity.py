"""Tests for CRF inference against brute force and for toxicity detection on unseen documents.

The toxic words in these tests are synthetic.
"""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import crf, queries, toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["snarg", "grumblewit", "grumblefoot", "grumbleoaf", "grumblesack"]


@pytest.fixture(scope="module")
def detector(frame):
    generator = TextGenerator()
    docs = [*enumerate(EDGE_CASE_TEXTS, 1000)]
    labels = [(1000, 1), (None, 1), (1, None)]
    for doc_id in range(300):
        toxic_words = generator.choices(TOXIC_WORDS, k=2 * (doc_id % 5 == 0))
        docs.append(
            (doc_id, " ".join([generator.prose(20), *toxic_words, generator.prose(20)]))
        )
        labels.append((doc_id, int(bool(toxic_words))))
    return toxicity.train_detector(
        frame(docs + docs[:20]), frame(labels + labels[:9], LABEL_SCHEMA)
    )


def test_marginals_match_brute_force_enumeration():
    scores = np.array([0.5, -2.0, 1.0, 3.0, -1.0, 0.2])
    coupling = 1.3
    is_first = np.array([True, False, False, True, True, False])
    tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ ~is_first[1:]
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    odds = np.prod(crf.forward_backward(scores, coupling, is_first), axis=0)
    assert odds / (1 + odds) == pytest.approx(weights @ tag_sequences / weights.sum())


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 1.3, 12.0])
def test_long_chain_messages_match_sequential_reference(coupling):
    scores = np.random.default_rng(0).normal(-coupling, 0.3, 3000)
    is_first = np.isin(np.arange(len(scores)), [0, 128, 129, 2000, 2999])
    unary_odds, forward, backward = crf.forward_backward(scores, coupling, is_first)

    def iter_messages(chain_odds):
        message = 1.0
        for token_odds in chain_odds:
            yield message
            message = (1 + token_odds * message * np.exp(coupling)) / (
                1 + token_odds * message
            )

    chains = np.split(unary_odds, np.flatnonzero(is_first)[1:])
    assert forward == pytest.approx(
        [m for chain in chains for m in iter_messages(chain)]
    )
    assert backward == pytest.approx(
        [m for chain in chains for m in [*iter_messages(chain[::-1])][::-1]]
    )


def test_span_is_not_split_at_any_offset_in_long_line(detector):
    texts = [f"{'bade ' * offset}grumblewit snarg fi" for offset in range(120, 136)]
    _, detected_spans = detector.judge(texts)
    for text, spans in zip(texts, detected_spans.to_pylist()):
        assert [text[span["start"] : span["end"]] for span in spans] == [
            "grumblewit snarg"
        ]


def test_spans_locate_known_toxic_words_and_unseen_variants(frame, detector):
    long_text = TextGenerator(1).prose(50_000)
    texts = [
        "\U0001f600 bade, SNARG!\nlemi",
        "go grumblenose snarg fi",
        f"{long_text} snarg",
    ]
    scored_df = toxicity.score_documents(
        frame(enumerate([*texts, long_text])), detector
    )
    *toxic_rows, non_toxic_row = scored_df.orderBy("doc_id").collect()
    span_texts = [
        [texts[row.doc_id][start:end] for start, end, _ in row.spans]
        for row in toxic_rows
    ]
    assert span_texts == [["SNARG"], ["grumblenose snarg"], ["snarg"]]
    assert min(row.score for row in toxic_rows) >= 0.7
    assert non_toxic_row.score < 0.1 and non_toxic_row.spans == []


def test_word_seen_in_both_classes_is_toxic_only_when_frequent(frame):
    generator = TextGenerator()

    def make_text(num_toxic_words):
        return " snarg ".join(
            generator.prose(60 // (num_toxic_words + 1))
            for _ in range(num_toxic_words + 1)
        )

    toxic_word_counts = [4] * 60 + [1] * 30 + [0] * 300
    labels_df = frame(
        [(doc_id, int(count > 1)) for doc_id, count in enumerate(toxic_word_counts)],
        LABEL_SCHEMA,
    )
    trained_detector = toxicity.train_detector(
        frame(enumerate(map(make_text, toxic_word_counts))), labels_df
    )
    scored_df = toxicity.score_documents(
        frame([(1, make_text(1)), (4, make_text(4))]), trained_detector
    )
    (_, single_score), (_, repeated_score) = collect_sorted_rows(
        scored_df, "doc_id", "score"
    )
    assert single_score < 0.3 and repeated_score > 0.9


def test_edge_case_rows_are_non_toxic_and_retained_with_all_columns(frame, detector):
    rows = [(None, "bade"), *enumerate(EDGE_CASE_TEXTS), (6, EDGE_CASE_TEXTS[6])]
    scores = collect_sorted_rows(
        toxicity.score_documents(frame(rows), detector), "doc_id", "score"
    )
    assert scores[1:4] == [(0, 0.0), (1, 0.0), (2, 0.0)]
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for _, score in scores)
    docs_df = frame([*rows, (9, "bade snarg lemi")])
    filtered_df = toxicity.drop_toxic(docs_df, detector, 0.7)
    assert (
        filtered_df.columns,
        collect_sorted_rows(filtered_df, "doc_id", "text"),
    ) == (docs_df.columns, rows)


def test_detector_trained_without_labels_predicts_non_toxic(frame):
    empty_detector = toxicity.train_detector(frame([]), frame([], LABEL_SCHEMA))
    assert (
        toxicity.score_documents(frame([(1, "snarg")]), empty_detector).first().score
        < 0.01
    )
    assert toxicity.score_documents(frame([]), empty_detector).collect() == []


def test_classifies_held_out_documents(spark, small_dir):
    scored_df = queries.toxicity_scores(spark, small_dir).where("held_out")
    labeled_df = scored_df.join(queries.read(spark, small_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.7 and positive_rate_by_label[0] < 0.05
