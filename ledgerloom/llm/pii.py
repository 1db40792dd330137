"""PII detection in text using weak supervision, with no hand-labeled data.

Deterministic rules detect e-mail addresses, IP addresses, card numbers and international phone
numbers. Pattern, gazetteer and context labelers vote on these base spans and on lower-precision
candidates. Expectation-maximisation estimates each labeler's reliability from their agreement,
following Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates" (1979). The
resulting soft labels train a logistic regression classifier that accepts or rejects each
candidate, as in Ratner et al., "Data Programming" (2016).
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import split_by_text_size
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.fitting import stratified_sample, minimise, sigmoid
from ledgerloom.llm.pii_labelers import FEATURE_CELLS, LABELERS, Mention
from ledgerloom.llm.pii_spans import KINDS, propose_spans
from ledgerloom.llm.steps import saved

# Prior on each labeler's accuracy, and the prior's weight as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20

_MENTIONS_SCHEMA = """doc_id BIGINT, mentions ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT,
    is_base: BOOLEAN, votes: ARRAY<TINYINT>, features: ARRAY<INT>>>"""


def detect_pii(
    docs: DataFrame, threshold: float = 0.7, examples_per_kind: int = 10_000
) -> DataFrame:
    """Return the ``doc_id`` and detected PII ``spans`` of each row.

    Each span has ``kind``, ``start``, ``end``, ``is_base`` and ``probability``. Offsets are in code
    points and end-exclusive. Spans are sorted in ``KINDS`` order, then by start. Base spans are
    always kept; a candidate is kept if its probability is at least ``threshold``.

    Labeler reliabilities are estimated from all votes, and the classifier is trained on at most
    ``examples_per_kind`` distinct mentions of each kind. The input is scanned once. Null or empty
    text has no spans, duplicate rows and rows with a null id are processed like any other, and
    other columns are ignored.
    """
    doc_mentions = saved(_extract_mentions(docs))
    mentions = doc_mentions.select(F.inline("mentions")).where(
        F.exists("votes", lambda vote: vote != 0)
    )
    reliabilities = estimate_reliabilities(mentions)
    examples = mentions.select("kind", "votes", "features")
    weights = _train_classifier(
        stratified_sample(examples, "kind", examples_per_kind), reliabilities
    )
    weights_col = F.from_json(
        F.lit(json.dumps(weights.round(4).tolist())), "ARRAY<DOUBLE>"
    )

    def score_mention(mention: Column) -> Column:
        logit = F.aggregate(
            mention["features"], F.lit(0.0), lambda acc, i: acc + weights_col[i]
        )
        return F.struct(
            F.array_position(F.lit(list(KINDS)), mention["kind"]).alias("order"),
            *[
                mention[name].alias(name)
                for name in ("kind", "start", "end", "is_base")
            ],
            (1 / (1 + F.exp(-logit))).alias("probability"),
        )

    accepted_spans = F.filter(
        F.transform("mentions", score_mention),
        lambda span: span["is_base"] | (span["probability"] >= threshold),
    )
    spans = F.transform(
        F.sort_array(accepted_spans), lambda span: span.dropFields("order")
    )
    return doc_mentions.select("doc_id", spans.alias("spans"))


def estimate_reliabilities(mentions: DataFrame) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from all rows of ``votes``.

    Only the count of each vote pattern is needed, and there are at most ``3 ** len(LABELERS)``
    patterns. The prior probability that a mention is PII is 0.5.
    """
    pattern_counts = sorted(mentions.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(LABELERS)
    )
    counts = np.array([count for _, count in pattern_counts])
    # A vote that no other labeler could confirm or contradict says nothing about reliability.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    reliabilities = np.full(len(LABELERS), PRIOR_RELIABILITY)
    while True:
        pii_probs = soft_labels(votes, reliabilities)
        correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        previous = reliabilities
        reliabilities = (correct + PRIOR_RELIABILITY * PRIOR_VOTES) / total_votes
        if np.abs(reliabilities - previous).max() < 1e-6:
            return reliabilities


def soft_labels(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the PII probability for each row of votes, assuming independent labeler errors."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(_MENTIONS_SCHEMA)
    arrow_type = to_arrow_type(schema["mentions"].dataType)

    def label_text(text: str) -> list[tuple]:
        mentions = (Mention.of(text, span) for span in propose_spans(text))
        return [
            (*mention.span, mention.votes(), mention.features()) for mention in mentions
        ]

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            mentions = pa.array(
                [label_text(text) for text in batch["text"].to_pylist()], arrow_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "mentions": mentions})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(label_batches, schema)


def _train_classifier(
    sample: DataFrame, reliabilities: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit logistic regression to the sample's soft labels and return a weight per hash bucket."""
    table = (
        sample.withColumn("order", F.xxhash64("votes", "features"))
        .toArrow()
        .sort_by("order")
    )
    votes = (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )
    targets = soft_labels(votes, reliabilities)
    features = table["features"].combine_chunks()
    buckets = features.flatten().to_numpy()
    rows = features.value_parent_indices().to_numpy()

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[buckets], len(targets))
        loss = (np.logaddexp(0, logits) - targets * logits).sum()
        gradient = np.bincount(
            buckets, (sigmoid(logits) - targets)[rows], FEATURE_CELLS
        )
        return (
            loss + l2_penalty / 2 * (weights @ weights),
            gradient + l2_penalty * weights,
        )

    return minimise(compute_loss_and_gradient, FEATURE_CELLS)
