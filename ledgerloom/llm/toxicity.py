"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, ``label_tokens``
derives token labels by finding words and stems that are far more frequent in toxic documents and
tagging them in those documents. The CRF then generalises to unseen variants. These words can also
appear in non-toxic text, so a document's score weighs its toxic token count against its length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import with_pushdown_barrier
from ledgerloom.llm.batches import CodePoints, lengths_to_offsets, split_by_text_size
from ledgerloom.llm.crf import STEM_LENGTHS, Chains, Tagger
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.fitting import stratified_sample, minimise, sigmoid
from ledgerloom.llm.steps import saved

# Training limits: characters per token and tokens per example.
MAX_TOKEN_LENGTH = 64
EXAMPLE_TOKENS = 12

# Thresholds for selecting a word or stem as a toxicity cue.
MIN_CUE_USES = 5
MIN_RATE_RATIO = 8
MIN_TOXIC_SHARE = 0.2
MAX_CUES = 5000

# Marginals below this are not accumulated; otherwise every long text would score as toxic.
NOISE_FLOOR = 0.25
SPAN_THRESHOLD = 0.5
# Before calibration, one clearly toxic token makes a text toxic regardless of its length.
PRIOR_WEIGHTS = (-5.0, 8.0, 0.0, 0.0)

_SCORES_SCHEMA = "doc_id BIGINT, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"


@dataclass(frozen=True)
class Detector:
    """A CRF tagger and the logistic model that converts its output into a document score.

    ``log_lengths`` holds the minimum, mean and maximum log length of the toxic training texts.
    Lengths outside that range are clipped to avoid extrapolation.
    """

    tagger: Tagger
    weights: Sequence[float] = PRIOR_WEIGHTS
    log_lengths: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def judge(self, texts: list[str]) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and toxic spans of each text."""
        evidence, spans = _tag_texts(texts, self.tagger)
        features = self.features(evidence)
        return sigmoid(features @ self.weights) * features[:, 0], spans

    def features(self, evidence: np.ndarray) -> np.ndarray:
        (token_counts, any_toxic_prob, toxic_counts), (minimum, mean, maximum) = (
            evidence.T,
            self.log_lengths,
        )
        log_length = np.log1p(token_counts).clip(minimum, maximum) - mean
        log_count = np.log(toxic_counts.clip(min=1))
        return np.column_stack(
            [token_counts > 0, any_toxic_prob, log_count, any_toxic_prob * log_length]
        )


def train_detector(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = 3000
) -> Detector:
    """Train a detector on at most ``docs_per_class`` labelled documents from each class.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Null labels are ignored, and conflicting labels
    resolve to toxic. Rows are deduplicated by id. With no toxic labels, the detector flags nothing.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = saved(
        valid_labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    sample_df = saved(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(
            F.broadcast(stratified_sample(doc_labels, "toxic", docs_per_class)),
            "doc_id",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    tagger = train_tagger(label_tokens(sample_df))
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    return _calibrate(tagger, sample_df, class_sizes)


def label_tokens(labelled_df: DataFrame, max_chars: int = 12_000) -> DataFrame:
    """Derive ``tokens`` and their ``tags`` from rows of ``text`` and a boolean ``toxic`` label.

    Near duplicates are removed and texts longer than ``max_chars`` are excluded, so that no single
    document can cause its vocabulary to be labelled toxic.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    sample_df = saved(
        labelled_df.select(
            "toxic",
            with_pushdown_barrier(tokens=F.when(F.length("text") <= max_chars, tokens)),
        )
        .where(F.size("tokens") > 0)
        .groupBy(
            "toxic", F.array_min(_context_hashes(F.col("tokens"))).alias("min_hash")
        )
        .agg(F.min("tokens").alias("tokens"))
    )
    cues = _select_toxic_cues(sample_df)

    def is_toxic_token(token: Column) -> Column:
        return F.col("toxic") & F.exists(
            _extract_cues(token), lambda cue: cue.isin(cues)
        )

    return sample_df.select(
        "tokens", F.transform("tokens", is_toxic_token).alias("tags")
    )


def train_tagger(labelled_df: DataFrame, examples_per_class: int = 8000) -> Tagger:
    """Fit the CRF on rows of ``tokens`` and boolean ``tags``.

    Rows are split into examples of ``EXAMPLE_TOKENS`` tokens. Training uses at most
    ``examples_per_class`` examples with a toxic token and as many without. Null tokens are treated
    as empty and null tags as false. With no toxic tokens to train on, the tagger flags nothing.
    """
    tokens_df = labelled_df.select(
        with_pushdown_barrier(tokens=F.col("tokens"), tags=F.col("tags"))
    )
    starts = F.sequence(F.lit(1), F.size("tokens"), F.lit(EXAMPLE_TOKENS))
    chunk = F.slice("tokens", F.col("start"), EXAMPLE_TOKENS)
    tokens = F.transform(
        chunk, lambda token: F.concat_ws("", token).substr(1, MAX_TOKEN_LENGTH)
    )
    tags = F.transform(
        chunk, lambda _, i: F.get("tags", F.col("start") + i - 1).eqNullSafe(True)
    )
    examples_df = (
        tokens_df.where(F.size("tokens") > 0)
        .withColumn("start", F.explode(starts))
        .select(tokens.alias("tokens"), tags.alias("tags"))
        .withColumn("toxic", F.array_contains("tags", True))
    )
    sample_df = stratified_sample(examples_df, "toxic", examples_per_class)
    table = (
        sample_df.withColumn("order", F.xxhash64("tokens", "tags"))
        .toArrow()
        .sort_by("order")
    )

    tokens = table["tokens"].combine_chunks()
    code_points = CodePoints.of(tokens.flatten().to_pylist())
    is_first = np.zeros(len(code_points.bounds) - 1, bool)
    is_first[lengths_to_offsets(tokens.value_lengths().to_numpy())[:-1]] = True
    symbols = code_points.mapped(_encode_char, np.uint32)
    chains = Chains(
        symbols, code_points.bounds[:-1], code_points.bounds[1:] - 1, is_first
    )
    return Tagger.fit(chains, np.array(table["tags"].combine_chunks().flatten(), bool))


def score_documents(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` per row, without a shuffle.

    A span is a run of tokens with toxicity probability above 0.5, given as end-exclusive code point
    offsets. Text that is null, empty or has no letters or digits scores 0. Duplicate rows and null
    ids are scored like any other, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            scores, spans = detector.judge(batch["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(score_batches, _SCORES_SCHEMA)


def drop_toxic(docs: DataFrame, detector: Detector, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns and without a shuffle."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_by_text_size([pa.record_batch({"text": texts})])
        scores = [detector.judge(batch["text"].to_pylist())[0] for batch in batches]
        return pa.array(np.concatenate([[], *scores]))

    return docs.where(score(text_or_empty()) < threshold)


def _calibrate(
    tagger: Tagger,
    sample_df: DataFrame,
    class_sizes: dict[bool, int],
    l2_penalty: float = 0.1,
) -> Detector:
    """Fit a logistic regression on the sample's evidence, reweighting each class to its full size."""

    def extract_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            evidence, _ = _tag_texts(batch["text"].to_pylist(), tagger)
            yield pa.record_batch({"toxic": batch["toxic"], "evidence": list(evidence)})

    rows = sorted(
        sample_df.mapInArrow(
            extract_evidence, "toxic BOOLEAN, evidence ARRAY<DOUBLE>"
        ).collect()
    )
    labels = np.array([row.toxic for row in rows], int)
    if not labels.any():
        return Detector(tagger)
    evidence = np.array([row.evidence for row in rows])
    log_lengths = np.log1p(evidence[labels == 1, 0])
    detector = Detector(
        tagger, log_lengths=(log_lengths.min(), log_lengths.mean(), log_lengths.max())
    )
    features = detector.features(evidence)
    sample_weights = (
        np.array([class_sizes[row.toxic] for row in rows]) / np.bincount(labels)[labels]
    )

    def loss_and_gradient(weight_delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ (weight_delta + PRIOR_WEIGHTS)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        gradient = (sample_weights * (sigmoid(logits) - labels)) @ features
        return (
            loss + l2_penalty / 2 * (weight_delta @ weight_delta),
            gradient + l2_penalty * weight_delta,
        )

    weight_delta = minimise(loss_and_gradient, len(PRIOR_WEIGHTS), tolerance=1e-8)
    return replace(detector, weights=weight_delta + PRIOR_WEIGHTS)


def _context_hashes(tokens: Column) -> Column:
    """Hash each token with its neighbours, so that duplicated passages add no new occurrences."""
    return F.transform(
        tokens,
        lambda token, i: F.xxhash64(F.get(tokens, i - 1), token, F.get(tokens, i + 1)),
    )


def _extract_cues(token: Column) -> Column:
    """Return a token and its stems. A trailing space distinguishes the full token from a stem."""
    terminated_token = F.concat(token, F.lit(" "))
    return F.array(
        terminated_token,
        *[terminated_token.substr(1, length) for length in STEM_LENGTHS],
    )


def _select_toxic_cues(sample_df: DataFrame) -> list[str]:
    """Select cues significantly overrepresented in toxic documents, correcting for multiple tests."""
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    toxic_doc = F.when(F.col("toxic"), F.col("min_hash"))
    occurrences = F.arrays_zip("tokens", _context_hashes(F.col("tokens")))
    counts_df = saved(
        sample_df.select(
            "toxic", "min_hash", F.inline(occurrences).alias("token", "use")
        )
        .groupBy("token", "toxic", "use")
        .agg(F.min(toxic_doc).alias("doc"))
        .withColumn("cue", F.explode(F.array_distinct(_extract_cues(F.col("token")))))
        .groupBy("cue")
        .agg(
            F.count_if(toxic_count).alias("toxic"),
            F.count_if(~toxic_count).alias("clean"),
            (F.min("doc") < F.max("doc")).alias("in_several"),
        )
        # The toxic column is a boolean label before this aggregation and a count after it.
        .where(toxic_count + clean_count >= MIN_CUE_USES)
    )
    num_tests, base_rate = counts_df.agg(
        F.count("*"), F.sum(toxic_count) / F.sum(toxic_count + clean_count)
    ).first()
    if not num_tests or base_rate == 1:
        return []
    is_overrepresented = (
        toxic_count * (1 - base_rate) >= clean_count * base_rate * MIN_RATE_RATIO
    )
    # By the Chernoff bound, a split this skewed has probability at most exp(-log_likelihood_ratio).
    base_rate = max(base_rate, MIN_TOXIC_SHARE)
    total = toxic_count + clean_count
    log_likelihood_ratio = toxic_count * F.log(toxic_count / total / base_rate)
    log_likelihood_ratio += F.zeroifnull(
        clean_count * F.log(clean_count / total / (1 - base_rate))
    )
    cues_df = counts_df.where(
        F.col("in_several")
        & is_overrepresented
        & (log_likelihood_ratio > math.log(2 * num_tests))
    )
    return [
        row.cue for row in cues_df.orderBy(toxic_count.desc(), "cue").take(MAX_CUES)
    ]


def _encode_char(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


def _tag_texts(texts: list[str], tagger: Tagger) -> tuple[np.ndarray, pa.Array]:
    """Return each text's evidence (see ``_aggregate_evidence``) and toxic spans."""
    code_points = CodePoints.of(texts)
    chains = _build_chains(code_points)
    marginals = tagger.marginals(chains)
    doc_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(chains.starts, code_points.bounds)),
    )

    is_toxic = marginals > SPAN_THRESHOLD
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~chains.is_first
    first_tokens = np.flatnonzero(is_toxic & ~continues_span)
    last_tokens = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    doc_offsets = code_points.bounds[doc_indices[first_tokens]]
    spans = pa.StructArray.from_arrays(
        [
            chains.starts[first_tokens] - doc_offsets,
            chains.ends[last_tokens] - doc_offsets,
            np.maximum.reduceat(marginals, first_tokens),
        ],
        ["start", "end", "score"],
    )
    span_offsets = np.searchsorted(doc_indices[first_tokens], np.arange(len(texts) + 1))
    return _aggregate_evidence(
        marginals, doc_indices, len(texts)
    ), pa.ListArray.from_arrays(span_offsets, spans)


def _aggregate_evidence(
    marginals: np.ndarray, doc_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's token count, probability of any toxic token and expected toxic count."""
    token_counts = np.bincount(doc_indices, minlength=num_texts)
    above_floor = marginals > NOISE_FLOOR
    max_marginals = np.zeros(num_texts)
    all_clean_prob = np.ones(num_texts)
    np.maximum.at(max_marginals, doc_indices, marginals)
    np.multiply.at(all_clean_prob, doc_indices[above_floor], 1 - marginals[above_floor])
    any_toxic_prob = np.maximum(max_marginals, 1 - all_clean_prob)
    expected_counts = np.bincount(
        doc_indices[above_floor], marginals[above_floor], num_texts
    )
    return np.column_stack([token_counts, any_toxic_prob, expected_counts])


def _build_chains(code_points: CodePoints) -> Chains:
    """Split text into lowercase alphanumeric tokens, with one chain per line and no length limit."""
    symbols = code_points.mapped(_encode_char, np.uint32)
    token_bounds = np.flatnonzero(np.diff(symbols > 0, prepend=False))
    starts = token_bounds[::2].copy()
    ends = token_bounds[1::2].copy()
    line_bounds = np.append(
        0, np.searchsorted(starts, np.flatnonzero(code_points.codes == ord("\n")))
    )
    is_first = np.zeros(len(starts) + 1, bool)
    is_first[line_bounds] = True
    return Chains(symbols, starts, ends, is_first[:-1])
