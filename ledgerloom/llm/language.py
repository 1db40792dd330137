"""Language identification using interpolated Kneser-Ney character n-gram models.

Probabilities are estimated from the n-gram counts of all training documents, following Chen and
Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998). Each text is
assigned the language with the lowest per-character cross-entropy. Confidence scores and rejection
thresholds are calibrated on a 10% holdout set, using a trial model trained on the remaining texts.

Letters and combining marks are lowercased, and all other characters are mapped to a space. Each
n-gram is packed into a 64-bit integer of 16-bit symbols, with the last character in the low bits.

Models grow with the corpus and are never pruned. Tasks keep the most frequent contexts in memory.
N-grams that need any other context are scored by joining the full table, with identical results.
"""

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import CodePoints, split_by_text_size
from ledgerloom.llm.steps import saved, saved_result
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.sources.scratch import scratch_scope
from ledgerloom.sources.tables import create_small_dataframe

UNDETERMINED = "und"
ORDER = 4
SYMBOL_BITS = 16
CALIBRATION_FOLDS = 10
SHARPNESS_CHOICES = [2 ** (step / 2) for step in range(-10, 7)]

_SPACE = ord(" ")
_RARITY_STEPS_PER_BIT = 8
_TEXT_BYTES_PER_STEP = 3 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashArray:
    """An n-gram lookup table that uses binary search over sorted, collision-free hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = ngrams * _MULTIPLIER
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], values[sort_idx])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated n-gram model: P(char | context) = weight(n-gram) + backoff(context) *
    P(char | context[1:])."""

    weights: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, ngrams: np.ndarray, weights: np.ndarray) -> "CharacterModel":
        contexts, context_idx = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        backoffs = 1 - np.bincount(context_idx, weights)
        return cls(HashArray.of(ngrams, weights), HashArray.of(contexts, backoffs))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their cross-entropy rejection thresholds.

    Each context is loaded into ``models`` for all languages or for none. If any context is not
    loaded, ``whole_table`` provides the ``weight`` of every ``lang`` and ``gram``.
    """

    models: dict[str, CharacterModel]
    whole_table: DataFrame | None = None
    max_entropy: dict[str, float] = field(default_factory=dict)
    sharpness: float = 1.0

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams whose contexts are in ``models`` at every order."""
        loaded_hashes = np.concatenate(
            [model.backoffs.hashes for model in self.models.values()]
        )
        contexts = [
            ngrams >> SYMBOL_BITS & np.uint64(_mask(order)) for order in range(ORDER)
        ]
        return np.isin(np.array(contexts) * _MULTIPLIER, loaded_hashes).all(axis=0)

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield P(last character | context) for every n-gram, as one array per model."""
        keys_by_order = []
        for order in range(1, ORDER + 1):
            suffix = ngrams & np.uint64(_mask(order))
            keys_by_order.append(
                (
                    *np.unique(suffix * _MULTIPLIER, return_inverse=True),
                    *np.unique(
                        (suffix >> SYMBOL_BITS) * _MULTIPLIER, return_inverse=True
                    ),
                )
            )
        for model in self.models.values():
            prob = 2.0**-SYMBOL_BITS
            for suffix_hashes, suffix, context_hashes, context in keys_by_order:
                backoff = model.backoffs.get(context_hashes, 1.0)[context]
                prob = model.weights.get(suffix_hashes, 0.0)[suffix] + backoff * prob
            yield prob


def train_identifier(
    docs: DataFrame, rejection_rate: float = 0.01, max_in_memory_ngrams: int = 2_000_000
) -> LanguageIdentifier:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``.

    ``rejection_rate`` is the fraction of a language's held-out texts that its threshold rejects.
    ``max_in_memory_ngrams`` caps the number of n-grams sent to each task. It affects scoring
    performance but not the scores.
    """
    is_holdout = F.xxhash64("text") % CALIBRATION_FOLDS == 0
    labeled_docs = docs.select("lang", "text").where(
        F.isnotnull("lang") & _has_letter()
    )
    counts = _count_ngrams(labeled_docs.withColumn("set_aside", is_holdout))
    weights = saved_result(docs.sparkSession, lambda: kneser_ney_weights(counts))
    with scratch_scope():
        trial_model = _load_identifier(weights.where("is_trial"), max_in_memory_ngrams)
        trial_model = _calibrate(
            labeled_docs.where(is_holdout), trial_model, rejection_rate
        )
    full_model = _load_identifier(weights.where("NOT is_trial"), max_in_memory_ngrams)
    return replace(
        full_model, max_entropy=trial_model.max_entropy, sharpness=trial_model.sharpness
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``entropy`` and ``rejected`` for each row.

    ``score`` is the calibrated probability of ``lang_pred`` among the trained languages, and
    ``entropy`` is in bits per character. A text is rejected if its entropy exceeds that language's
    threshold or its score is below 0.5. Ties are broken by language name. If the text is null or
    has no letters, or no languages were trained, the result is ``und`` with score 0, rejected.
    Duplicate rows and null IDs get no special handling, and other columns are ignored.
    """
    langs = list(identifier.models)
    thresholds = [identifier.max_entropy.get(lang, float("inf")) for lang in langs]
    entropy = F.when(F.col("characters") > 0, F.array_min("entropies"))
    best_idx = F.array_position("entropies", entropy).cast("int") - 1
    score = F.zeroifnull(F.exp(_log_probability(entropy, identifier.sharpness)))
    rejected = (entropy > F.get(F.lit(thresholds).cast("array<double>"), best_idx)) | (
        score < 0.5
    )
    lang_pred = F.coalesce(
        F.get(F.lit(langs).cast("array<string>"), best_idx), F.lit(UNDETERMINED)
    )
    texts = docs.select(
        "doc_id", F.when(_has_letter(), F.col("text")).otherwise("").alias("text")
    )
    return _entropies(texts, "doc_id", identifier).select(
        "doc_id",
        lang_pred.alias("lang_pred"),
        score.alias("score"),
        entropy.alias("entropy"),
        rejected.alias("rejected"),
    )


def kneser_ney_weights(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted ``weight`` within its context from highest-order counts.

    Lower orders use continuation counts (the number of distinct preceding characters). Each order's
    discount is n1 / (n1 + 2 n2), where n1 and n2 are the numbers of n-grams with counts of one and
    two, both add-one smoothed. ``rarity`` buckets each context by the highest relative frequency of
    any of its n-grams in any language.
    """
    model_keys = ["is_trial", "lang"]
    highest_order = saved(counts)
    suffixes = [
        F.struct(
            F.lit(order).alias("order"),
            _ngram_suffix(order).alias("gram"),
            F.shiftright("gram", order * SYMBOL_BITS)
            .bitwiseAND(_mask(1))
            .alias("before"),
        )
        for order in range(1, ORDER)
    ]
    lower_orders = highest_order.select(
        *model_keys, F.inline(F.array(*suffixes))
    ).distinct()
    lower_orders = lower_orders.groupBy(*model_keys, "order", "gram").count()
    ngrams = lower_orders.unionByName(highest_order.withColumn("order", F.lit(ORDER)))

    count = F.col("count")
    n1 = F.count_if(count == 1) + 1
    n2 = F.count_if(count == 2) + 1
    order_stats = ngrams.groupBy(*model_keys, "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum(count).alias("total")
    )
    context_window = Window.partitionBy("is_trial", "context")
    context_lang_window = Window.partitionBy("is_trial", "context", "lang")
    max_frequency = F.max(count / F.col("total")).over(context_window)
    return (
        ngrams.join(saved(order_stats), [*model_keys, "order"])
        .withColumn("context", _ngram_context())
        .withColumn("rarity", F.floor(-F.log2(max_frequency) * _RARITY_STEPS_PER_BIT))
        .withColumn(
            "weight",
            (count - F.col("discount")) / F.sum(count).over(context_lang_window),
        )
        .select(*model_keys, "gram", "weight", "rarity")
    )


def extract_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character of the padded texts, and each text's offset."""
    joined = CodePoints.of([" " * (ORDER - 1) + text for text in texts])
    symbols = np.append(
        np.full(ORDER - 1, _SPACE, "<u2"), joined.mapped(_encode_char, np.uint16)
    )
    rev_symbols = symbols[::-1].copy()
    windows = np.ndarray(
        len(joined.codes), "<u8", rev_symbols, strides=rev_symbols.strides
    )
    return windows[::-1].copy(), joined.bounds[:-1]


def _encode_char(character: str) -> int:
    """Encode a character in 16 bits, mapping non-BMP letters into the unused surrogate range."""
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code = ord(character.lower()[0])
    return code if code <= _mask(1) else 0xD800 + code % 0x800


def _mask(order: int) -> int:
    return (1 << order * SYMBOL_BITS) - 1


def _ngram_suffix(order: int) -> Column:
    return F.col("gram") if order == ORDER else F.col("gram").bitwiseAND(_mask(order))


def _ngram_context() -> Column:
    return F.shiftrightunsigned("gram", SYMBOL_BITS)


def _is_predicted(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask of the n-grams to score, counting consecutive spaces as one character."""
    return ngrams & np.uint64(_mask(2)) != _SPACE << SYMBOL_BITS | _SPACE


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngrams(labeled_docs: DataFrame) -> DataFrame:
    """Count n-grams per language for both the full model and the trial model."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, _TEXT_BYTES_PER_STEP):
            groups = defaultdict(list)
            for lang, text, is_holdout in zip(*batch.to_pydict().values()):
                groups[lang, is_holdout].append(text)
            for (lang, is_holdout), texts in groups.items():
                ngrams, counts = np.unique(extract_ngrams(texts)[0], return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "full": counts,
                        "trial": counts * (not is_holdout),
                    }
                ).filter(_is_predicted(ngrams))

    model_counts = F.stack(F.lit(2), F.lit(False), "full", F.lit(True), "trial")
    return (
        labeled_docs.mapInArrow(
            count_partition, "lang STRING, gram BIGINT, full BIGINT, trial BIGINT"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("full").alias("full"), F.sum("trial").alias("trial"))
        .select("lang", "gram", model_counts.alias("is_trial", "count"))
        .where(F.col("count") > 0)
    )


def _load_identifier(
    weights: DataFrame, max_in_memory_ngrams: int
) -> LanguageIdentifier:
    """Load as many complete contexts as fit in ``max_in_memory_ngrams``, most frequent first."""
    rarity_counts = weights.groupBy("lang", "rarity").count().collect()
    bucket_sizes = Counter()
    for _, rarity, count in rarity_counts:
        bucket_sizes[rarity] += count
    buckets = sorted(bucket_sizes)
    totals = accumulate(bucket_sizes[bucket] for bucket in buckets)
    excluded = [
        bucket for bucket, total in zip(buckets, totals) if total > max_in_memory_ngrams
    ]
    table = (
        weights.where(F.col("rarity") < excluded[0]) if excluded else weights
    ).toArrow()
    models = {}
    for lang in sorted({row.lang for row in rarity_counts}):
        lang_table = table.filter(pc.field("lang") == lang)
        ngrams = lang_table["gram"].to_numpy().view(np.uint64)
        models[lang] = CharacterModel.of(ngrams, lang_table["weight"].to_numpy())
    return LanguageIdentifier(
        models, weights.select("lang", "gram", "weight") if excluded else None
    )


def _entropies(docs: DataFrame, key: str, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``key``, character count (``characters``) and per-model ``entropies``."""
    scored = _in_memory_entropies(docs, key, identifier)
    if identifier.whole_table is None:
        return scored.drop("deferred")
    scored = saved(scored.withColumn("row_id", F.monotonically_increasing_id()))
    deferred = scored.select("row_id", F.explode("deferred").alias("gram"))
    ngram_bits = saved(
        _lookup_ngram_bits(saved(deferred.select("gram").distinct()), identifier)
    )
    total_bits = F.array(
        *[F.sum(F.col("bits")[i]) for i in range(len(identifier.models))]
    )
    deferred_by_row = salted_lookup(deferred, ngram_bits, "gram", "row_id").groupBy(
        "row_id"
    )
    combined = F.zip_with(
        "entropies", "bits", lambda partial, bits: partial + bits / F.col("characters")
    )
    return scored.join(
        deferred_by_row.agg(total_bits.alias("bits")), "row_id", "left"
    ).select(key, "characters", F.coalesce(combined, "entropies").alias("entropies"))


def _in_memory_entropies(
    docs: DataFrame, key: str, identifier: LanguageIdentifier
) -> DataFrame:
    """Compute partial entropies in memory, returning n-grams that need a join as ``deferred``."""
    local_identifier = LanguageIdentifier(identifier.models)
    is_complete = identifier.whole_table is None

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, _TEXT_BYTES_PER_STEP):
            ngrams, starts = extract_ngrams(batch["text"].to_pylist())
            ngram_idx, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
            is_counted = _is_predicted(unique_ngrams)
            is_scored = is_counted & (
                is_complete or local_identifier.holds(unique_ngrams)
            )
            char_counts = np.add.reduceat(
                is_counted.take(ngram_idx), starts, dtype=np.int64
            )
            entropies = np.zeros((len(starts), len(local_identifier.models)))
            for column, probs in zip(
                entropies.T, local_identifier.probabilities(unique_ngrams)
            ):
                bits = np.add.reduceat(
                    (-np.log2(probs) * is_scored).take(ngram_idx), starts
                )
                column[:] = bits / np.maximum(char_counts, 1)
            deferred = np.flatnonzero((is_counted & ~is_scored).take(ngram_idx))
            offsets = np.searchsorted(deferred, np.append(starts, len(ngrams)))
            yield pa.record_batch(
                {
                    key: batch[key],
                    "characters": char_counts,
                    "entropies": list(entropies),
                    "deferred": pa.ListArray.from_arrays(
                        offsets, ngrams[deferred].view(np.int64)
                    ),
                }
            )

    metrics_ddl = "characters BIGINT, entropies ARRAY<DOUBLE>, deferred ARRAY<BIGINT>"
    schema = f"{docs.select(key).schema.toDDL()}, {metrics_ddl}"
    return docs.select(key, "text").mapInArrow(score_partition, schema)


def _lookup_ngram_bits(ngrams: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Compute each distinct n-gram's per-model surprisal (``bits``) from the full weights table.

    Probabilities are interpolated one order at a time over distinct suffixes. This bounds skew: no
    join key has more rows per language than there are symbols.
    """
    langs = list(identifier.models)
    weights = identifier.whole_table
    contexts = weights.groupBy("lang", _ngram_context().alias("context"))
    backoffs = saved(contexts.agg((1 - F.sum("weight")).alias("backoff")))
    uniform = [(lang, 0, 2.0**-SYMBOL_BITS) for lang in langs]
    probs = create_small_dataframe(
        ngrams.sparkSession, uniform, "lang STRING, gram BIGINT, chance DOUBLE"
    )
    interpolated = F.zeroifnull("weight") + F.coalesce("backoff", F.lit(1.0)) * F.col(
        "chance"
    )
    for order in range(1, ORDER + 1):
        probs = (
            ngrams.select(_ngram_suffix(order).alias("gram"))
            .distinct()
            .withColumns(
                {"shorter": _ngram_suffix(order - 1), "context": _ngram_context()}
            )
            .join(probs.withColumnRenamed("gram", "shorter"), "shorter")
            .join(weights, ["lang", "gram"], "left")
            .join(backoffs, ["lang", "context"], "left")
            .select("lang", "gram", interpolated.alias("chance"))
        )
    bits = [F.max(F.when(F.col("lang") == lang, -F.log2("chance"))) for lang in langs]
    return probs.groupBy("gram").agg(F.array(*bits).alias("bits"))


def _log_probability(entropy: Column, sharpness: float) -> Column:
    """Compute a log-softmax over languages, scaling logits by the square root of text length."""
    scale = F.sqrt("characters") * sharpness
    min_entropy = F.array_min("entropies")
    total = F.aggregate(
        "entropies", F.lit(0.0), lambda acc, x: acc + F.exp((min_entropy - x) * scale)
    )
    return (min_entropy - entropy) * scale - F.log(total)


def _calibrate(
    holdout: DataFrame, trial_model: LanguageIdentifier, rejection_rate: float
) -> LanguageIdentifier:
    """Fit the sharpness by minimizing log loss, and set per-language entropy quantile thresholds."""
    langs = list(trial_model.models)
    if not langs:
        return trial_model
    label_entropy = F.get(
        "entropies", F.array_position(F.lit(langs), F.col("lang")).cast("int") - 1
    )
    losses = [
        F.sum(-_log_probability(label_entropy, sharpness))
        for sharpness in SHARPNESS_CHOICES
    ]
    threshold = F.percentile(F.ceil(label_entropy * 100) / 100, 1 - rejection_rate)
    scored = _entropies(holdout.where(F.col("lang").isin(langs)), "lang", trial_model)
    rows = (
        scored.groupBy("lang").agg(threshold, F.array(*losses), F.count("*")).collect()
    )
    if not rows:
        return trial_model
    # An L1 penalty keeps the sharpness finite when the trial model makes no errors.
    regularized_losses = (
        np.sum([losses for _, _, losses, _ in rows], axis=0) + SHARPNESS_CHOICES
    )
    thresholds = {
        lang: threshold
        for lang, threshold, _, count in rows
        if count * rejection_rate >= 1
    }
    return replace(
        trial_model,
        max_entropy=thresholds,
        sharpness=SHARPNESS_CHOICES[regularized_losses.argmin()],
    )
