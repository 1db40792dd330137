"""Quality rules whose cutoffs carry a guarantee on false rejections, with built-in functions only.

The procedure is that of Angelopoulos et al., "Learn then Test" (2021). A third of the labelled
texts gives each rule's signal its usual value and spread among good documents. A *level* then
stands for one cutoff per rule, all the same number of spreads above the usual. On the other two
thirds, an exact binomial test certifies per stratum the levels that reject few good documents.

The levels are nested, so testing them from lenient to strict needs no correction; Bonferroni's
correction covers the strata. Hence, with probability ``1 - error_chance``, the cutoffs reject at
most ``max_false_rejection`` of the good documents in every stratum at once. Documents that fail the
base rules are rejected outright, and lie outside the guarantee.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import let, with_pushdown_barrier
from ledgerloom.llm.documents import text_or_empty, words
from ledgerloom.llm.steps import saved, saved_result
from ledgerloom.operators.joins import prepare_for_skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Each rule's signal as a ratio of two counts; the higher, the worse.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
# Level n lies 2 ** (n / 4) spreads above the usual.
LEVELS_PER_DOUBLING = 4
TOP_LEVEL = 48
MIN_SPREAD = 0.01


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
) -> DataFrame:
    """Per row: ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and the reason.

    The reason is the ``worst_rule``, its ``level`` and the stratum's ``max_level``. ``labels`` has
    ``doc_id`` and ``quality``, 1 for good; null labels are ignored, and of conflicting ones the
    better counts. Null is a stratum like any other. Where the labels are too few to certify any
    level, ``max_level`` is null and only the base rules reject. A null text is empty, and so fails
    them. Repeated rows are judged alike, and other columns are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 0.5):
        raise ValueError(
            "max_false_rejection must lie in (0, 1), and error_chance in (0, 0.5)"
        )

    def build() -> DataFrame:
        stratum = F.to_json(F.struct(*strata)).alias("stratum")
        counted = saved(text_counts(docs, stratum, F.xxhash64("text").alias("content")))
        labelled = saved(
            _distinct_labelled_texts(counted.where(~F.col("base_failed")), labels)
        )
        for_scales = F.pmod("content", F.lit(3)) == 0
        worst = _worst_rule(labelled.where(for_scales & F.col("good")))
        holdout = labelled.where(~for_scales).withColumn("level", worst["level"])
        cutoffs = saved(certified_levels(holdout, max_false_rejection, error_chance))
        within = F.coalesce(F.col("worst.level") <= F.col("max_level"), F.lit(True))
        return (
            counted.withColumn("worst", worst)
            .join(cutoffs, "stratum", "left")
            .select(
                "doc_id",
                *BASE_COUNTS,
                "base_failed",
                (within & ~F.col("base_failed")).alias("kept"),
                F.col("worst.rule").alias("worst_rule"),
                "worst.level",
                "max_level",
            )
        )

    return saved_result(docs.sparkSession, build)


def text_counts(docs: DataFrame, *carried: Column) -> DataFrame:
    """Per row, without a shuffle: ``doc_id``, the carried columns, all counts and ``base_failed``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line. ``n_repeat_words`` counts
    the words inside any three-word window that occurs more than once.
    """
    text = F.col("text")

    def characters(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    texts = docs.select(
        F.struct("doc_id", *carried).alias("row"), text_or_empty().alias("text")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": characters(r"[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_exclamations": characters("!"),
    }
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (
        texts.select("*", with_pushdown_barrier(words=words(text), lines=lines))
        .select(
            "row.*",
            with_pushdown_barrier(
                **{name: count.cast("long") for name, count in counts.items()}
            ),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repetitive)
    )


def certified_levels(
    holdout: DataFrame, max_false_rejection: float, error_chance: float
) -> DataFrame:
    """Per ``stratum``, the ``max_level`` to keep, from rows of ``stratum``, ``good`` and ``level``.

    Any certified level keeps the guarantee, so the one with the fewest errors on the holdout is
    chosen, and of several the most lenient. A stratum with no certified level has no row.
    """
    tallies = saved(holdout.groupBy("stratum", "good", "level").count())
    tests = max(tallies.select("stratum").distinct().count(), 1)
    good = F.col("good")
    rejected = F.col("level") > F.col("max_level")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    p_value = binomial_cdf(
        F.col("false_rejections"), F.col("good"), max_false_rejection
    )
    below_limit = F.col("false_rejections") < F.col("good") * max_false_rejection
    best_first = Window.partitionBy("stratum").orderBy("errors", F.desc("max_level"))
    return (
        tallies.withColumn(
            "max_level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL)))
        )
        .groupBy("stratum", "max_level")
        .agg(
            total(good).alias("good"),
            total(good & rejected).alias("false_rejections"),
            total(good == rejected).alias("errors"),
        )
        .withColumn("p_value", F.when(below_limit, p_value))
        .where(F.col("p_value") <= error_chance / tests)
        .withColumn("choice", F.row_number().over(best_first))
        .where(F.col("choice") == 1)
        .select("stratum", "max_level", "good", "false_rejections", "p_value")
    )


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact chance of at most so many successes, summed in logarithms against underflow."""

    def add_term(state: Column, count: Column) -> Column:
        ratio = (trials - count + 1) / count * (chance / (1 - chance))
        term = state["term"] + F.log(ratio)
        total = F.greatest(term, state["total"]) + F.log1p(
            F.exp(-F.abs(term - state["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    first = trials * math.log1p(-chance)
    return F.aggregate(
        F.array_remove(F.sequence(F.lit(0), successes), 0),
        F.struct(first.alias("term"), first.alias("total")),
        add_term,
        lambda state: F.exp(state["total"]),
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key, which must lead their sort order, with another one."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).eqNullSafe(key(F.get(ordered, i + 1)))
            | key(item).eqNullSafe(key(F.get(ordered, i - 1))),
        )

    return let(F.sort_array(items), with_equal_neighbour)


def _words_in_repeated_windows(all_words: Column) -> Column:
    """Hashes narrow the windows down cheaply, and then the words themselves decide."""

    def places(start: Column) -> list[Column]:
        return [start, *[start + i for i in range(1, WINDOW_WORDS)]]

    def window(start: Column) -> list[Column]:
        return [F.get(all_words, place) for place in places(start)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 31).bitwiseOR(start)

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(all_words) - WINDOW_WORDS)
    alike = _find_duplicates(
        F.transform(starts, hash_and_start), lambda item: F.shiftright(item, 31)
    )
    equal = _find_duplicates(
        F.transform(alike, text_and_start), lambda item: item["text"]
    )
    covered = F.flatten(
        F.transform(equal, lambda item: F.array(*places(item["start"])))
    )
    return F.when(
        F.size(all_words) >= WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _distinct_labelled_texts(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled text once per stratum, as copies are no independent trials."""
    known = labels.select("doc_id", "quality").dropna()
    verdicts = known.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"))
    counts = sorted({count for ratio in RULES.values() for count in ratio})
    return (
        counted.join(prepare_for_skew_join(verdicts), "doc_id")
        .groupBy("stratum", "content", *counts)
        .agg(F.max("good").alias("good"))
    )


def _worst_rule(good: DataFrame) -> Column:
    """A row's highest ``level`` and its ``rule``, on the scales of these good documents."""
    signals = {
        rule: F.zeroifnull(F.try_divide(*ratio)) for rule, ratio in RULES.items()
    }
    # Rounding keeps the scales independent of the order in which tasks finish.
    scales = good.agg(
        *[
            F.array(F.round(F.avg(x), 6), F.round(F.stddev_pop(x), 6))
            for x in signals.values()
        ]
    ).first()
    levels = []
    for (rule, signal), (usual, spread) in zip(signals.items(), scales):
        spreads = (signal - (usual or 0.0)) / max(spread or 0.0, MIN_SPREAD)
        level = F.ceil(F.log2(F.greatest(spreads, F.lit(1.0))) * LEVELS_PER_DOUBLING)
        level = F.least(level, F.lit(TOP_LEVEL)).cast("int")
        levels.append(F.struct(level.alias("level"), F.lit(rule).alias("rule")))
    return F.greatest(*levels)
