"""Near-duplicate line removal using only built-in Spark functions.

Each line is treated as a set of words, which are compared exactly. A line is a duplicate if its
Jaccard similarity with any earlier line, ordered by ``doc_id`` and line number, meets the
threshold. The search uses the exact set-similarity join of Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008), with the filter of Sandes et al., "Bitmap Filter" (2020):

1. Sort words by ascending frequency and deduplicate identical sets, keeping the first occurrence.
2. Generate candidates. Similar sets share one of their rarest words, so only those prefixes are
   joined, using length, positional and bitmap filters. Semi-joins drop the many rows that have no
   candidates.
3. Verify candidates against the actual words. One match is enough to mark a duplicate, so
   candidates are checked in batches of increasing size, and a large cluster of near-duplicates is
   never expanded into all of its pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import let, with_pushdown_barrier
from ledgerloom.llm.documents import deduplicate_by_id, words
from ledgerloom.llm.steps import saved, saved_result
from ledgerloom.operators.joins import (
    prevent_broadcast,
    split_by_bloom_filter,
    bloom_filter_by_keys,
    prepare_for_skew_join,
)
from ledgerloom.session import settings

LINE = ["doc_id", "line_no"]

# Number of hash buckets for word counts. The join stays exact under any fixed word order.
RARITY_CELLS = 1 << 20
# Sets with at most this many words omit the high half of the bitmap, as 64 bits are enough.
SMALL_SET = 48
# Approximate maximum number of prefix words whose postings one prefilter task holds in memory.
PREFIX_WORDS_PER_TASK = 350_000
# Words in about this many prefixes are hot keys. They bypass the prefilter, which would otherwise
# load all of their postings into one task.
HEAVY_LIST = 1024
HEAVY_LIST_SAMPLING = 64
# Approximate number of candidates per line in the first pass, and the growth factor per pass.
FIRST_PORTION = 16
PORTION_GROWTH = 32

# By default, an aggregation's fast hash map holds only 2^16 groups.
_ROOM_FOR_ALL_CELLS = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}


@dataclass(frozen=True)
class _JaccardBounds:
    """Filter bounds for a Jaccard threshold of ``over / under``, in exact integer arithmetic."""

    over: int
    under: int

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length guaranteed to include a word from every similar set."""
        return _floor_divide(size * (self.under - self.over), self.under) + 1

    def largest_partner(self, size: Column, remaining: Column) -> Column:
        """Return the maximum size of a similar set that shares at most ``remaining`` words."""
        return _floor_divide(remaining * (self.over + self.under), self.over) - size

    def reached(self, overlap: Column, size_sum: Column) -> Column:
        return overlap * (self.over + self.under) >= size_sum * self.over

    def band(self, size: Column) -> Column:
        """Bucket a set size to skip most comparisons that would fail the length filter."""
        return F.floor(F.log(size) / math.log(max(self.under / self.over, 1.25)))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and record their count in ``lines_removed``.

    Text is split on line feeds. Lines without words are never duplicates, so null, empty and blank
    texts are unchanged, as are rows with a null ID. Rows that share an ID are deduplicated with
    ``deduplicate_by_id``. Other columns pass through, but ``lines_removed`` is overwritten.
    """
    docs = deduplicate_by_id(docs)
    duplicates = (
        repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_list("line_no"))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(
        prepare_for_skew_join(duplicates.toDF("doc_id", "gone")), "doc_id", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "gone"
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
        )

    text = F.col("row.text")
    text = F.when(F.isnull("gone"), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )
    row = F.col("row").withField("text", text)
    row = row.withField("lines_removed", F.zeroifnull(F.array_size("gone")))
    return rows.select(row.alias("row")).select("row.*")


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each duplicate line's ``doc_id`` and zero-based ``line_no``. IDs must be unique."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be from 0.01 to 1")
    jaccard = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    docs = docs.select("doc_id", "text").dropna()

    def find_duplicates() -> DataFrame:
        unique_sets, exact_duplicates = _split_exact_duplicates(
            saved(_word_sets(docs, jaccard))
        )
        candidates = _filter_postings(unique_sets, jaccard)
        return reduce(
            DataFrame.union,
            _verify_candidates(candidates, docs, jaccard),
            exact_duplicates,
        )

    return saved_result(docs.sparkSession, find_duplicates)


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )


def _split_words(line: Column) -> Column:
    """Split a line into words. The result may contain empty strings.

    Splits on a literal space where possible, which is much faster than using a regex.
    """
    other_whitespace = [F.lit(char.encode()) for char in "\t\v\f\r"]
    needs_regex = reduce(
        or_, [F.contains(line.cast("binary"), char) for char in other_whitespace]
    )
    return F.when(needs_regex, words(line)).otherwise(F.split(line, " "))


def _rarity_bucket(word_hash: Column) -> Column:
    """Map a word to one of ``RARITY_CELLS`` buckets using the top bits of its hash."""
    return F.shiftrightunsigned(word_hash, 64 - (RARITY_CELLS - 1).bit_length())


def _rarity_levels(docs: DataFrame) -> Column:
    """Return a scalar subquery of per-bucket XOR masks that set a hash's top byte to a log count."""
    # Each task shuffles nearly every bucket regardless of its input size, so use one task per core.
    texts = docs.select("text").coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    # Placeholder rows with null text ensure that every bucket is present. Adding them before the
    # split lets words be aggregated directly; a later union would first copy each into a row.
    counts = (
        texts.unionByName(
            docs.sparkSession.range(RARITY_CELLS), allowMissingColumns=True
        )
        .select("id", F.explode_outer(F.split("text", "\n")).alias("line"))
        .select("id", F.explode_outer(F.split("line", " ")).alias("word"))
        .groupBy(F.coalesce("id", _rarity_bucket(F.xxhash64("word"))).alias("id"))
        .count()
    )
    level = F.least(F.floor(F.log2("count") * 3), F.lit(127))
    top_byte = _floor_divide(F.col("id") * 256, RARITY_CELLS)
    sorted_buckets = F.sort_array(
        F.collect_list(F.col("id") * 256 + level.bitwiseXOR(top_byte))
    )
    xor_masks = F.transform(
        sorted_buckets, lambda bucket: F.shiftleft(bucket % 256, 56)
    )
    with settings(docs.sparkSession, _ROOM_FOR_ALL_CELLS):
        return saved(counts.agg(xor_masks.alias("levels"))).scalar()


def _word_sets(docs: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Compute a 128-bit fingerprint, size, prefix and 128-bit bitmap for each non-empty word set.

    Each word is encoded as a token: its rarity level followed by 56 bits of its hash. The bitmap is
    stored as the XOR of its two halves plus its high half, which is omitted for small sets.
    """

    def encode_token(word_hash: Column) -> Column:
        # The level is never null, but marking it non-nullable lets Spark sort the tokens unboxed.
        return F.coalesce(
            F.col("levels")[_rarity_bucket(word_hash)], F.lit(0)
        ).bitwiseXOR(word_hash)

    def build_bitmap(min_bit: int) -> Column:
        bits = [
            f"shiftleft({int(position >= min_bit)}L, {position % 64})"
            for position in range(128)
        ]
        masks = F.expr(f"array({', '.join(bits)})")
        zero = F.lit(0).cast("long")
        return F.aggregate(
            "tokens", zero, lambda acc, x: acc.bitwiseXOR(masks[x.bitwiseAND(127)])
        )

    hashes = F.array_distinct(
        F.transform(_split_words(F.col("line")), lambda word: F.xxhash64(word))
    )
    size = F.size("tokens").cast("long")
    # Barriers stop each step from being inlined into the next lambda, where it would skip codegen.
    return (
        _lines(docs)
        .select(*LINE, F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes"))
        .select(*LINE, with_pushdown_barrier(hashes=F.col("hashes")))
        .withColumn("levels", _rarity_levels(docs))
        .select(
            *LINE, F.sort_array(F.transform("hashes", encode_token)).alias("tokens")
        )
        .select(*LINE, with_pushdown_barrier(tokens=F.col("tokens")))
        .where(size > 0)
        .select(
            *LINE,
            F.xxhash64("tokens").alias("identity"),
            F.xxhash64(size, "tokens").alias("second_identity"),
            size.alias("size"),
            F.slice("tokens", 1, jaccard.prefix_length(size).cast("int")).alias(
                "prefix"
            ),
            build_bitmap(0).alias("folded_bitmap"),
            F.when(size > SMALL_SET, build_bitmap(64)).alias("high_bitmap"),
        )
    )


def _split_exact_duplicates(word_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each word set and the line keys of its later duplicates.

    Only sets whose fingerprint may be duplicated are shuffled.
    """
    hash_cols = ["identity", "second_identity"]
    duplicate_hashes = word_sets.groupBy("identity").count().where(F.col("count") > 1)
    candidates, unique_sets = split_by_bloom_filter(
        word_sets, duplicate_hashes, ["identity"]
    )
    first = F.min(F.struct(*LINE, *word_sets.drop(*LINE, *hash_cols).columns)).alias(
        "first"
    )
    first_occurrences = saved(
        candidates.groupBy(*hash_cols).agg(first).select("first.*")
    )
    duplicates = candidates.select(*LINE).join(first_occurrences, LINE, "left_anti")
    return unique_sets.drop(*hash_cols).unionByName(first_occurrences), duplicates


def _postings(word_sets: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Build an inverted index with one row per set, prefix word and candidate size band.

    Pairs join in the larger set's band. ``remaining`` counts the current word and those after it.
    """
    size = F.col("size")
    remaining = F.col("size") - F.col("place")
    max_size = jaccard.largest_partner(size, remaining)
    last_band = F.when(max_size > size, jaccard.band(max_size)).otherwise(
        F.col("own_band")
    )
    return (
        word_sets.withColumn("own_band", jaccard.band(size))
        .select("*", F.posexplode("prefix").alias("place", "token"))
        .withColumn("band", F.explode(F.sequence("own_band", last_band)))
        .select(
            F.xxhash64("token", "band").alias("list"),
            *LINE,
            "size",
            remaining.alias("remaining"),
            "folded_bitmap",
            "high_bitmap",
        )
    )


def _join_candidates(
    a: DataFrame, b: DataFrame, jaccard: _JaccardBounds, order: str, how: str
) -> DataFrame:
    """Join postings on ``list``, applying all filters and comparing line keys with ``order``."""

    def pair_min(name: str) -> Column:
        return F.least(f"a.{name}", f"b.{name}")

    def pair_xor(name: str) -> Column:
        return F.expr(f"coalesce(a.{name} ^ b.{name}, 0)")

    size_sum = F.col("a.size") + F.col("b.size")
    high_diff = pair_xor("high_bitmap")
    low_diff = pair_xor("folded_bitmap").bitwiseXOR(high_diff)
    doubled_overlap = size_sum - F.bit_count(low_diff) - F.bit_count(high_diff)
    condition = (
        (F.col("a.list") == F.col("b.list"))
        & jaccard.reached(doubled_overlap, size_sum * 2)
        & jaccard.reached(pair_min("remaining"), size_sum)
        & jaccard.reached(pair_min("size"), size_sum)
        & F.expr(f"(a.doc_id, a.line_no) {order} (b.doc_id, b.line_no)")
    )
    return a.alias("a").join(b.alias("b"), condition, how)


def _filter_postings(word_sets: DataFrame, jaccard: _JaccardBounds) -> DataFrame:
    """Prefilter and materialize postings, keeping those with a candidate match or a hot key.

    Hot keys are detected from a sample of lines. Sampling affects only which postings bypass the
    prefilter, not which duplicates are found.
    """
    sampled = _postings(
        word_sets.where(F.xxhash64(*LINE) % HEAVY_LIST_SAMPLING == 0), jaccard
    )
    is_hot = F.col("count") * HEAVY_LIST_SAMPLING >= HEAVY_LIST
    hot_keys = saved(sampled.groupBy("list").count().where(is_hot).select("list"))
    postings = _postings(word_sets, jaccard)
    unskewed = postings.join(hot_keys, "list", "left_anti")
    # A hash join avoids two sorts but can't spill, so scale the partition count to bound task size.
    filtered = _join_candidates(
        unskewed, unskewed.hint("shuffle_hash"), jaccard, "!=", "left_semi"
    )
    num_prefix_words = (
        word_sets.agg(F.sum(jaccard.prefix_length(F.col("size")))).first()[0] or 0
    )
    cores = word_sets.sparkSession.sparkContext.defaultParallelism
    # An explicit repartition would stop the two sides of the join from reusing one shuffle.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            max(num_prefix_words // PREFIX_WORDS_PER_TASK + 1, cores)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(word_sets.sparkSession, shuffle_conf):
        return saved(filtered.unionByName(postings.join(hot_keys, "list", "left_semi")))


def _verify_candidates(
    candidates: DataFrame, docs: DataFrame, jaccard: _JaccardBounds
) -> Iterator[DataFrame]:
    """Yield the lines confirmed as near-duplicates of an earlier line, one DataFrame per pass.

    Each posting is hashed to a slot (``turn``), so that a line has about one candidate per slot
    across its posting lists. Passes continue until all unmatched lines have been checked against
    every slot.
    """
    line_keys = saved(candidates.select(*LINE).distinct())
    lines = bloom_filter_by_keys(
        _lines(bloom_filter_by_keys(docs, line_keys, ["doc_id"])), line_keys, LINE
    )
    candidate_lines = lines.join(prevent_broadcast(line_keys), LINE, "left_semi")
    texts = saved(candidate_lines.select(F.struct(*LINE).alias("place"), "line"))
    num_slots = F.col("count") * jaccard.prefix_length(F.col("size"))
    queue = saved(
        candidates.join(
            prepare_for_skew_join(candidates.groupBy("list").count()), "list"
        )
        .withColumn("turn", F.pmod(F.xxhash64("list", *LINE), num_slots))
        .drop("count")
    )
    max_slot = queue.agg(F.max("turn")).first()[0]
    word_sets = with_pushdown_barrier(
        later_words=F.array_except(_split_words(F.col("later_line")), F.lit([""])),
        earlier_words=F.array_except(_split_words(F.col("earlier_line")), F.lit([""])),
    )
    is_similar = jaccard.reached(
        F.size(F.array_intersect("later_words", "earlier_words")).cast("long"),
        (F.size("later_words") + F.size("earlier_words")).cast("long"),
    )

    unmatched = candidates
    start = 0
    end = FIRST_PORTION
    while max_slot is not None:
        batch = queue.where(F.col("turn").between(start, end - 1))
        pairs = _join_candidates(unmatched, batch, jaccard, ">", "inner").select(
            F.struct("a.doc_id", "a.line_no").alias("later"),
            F.struct("b.doc_id", "b.line_no").alias("earlier"),
        )
        duplicates = saved(
            pairs.distinct()
            .join(texts.toDF("earlier", "earlier_line"), "earlier")
            .join(texts.toDF("later", "later_line"), "later")
            .select("later", word_sets)
            .where(is_similar)
            .select("later.*")
            .distinct()
        )
        yield duplicates
        if end > max_slot:
            return
        unmatched = saved(unmatched.join(duplicates, LINE, "left_anti"))
        start, end = end, end * PORTION_GROWTH
