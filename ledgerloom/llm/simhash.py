"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

Fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
The search follows Zhang et al., "HmSearch" (2013): if two fingerprints differ in at most k bits,
then one of k // 2 + 1 segments differs in at most one. Each segment is therefore indexed by its
exact value, and once more for each of its bits with that bit as a wildcard.
"""

import string
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.evaluation import with_pushdown_barrier
from ledgerloom.llm.components import group_roots
from ledgerloom.llm.documents import deduplicate_by_id, text_or_empty, words
from ledgerloom.llm.steps import saved, saved_result
from ledgerloom.operators.joins import prevent_broadcast

BITS = 64
# Segment buckets with more fingerprints than this are split again instead of compared pairwise.
CROWD = 256


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in over half the XXH64 hashes of the text's shingles, after ASCII
    lowercasing. Text shorter than a shingle is treated as one shingle. Null, empty or blank text
    has fingerprint 0. Rows with the same id and text are deduplicated; other columns are ignored.
    """
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    num_words = F.size("words")
    starts = F.when(
        num_words > 0,
        F.sequence(F.lit(0), F.greatest(num_words - shingle_words, F.lit(0))),
    )
    shingle = F.concat_ws(
        " ", *[F.get("words", F.col("start") + i) for i in range(shingle_words)]
    )
    shingle_hash = F.when(F.col("start").isNotNull(), F.xxhash64(shingle)).otherwise(0)
    hashes_df = (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("content"),
            with_pushdown_barrier(words=words(lowercase_text)),
        )
        .withColumn("start", F.explode_outer(starts))
        .select("doc_id", "content", shingle_hash.alias("hash"))
    )

    # Each sum packs the counters for two bit positions, one in each half of a long.
    half = BITS // 2
    packed_sums = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(1 << half | 1))
        for bit in range(half)
    ]
    counts_df = hashes_df.groupBy("doc_id", "content").agg(
        F.array(*packed_sums).alias("sums"), F.count("*").alias("shingles")
    )
    bit_counts = [F.col("sums")[bit].bitwiseAND((1 << half) - 1) for bit in range(half)]
    bit_counts += [F.shiftright(F.col("sums")[bit], half) for bit in range(half)]
    bits = [
        F.shiftleft((count * 2 > F.col("shingles")).cast("long"), bit)
        for bit, count in enumerate(bit_counts)
    ]
    return counts_df.select(
        "doc_id", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return fingerprints with ``component_id``, the smallest id in their connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Rows with
    a null id are connected like any other; a component of only such rows has a null ``component_id``.
    """

    def build() -> DataFrame:
        fingerprints_df = saved(compute_fingerprints(docs, shingle_words))
        distinct_df = saved(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first_id")
            )
        )
        # Avoid broadcasts: these tables grow with the corpus and are larger as hash tables than on disk.
        roots_df = prevent_broadcast(
            group_roots(find_near_duplicate_pairs(distinct_df, max_distance))
        )
        with_roots_df = saved(
            distinct_df.join(
                roots_df, F.col("fingerprint") == F.col("high"), "left"
            ).select(
                "fingerprint",
                "first_id",
                F.coalesce("low", "fingerprint").alias("root"),
            )
        )
        component_ids_df = saved(
            with_roots_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        components_df = with_roots_df.join(prevent_broadcast(component_ids_df), "root")
        return fingerprints_df.join(
            prevent_broadcast(components_df), "fingerprint"
        ).select("doc_id", "fingerprint", "component_id")

    return saved_result(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Duplicate ids are first resolved by ``deduplicate_by_id``. All rows with a null id are kept.
    """
    docs = deduplicate_by_id(docs)
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids_df = groups_df.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    rows_df = docs.select("doc_id", F.struct("*").alias("row"))
    return rows_df.join(saved(duplicate_ids_df), "doc_id", "left_anti").select("row.*")


def find_near_duplicate_pairs(
    distinct_df: DataFrame, max_distance: int, max_bucket_size: int = CROWD
) -> DataFrame:
    """Find all pairs ``high > low`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair is emitted once per matching segment. A fingerprint is compared with at most
    ``max_bucket_size`` others per signature: if both sides are in oversized buckets, the search
    repeats within that signature on the remaining bits. ``max_bucket_size`` therefore affects how
    a pair is found, but not recall.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    pending_df = distinct_df.select(
        "fingerprint",
        F.lit(0).cast("long").alias("signature"),
        F.col("fingerprint").alias("open_bits"),
        F.lit(0).alias("wildcards"),
        F.lit(0).alias("wild_bits"),
    )
    num_segments = max_distance // 2 + 1
    width = BITS
    pair_dfs = []
    segment_key = ["signature", "segment", "value"]
    while True:
        segments_df = _split_segments(pending_df, width, num_segments)
        can_split = F.lit(width - width // num_segments >= num_segments)
        bucket_sizes_df = segments_df.groupBy(*segment_key).count()
        oversized_df = saved(
            bucket_sizes_df.where((F.col("count") > max_bucket_size) & can_split)
        )
        flagged_df = segments_df.join(oversized_df, segment_key, "left")
        variants_df = _segment_signatures(
            flagged_df.withColumn("crowded", F.isnotnull("count")), max_distance
        )
        pair_dfs.append(_find_verified_pairs(variants_df, max_distance))
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        pending_df = saved(variants_df.where("crowded").select(*pending_df.columns))
        width -= width // num_segments


def _low_bits(value: Column, num_bits: int) -> Column:
    return value.bitwiseAND((1 << num_bits) - 1) if num_bits < BITS else value


def _split_segments(df: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Split the lowest ``width`` bits of ``open_bits`` into segments, each with the remaining bits."""
    bits, segments = F.col("open_bits"), []
    for index, (start, end) in enumerate(
        pairwise(width * i // num_segments for i in range(num_segments + 1))
    ):
        high_bits = _low_bits(F.shiftrightunsigned(bits, end), BITS - end)
        segments.append(
            F.struct(
                F.lit(index).alias("segment"),
                F.lit(end - start).alias("width"),
                _low_bits(F.shiftrightunsigned(bits, start), end - start).alias(
                    "value"
                ),
                F.shiftleft(high_bits, start)
                .bitwiseOR(_low_bits(bits, start))
                .alias("open_bits"),
            )
        )
    return df.select(*df.drop("open_bits").columns, F.inline(F.array(*segments)))


def _segment_signatures(segments_df: DataFrame, max_distance: int) -> DataFrame:
    """Generate each segment's exact signature (``place`` -1) and one per wildcard position."""
    last_position = F.when(
        F.col("wildcards") < max_distance, F.col("width") - 1
    ).otherwise(-1)
    is_wildcard = F.col("place") >= 0
    wildcard_mask = F.call_function(
        "shiftleft", is_wildcard.cast("long"), F.col("place")
    )
    bit = (F.col("value").bitwiseAND(wildcard_mask) != 0).cast("int")
    variant = F.col("value").bitwiseOR(wildcard_mask)
    wildcard_bits = F.col("wild_bits") + F.call_function(
        "shiftleft", bit, F.col("wildcards")
    )
    return segments_df.withColumn(
        "place", F.explode(F.sequence(F.lit(-1), last_position))
    ).select(
        "fingerprint",
        "open_bits",
        "crowded",
        F.xxhash64("signature", "segment", "place", variant).alias("signature"),
        (F.col("wildcards") + is_wildcard.cast("int")).alias("wildcards"),
        wildcard_bits.alias("wild_bits"),
        F.when(is_wildcard, bit).alias("side"),
    )


def _find_verified_pairs(variants_df: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and keep the pairs within ``max_distance`` bits.

    Pairs that agree on a wildcard bit are skipped, since the exact signature already matches them.
    """
    left_df = variants_df.where(~F.col("side").eqNullSafe(1)).alias("a")
    right_df = variants_df.where(~F.col("side").eqNullSafe(0)).alias("b")
    join_condition = F.expr(f"""a.signature = b.signature
        AND NOT (a.crowded AND b.crowded)
        AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance:d}
        AND bit_count(a.wild_bits ^ b.wild_bits) = a.wildcards
        AND (a.wild_bits, a.fingerprint) < (b.wild_bits, b.fingerprint)""")
    return left_df.join(prevent_broadcast(right_df), join_condition).select(
        F.greatest("a.fingerprint", "b.fingerprint").alias("high"),
        F.least("a.fingerprint", "b.fingerprint").alias("low"),
    )
