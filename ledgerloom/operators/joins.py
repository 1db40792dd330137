"""Join helpers that handle data skew.

Lookup tables such as companies grow with the data, so none gets a broadcast hint. Spark broadcasts
a side it estimates to be small; otherwise it shuffles, and adaptive query execution (AQE) splits
skewed partitions. AQE skips this if the next step groups by the join key, so jobs aggregate first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import shuffle_width
from ledgerloom.sources.scratch import materialize

# Hot keys are salted into buckets sized so that this many make up one task's rows.
PIECES_PER_TASK = 4
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it to skewed data on its grouping key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. Without this
    hint, the join would reuse the aggregation's partitioning and hot keys would not be split.
    """
    return aggregated.hint("rebalance")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates a DataFrame's size from its source files. For exploded or highly compressed
    data, it could otherwise broadcast a table many times larger than the broadcast threshold.
    """
    return df.hint("merge")


def filter_named_companies(companies: DataFrame) -> DataFrame:
    """Drop companies with a null name. The averaging reports group by name and exclude them."""
    return companies.where(F.col("name").isNotNull())


def with_company(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``ticker`` and ``company_name`` by ``company_id``, dropping unknown companies."""
    lookup = companies.select(
        F.col("id").alias("company_id"), "ticker", F.col("name").alias("company_name")
    )
    return df.join(lookup, "company_id")


def with_company_id(
    df: DataFrame, companies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``company_id`` by ``ticker``; a left join keeps unknown tickers, with a null id."""
    return df.join(
        companies.select("ticker", F.col("id").alias("company_id")), "ticker", how
    )


def lookup_company_ids(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each distinct registered ``ticker`` in ``df`` with its ``company_id``."""
    return with_company_id(df.select("ticker").distinct(), companies)


def filter_by_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep rows whose ``company_id`` exists in ``companies``."""
    return df.join(
        companies.select(F.col("id").alias("company_id")), "company_id", "left_semi"
    )


def flag_orphans(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``is_orphan``, which is true when ``company_id`` has no match in ``companies``."""
    known_ids = companies.select(
        F.col("id").alias("company_id"), F.lit(False).alias("is_orphan")
    )
    return df.join(known_ids, "company_id", "left").fillna({"is_orphan": True})


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose ``key`` appears in a batch.

    Materialize the batch first so Spark can tell if it is small and avoid shuffling the table.
    """
    return table.join(
        prepare_for_skew_join(batch.select(key).distinct()), key, "left_semi"
    )


def bloom_filter_by_keys(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter a table to a batch's keys without shuffling it. May return false positives."""
    return split_by_bloom_filter(table, batch, key_cols)[0]


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows whose key may be in a batch and rows whose key definitely is not.

    Each batch key sets one bit of a bounded Bloom filter, which can be broadcast even when the
    batch can't. An exact join must follow, but it only shuffles the rows that passed the filter.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(table.schema[name].dataType) for name in key_cols]
    )
    word = F.shiftright(key_hash, 6).bitwiseAND(BLOOM_FILTER_WORDS - 1)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom = materialize(
        batch.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    )
    might_contain = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(bit) != 0)
    return tuple(
        table.join(F.broadcast(bloom), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, id_col: str = "id"
) -> DataFrame:
    """Left-join to a lookup table with one row per ``key``, salting hot keys across tasks.

    AQE detects skew by compressed size, so it misses hot keys whose rows are nearly identical.
    This uses row counts instead. The number of keys needing more than one salt bucket cannot
    exceed the total bucket count, which bounds the broadcast size.
    """
    total_buckets = PIECES_PER_TASK * shuffle_width(df.sparkSession)
    key_buckets = F.ceil(F.col("count") / max(df.count(), 1) * total_buckets).alias(
        "_pieces"
    )
    bucket_counts = (
        df.groupBy(key).count().select(key, key_buckets).where(F.col("_pieces") > 1)
    )
    hot_keys = F.broadcast(materialize(bucket_counts))
    num_salts = F.coalesce("_pieces", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(id_col), num_salts) + 1
    )
    all_salts = F.explode(F.sequence(F.lit(1), num_salts))
    replicated = lookup.join(hot_keys, key, "left").withColumn("_salt", all_salts)
    return salted.join(replicated.drop("_pieces"), [key, "_salt"], "left").drop(
        "_salt", "_pieces"
    )
