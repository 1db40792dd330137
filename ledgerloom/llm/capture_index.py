"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its captures into runs of bounded size and splits every run at the same range
bounds. The slices of each key range are then shuffled to one task and merged with a loser tree
(Knuth, "The Art of Computer Programming", 5.4.1). Range bounds are full sort keys, so a URL with
many captures spans several ranges instead of causing skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import rebatch_by_rows
from ledgerloom.llm.steps import saved, saved_result
from ledgerloom.session import shuffle_width
from ledgerloom.sources.tables import create_small_dataframe

MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20

_URL_PARTS = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)


def url_key(url: Column) -> Column:
    """A URL made to sort well: ``http://www.Example.org/a/?y&x#z`` is ``org,example)/a?x&y``."""
    authority, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(F.lower(authority), r"^www\d*\.|:\d*$", "")
    port = F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0)
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


def build_capture_index(
    captures: DataFrame, run_rows: int = 200_000, range_rows: int = 200_000
) -> DataFrame:
    """Index the captures returned by ``read_archives``, ordered by URL key, date and page id.

    Add ``url_key``, the global row number ``position``, and ``capture_no``, the row number within
    each URL key. Both numbers are 1-based. Nulls sort first, and null and empty URLs share a key.
    Rows that also tie on file and offset get consecutive numbers. All input columns pass through,
    except that existing columns with these three names are overwritten.
    """
    spark = captures.sparkSession
    key = url_key(F.col("url"))
    tiebreakers = [
        _to_sortable_string(F.col("page_id")),
        F.col("file"),
        _to_sortable_string(F.col("offset")),
    ]
    key_parts = [
        F.concat_ws("", part)
        for part in (F.col("url_key"), F.col("date"), *tiebreakers)
    ]
    keyed = captures.withColumn("url_key", key).select(
        F.concat_ws("\0", *key_parts).alias("sort_key"), F.struct("*").alias("row")
    )

    def sort_and_merge() -> DataFrame:
        saved_df = saved(keyed)
        runs = _sorted_runs(
            saved_df, _sample_range_bounds(saved_df, range_rows), run_rows
        )
        schema = f"range BIGINT, place BIGINT, nth BIGINT, {saved_df.select('row').schema.toDDL()}"
        return runs.groupBy("range").applyInArrow(_merge_range, schema)

    merged = saved_result(spark, sort_and_merge)
    key_offset = F.when(F.col("place") == F.col("nth"), F.col("key_before")).otherwise(
        0
    )
    row = F.col("row").withField("position", F.col("rows_before") + F.col("place"))
    row = row.withField("capture_no", key_offset + F.col("nth"))
    return (
        merged.join(F.broadcast(_range_offsets(merged)), "range")
        .select(row.alias("r"))
        .select("r.*")
    )


def merge_runs(runs: Sequence[Iterable]) -> Iterator:
    """Merge k sorted runs with a loser tree, using one comparison per level for each item.

    Node n stores the loser of the comparison between the winners of its children, 2n and 2n + 1.
    Run i is leaf k + i, so once its head is emitted, only the path from that leaf to the root is
    updated for its next item.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)

    def next_entry(run_id: int) -> tuple:
        for item in iterators[run_id]:
            return False, item, run_id
        return True, run_id, run_id

    winners = [None] * k + [next_entry(run_id) for run_id in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_id = winners[1] if k else (True, None, None)
    while not exhausted:
        yield item
        winner, node = next_entry(run_id), k + run_id
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_id = winner


def _to_sortable_string(number: Column) -> Column:
    """Encode a signed integer as a fixed-width hex string that preserves numeric order."""
    return F.lpad(F.hex(number.cast("long").bitwiseXOR(-(1 << 63))), 16, "0")


def _sample_range_bounds(df: DataFrame, range_rows: int) -> list[str]:
    """Sample sort keys that partition rows into at most ``MAX_RANGES`` ranges of similar size."""
    num_rows = df.count()
    num_ranges = min(
        max(shuffle_width(df.sparkSession), num_rows // range_rows + 1), MAX_RANGES
    )
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(num_rows, 1))
    sample = (
        df.select("sort_key").sample(fraction, seed=0).toArrow().sort_by("sort_key")
    )
    return sample["sort_key"][SAMPLES_PER_RANGE::SAMPLES_PER_RANGE].to_pylist()


def _sorted_runs(df: DataFrame, range_bounds: list[str], run_rows: int) -> DataFrame:
    """Sort rows into runs and split them by key ``range``, with one row per non-empty ``slice``."""

    def sort_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unsorted in rebatch_by_rows(batches, run_rows):
            run = unsorted.sort_by("sort_key").to_struct_array().combine_chunks()
            keys = run.field("sort_key").to_numpy(zero_copy_only=False)
            offsets = [
                0,
                *np.searchsorted(keys, np.array(range_bounds, object)),
                len(keys),
            ]
            slices = pa.ListArray.from_arrays(offsets, run)
            batch = pa.record_batch({"range": np.arange(len(slices)), "slice": slices})
            yield batch.filter(np.diff(offsets) > 0)

    template_df = df.selectExpr("0L AS range", "array(struct(*)) AS slice")
    return df.mapInArrow(sort_and_split, template_df.schema.toNullable())


def _merge_range(slices: pa.Table) -> pa.Table:
    """Merge a range's slices and number rows within the range (``place``) and URL key (``nth``)."""
    entries = pc.list_flatten(slices["slice"]).combine_chunks()
    indexed_keys = list(zip(entries.field("sort_key").to_pylist(), range(len(entries))))
    ends = list(accumulate(pc.list_value_length(slices["slice"]).to_pylist()))
    runs = [indexed_keys[start:end] for start, end in zip([0, *ends], ends)]
    rows = entries.field("row").take([index for _, index in merge_runs(runs)])

    keys = rows.field("url_key")
    row_numbers = np.arange(1, len(rows) + 1)
    is_first = np.append(
        True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    )
    key_row_numbers = row_numbers - np.maximum.accumulate(row_numbers * is_first) + 1
    range_id = pa.repeat(slices["range"][0], len(rows))
    return pa.table(
        {"range": range_id, "place": row_numbers, "nth": key_row_numbers, "row": rows}
    )


def _range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the rows in earlier ranges, in total and for its first URL key."""
    key = F.col("row.url_key")
    range_stats = merged.groupBy("range").agg(
        F.count("*"), F.min(key), F.max(key), F.max_by("nth", "place")
    )
    offsets = []
    rows_before = 0
    prev_key = None
    prev_count = 0
    for range_id, num_rows, first_key, last_key, last_count in sorted(
        range_stats.collect()
    ):
        key_offset = prev_count if first_key == prev_key else 0
        offsets.append((range_id, rows_before, key_offset))
        rows_before += num_rows
        prev_key = last_key
        prev_count = last_count + (key_offset if first_key == last_key else 0)
    schema = "range BIGINT, rows_before BIGINT, key_before BIGINT"
    return create_small_dataframe(merged.sparkSession, offsets, schema)
