"""Pack tokenized documents into training sequences with the minimum bin slack heuristic.

Each document is split into chunks that fill a context window, plus a shorter remainder. The
remainders are packed as in Fleszar and Hindi, "New Heuristics for One-Dimensional Bin-Packing"
(2002): the longest remaining chunk starts a window, and a subset-sum search selects the chunks that
minimise its slack. The search only needs the number of chunks of each length, so the packing plan
stays small regardless of corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lengths_to_offsets, split_by_text_size
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.steps import saved
from ledgerloom.llm.tokens import shared_encoder
from ledgerloom.session import shuffle_width
from ledgerloom.sources.tables import create_small_dataframe

ID_TYPE = np.dtype("<u4")
_TEXT_BYTES_PER_STEP = 3 << 20
_CHUNKS_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_SLOTS_SCHEMA = (
    "length BIGINT, first_number BIGINT, end_number BIGINT, per_sequence BIGINT,"
    " first_sequence BIGINT, first_offset BIGINT, sequence_tokens BIGINT"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its token ``ids``, encoded
    as little-endian unsigned 32-bit integers. Null or empty text produces only ``eos_id``.
    Duplicate rows (e.g. from a multi-epoch mix) and rows with a null id are chunked like any other.
    Other columns are ignored. The tokenizer file is only needed on the submitting machine.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, _TEXT_BYTES_PER_STEP):
            ids, offsets = encoder()(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                ID_TYPE, copy=False
            )
            yield _pieces(batch["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity)
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _CHUNKS_SCHEMA)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk to a sequence, adding ``sequence_id``, ``offset`` and ``sequence_tokens``.

    Chunks must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. All input
    columns are preserved, except that the three output columns are overwritten if present.
    Sequence ids start at 0, and ``sequence_tokens`` is the sequence's total token count.
    """
    saved_chunks = saved(chunks)
    counts = dict(saved_chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    slots = create_small_dataframe(
        saved_chunks.sparkSession,
        _assign_slots(plan_windows(counts, capacity)),
        _SLOTS_SCHEMA,
    )

    slot_pos = F.col("number") - F.col("first_number")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_pos, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_pos % F.col("per_sequence") * F.col("length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _number_within_length(saved_chunks)
        .join(F.broadcast(slots), "length")
        .where((slot_pos >= 0) & (F.col("number") < F.col("end_number")))
        .select(
            packed_row.withField("sequence_tokens", F.col("sequence_tokens")).alias(
                "row"
            )
        )
        .select("row.*")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, padded ``ids`` and chunk ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    num_bytes = padded_length(F.col("sequence_tokens"), capacity) * ID_TYPE.itemsize
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_chunks.groupBy("sequence_id", "sequence_tokens")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, num_bytes.cast("int"), padding).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def padded_length(num_tokens: Column, capacity: int) -> Column:
    """Return the length after padding: ``num_tokens`` if a power of two, otherwise ``capacity``."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def plan_windows(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, repeats)`` pairs that exactly cover the chunk counts per length.

    A pattern is the multiset of chunk lengths in one window. Each is repeated as many times as
    possible, which at least halves one remaining count. There are therefore at most
    ``64 * capacity`` patterns, and about ``capacity`` in practice.
    """
    remaining = Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        pattern = _min_slack_window(remaining, capacity)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def _min_slack_window(remaining: Counter, capacity: int) -> Counter:
    """Return the minimum-slack pattern that includes the longest chunk, preferring longer chunks.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if some chunk lengths sum
    to s. Chunks of each length are added in groups of 1, 2, 4 and so on (binary decomposition),
    which can form any count. Backtracking through the groups recovers the selected counts.
    """
    longest = next(iter(remaining))
    slack = capacity - longest
    reachable = 1
    slack_mask = (2 << slack) - 1
    groups = []
    for length, count in remaining.items():
        available = min(count - (length == longest), slack // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            groups.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & slack_mask
            available = available - group_size
            group_size = group_size * 2
        if reachable >> slack:
            break

    pattern = Counter({longest: 1})
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(groups):
        if not prev_reachable >> target & 1:
            pattern[length] += group_size
            target -= length * group_size
    return pattern


def _assign_slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield a row per pattern and length, mapping a range of chunks to sequences and offsets."""
    assigned, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset, num_tokens = 0, sum(pattern.elements())
        for length, count in sorted(pattern.items(), reverse=True):
            first_number, assigned[length] = (
                assigned[length],
                assigned[length] + count * repeats,
            )
            yield length, first_number, assigned[
                length
            ], count, sequence_id, offset, num_tokens
            offset += length * count
        sequence_id += repeats


def _number_within_length(chunks: DataFrame) -> DataFrame:
    """Number the chunks of each length from 0, salting the key to avoid skew on common lengths."""
    salt = F.pmod(
        F.xxhash64("doc_id", "start"), F.lit(shuffle_width(chunks.sparkSession))
    )
    salted_chunks = chunks.select(
        "length", salt.alias("salt"), F.struct("*").alias("row")
    )
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    buckets = salted_chunks.groupBy("length", "salt").count()
    buckets = buckets.withColumn(
        "first", F.sum("count").over(cumulative_window) - F.col("count")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.start", "row"
    )
    return (
        salted_chunks.withColumn("nth", F.row_number().over(bucket_window) - 1)
        .join(buckets, ["length", "salt"])
        .select("length", (F.col("first") + F.col("nth")).alias("number"), "row")
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split the documents' concatenated token ids into chunks, without copying the ids."""
    chunk_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    start = (
        np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
    ) * capacity
    length = np.minimum(doc_lengths[doc_idx] - start, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(length) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
