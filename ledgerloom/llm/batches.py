"""Helpers for Python tasks: limit Arrow batch sizes and encode texts as code point arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` rows each. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch.slice(0, batch_size - buffered_rows))
            batch = batch.slice(buffer[-1].num_rows)
            buffered_rows += buffer[-1].num_rows
            if buffered_rows == batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` exceeds ``target_bytes`` by at most one value."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class CodePoints:
    """Code points of concatenated, newline-terminated texts. Text ``i`` starts at ``bounds[i]``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "CodePoints":
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.int32)
        return cls(codes, lengths_to_offsets([len(text) + 1 for text in texts]))

    def mapped(self, to_symbol: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character to a symbol, calling ``to_symbol`` once per distinct character."""
        counts = np.bincount(self.codes)
        lookup = np.zeros(len(counts), dtype)
        for code in np.flatnonzero(counts):
            lookup[code] = to_symbol(chr(code))
        return lookup.take(self.codes)
