"""Tokenize text inside Spark tasks using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerloom.llm.batches import lengths_to_offsets

MAX_CACHED_WORDS = 750_000
PARTS_PER_CALL = 10_000


def tokenizer_path(name: str) -> str:
    """Return a tokenizer file's path under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get their Python worker's singleton ``Encoder``.

    The library never frees a tokenizer's per-thread caches, so one tokenizer per task would leak
    memory. Workers reuse broadcast values across tasks, so the encoder is cached in one.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes batches of texts, without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each
    word is then encoded once and cached, which is several times faster than encoding every text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = "It's  one\ntwo,\t3\r\x0b\x0c(4) é "
        text_ids = self._encode([probe])
        word_ids = self._encode(probe.split())
        self._by_word = text_ids.flatten().equals(word_ids.flatten())
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the flattened token ids and each text's offsets."""
        if not self._by_word:
            ids = self._encode(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), self._encode([])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only cache misses."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(uncached_words.to_pylist())]
        )
        return self._ids.take(cache_indices)

    def _encode(self, texts: list[str]) -> pa.Array:
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                texts[start : start + PARTS_PER_CALL], add_special_tokens=False
            )
            for start in range(0, len(texts), PARTS_PER_CALL)
        )
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
