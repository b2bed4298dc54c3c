"""Tokenization with the `tokenizers` library, cached so that each distinct word is encoded once.

Token IDs are packed into binary values as little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import length, make_valid_utf8
from tokenizers import Tokenizer

from linkhealth.llm.batches import (
    lengths_to_offsets,
    iter_slices,
    numpy_to_binary,
    binary_to_numpy,
)
from linkhealth.llm.columns import text_or_empty

TOKEN_ID = np.dtype("<u4")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# A Unicode noncharacter that delimits words when they are encoded in a single call.
_SEPARATOR = "\ufdd0"

# Sample text used to detect whether tokenization depends on context across word boundaries.
_PROBE_TEXT = "It's one of the  first,\n\nor 2nd. \n(Of a\tkind): 10 000 étés\nin the end ".encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def to_valid_utf8(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(text_or_empty(column)).cast("binary")


def count_token_ids(column: str) -> Column:
    """Count the token IDs in each value of a binary column."""
    return (length(column) / TOKEN_ID.itemsize).cast("long")


class WordCachingTokenizer:
    """Caches token IDs per word. Output matches the underlying tokenizer without special tokens.

    Most tokenizers never merge across the whitespace before a word, so texts can be split there.
    If a probe shows that the tokenizer does, splitting is disabled.

    Args:
        definition: The contents of a tokenizer file.
        cache_bytes: Size limit for cached words and IDs. The cache is cleared once it is exceeded.
    """

    def __init__(self, definition: str, cache_bytes: int = 1 << 26):
        self._definition = definition
        self._cache_bytes = cache_bytes
        self._library = Tokenizer.from_str(definition)
        added_tokens = [
            str(token).encode()
            for token in self._library.get_added_tokens_decoder().values()
        ]
        self._library.add_special_tokens([_SEPARATOR])
        self._separator_id = self._library.token_to_id(_SEPARATOR)
        self._untouched = None
        self._words = self._ids = pa.array([], pa.binary())

        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        probe = pa.array([_PROBE_TEXT + b" and ".join([*added_tokens, b"so on"])])
        for self._spaces in (b" \n", b" ", b""):
            if self.encode(probe) == self._encode_singly(probe):
                break

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the split positions that leave the token IDs unchanged, including `offsets`."""
        is_start = np.zeros(len(data) + 1, bool)
        for space in self._spaces:
            is_start[:-2] |= data[:-1] == space
        is_start[:-2] &= self._opens_word.take(data[1:])
        is_start[offsets - 1] = False
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text in a binary array."""
        data, offsets = binary_to_numpy(texts)
        starts = self.word_starts(data, offsets)
        ids = self._encode_words(numpy_to_binary(data, starts))
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(starts, offsets), ids), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._words = self._ids = pa.array([], pa.binary())
        dict_encoded = words.dictionary_encode()
        word_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = (
            self._encode_together(misses[chunk])
            for chunk in iter_slices(misses, 1 << 12)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        text = _SEPARATOR.encode().join([*words.to_pylist(), b""]).decode()
        (encoding,) = self._library.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN_ID)
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) != len(words):
            return self._encode_singly(words)
        return numpy_to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _encode_singly(self, words: pa.Array) -> pa.Array:
        texts = [word.decode() for word in words.to_pylist()]
        tokenizer = self._library
        if any(_SEPARATOR in text for text in texts):
            tokenizer = self._untouched = self._untouched or Tokenizer.from_str(
                self._definition
            )
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID)
        return numpy_to_binary(
            flat_ids, lengths_to_offsets([len(word_ids) for word_ids in ids])
        )


class BroadcastTokenizer:
    """Broadcasts a tokenizer definition so that executors do not need access to the file."""

    def __init__(self, spark: SparkSession, path: str):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        definition |= {"truncation": None, "padding": None}
        self._shared = spark.sparkContext.broadcast(
            {"definition": json.dumps(definition)}
        )

    def plain(self) -> Tokenizer:
        """Return this worker's `tokenizers.Tokenizer`, without the word cache."""
        return self._once_per_worker("plain", Tokenizer.from_str)

    def caching(self) -> WordCachingTokenizer:
        """Return this worker's caching tokenizer, whose cache persists across tasks."""
        return self._once_per_worker("caching", WordCachingTokenizer)

    def _once_per_worker(self, key: str, factory: Callable[[str], Any]) -> Any:
        # A Python worker reuses a broadcast value across tasks.
        worker_cache = self._shared.value
        if key not in worker_cache:
            worker_cache[key] = factory(worker_cache["definition"])
        return worker_cache[key]
