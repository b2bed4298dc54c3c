"""Compute the byte span of each token for a pair of tokenizers.

The offsets reported by the tokenizers give coarse, character-level boundaries. Tokens that share a
multibyte character, including byte-fallback tokens, are separated using their decoded byte lengths.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkhealth.llm.batches import iter_slices, numpy_to_binary, binary_to_numpy
from linkhealth.llm.tokenizer import TOKEN_ID

# The dtype for a token's width in bytes.
TOKEN_WIDTH = np.dtype("<u2")

SPAN_COLUMNS = ("a_ids", "a_widths", "b_ids", "b_widths")

_SPACE = ord(" ")

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# The tokenizer libraries are fastest on inputs of about this size.
_BYTES_PER_CALL = 1 << 12

# Sample text used to detect whether tokenization depends on context across word boundaries.
_PROBE_TEXT = " It's one of the  first,\n or 2nd. \n(Of a\tkind): 10 000 \u00e9t\u00e9s in the end"


class ByteLevelTokenizer:
    """Wrapper for a byte-level tokenizer from the `tokenizers` library.

    Attributes:
        spellings: The decoded bytes of each token, indexed by token ID.
    """

    def __init__(self, definition: bytes):
        self._library = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
        # Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 256)
        )
        tokens = (
            tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())
        )
        self.spellings = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def spans(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token IDs and their start and end byte offsets, aligned to whole characters."""
        encoding = self._library.encode(
            text.tobytes().decode(), add_special_tokens=False
        )
        char_offsets = np.flatnonzero(np.append(text & 0xC0 != 0x80, True))
        spans = char_offsets[
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
        ]
        return np.array(encoding.ids, TOKEN_ID), spans[0::2], spans[1::2]


class PieceTokenizer:
    """Wrapper for a `sentencepiece` model that adds a prefix space. See `ByteLevelTokenizer`."""

    def __init__(self, definition: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=definition)
        pieces = (
            processor.id_to_piece(i).replace("\u2581", " ")
            for i in range(len(processor))
        )
        self.spellings = pa.array(
            bytes.fromhex(piece[3:5]) if processor.is_byte(i) else piece.encode()
            for i, piece in enumerate(pieces)
        )

    def spans(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token IDs and byte offsets. Strips the leading space, which the model re-adds."""
        pieces = self._library.encode(
            text[1:].tobytes().decode(), return_type="proto"
        ).pieces
        fields = chain.from_iterable(map(attrgetter("id", "begin", "end"), pieces))
        ids, starts, ends = np.fromiter(fields, np.int64).reshape(-1, 3).T
        return ids.astype(TOKEN_ID), starts + 1, ends + 1


def refine_token_boundaries(
    starts: np.ndarray, ends: np.ndarray, decoded_offsets: np.ndarray
) -> np.ndarray:
    """Return the start byte offset of each token, followed by the end offset of the last one.

    A span's end is an exact boundary if the span is non-empty and the next one starts there. Other
    boundaries fall inside a character and are measured in decoded bytes from the last exact one.
    """
    is_exact = np.r_[True, (starts[:-1] < ends[:-1]) & (ends[:-1] == starts[1:]), True]
    anchors = np.maximum.accumulate(np.where(is_exact, np.arange(len(is_exact)), 0))
    return np.append(0, ends)[anchors] + decoded_offsets - decoded_offsets[anchors]


class TokenizerPair:
    """Computes `SPAN_COLUMNS` for texts that start with a space, caching the results per word.

    Most tokenizers never merge across a single space before a word, so texts can be split there.
    If a probe shows that either tokenizer does, splitting is disabled for both.
    """

    def __init__(
        self,
        tokenizers: Sequence[ByteLevelTokenizer | PieceTokenizer],
        cache_bytes: int = 1 << 26,
    ):
        self._tokenizers = tokenizers
        self._cache_bytes = cache_bytes
        self._known = self._without_tokens(pa.array([], pa.binary()))
        self._opens_word = (np.arange(256) > _SPACE) & ~np.isin(
            np.arange(256), _MULTIBYTE_SPACE_LEAD_BYTES
        )
        probe = pa.array([_PROBE_TEXT.encode()])
        (expected,) = self._encode_adjoining(probe)
        if self.encode(probe) != expected.select(SPAN_COLUMNS).columns:
            self._opens_word[:], self._known = False, self._known[:0]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the span columns. All four are empty for texts that fail either round trip."""
        data, offsets = binary_to_numpy(texts)
        is_boundary = self._may_cut(data)
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        boundaries = np.flatnonzero(is_boundary)
        words = numpy_to_binary(data, boundaries).dictionary_encode()
        spans = (
            self._remembered(words.dictionary).select(SPAN_COLUMNS).take(words.indices)
        )
        word_offsets = np.searchsorted(boundaries, offsets)
        spans_by_text = (
            pa.ListArray.from_arrays(word_offsets, column) for column in spans.columns
        )
        return [pc.binary_join(column, b"").fill_null(b"") for column in spans_by_text]

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        is_space = data == _SPACE
        can_split = np.zeros(len(data) + 1, bool)
        can_split[1:-2] = (
            ~is_space[:-2] & is_space[1:-1] & self._opens_word.take(data[2:])
        )
        return can_split

    def _remembered(self, words: pa.Array) -> pa.RecordBatch:
        if self._known.nbytes > self._cache_bytes:
            # Evict the newer half, since the words cached first tend to be the most frequent.
            self._known = self._known[: len(self._known) // 2]
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches([self._known, *self._encode_words(misses)])
        return self._known.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        """Encode words in batches, concatenating them only where they can be safely split again."""
        data, offsets = binary_to_numpy(words)
        for start, end in pairwise(np.flatnonzero(~self._may_cut(data)[offsets])):
            adjacent_words = words[start:end]
            for chunk in iter_slices(adjacent_words, _BYTES_PER_CALL):
                yield from self._encode_adjoining(adjacent_words[chunk])

    def _encode_adjoining(self, words: pa.Array) -> Iterator[pa.RecordBatch]:
        a_spans, b_spans = (
            _word_spans(tokenizer, words) for tokenizer in self._tokenizers
        )
        if a_spans and b_spans:
            yield pa.record_batch(
                [words, *a_spans, *b_spans], names=["word", *SPAN_COLUMNS]
            )
        elif len(words) == 1:
            yield self._without_tokens(words)
        else:
            yield from self._encode_adjoining(words[: len(words) // 2])
            yield from self._encode_adjoining(words[len(words) // 2 :])

    @staticmethod
    def _without_tokens(words: pa.Array) -> pa.RecordBatch:
        null_columns = dict.fromkeys(SPAN_COLUMNS, pa.nulls(len(words), pa.binary()))
        return pa.record_batch({"word": words, **null_columns})


def _word_spans(
    tokenizer: ByteLevelTokenizer | PieceTokenizer, words: pa.Array
) -> tuple[pa.Array, pa.Array] | None:
    """Return token IDs and widths per word, or None if they do not decode to exactly each word."""
    text, offsets = binary_to_numpy(words)
    ids, starts, ends = tokenizer.spans(text)
    decoded, decoded_offsets = binary_to_numpy(tokenizer.spellings.take(ids))
    if not np.array_equal(decoded, text):
        return None
    boundaries = refine_token_boundaries(starts, ends, decoded_offsets)
    token_offsets = np.searchsorted(boundaries, offsets)
    if not np.array_equal(boundaries.take(token_offsets, mode="clip"), offsets):
        return None
    return numpy_to_binary(ids, token_offsets), numpy_to_binary(
        np.diff(boundaries).astype(TOKEN_WIDTH), token_offsets
    )
