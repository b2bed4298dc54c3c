"""Test BPE encoding, decoding and packing against the tokenizer library run on full texts."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from linkhealth.llm import bpe, queries
from linkhealth.llm.batches import numpy_to_binary, binary_to_numpy
from linkhealth.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from linkhealth.llm.tokenizer import WordCachingTokenizer, resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.llm.corpus import documents, edge_case_rows, random_text

TOKENIZERS = (queries.PACKING_TOKENIZER, queries.WORD_TOKENIZER)

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\u0085",
        "\x1c",
    ),
    *(
        "the",
        "Thing",
        "'",
        "s",
        "'ll",
        "12",
        "!?",
        ".",
        "<",
        "|>",
        "<|endoftext|>",
        "\ufdd0",
    ),
    *(
        "e",
        "\u0301",
        "\u00e9",
        "\u03a3",
        "\u0130",
        "\u1100",
        "\u1161",
        "\u4e2d",
        "\U0001f600",
    ),
]


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def caching(name):
    return WordCachingTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(), cache_bytes=20_000
    )


def reference_token_ids(name, text):
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.mark.parametrize("name", TOKENIZERS)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_reference_for_any_chunk_boundaries(name, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "_AVERAGE_CHUNK", 6)
        patch.setattr(bpe, "_SHORTEST_CHUNK", 1)
        actual = bpe.ChunkEncoder(caching(name), {}).encode(to_binary_array(texts))
    assert actual.to_pylist() == [
        pack_ids(reference_token_ids(name, text)) for text in texts
    ]


def test_shared_passage_is_chunked_consistently_at_different_offsets():
    def get_chunks(text):
        data, offsets = binary_to_numpy(to_binary_array([text]))
        return set(
            numpy_to_binary(data, bpe.find_chunk_boundaries(data, offsets)).to_pylist()
        )

    passage = random_text(0, 3_000)
    passage_chunks = get_chunks(passage)
    assert len(passage_chunks) > 20
    assert (
        len(
            passage_chunks
            - get_chunks(f"{random_text(1, 17)} {passage} {random_text(2, 5)}")
        )
        <= 3
    )


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    vocabulary = {token: n for n, token in enumerate(["e", " ", "o", "e ", "e o"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("e", " "), ("e ", "o")]))
    text = "e o oe oo e" * 300
    actual = bpe.ChunkEncoder(WordCachingTokenizer(tokenizer.to_str()), {}).encode(
        to_binary_array([text])
    )
    assert actual.to_pylist() == [pack_ids(tokenizer.encode(text).ids)]


@pytest.mark.parametrize("name, shared_chunks", list(zip(TOKENIZERS, (0, 100))))
def test_edge_case_encoding_and_decoding_match_reference(spark, name, shared_chunks):
    rows = edge_case_rows() + [
        (100 + n, f"{random_text(n, n)} {random_text(0, 600)}") for n in range(5)
    ]
    docs = documents(spark, rows, "ids", "chunk", "a.b")
    encoded = bpe.encode_documents(docs, resolve_tokenizer_path(name), shared_chunks)
    assert encoded.columns == ["doc_id", "chunk", "a.b", "ids"]
    expected = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]
    assert_rows(
        encoded.select("doc_id", "ids"),
        [(doc_id, pack_ids(ids)) for doc_id, ids in expected],
    )
    assert_rows(
        bpe.decode_documents(encoded, resolve_tokenizer_path(name)).select(
            "doc_id", "text"
        ),
        [
            (
                doc_id,
                load_reference_tokenizer(name).decode(ids, skip_special_tokens=False),
            )
            for doc_id, ids in expected
        ],
    )


def test_round_trip_query_matches_reference(spark, tiny_dir):
    name, expected = queries.WORD_TOKENIZER, []
    for row in queries.read_corpus_table(spark, tiny_dir).collect():
        ids = reference_token_ids(name, row.text)
        decoded = (
            load_reference_tokenizer(name)
            .decode(ids, skip_special_tokens=False)
            .encode()
        )
        digests = (sha256(value).hexdigest() for value in (pack_ids(ids), decoded))
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, tiny_dir), expected)


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
@settings(deadline=None)
def test_best_fit_selects_fullest_window_with_enough_space(case):
    capacity, lengths = case
    used_tokens = defaultdict(int)
    for length, window, offset in zip(
        lengths, *best_fit(lengths, capacity), strict=True
    ):
        expected_offset = max(
            (n for n in used_tokens.values() if n + length <= capacity), default=0
        )
        assert offset == used_tokens[window] == expected_offset
        used_tokens[window] += length


def test_sequences_contain_each_edge_case_token_exactly_once(spark):
    name, capacity, rows = queries.PACKING_TOKENIZER, 100, edge_case_rows()
    rows += [(100 + n, random_text(n, n)) for n in range(60)]
    docs = documents(spark, rows, "start", "number", "offset", "piece", "a.b")
    pieces = tokenize_into_pieces(docs, resolve_tokenizer_path(name), 1, capacity)
    packed = pack_pieces(pieces, capacity, group_pieces=500)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, capacity, 0).collect()
    }

    tokenized_docs = [
        (doc_id, [*reference_token_ids(name, text), 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start, len(ids), pack_ids(ids[start : start + capacity]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), capacity)
    ]
    assert_rows(packed.select("doc_id", "start", "doc_tokens", "ids"), expected)
    for piece in packed.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        len(ids) for _, ids in tokenized_docs
    )
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else capacity
        )


def test_skewed_doc_id_is_spread_across_packing_groups(spark):
    rows = [(n * (n % 2), 0, 1 + n % 7) for n in range(1_999)]
    pieces = make_dataframe(spark, rows, "doc_id long, start long, length long")
    packed = pack_pieces(pieces, 16, group_pieces=100).orderBy("offset").collect()
    assert Counter(piece[:3] for piece in packed) == Counter(rows)
    used_tokens = defaultdict(int)
    for piece in packed:
        assert piece.offset == used_tokens[piece.sequence_id] <= 16 - piece.length
        used_tokens[piece.sequence_id] += piece.length
    # Sequence IDs are interleaved across the 20 groups, so sequence_id % 20 identifies the group.
    assert max(Counter(piece.sequence_id % 20 for piece in packed).values()) < 200


def test_packing_query_leaves_no_gaps_and_little_padding(spark, tiny_dir):
    docs = queries.read_corpus_table(spark, tiny_dir).collect()
    ids_by_doc = {
        row.doc_id: [*reference_token_ids(queries.PACKING_TOKENIZER, row.text), 1]
        for row in docs
    }
    used_tokens = defaultdict(int)
    for piece in queries.packed_pieces(spark, tiny_dir).orderBy("offset").collect():
        piece_ids = ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(pack_ids(piece_ids))
        assert piece.offset == used_tokens[piece.sequence_id]
        used_tokens[piece.sequence_id] += piece.length
    assert max(used_tokens.values()) <= 2_048
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(used_tokens.values())
        > 0.98 * 2_048 * len(used_tokens)
    )


def test_empty_input_produces_empty_output(spark):
    docs = documents(spark, [])
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    assert_rows(bpe.decode_documents(bpe.encode_documents(docs, path), path), [])
    assert_rows(pack_pieces(tokenize_into_pieces(docs, path, 1, 8), 8), [])


def test_packing_supports_string_doc_ids(spark):
    pieces = [("a", 0, 5), ("b", 0, 3), (None, 0, 2)]
    packed = pack_pieces(
        make_dataframe(spark, pieces, "doc_id string, start long, length long"), 8
    )
    assert_rows(
        packed.drop("start", "length"), [("a", 0, 0), ("b", 0, 5), (None, 1, 0)]
    )
