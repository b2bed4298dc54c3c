"""Test token alignment against reference spans computed from each token's decoded bytes."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from linkhealth.llm import queries
from linkhealth.llm.token_alignment import (
    align_tokens,
    project_token_values,
    count_links,
    describe_alignments,
    explode_links,
    materialize_alignments,
)
from linkhealth.llm.token_spans import (
    TOKEN_WIDTH,
    ByteLevelTokenizer,
    PieceTokenizer,
    TokenizerPair,
    refine_token_boundaries,
)
from linkhealth.llm.tokenizer import TOKEN_ID, resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.frames import final_plan, make_dataframe
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, documents, edge_case_rows

TRICKY_PIECES = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\u0085",
        "\x00",
        "a",
        "the",
        "'s",
        "12.",
    ),
    *(
        "\u00e9",
        "\U0001f9e6",
        "\U00020000",
        "\u4e2d",
        "\ufffd",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ),
]


def files() -> tuple[str, str]:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_TOKENIZER
    )


@cache
def load_reference_tokenizers():
    a = Tokenizer.from_file(files()[0])
    b = SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    code_points = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    remapped_bytes = iter(sorted(set(range(256)) - set(code_points)))
    return (
        a,
        b,
        {
            chr(code): code if code < 256 else next(remapped_bytes)
            for code in code_points
        },
    )


def reference_tokens(text: str | None) -> tuple[list, list]:
    """Return a list of `(id, start, end)` tokens for each of the two tokenizers."""
    a, b, char_to_byte = load_reference_tokenizers()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    a_bytes = [bytes(map(char_to_byte.get, a.id_to_token(n))) for n in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.encode()
        )
        for piece in (b.id_to_piece(n).replace("\u2581", " ") for n in b_ids)
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    a_offsets, b_offsets = (
        list(accumulate(map(len, side), initial=0)) for side in (a_bytes, b_bytes)
    )
    return list(zip(a_ids, a_offsets, a_offsets[1:])), list(
        zip(b_ids, b_offsets, b_offsets[1:])
    )


def reference_links(a: list, b: list) -> list[tuple[int, int]]:
    """Return the index pairs of tokens whose byte spans overlap."""
    byte_to_token = (
        [n for n, (_, *span) in enumerate(side) for _ in range(*span)]
        for side in (a, b)
    )
    return sorted(set(zip(*byte_to_token)))


def reference_descriptions(rows: list) -> list[tuple]:
    tokens = [reference_tokens(text) for _, text in rows]
    pairs = [[(a[i][0], b[j][0]) for i, j in reference_links(a, b)] for a, b in tokens]
    counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    descriptions = []
    for (doc_id, _), (a, b), doc_pairs in zip(rows, tokens, pairs):
        shared_ends = {end for *_, end in a} & {end for *_, end in b}
        sides = (
            "".join(f"{n}{', '[end in shared_ends]}" for n, _, end in side)
            for side in (a, b)
        )
        groups = ";".join(map("|".join, zip(*map(str.split, sides))))
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs)
        count_sum = sum(map(counts.get, doc_pairs))
        descriptions.append(
            (
                doc_id,
                len(a),
                len(b),
                len(shared_ends),
                len(doc_pairs),
                n_best,
                count_sum,
                groups,
            )
        )
    return descriptions


@cache
def small_cache_tokenizer_pair() -> TokenizerPair:
    a, b = (Path(file).read_bytes() for file in files())
    return TokenizerPair([ByteLevelTokenizer(a), PieceTokenizer(b)], cache_bytes=2_000)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_PIECES)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_word_spans_match_full_text_tokenization(texts):
    texts = [*texts, "one \u2581 spoils it"]
    columns = small_cache_tokenizer_pair().encode(
        pa.array([f" {text}".encode() for text in texts])
    )
    for text, *actual in zip(texts, *(column.to_pylist() for column in columns)):
        for expected, ids, widths in zip(
            reference_tokens(text), actual[0::2], actual[1::2]
        ):
            tokens = zip(
                np.frombuffer(ids, TOKEN_ID), np.frombuffer(widths, TOKEN_WIDTH)
            )
            assert list(tokens) == [(n, end - start) for n, start, end in expected]


def test_boundaries_within_a_character_use_decoded_byte_offsets():
    decoded_offsets = np.array([0, 2, 3, 5, 6])
    overlapping = np.array([0, 1, 1, 5]), np.array([5, 5, 5, 6])
    byte_fallback = np.array([0, 2, 2, 5]), np.array([2, 2, 5, 6])
    for starts, ends in (overlapping, byte_fallback):
        assert refine_token_boundaries(starts, ends, decoded_offsets).tolist() == [
            0,
            2,
            3,
            5,
            6,
        ]


def test_falls_back_to_full_text_when_tokenizer_merges_across_words():
    merges = [("f", "\u0120"), ("f\u0120", "t")]
    vocabulary = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(vocabulary)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    pair = TokenizerPair([ByteLevelTokenizer(tokenizer.to_str().encode())] * 2)
    _, widths, *_ = pair.encode(pa.array([b" to if to"]))
    assert np.frombuffer(widths[0].as_py(), TOKEN_WIDTH).tolist() == [
        1,
        1,
        1,
        1,
        1,
        3,
        1,
    ]


def test_edge_cases_match_reference_with_broadcast_and_joined_counts(spark):
    rows = [*edge_case_rows(), (70, "a \u2581 b"), (71, "".join(TRICKY_PIECES))]
    docs = documents(
        spark, rows, "a_ids", "groups", "n_best", "row_no", "best", "a.b", "_0"
    )
    aligned = materialize_alignments(align_tokens(docs, *files()))
    counts = count_links(aligned)
    expected = [
        (row[0], *["extra"] * 4, *row[1:]) for row in reference_descriptions(rows)
    ]
    for broadcast_limit in (10**6, 0):
        descriptions = describe_alignments(
            aligned, counts, max_broadcast_pairs=broadcast_limit
        )
        assert descriptions.columns[:6] == [
            "doc_id",
            "row_no",
            "best",
            "a.b",
            "_0",
            "n_a",
        ]
        assert_rows(descriptions, expected)


def test_exploded_links_include_tokens_and_overlapping_byte_range(spark):
    rows = [
        (1, "unbelievably \U0001f9e6\U00020000 tokenizers"),
        (2, None),
        (3, " x  1234"),
    ]
    expected = []
    for doc_id, text in rows:
        a, b = reference_tokens(text)
        for i, j in reference_links(a, b):
            ids, starts, ends = zip(a[i], b[j])
            expected.append((doc_id, i, j, *ids, max(starts), min(ends)))
    assert_rows(
        explode_links(align_tokens(documents(spark, rows).coalesce(1), *files())),
        expected,
    )


def reference_projected_values(
    text: str | None, a_values: list | None, additive: bool
) -> list | None:
    a, b = reference_tokens(text)
    if a_values is None or len(a_values) != len(a):
        return None
    byte_values = [
        value and value / (end - start if additive else 1)
        for value, (_, start, end) in zip(a_values, a)
        for _ in range(start, end)
    ]
    span_values = (byte_values[start:end] for _, start, end in b)
    return [
        None if None in values else sum(values) / (1 if additive else len(values))
        for values in span_values
    ]


@pytest.mark.parametrize("additive", [True, False])
def test_projected_values_match_per_byte_reference(spark, additive):
    texts = [*EDGE_CASE_TEXTS, "".join(TRICKY_PIECES), "a \u2581 b"]
    cases = [
        (text, [n % 7 - 2.5 for n in range(len(reference_tokens(text)[0]))])
        for text in texts
    ]
    cases += [
        ("one two", values)
        for values in (None, [], [1.0], [None, 2.0], [1.0, 2.0, 3.0])
    ]
    rows = [(n, *case, "extra", "extra") for n, case in enumerate(cases)]
    docs = make_dataframe(
        spark,
        rows,
        f"{DOCS_SCHEMA}, a_values array<double>, b_values string, `a.b` string",
    )
    projected = project_token_values(align_tokens(docs, *files()), additive)
    assert projected.columns == ["doc_id", "a.b", "b_ids", "b_values"]
    assert "Exchange" not in final_plan(projected)
    for row, (text, values) in zip(sorted(projected.collect()), cases, strict=True):
        assert np.frombuffer(row.b_ids, TOKEN_ID).tolist() == [
            n for n, *_ in reference_tokens(text)[1]
        ]
        assert row.b_values == pytest.approx(
            reference_projected_values(text, values, additive)
        )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (None, "")]], ids=["empty", "bare"]
)
def test_handles_tables_without_tokens(spark, rows):
    aligned = materialize_alignments(align_tokens(documents(spark, rows), *files()))
    assert_rows(
        describe_alignments(aligned, count_links(aligned)), reference_descriptions(rows)
    )
    projected = project_token_values(
        aligned.selectExpr("*", "array() AS a_values"), additive=True
    )
    assert projected.collect() == [(None, b"", [])] * len(rows)


def test_token_alignments_query_matches_reference(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
    descriptions = reference_descriptions(
        [tuple(row.values()) for row in table.to_pylist()]
    )
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in descriptions
    ]
    assert_rows(queries.token_alignments(spark, tiny_dir), expected)
