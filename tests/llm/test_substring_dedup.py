"""Test repeated passage removal and the underlying FM-index against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkhealth.llm import queries, queries_sql, substring_dedup
from linkhealth.llm.fm_index import FMIndex, WaveletTree
from linkhealth.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import final_plan
from tests.llm.corpus import documents, edge_case_rows, random_text


def brute_force(rows, window):
    """Yield `(doc_id, n_words, n_removed, retained_words)` for each row."""
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    rank = {doc_id: 2**63 if doc_id is None else doc_id for doc_id, _ in rows}
    min_rank_by_ngram = {}
    for doc_id, words in sorted(tokenized_rows, key=lambda row: rank[row[0]]):
        for start in range(len(words) - window + 1):
            min_rank_by_ngram.setdefault(
                tuple(words[start : start + window]), rank[doc_id]
            )
    for doc_id, words in tokenized_rows:
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_rank_by_ngram[tuple(words[start : start + window])] < rank[doc_id]:
                removed_positions.update(range(start, start + window))
        retained_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), retained_words


def assert_matches_brute_force(result, rows, window):
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200), st.data())
@settings(deadline=None)
def test_wavelet_tree_range_count_and_minimum(values, data):
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    value = data.draw(st.sampled_from(values))
    tree = WaveletTree(np.array(values))
    interval = np.array([[start], [end]])
    (low,), (high,) = tree.descend(np.array([value]), interval)
    assert high - low == values[start:end].count(value)
    assert tree.minimum(interval)[0] == min(values[start:end])


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("012", min_size=1, max_size=12)),
        min_size=1,
    ),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_matching_statistics_match_brute_force(passages, threshold):
    word_ids = np.array([int(word) for _, text in passages for word in text])
    lengths = np.array([len(text) for _, text in passages])
    doc_ids = np.array([doc_id for doc_id, _ in passages])

    def get_longest_match_length(doc_id, prefix):
        earlier_text = "|".join(
            text for other_id, text in passages if other_id < doc_id
        )
        match_lengths = [
            n for n in range(1, threshold + 1) if prefix[-n:] in earlier_text
        ]
        return max(match_lengths, default=0) if len(prefix) >= threshold else 0

    actual = FMIndex(word_ids, lengths, doc_ids).matching_statistics(
        word_ids, lengths, doc_ids, threshold
    )
    assert actual.tolist() == [
        get_longest_match_length(doc_id, text[: end + 1])
        for doc_id, text in passages
        for end in range(len(text))
    ]


def test_fm_index_is_smaller_than_word_id_array():
    word_ids = np.random.default_rng(0).integers(0, 1_000, 50_000, dtype=np.int32)
    assert (
        FMIndex(word_ids, np.full(500, 100), np.arange(500) // 10).nbytes
        < word_ids.nbytes
    )


def test_handles_edge_cases_and_column_name_conflicts(spark):
    rows = edge_case_rows()
    rows += [(100 + n, text) for n, (_, text) in enumerate(rows)]
    docs = documents(spark, rows, "block", "others", "n_words", "a.b")
    result = remove_repeated_passages(docs, block_bytes=200_000)
    assert result.columns[:5] == ["doc_id", "text", "block", "others", "a.b"]
    assert_matches_brute_force(result, rows, 13)


@pytest.mark.parametrize(
    "window, plan",
    [
        (13, {}),
        (13, {"block_bytes": 3_000, "common_anchor_docs": 3, "held_passages": 20}),
        (5, {"block_bytes": 5_000, "common_anchor_docs": 40}),
        (1, {"block_bytes": 20_000}),
    ],
)
def test_removed_words_are_independent_of_tuning_options(
    spark, configure, window, plan
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(window)
    shared_line = random_text(0, 20)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for n in range(100)]
    rows += [
        (
            200 - n,
            f"{random_text(n, n % 7)} {shared_line}\n{random_text(n + 99, n % 5)}",
        )
        for n in range(1, 99)
    ]
    rows += [
        (300 + n, " ".join(random_text(1_000, 30).split()[:n])) for n in range(10, 16)
    ]
    result = remove_repeated_passages(documents(spark, rows), window, **plan)
    assert_matches_brute_force(result, rows, window)


def test_heavily_duplicated_rows_do_not_create_oversized_blocks(spark, monkeypatch):
    original_in_order = substring_dedup._in_order

    def check_size_and_sort(block):
        if block.num_rows > 100:
            raise MemoryError(f"a block of {block.num_rows} rows")
        return original_in_order(block)

    monkeypatch.setattr(substring_dedup, "_in_order", check_size_and_sort)
    hot_text = f"{random_text(1, 20)} {random_text(90, 20)}"
    rows = [(n, random_text(n, 30)) for n in range(100)]
    rows += [(50, hot_text), (None, hot_text), (None, None), (None, "")] * 300
    result = remove_repeated_passages(documents(spark, rows, "key"), block_bytes=10_000)
    assert result.columns[:3] == ["doc_id", "text", "key"]
    assert_matches_brute_force(result, rows, 13)


def test_removes_only_repeated_passages_and_their_trailing_whitespace(spark):
    rows = [
        (1, " a  b c\n"),
        (2, "\tx\n\na b\tc  y  a b c "),
        (3, "a b c"),
        (4, None),
        (5, " a "),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a  b c\n", "\tx\n\ny  ", "", None, " a "]
    assert [tuple(span) for span in result[1].removed_spans] == [(1, 4), (5, 8)]


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_passages(documents(spark, [])), [])


def test_text_shuffle_is_shared_by_all_three_consumers(spark, tiny_dir):
    docs = queries.read_corpus_table(spark, tiny_dir)
    plan = final_plan(remove_repeated_passages(docs, block_bytes=50_000))
    assert plan.count("ReusedExchange") == 2 and plan.count("- Exchange ") == 5


def test_query_matches_sql(spark, tiny_dir):
    result = queries.repeated_passages(spark, tiny_dir)
    assert_matches_sql(result, queries_sql.REPEATED_PASSAGES, tiny_dir)


def test_rejects_string_doc_ids_before_execution(spark):
    with pytest.raises(TypeError, match="doc_id must be an integer"):
        remove_repeated_passages(spark.sql("SELECT 'first' AS doc_id, 'kalo' AS text"))
