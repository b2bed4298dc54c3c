"""Test every operator on a table containing only nulls and empty strings."""

from datetime import UTC, datetime

import pytest

from linkhealth.llm import (
    bpe,
    imatch,
    language_id,
    packing,
    queries,
    toxicity,
    url_filter,
    warc,
)
from linkhealth.llm.exact_dedup import mark_exact_duplicates
from linkhealth.llm.simhash import group_near_duplicates
from linkhealth.llm.substring_dedup import remove_repeated_passages
from linkhealth.llm.tokenizer import resolve_tokenizer_path
from linkhealth.llm.warc_reader import read_warc
from tests.comparison import assert_rows
from tests.frames import make_dataframe


@pytest.fixture
def docs(spark):
    df = make_dataframe(spark, [(None, None), (None, "")], "doc_id int, text string")
    return df.selectExpr(
        "*", "NULL AS lang", "NULL AS toxic", "TIMESTAMP '2024-01-30' AS seen"
    )


def test_deduplication(docs):
    marked_df = mark_exact_duplicates(docs).select("keep_id", "group_size", "kept")
    assert_rows(marked_df, [(None, 2, True), (None, 2, False)])
    assert_rows(group_near_duplicates(docs), [(None, 0, None)] * 2)


def test_repeated_passage_removal(docs):
    deduped_df = remove_repeated_passages(docs)
    assert_rows(
        deduped_df.select("text", "n_words", "n_removed"), [(None, 0, 0), ("", 0, 0)]
    )
    assert deduped_df.first().seen == docs.first().seen


def test_tokenization_and_packing(docs):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    encoded_df = bpe.encode_documents(docs, path, decoded=True)
    assert_rows(encoded_df.select("ids", "decoded"), [(b"", "")] * 2)
    packed_df = packing.pack_pieces(packing.tokenize_into_pieces(docs, path, 1, 8), 8)
    assert_rows(
        packed_df.select("length", "sequence_id", "offset"), [(1, 0, 0), (1, 0, 1)]
    )


def test_classifiers_and_fingerprints(docs):
    languages_df = language_id.identify_languages(docs, language_id.fit_languages(docs))
    assert_rows(languages_df.select("lang_pred", "rejected"), [("und", True)] * 2)
    scored_df = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs))
    assert scored_df.filter("score < 0.1").count() == 2
    fingerprinted_df = imatch.add_fingerprints(docs, imatch.select_lexicon(docs))
    assert_rows(fingerprinted_df.groupBy("fingerprint").count().select("count"), [(2,)])


def test_url_classification_and_warc_round_trip(spark, docs, tmp_path):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "text AS url", "text AS html", "NULL AS blocked"
    )
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.fit_url_model(pages_df)
    )
    assert_rows(
        classified_df.select("host", "path", "verdict"), [("", "", "allow")] * 2
    )
    warc.write_warc(pages_df, str(tmp_path), datetime.now(UTC))
    records_df = warc.list_pages(read_warc(spark, str(tmp_path))).drop("payload_digest")
    assert_rows(records_df, [(None, 0, "response", None)] * 2)
