"""End-to-end tests for the corpus pipeline."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from linkhealth.sources.scratch import materialize
from tests.frames import make_dataframe, write_parquet
from tests.llm.corpus import random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long, score int, kept int, others int"


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark):
    texts = {n: random_text(n, 200) for n in range(30)} | {30: random_text(30, 40_000)}
    texts |= {
        40: None,
        41: "",
        42: random_text(42, 200, "\u0436\u0438 \u0448\u0430 \u0434\u043e"),
        50: texts[0],
        60: f"{texts[30]} kalo",
        70: f"{random_text(70, 300)} {texts[1]}",
        71: " ".join(texts[2].split()[:20]),
        None: random_text(80, 50),
    }
    rows = [
        (n, texts[n], "soft" if n in range(30) else None, None, 1, 2, 3) for n in texts
    ]
    docs = make_dataframe(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA)

    remaining_ids = set(texts)
    expected_dtypes = docs.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{40, 41, 42}, {0}, {60}, {71}], strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, "")),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes, name
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == remaining_ids, name

    texts[70] = f"{random_text(70, 300)} "
    assert docs.count() == len(remaining_ids)
    for row in docs.drop("lang").collect():
        assert row[1:] == (texts[row.doc_id], len(row.text), 1, 2, 3)
    assert {row.doc_id for row in pack(spark, docs, "").collect()} == remaining_ids


@pytest.mark.parametrize("rows", [[], [(1, "kalo mine", None, None, None, None, None)]])
def test_run_handles_empty_or_unlabeled_corpus(spark, tmp_path, rows):
    write_parquet(
        tmp_path / "documents.parquet", rows, StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
