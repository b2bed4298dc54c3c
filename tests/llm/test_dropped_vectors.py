"""Test deduplicating a table using groups of similar vectors."""

from pyspark.sql.functions import lit

from linkhealth.llm.embedding_dedup import drop_similar_vectors, group_similar_vectors
from tests.comparison import assert_rows
from tests.frames import make_dataframe


def test_keeps_first_row_per_group_and_preserves_columns(spark):
    base_vec = [1.0, 0.0]
    similar_vec = [1.0, 0.01]
    orthogonal_vec = [0.0, 1.0]
    retained_rows = [
        (1, base_vec, 0),
        (4, base_vec, 1),
        (5, None, 0),
        (6, base_vec, None),
        (None, base_vec, 0),
    ]
    shared_id_rows = [(7, orthogonal_vec, 0), (7, similar_vec, 0)]
    duplicate_rows = [
        (2, similar_vec, 0),
        (3, base_vec, 0),
        (3, base_vec, 0),
        (8, orthogonal_vec, 0),
    ]
    conflicting_cols = {
        name: lit(name) for name in ("row", "kept", "_block", "_key_hash", "a.b")
    }
    schema = "vec_id long, embedding array<double>, label int"
    vectors_df = make_dataframe(
        spark, retained_rows + shared_id_rows + duplicate_rows, schema
    ).withColumns(conflicting_cols)

    groups_df = group_similar_vectors(vectors_df)
    deduped_df = drop_similar_vectors(vectors_df, groups_df)
    assert deduped_df.dtypes == vectors_df.dtypes
    expected = [
        (vec_id, label, *conflicting_cols)
        for vec_id, _, label in retained_rows + shared_id_rows
    ]
    assert_rows(deduped_df.drop("embedding"), expected)
    assert drop_similar_vectors(vectors_df.limit(0), groups_df).isEmpty()


def test_groups_apply_to_any_table_with_vec_id(spark):
    groups_df = spark.range(3_000).selectExpr("id AS vec_id", "id % 3 > 0 AS kept")
    texts_df = spark.range(3_300).selectExpr("string(id) AS text", "int(id) AS vec_id")
    expected = [(str(n), n) for n in range(3_300) if n % 3 or n >= 3_000]
    assert_rows(drop_similar_vectors(texts_df, groups_df), expected)
    assert drop_similar_vectors(texts_df, groups_df.limit(0)).count() == 3_300
