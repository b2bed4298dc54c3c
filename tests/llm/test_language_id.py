"""Test language identification: holdout accuracy, rejection and edge cases."""

from collections import Counter, defaultdict
from math import log, log2
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from linkhealth.llm import queries
from linkhealth.llm.language_id import fit_languages, identify_languages
from tests.comparison import assert_rows
from tests.frames import make_dataframe
from tests.llm.corpus import documents, edge_case_rows, random_text

# Syllables for synthetic languages. The "hard" language uses both Latin and Greek scripts.
SOFT_SYLLABLES = "ka lo mi ne su ta ri po an el"
HARD_SYLLABLES = "grz brd wch szt dzg fjh"
HARD_GREEK_SYLLABLES = (
    "\u03b3\u03c1 \u03b2\u03b4 \u03c7\u03c9 \u03c3\u03c4 \u03b6\u03b1"
)
UNKNOWN_SYLLABLES = ("\u0436\u0438 \u0448\u0430 \u0434\u043e \u044e", "qy xv yx vq")
EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    language_specs = [
        (SOFT_SYLLABLES, "soft"),
        (HARD_SYLLABLES, "hard"),
        (HARD_GREEK_SYLLABLES, "hard"),
    ]
    rows = [
        (random_text(n, 3 + 5 * n, syllables), lang)
        for n in range(40)
        for syllables, lang in language_specs
    ]
    rows += [(None, "none"), ("123", "none"), (random_text(0, 50), None), *rows[:3]]
    return fit_languages(
        make_dataframe(spark, rows, EXAMPLES_SCHEMA), sample_per_language=60
    )


def test_model_has_multiple_unit_norm_centroids(model):
    assert (
        set(model.languages) == {"soft", "hard"} and model.languages.count("hard") > 1
    )
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_identifies_known_languages_and_rejects_unknown(spark, model):
    cases = [
        (random_text(900, 200, SOFT_SYLLABLES), "soft", False),
        (random_text(901, 200, SOFT_SYLLABLES).upper(), "soft", False),
        ("Kalo.", "soft", False),
        (random_text(902, 200, HARD_SYLLABLES), "hard", False),
        (random_text(903, 200, HARD_GREEK_SYLLABLES), "hard", False),
        (
            random_text(904, 30, SOFT_SYLLABLES)
            + random_text(905, 5_000, HARD_SYLLABLES),
            "hard",
            False,
        ),
        (None, "und", True),
        ("", "und", True),
        ("12 + 34 = 46 \U0001f600", "und", True),
    ]
    unknown_texts = [
        random_text(906, 200, syllables) for syllables in UNKNOWN_SYLLABLES
    ]
    docs = documents(spark, enumerate([text for text, _, _ in cases] + unknown_texts))
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [
        (row.text, row.lang_pred, row.rejected) for row in predictions[: len(cases)]
    ] == cases
    assert all(
        row.rejected and row.lang_pred != "und" for row in predictions[len(cases) :]
    )
    assert min(predictions[3].score, predictions[4].score) > 0.9


def reference_features(text):
    """Count character 1- to 3-grams per hash bucket, excluding the space unigram."""
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    padded = f" {' '.join(words)} "
    buckets = Counter()
    for ngram in (
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ):
        state = 0
        for char in ngram:
            state = ((state ^ state >> 15) + ord(char)) * 0x9E3779B1 % 2**32
        buckets[state >> 16] += ngram != " "
    return +buckets


def test_cosine_scores_and_rejections_match_python_reference(spark):
    syllables_by_lang = {"hard": HARD_SYLLABLES, "soft": SOFT_SYLLABLES}
    rows = [
        (random_text(n, 4**n, syllables_by_lang[lang]), lang)
        for n in range(6)
        for lang in syllables_by_lang
    ]
    doc_freqs = Counter(
        feature for text, _ in rows for feature in reference_features(text)
    )

    def compute_normalized_tfidf(text):
        vector = np.zeros(1 << 16)
        for feature, count in reference_features(text).items():
            vector[feature] = (1 + log(count)) * (
                1 + log((1 + len(rows)) / (1 + doc_freqs[feature]))
            )
        return vector / np.linalg.norm(vector)

    def cosine_similarity(text, lang):
        total = sum(
            compute_normalized_tfidf(example)
            for example, label in rows
            if label == lang
        )
        return compute_normalized_tfidf(text) @ total / np.linalg.norm(total)

    def interpolate_median_score(n_features, lang):
        scores_by_size = defaultdict(list)
        for example in (example for example, label in rows if label == lang):
            scores_by_size[round(log2(len(reference_features(example))))].append(
                cosine_similarity(example, lang)
            )
        medians = {
            size_bucket: median(scores)
            for size_bucket, scores in scores_by_size.items()
        }
        for size_bucket in reversed(range(min(medians))):
            medians[size_bucket] = medians[size_bucket + 1] / 2**0.5
        return np.interp(log2(n_features), *zip(*sorted(medians.items())))

    texts = [
        random_text(9, n, f"{syllables} {UNKNOWN_SYLLABLES[1]}")
        for n in (1, 9, 300)
        for syllables in (SOFT_SYLLABLES, HARD_SYLLABLES, "an")
    ]
    model = fit_languages(
        make_dataframe(spark, rows, EXAMPLES_SCHEMA), centroids_per_language=1
    )
    predictions = identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect()
    for row in predictions:
        lang = max(
            syllables_by_lang, key=lambda lang: cosine_similarity(row.text, lang)
        )
        threshold = 0.3 * interpolate_median_score(
            len(reference_features(row.text)), lang
        )
        assert row[2:] == (
            lang,
            pytest.approx(cosine_similarity(row.text, lang), abs=1e-5),
            row.score < threshold,
        )
    assert {row.rejected for row in predictions} == {True, False}


def test_rejects_model_too_large_to_broadcast(spark):
    examples_df = make_dataframe(
        spark, [("kalo", str(n)) for n in range(3)], EXAMPLES_SCHEMA
    )
    with pytest.raises(ValueError, match="3 languages"):
        fit_languages(examples_df, max_model_bytes=2 * 1024**2)


def test_handles_edge_cases_and_column_name_conflicts(spark, model):
    result = identify_languages(
        documents(spark, edge_case_rows(), "score", "row", "verdict"), model
    )
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "verdict",
        "lang_pred",
        "score",
        "rejected",
    ]
    assert_rows(result.select("doc_id", "text"), edge_case_rows())
    for row in result.collect():
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_languages(make_dataframe(spark, [], EXAMPLES_SCHEMA))
    result = identify_languages(documents(spark, [(1, "kalo"), (2, "1")]), empty_model)
    assert_rows(result.drop("text"), [(1, "und", 0.0, False), (2, "und", 0.0, True)])
    assert_rows(identify_languages(documents(spark, []), empty_model), [])


def test_holdout_accuracy_and_rejection_rate(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir)
    holdout_df = (
        queries.document_languages(spark, small_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    metrics = (
        avg(expr(condition).cast("int"))
        for condition in ("lang = lang_pred", "rejected")
    )
    accuracy, rejection_rate = holdout_df.agg(*metrics).first()
    assert accuracy > 0.97 and rejection_rate < 0.01
