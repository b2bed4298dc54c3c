"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Texts are
clustered per language with spherical k-means, so each script or style gets its own centroid.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    floor,
    log1p,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from linkhealth.llm.batches import lengths_to_offsets
from linkhealth.llm.columns import text_bytes
from linkhealth.sources.scratch import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 3
_K_MEANS_ITERATIONS = 8

_CENTROID_BYTES = 4 * _N_FEATURES

# Odd multiplier for Fibonacci hashing (the 32-bit golden ratio constant).
_HASH_MULTIPLIER = 0x9E3779B1

# Median similarities are stored per log2 size class: 1, 2, 4, ... distinct n-grams.
_SIZE_CLASSES = np.arange(_FEATURE_BITS + 1)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Attributes:
        languages: The language label of each centroid.
        idf: The inverse document frequency of each feature.
        centroids: The centroid matrix, with one unit vector per column.
        typical: For each centroid and size class, the median similarity of its language's texts.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    typical: np.ndarray


def fit_languages(
    examples: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1_000,
    max_model_bytes: int = 256 * 1024**2,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Document frequencies are computed over all examples. Each language's centroids are fitted on a
    hash-based sample of at most `sample_per_language` distinct texts.

    Raises:
        ValueError: The broadcast model would exceed `max_model_bytes`. Each centroid takes
            256 KiB, so the defaults allow 256 languages.
    """
    examples = examples.filter(
        col("lang").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), text_bytes().alias("text"))
    idf = _inverse_document_frequencies(examples)

    def fit_centroids(group: pa.Table) -> pa.Table:
        count_ngrams = _NgramCounter()
        sample = group.sort_by("draw")["text"][:sample_per_language]
        vectors = [
            _tfidf_unit_vector(count_ngrams(text.as_py()), idf) for text in sample
        ]
        centroids, similarities = _spherical_k_means(vectors, centroids_per_language)
        medians = _median_similarity_by_size(
            [len(features) for features, _ in vectors], similarities
        )
        return pa.table(
            {
                "lang": pa.repeat(group["lang"][0], len(centroids)),
                "centroid": list(centroids),
                "typical": [medians] * len(centroids),
            }
        )

    max_languages = max_model_bytes // (centroids_per_language * _CENTROID_BYTES)
    fitted = (
        _sample_by_language(examples, sample_per_language, max_languages)
        .groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, centroid array<float>, typical array<double>"
        )
        .toArrow()
        .sort_by("lang")
    )
    centroids, medians = (
        fitted[name].combine_chunks().flatten().to_numpy().reshape(-1, width)
        for name, width in (("centroid", _N_FEATURES), ("typical", len(_SIZE_CLASSES)))
    )
    return LanguageModel(fitted["lang"].to_pylist(), idf, centroids.T.copy(), medians)


def _sample_by_language(
    examples: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the `sample_size` distinct texts with the smallest hashes in each language.

    The cutoff comes from a histogram of the hashes, so no task sorts an entire language and only
    the sampled texts are shuffled. The logarithmic bins are 4% wide, so the sample may include a
    few extra texts.
    """
    hashed = examples.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    hashed = hashed.withColumn("bin", floor(25 * log1p("draw")))
    n_smaller = F.sum("count").over(Window.partitionBy("lang").orderBy("bin")) - col(
        "count"
    )
    cutoffs = materialize(
        hashed.groupBy("lang", "bin")
        .agg(count_distinct("draw").alias("count"))
        .withColumn("n_smaller", n_smaller)
        .filter(col("n_smaller") < sample_size)
        .groupBy("lang")
        .agg(F.max("bin").alias("last_bin"))
    )
    if (n_languages := cutoffs.count()) > max_languages:
        raise ValueError(
            f"{n_languages} languages need fewer centroids or more max_model_bytes"
        )
    return hashed.join(broadcast(cutoffs), "lang").filter("bin <= last_bin").distinct()


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.3
) -> DataFrame:
    """Predict each row's language, adding `lang_pred`, `score` and `rejected` columns.

    `lang_pred` is the language of the nearest centroid, with ties broken alphabetically, and
    `score` is the cosine similarity to that centroid. Short texts score low against every
    centroid, so the rejection threshold depends on size: a text is rejected if its score is below
    `tolerance` times the median for similarly sized texts in the predicted language.

    Null texts and texts with no letters are labeled `und` with score 0 and rejected. If the model
    is empty, all other texts are also labeled `und` but are not rejected. Empty input produces
    empty output. Texts are never truncated, and existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        count_ngrams = _NgramCounter()
        dtype = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in batches:
            yield pa.array(
                (
                    _predict_language(
                        count_ngrams(text.as_py()), local_model, tolerance
                    )
                    for text in texts
                ),
                dtype,
            )

    # Mark the UDF non-deterministic so a downstream filter does not evaluate it a second time.
    predictions = docs.drop("lang_pred", "score", "rejected").select(
        struct("*").alias("row"),
        predict.asNondeterministic()(text_bytes()).alias("verdict"),
    )
    return predictions.select("row.*", "verdict.*")


def _predict_language(
    counts: SparseVector, model: LanguageModel, tolerance: float
) -> tuple[str, float, bool]:
    features, weights = _tfidf_unit_vector(counts, model.idf)
    if not len(features) or not model.languages:
        return UNDETERMINED, 0.0, not len(features)
    similarities = weights @ model.centroids.take(features, axis=0)
    nearest_idx = int(similarities.argmax())
    median_score = np.interp(
        np.log2(len(features)), _SIZE_CLASSES, model.typical[nearest_idx]
    )
    score = min(round(float(similarities[nearest_idx]), 6), 1.0)
    return model.languages[nearest_idx], score, bool(score < tolerance * median_score)


class _NgramCounter:
    """Counts hashed n-grams after lowercasing and collapsing runs of non-letters to one space."""

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, text: bytes) -> SparseVector:
        code_points = np.frombuffer(
            f" {text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
        )
        chars = self._folded.take(code_points)
        if not chars.all():
            for character in map(chr, set(code_points[chars == 0].tolist())):
                normalized = character.lower()[0] if character.isalpha() else " "
                self._folded[ord(character)] = ord(normalized)
            chars = self._folded.take(code_points)
        keep_mask = chars != ord(" ")
        unigrams = chars[keep_mask] * _HASH_MULTIPLIER
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        chars = chars[keep_mask]

        ngrams = [unigrams]
        hashes = chars * _HASH_MULTIPLIER
        for shift in range(1, _MAX_NGRAM_SIZE):
            hashes = ((hashes ^ hashes >> 15)[:-1] + chars[shift:]) * _HASH_MULTIPLIER
            ngrams.append(hashes)
        return np.unique(
            np.concatenate(ngrams) >> 32 - _FEATURE_BITS, return_counts=True
        )


def _tfidf_unit_vector(counts: SparseVector, idf: np.ndarray) -> SparseVector:
    features, frequencies = counts
    weights = (1 + np.log(frequencies, dtype=np.float32)) * idf.take(features)
    return features, weights / (np.sqrt(weights @ weights) or 1)


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF. An extra sentinel feature holds the document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_ngrams = _NgramCounter()
        doc_freqs = np.zeros(_N_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py())[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "n_texts": doc_freqs[features]})

    totals = (
        examples.select("text")
        .mapInArrow(count_doc_frequencies, "feature long, n_texts long")
        .groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    doc_freqs = np.zeros(_N_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _spherical_k_means(
    vectors: list[SparseVector], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` unit centroids and each vector's cosine similarity to the nearest one."""
    sizes = [len(features) for features, _ in vectors]
    features, weights = (np.concatenate(parts) for parts in zip(*vectors))
    starts = lengths_to_offsets(sizes)[:-1]
    clusters = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        flat_indices = np.repeat(clusters, sizes) * _N_FEATURES + features
        sums = np.bincount(flat_indices, weights, k * _N_FEATURES).reshape(
            k, _N_FEATURES
        )
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = np.array(
            [np.add.reduceat(c[features] * weights, starts) for c in centroids]
        )
        clusters = similarities.argmax(axis=0)
    return centroids, similarities.max(axis=0)


def _median_similarity_by_size(
    sizes: list[int], similarities: np.ndarray
) -> np.ndarray:
    """Compute the median similarity for each size class.

    Below the smallest observed class, values are extrapolated in proportion to sqrt(size).
    """
    classes = np.rint(np.log2(sizes))
    observed_classes = np.unique(classes)
    medians = [
        np.median(similarities[classes == size_class])
        for size_class in observed_classes
    ]
    classes_below_min = np.maximum(observed_classes[0] - _SIZE_CLASSES, 0)
    return np.interp(_SIZE_CLASSES, observed_classes, medians) / np.sqrt(
        2**classes_below_min
    )
