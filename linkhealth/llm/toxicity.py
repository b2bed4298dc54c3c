"""Score toxicity by matching clauses against a weighted finite-state grammar.

The grammar defines how insults, threats, targets, negation and reported speech combine. Labelled
documents are used to learn which words and stems are insults, how severe they are, and how a
document's total clause weight maps to a probability.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import chain, pairwise
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    exp,
    explode,
    least,
    lit,
    log1p,
    octet_length,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from linkhealth.llm import toxicity_grammar as grammar
from linkhealth.llm.batches import iter_slices
from linkhealth.llm.columns import text_bytes
from linkhealth.operators.skew import skew_join
from linkhealth.sources.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)*|,")
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")

# Matches closed quotations of any length. A straight quote after a letter or digit (e.g. inches)
# does not open one. No match attempt scans past the next quote, so the search takes linear time.
_QUOTATION_PATTERN = re.compile(
    r'\u201c[^\u201c\u201d]*+\u201d|"(?<!\w")(?!\s)[^"]*+"(?!\w)'
)

# Prefix lengths used to stem words. Stems are written with a trailing `*`.
_STEM_LENGTHS = (5, 7)

# The severity of a term whose insult probability is 1.
_SEVERITY = 1.2

# Prior odds of being an insult for terms in and outside the insult lexicon.
_LISTED_PRIOR_ODDS = 100.0
_UNLISTED_PRIOR_ODDS = 0.0002

# The probability that an insult makes its document toxic, and the minimum posterior to keep a term.
_INSULT_PRECISION = 0.9
_MIN_INSULT_PROBABILITY = 0.3

# Worker memory overhead per term, excluding the term's own bytes.
_BYTES_PER_TERM = 200

# Size of the bottom-k sketch of shingle hashes. Documents are compared if their sketches overlap.
_SKETCH_SIZE = 4

# Minimum Jaccard similarity between the shingle sets of near-duplicates.
_NEAR_DUPLICATE_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and weights. The defaults work for English without training.

    Attributes:
        words: Space-separated words for each word class in the grammar.
        severities: The weight of each insult, keyed by word or by stem with a trailing `*`.
        coefficients: The logistic regression intercept, followed by the coefficients for a
            document's log clause weight and log length.
    """

    words: Mapping[str, str] = field(default_factory=lambda: grammar.ENGLISH_LEXICON)
    severities: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            grammar.ENGLISH_LEXICON[grammar.INSULT].split(), _SEVERITY
        )
    )
    coefficients: tuple[float, float, float] = (-3.5, 4.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a row is toxic, and the matched `clauses`.

    Each clause has `start` and `end` offsets in code points and a `weight`. Texts with no match,
    including null and empty ones, get the model's minimum score. Scores depend only on the text, so
    duplicate rows score the same. Empty input gives empty output. Texts and quotations of any
    length are read without truncation. Existing `score` and `clauses` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (dict(model.words), dict(model.severities))
    )
    transducer = grammar.build_clause_grammar()

    @arrow_udf("array<struct<start: long, end: long, weight: double>>")
    def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = ClauseMatcher(*broadcast_model.value, transducer)
        result_type = pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()})
        )
        for texts in batches:
            yield pa.array(
                (matcher(text.as_py().decode(errors="replace")) for text in texts),
                result_type,
            )

    logit = sum(
        coef * feature for coef, feature in zip(model.coefficients, _feature_columns())
    )
    return docs.withColumn("clauses", match_clauses(text_bytes())).withColumn(
        "score", F.round(1 / (1 + exp(-logit)), 6)
    )


def _feature_columns() -> list[Column]:
    """Return the intercept, log clause weight, and a length term to control for chance matches."""
    total_weight = aggregate(
        "clauses.weight", lit(0.0), lambda acc, weight: acc + weight
    )
    log_length = log1p(F.length(text_bytes()) / 1_000)
    return [lit(1.0), log1p(total_weight), least(total_weight, lit(1.0)) * log_length]


class ClauseMatcher:
    """Finds and scores toxic clauses. Clauses with no insult or threat keyword are not parsed."""

    def __init__(
        self,
        lexicon: Mapping[str, str],
        severities: Mapping[str, float],
        transducer: grammar.Transducer,
    ):
        self._severities = severities
        self._machine = transducer
        self._classes = {
            word: word_class
            for word_class in lexicon
            if word_class != grammar.INSULT
            for word in lexicon[word_class].split()
        }
        self._dangerous = ahocorasick.Automaton()
        for term in chain(
            severities,
            *(lexicon[word_class].split() for word_class in grammar.THREAT_VERBS),
        ):
            self._dangerous.add_word(term.removesuffix("*"), None)
        self._dangerous.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, float]]:
        text = _folded(text)
        keyword_ends = (
            [end for end, _ in self._dangerous.iter(text)]
            if len(self._dangerous)
            else []
        )
        if not keyword_ends:
            return []
        quote_spans = map(re.Match.span, _QUOTATION_PATTERN.finditer(text))
        quote_offsets = [
            offset
            for quote_start, quote_end in quote_spans
            for offset in (quote_start, quote_end - 1)
        ]
        matches = []
        for start, end in map(re.Match.span, _CLAUSE_PATTERN.finditer(text)):
            if bisect_left(keyword_ends, start) < bisect_left(keyword_ends, end):
                symbols = self._symbols(text, start, end, quote_offsets)
                if any(severity for _, severity in symbols):
                    matches.append((start, end, self._machine.best_weight(symbols)))
        return [match for match in matches if match[2] > 0]

    def _symbols(
        self, text: str, start: int, end: int, quote_offsets: list[int]
    ) -> list[tuple]:
        """Return a clause's (class, severity) pairs, prepending a quote if it starts inside one."""
        n_prior_quotes = bisect_left(quote_offsets, start)
        quote = (grammar.QUOTE, 0.0)
        symbols = [quote] * (n_prior_quotes % 2)
        for span_start, span_end in pairwise(
            [
                start,
                *quote_offsets[n_prior_quotes : bisect_left(quote_offsets, end)],
                end,
            ]
        ):
            symbols += [
                *map(self._symbol, _TOKEN_PATTERN.findall(text, span_start, span_end)),
                quote,
            ]
        return symbols[:-1]

    def _symbol(self, token: str) -> tuple[str, float]:
        if word_class := self._classes.get(token):
            return word_class, grammar.THREAT_SEVERITY * (
                word_class in grammar.THREAT_VERBS
            )
        severity = max(
            [self._severities.get(term, 0.0) for term in _expand_terms(token)]
        )
        return grammar.INSULT if severity else grammar.WORD, severity


def _folded(text: str) -> str:
    """Lowercase the text and normalize apostrophes, preserving code point offsets."""
    return text.replace("\u0130", "i").lower().replace("\u2019", "'")


def _expand_terms(word: str) -> list[str]:
    return [
        word,
        *[f"{word[:length]}*" for length in _STEM_LENGTHS if len(word) >= length],
    ]


def _tokenize(text: pa.Scalar) -> list[str]:
    return _TOKEN_PATTERN.findall(_folded(text.as_py().decode(errors="replace")))


def _distinct_terms(text: pa.Scalar) -> set[str]:
    words = set(_tokenize(text))
    stems = [f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) >= n]
    return words.union(stems)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicon: Mapping[str, str] = grammar.ENGLISH_LEXICON,
    max_examples: int = 30_000,
    max_model_bytes: int = 64 * 1024**2,
) -> ToxicityModel:
    """Fit insult severities and calibration from `docs` and `labels` (rows of `doc_id, toxic`).

    Label rows containing nulls are dropped, and conflicting labels resolve to toxic. If several
    texts share an ID, the last in byte order is used. With no labels, the model uses the given
    lexicon and the default calibration.

    Args:
        docs: Rows with `doc_id` and `text`.
        labels: `toxic` is 1 or true for toxic documents.
        lexicon: Space-separated words for each word class in the grammar.
        max_examples: Maximum number of labelled documents to train on, sampled by hash.
        max_model_bytes: Size limit for the model's terms, since the model is broadcast.

    Raises:
        ValueError: If the terms exceed `max_model_bytes`. Terms are never dropped to fit the limit.
    """
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    examples = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    seed_insults = lexicon[grammar.INSULT].split()
    severities = _learn_severities(
        _deduplicate_examples(examples), seed_insults, max_model_bytes
    )
    model = ToxicityModel(lexicon, severities)
    scored = score_toxicity(examples, model).select(
        *_feature_columns(), col("toxic").cast("double")
    )
    train_data = np.array(sorted(scored.collect())).reshape(-1, 4)
    return replace(
        model,
        coefficients=_calibrate(
            train_data[:, :3], train_data[:, 3], model.coefficients
        ),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate toxic examples, which would make every word in them look toxic.

    An example is dropped only if its shingles confirm it is a near-duplicate of one with a lower
    ID. It is first compared with the lowest-ID example for each hash in its sketch, which resolves
    large duplicate clusters without moving them to a single task. The remaining examples for each
    hash are then compared with each other.
    """

    @arrow_udf("array<long>")
    def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
        def hash_shingles(words: list[str]) -> list[int]:
            shingles = map(" ".join, zip(words, words[1:], words[2:], words[3:]))
            return sorted({xxh3_64_intdigest(shingle) >> 1 for shingle in shingles})

        return pa.array(
            (hash_shingles(_tokenize(text)) for text in texts), pa.list_(pa.int64())
        )

    toxic_examples = examples.filter("toxic")
    shingled = materialize(
        toxic_examples.select(
            "doc_id", compute_shingle_hashes("text").alias("shingles")
        )
    )
    sketch_hashes = shingled.withColumn(
        "hash", explode(F.slice("shingles", 1, _SKETCH_SIZE))
    )
    representatives = sketch_hashes.groupBy("hash").agg(
        F.min("doc_id").alias("first_id")
    )
    candidates = sketch_hashes.join(broadcast(representatives), "hash").filter(
        "doc_id > first_id"
    )

    pairs = skew_join(
        candidates, shingled.toDF("first_id", "first_shingles"), "first_id"
    )
    n_shared = F.size(array_intersect("shingles", "first_shingles"))
    is_duplicate = _are_near_duplicates(
        n_shared, F.size("shingles") + F.size("first_shingles")
    )
    first_pass_ids = materialize(pairs.filter(is_duplicate).select("doc_id").distinct())

    remaining = candidates.join(broadcast(first_pass_ids), "doc_id", "left_anti")
    second_pass_ids = remaining.groupBy("hash").applyInArrow(
        _find_duplicates_in_group, first_pass_ids.schema
    )
    duplicate_ids = materialize(first_pass_ids.union(second_pass_ids))
    return examples.join(broadcast(duplicate_ids), "doc_id", "left_anti")


def _are_near_duplicates(
    n_shared: Column | int, n_total: Column | int
) -> Column | bool:
    """Check the Jaccard threshold, given the intersection size and the sum of both set sizes."""
    return n_shared >= _NEAR_DUPLICATE_THRESHOLD * (n_total - n_shared)


def _find_duplicates_in_group(group: pa.Table) -> pa.Table:
    """Return the `doc_id` of each near-duplicate of a retained example with a lower ID."""
    group = group.sort_by("doc_id")
    inverted_index = defaultdict(list)
    sizes = []
    is_duplicate = []
    for i, value in enumerate(group["shingles"]):
        shingles = value.as_py()
        sizes.append(len(shingles))
        overlaps = Counter(
            chain.from_iterable(inverted_index.get(shingle, ()) for shingle in shingles)
        )
        is_duplicate.append(
            any(
                _are_near_duplicates(n, sizes[i] + sizes[j])
                for j, n in overlaps.items()
            )
        )
        for shingle in () if is_duplicate[i] else shingles:
            inverted_index[shingle].append(i)
    return group.select(["doc_id"]).filter(is_duplicate)


def _learn_severities(
    examples: DataFrame, seed_insults: list[str], max_bytes: int
) -> dict[str, float]:
    """Estimate each term's severity from its posterior probability of being an insult.

    A neutral word is expected to occur in toxic documents in proportion to their share of all
    text. A seed insult that is common in non-toxic documents is therefore dropped.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                doc_freq, toxic_freq = Counter(), Counter()
                for text, is_toxic in zip(
                    batch["text"][chunk], batch["toxic"][chunk].to_pylist()
                ):
                    terms = _distinct_terms(text)
                    doc_freq.update(terms)
                    toxic_freq.update(terms if is_toxic else ())
                yield pa.record_batch(
                    {
                        "term": pa.array(doc_freq.keys(), pa.string()),
                        "n_docs": pa.array(doc_freq.values(), pa.int64()),
                        "n_toxic": pa.array(
                            [toxic_freq.get(t, 0) for t in doc_freq], pa.int64()
                        ),
                    }
                )

    size = F.length("text")
    toxic_bytes, total_bytes = examples.agg(
        F.sum(when(col("toxic"), size)), F.sum(size)
    ).first()
    base_toxic_rate = ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)
    insult_toxic_rate = base_toxic_rate + (1 - base_toxic_rate) * _INSULT_PRECISION
    log_odds = (
        F.log(
            when(col("term").isin(seed_insults), _LISTED_PRIOR_ODDS).otherwise(
                _UNLISTED_PRIOR_ODDS
            )
        )
        + col("n_toxic") * log(insult_toxic_rate / base_toxic_rate)
        + (col("n_docs") - col("n_toxic")) * log(1 - _INSULT_PRECISION)
    )
    candidates = materialize(
        examples.mapInArrow(count_terms, "term string, n_docs long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("n_toxic"))
        .select("term", (1 / (1 + exp(-log_odds))).alias("chance"))
        .filter(
            col("term").isin(seed_insults) | (col("chance") >= _MIN_INSULT_PROBABILITY)
        )
    )
    n_bytes = (
        candidates.agg(F.sum(octet_length("term") + _BYTES_PER_TERM)).first()[0] or 0
    )
    if n_bytes > max_bytes:
        raise ValueError(
            f"the insults take {n_bytes} bytes; use fewer labels or allow more"
        )
    term_probs = dict.fromkeys(seed_insults, 1.0) | dict(candidates.collect())
    insult_probs = {
        term: prob
        for term, prob in term_probs.items()
        if prob >= _MIN_INSULT_PROBABILITY
    }
    return {term: round(_SEVERITY * prob, 4) for term, prob in insult_probs.items()}


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit logistic regression with a unit-variance Gaussian prior, using clipped Newton steps."""
    coefficients = np.array(prior)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        gradient = features.T @ (probs - labels) + coefficients - prior
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.linalg.norm(step), 1)
    return tuple(coefficients.round(6).tolist())
