"""I-Match fingerprints with randomised lexicons, using only DataFrame functions.

Very common and very rare terms do little to identify a document. A signature is a hash of the
sorted distinct mid-frequency terms. Additional signatures use random subsets of that lexicon, so
that a small edit leaves some of them unchanged. See Kolcz, Chowdhury and Alspector, "Improved
Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004).

The IDF range may exclude most of a text, for example one duplicated so often that all its terms are
common. The terms outside the range then serve as a secondary lexicon, which is hashed the same way.

A term is a lowercased sequence of letters and digits, represented by its 32-bit hash.
"""

import json
from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from linkhealth.llm.columns import text_or_empty, bind_once
from linkhealth.operators.skew import semi_join, skew_join
from linkhealth.sources.scratch import materialize

# Fraction of the lexicon in each overlapping random subset. These tolerate edits of a few terms.
SUBSET_FRACTIONS = (2 / 3, 2 / 3, 1 / 3, 1 / 3)

# The lexicon is also split randomly into parts of exponentially decreasing size, this many per
# factor of e. At any text length, some parts contain only one or two of the text's terms, so their
# signatures tolerate large edits.
_PARTS_PER_STEP = 10

# Name prefix for the secondary lexicon's subsets and parts.
_SECONDARY_PREFIX = "s"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SAMPLING_BUCKETS = 1 << 16


def select_lexicon(
    docs: DataFrame, min_idf: float = log(10), max_idf: float = log(1_000)
) -> DataFrame:
    """Return `term, idf` for terms with inverse document frequency in `[min_idf, max_idf]`.

    Frequencies are counted over all rows, including duplicates. The default range selects terms
    that appear in 0.1% to 10% of documents. Regardless of corpus size, the lexicon size is at most
    `exp(max_idf)` times the average number of distinct terms per document.
    """
    n_docs = docs.count()
    doc_freqs = (
        docs.select(explode(_extract_term_hashes("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    lexicon = doc_freqs.select(
        "term", F.round(F.log(n_docs / col("count")), 9).alias("idf")
    )
    return materialize(
        lexicon.filter(col("idf").between(round(min_idf, 9), round(max_idf, 9)))
    )


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    input_col: str = "text",
    output_col: str = "fingerprint",
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    broadcast_terms: int = 200_000,
) -> DataFrame:
    """Add a fingerprint of `input_col`: a space-separated list of `subset:hash` signatures.

    The first signature uses the whole lexicon. It is followed by one per random subset (sized by
    `fractions`) and one per lexicon part, skipping those with no term in the text. If the lexicon
    covers at most half of a text's distinct terms, the remaining terms also get signatures, using
    the same subsets and parts. A text with no terms is hashed from its raw bytes, so it only
    matches exact duplicates. Null is treated as empty, identical texts have identical fingerprints,
    and empty input gives empty output. Texts are never truncated, and an existing `output_col` is
    overwritten.

    A lexicon of up to `broadcast_terms` terms is embedded in the query plan to avoid a shuffle.
    A larger one is joined, with the same result.
    """
    rows = docs.drop(output_col).select(
        struct("*").alias("row"), text_or_empty(input_col).alias("text")
    )
    match_terms = (
        _match_terms_by_lookup
        if lexicon.count() <= broadcast_terms
        else _match_terms_by_join
    )
    rows = match_terms(rows, lexicon).withColumn("terms", sort_array("terms"))
    has_low_coverage = 2 * size("terms") <= size("all_terms")
    secondary_terms = sort_array(array_except("all_terms", "terms"))
    rows = rows.withColumn("others", when(has_low_coverage, secondary_terms))

    fingerprint = concat_ws(
        " ",
        when(size("all_terms") == 0, _hash_signature(lit("all"), col("text"))),
        _compute_signatures(col("terms"), fractions),
        _compute_signatures(col("others"), fractions, _SECONDARY_PREFIX),
    )
    fingerprinted = rows.select("row", fingerprint.alias("fingerprint"))
    return fingerprinted.select("row.*", fingerprinted["fingerprint"].alias(output_col))


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching signatures over the subsets present in either fingerprint.

    Secondary signatures count only if both fingerprints have them, so an edit is not penalised
    further for triggering the secondary lexicon.
    """

    def compute_similarity(left: Column, right: Column) -> Column:
        use_secondary = exists(left, _is_secondary) & exists(right, _is_secondary)
        combined = concat(left, right)
        eligible = when(use_secondary, combined).otherwise(
            F.filter(combined, lambda s: ~_is_secondary(s))
        )
        subsets = transform(
            eligible, lambda signature: substring_index(signature, ":", 1)
        )
        return size(array_intersect(left, right)) / size(array_distinct(subsets))

    signature_arrays = array(split(first, " "), split(second, " "))
    return bind_once(
        signature_arrays, lambda pair: compute_similarity(pair[0], pair[1])
    )


def _is_secondary(signature: Column) -> Column:
    return signature.startswith(_SECONDARY_PREFIX)


def _compute_signatures(
    terms: Column, fractions: Sequence[float], prefix: str = ""
) -> Column:
    """Return the full, per-subset and per-part signatures of sorted `terms`, or null if empty."""

    def hash_subset(seed: int, fraction: float) -> Column:
        cutoff = int(fraction * _SAMPLING_BUCKETS)
        sampled = F.filter(
            terms,
            lambda term: pmod(F.hash(term, lit(seed)), _SAMPLING_BUCKETS) < cutoff,
        )
        return bind_once(
            sampled,
            lambda subset: when(
                size(subset) > 0, _hash_signature(lit(f"r{seed}"), subset)
            ),
        )

    signatures = concat_ws(
        f" {prefix}",
        _hash_signature(lit(f"{prefix}all"), terms),
        *(hash_subset(seed, fraction) for seed, fraction in enumerate(fractions)),
        _part_signatures(terms),
    )
    return when(size(terms) > 0, signatures)


def _hash_signature(subset: Column, content: Column, bits: int = 64) -> Column:
    return concat_ws(
        ":", subset, F.hex(shiftrightunsigned(xxhash64(content), 64 - bits))
    )


def _part_signatures(terms: Column) -> Column:
    """Return one signature per part. A part is a hash range, so its sorted terms are contiguous."""

    def hash_parts(part_ids: Column) -> Column:
        starts = transform(
            array_distinct(part_ids), lambda part_id: array_position(part_ids, part_id)
        )
        ends = array_append(array_remove(starts, 1), size(part_ids).cast("long") + 1)
        return zip_with(
            starts,
            ends,
            lambda start, end: _hash_signature(
                part_ids[start - 1], F.slice(terms, start, end - start), 32
            ),
        )

    def get_part_id(term: Column) -> Column:
        return floor(-_PARTS_PER_STEP * F.log((term + 0.5) / 2**32 + 0.5))

    return bind_once(transform(terms, get_part_id), hash_parts)


def _extract_term_hashes(column: str) -> Column:
    words = regexp_extract_all(lower(text_or_empty(column)), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(words, lambda word: F.hash(word)))


def _match_terms_by_lookup(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `all_terms` and the in-lexicon `terms`, using a hash table embedded in the query plan."""
    terms = sorted(row.term for row in lexicon.select("term").collect())
    buckets = [[] for _ in range(len(terms) // 2 + 1)]
    for term in terms:
        buckets[term % len(buckets)].append(term)

    def filter_terms(table: Column) -> Column:
        return F.filter(
            "all_terms",
            lambda term: array_contains(table[pmod(term, len(buckets))], term),
        )

    hash_table = from_json(lit(json.dumps(buckets)), "array<array<int>>")
    return rows.withColumn("all_terms", _extract_term_hashes("text")).withColumn(
        "terms", bind_once(hash_table, filter_terms)
    )


def _match_terms_by_join(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add `all_terms` and the in-lexicon `terms`, using a join."""
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    occurrences = rows.select(
        "digest", explode(_extract_term_hashes("text")).alias("term")
    )
    matched = semi_join(occurrences, lexicon, "term")
    terms = matched.groupBy("digest").agg(collect_set("term").alias("terms"))
    return skew_join(rows, terms, "digest", "left").withColumns(
        {
            "all_terms": _extract_term_hashes("text"),
            "terms": coalesce("terms", array().cast("array<int>")),
        }
    )
