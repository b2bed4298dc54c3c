"""Fuzzy-match products to links by handle similarity.

Two handles that meet the threshold must share one of the rarest trigrams of each, and be of
similar length (prefix and length filtering, Chaudhuri et al. 2006). Spark buckets a shop's handles
by those trigrams and lengths, and splits the buckets into cells of bounded size. Within a cell, an
inverted trigram index finds the most similar handle. The result is exact for a shop of any size.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from linkhealth.functions.preference import best_url, locale_rank, url_preference
from linkhealth.functions.text import jaccard, ngrams
from linkhealth.operators.matching import (
    HANDLE_KEY,
    PRODUCT_KEY,
    find_unmatched_products,
    filter_valid_links,
)
from linkhealth.operators.skew import (
    cogroup_cells,
    semi_join,
    anti_join,
    find_hot_keys,
    skew_join,
    top_k,
)
from linkhealth.sources.scratch import materialize

MIN_SIMILARITY = 0.6

# Approximate number of handles that a task indexes at a time.
INDEX_CELL_ROWS = 50_000

# Buckets a shop gets per full cell of links. Each handle is replicated to about this many buckets.
_BUCKETS_PER_CELL = 16

_NGRAM_LENGTH = 3


def handle_similarity(handle: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two handles' trigrams."""
    return jaccard(ngrams(handle, _NGRAM_LENGTH), ngrams(other, _NGRAM_LENGTH))


def find_similar_matches(
    catalog: DataFrame, links: DataFrame, cell_rows: int = INDEX_CELL_ROWS
) -> DataFrame:
    """Find the most similar link for each product without an exact match.

    Returns `id, domain, url, similarity`. The score is the exact `handle_similarity` and must be
    at least `MIN_SIMILARITY`. Ties are broken by URL preference, so the result does not depend on
    `cell_rows`.
    """
    best_links = materialize(
        filter_valid_links(links)
        .groupBy(*HANDLE_KEY)
        .agg(best_url(col("url")).alias("url"))
    )
    catalog = materialize(semi_join(catalog, best_links, "domain"))
    has_trigrams = length("producthandle") >= _NGRAM_LENGTH
    unmatched_products = materialize(
        find_unmatched_products(catalog, best_links).filter(has_trigrams)
    )

    old = unmatched_products.select(*HANDLE_KEY).distinct()
    new = best_links.filter(has_trigrams).withColumn(
        "locale_rank", locale_rank(col("url"))
    )
    old, new = _assign_buckets(old, new, cell_rows)
    cell_matches = cogroup_cells(
        old, new, ["domain", "bucket"], cell_rows
    ).applyInArrow(
        _find_most_similar_in_cell,
        "domain string, producthandle string, url string, similarity double",
    )
    order_by = [desc("similarity"), url_preference(col("url"))]
    suggestions = top_k(
        skew_join(unmatched_products, cell_matches, HANDLE_KEY),
        PRODUCT_KEY,
        order_by,
        1,
    )
    return suggestions.select(*PRODUCT_KEY, "url", "similarity")


def _assign_buckets(
    old: DataFrame, new: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate handles so that any two similar handles of a shop share at least one `bucket`.

    A shop whose links fit in a cell has only one bucket, so its trigrams need not be ranked.
    """
    large_shops = find_hot_keys(new, ["domain"], cell_rows)
    if large_shops is None:
        return old.withColumn("bucket", lit(0)), new.withColumn("bucket", lit(0))

    def explode_trigrams(handles: DataFrame) -> DataFrame:
        trigram = explode(ngrams(col("producthandle"), _NGRAM_LENGTH))
        return skew_join(handles, large_shops, "domain").withColumn("gram", trigram)

    frequencies = materialize(explode_trigrams(new).groupBy("domain", "gram").count())
    n_trigrams = size("ranked")
    rarest_trigrams = F.slice(
        "ranked", 1, n_trigrams - ceil(n_trigrams * MIN_SIMILARITY).cast("int") + 1
    )
    n_buckets = ceil(col("n_rows") / cell_rows) * _BUCKETS_PER_CELL

    def replicate_to_buckets(handles: DataFrame, min_size_ratio: float) -> DataFrame:
        min_class, max_class = (
            floor(log2(n))
            for n in (n_trigrams * min_size_ratio, n_trigrams / min_size_ratio)
        )
        large_shop_handles = (
            skew_join(
                explode_trigrams(handles), frequencies, ["domain", "gram"], "left"
            )
            .groupBy(*handles.columns, "n_rows")
            .agg(sort_array(collect_list(struct("count", "gram"))).alias("ranked"))
            .select("*", inline(rarest_trigrams))
            .filter(col("count").isNotNull())
            .withColumn("size_class", explode(sequence(min_class, max_class)))
            .withColumn("bucket", pmod(xxhash64("gram", "size_class"), n_buckets))
        )
        small_shop_handles = anti_join(handles, large_shops, "domain").withColumn(
            "bucket", lit(0)
        )
        return materialize(
            small_shop_handles.union(
                large_shop_handles.select(small_shop_handles.columns).distinct()
            )
        )

    return replicate_to_buckets(
        old, min_size_ratio=MIN_SIMILARITY
    ), replicate_to_buckets(new, min_size_ratio=1)


def _trigrams(handle: str) -> set[str]:
    return {
        handle[start : start + _NGRAM_LENGTH]
        for start in range(len(handle) - _NGRAM_LENGTH + 1)
    }


def _find_most_similar_in_cell(old: pa.Table, new: pa.Table) -> pa.Table:
    new = new.sort_by([("locale_rank", "ascending"), ("url", "ascending")])
    trigram_counts = np.zeros(new.num_rows, int)
    rows_by_trigram = defaultdict(list)
    for row, grams in enumerate(map(_trigrams, new["producthandle"].to_pylist())):
        trigram_counts[row] = len(grams)
        for gram in grams:
            rows_by_trigram[gram].append(row)
    inverted_index = {gram: np.array(rows) for gram, rows in rows_by_trigram.items()}

    best_rows = np.zeros(old.num_rows, int)
    similarities = np.zeros(old.num_rows)
    for row, grams in enumerate(map(_trigrams, old["producthandle"].to_pylist())):
        postings = [inverted_index[gram] for gram in grams if gram in inverted_index]
        min_overlap = math.ceil(MIN_SIMILARITY * len(grams))
        if len(postings) < min_overlap:
            continue
        overlaps = np.bincount(np.concatenate(postings))
        candidates = np.flatnonzero(overlaps >= min_overlap)
        if candidates.size:
            scores = overlaps[candidates] / (
                len(grams) + trigram_counts[candidates] - overlaps[candidates]
            )
            best_rows[row], similarities[row] = (
                candidates[scores.argmax()],
                scores.max(),
            )

    meets_threshold = similarities >= MIN_SIMILARITY
    return (
        old.select(list(HANDLE_KEY))
        .filter(meets_threshold)
        .append_column("url", new["url"].take(best_rows[meets_threshold]))
        .append_column("similarity", pa.array(similarities[meets_threshold]))
    )
