"""An exact substring join that avoids a cross join of keys and links.

Spark splits the work into cells of bounded size. Within a cell, one Aho-Corasick automaton finds
all keys in a single pass over the links. A typical shop fits in one cell. A shop with more keys is
bucketed by an anchor n-gram chosen from each key: a link that contains a key also contains all its
n-grams, so a link is only replicated to the buckets of its own n-grams, regardless of shop size.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linkhealth.functions.text import ngrams
from linkhealth.operators.skew import (
    CELL_COLUMNS,
    salt_into_cells,
    find_hot_keys,
    skew_join,
)

# Approximate number of keys, and of links, that a task holds at a time.
SEARCH_CELL_ROWS = 100_000

_ANCHOR_LENGTH = 8


def find_first_link_containing(
    keys: DataFrame, links: DataFrame, cell_rows: int = SEARCH_CELL_ROWS
) -> DataFrame:
    """Return `domain, key, link_no, url` for the first link in each key's shop that contains it.

    Args:
        keys: `domain, key`. An empty key matches every link, and a null key matches none.
        links: `domain, link_no, url`, with no nulls and unique link numbers.
    """
    keys = keys.select("domain", "key").dropna().distinct()
    links = links.select("domain", "link_no", "url")
    keys, links = _assign_buckets(keys, links, cell_rows)
    keys, links = salt_into_cells(keys, links, ["domain", "bucket"], cell_rows)
    cell_key = ["domain", "bucket", *CELL_COLUMNS]
    # Each task streams through all its cells in one call, since most shops are very small.
    matches = (
        links.select(
            *cell_key, lit(True).alias("is_link"), "link_no", col("url").alias("text")
        )
        .union(keys.select(*cell_key, lit(False), lit(0), "key"))
        .repartition(*cell_key)
        .sortWithinPartitions(*cell_key, "is_link", "link_no")
        .mapInArrow(
            _search_cells, "domain string, key string, link_no long, url string"
        )
    )
    return matches.groupBy("domain", "key").agg(
        F.min("link_no").alias("link_no"), min_by("url", "link_no").alias("url")
    )


def _assign_buckets(
    keys: DataFrame, links: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each key one `bucket`, and replicate each link to all buckets that may hold a match.

    Bucket 0 holds all keys of small shops, the keys too short for an anchor, and every link.
    """
    large_shops = find_hot_keys(keys, ["domain"], cell_rows)
    if large_shops is None:
        return keys.withColumn("bucket", lit(0)), links.withColumn("bucket", lit(0))

    def ngram_buckets(text_col: str) -> Column:
        grams = when(col("n_rows").isNotNull(), ngrams(col(text_col), _ANCHOR_LENGTH))
        n_buckets = ceil(col("n_rows") / cell_rows)
        return transform(grams, lambda gram: 1 + pmod(xxhash64(gram), n_buckets))

    # Use a pseudo-random n-gram as the anchor, so shared prefixes or suffixes do not cause skew.
    candidate_buckets = col("choices")
    anchor_bucket = get(
        candidate_buckets,
        pmod(F.hash("key"), greatest(array_size(candidate_buckets), lit(1))),
    )
    keys = (
        skew_join(keys, large_shops, "domain", "left")
        .withColumn("choices", ngram_buckets("key"))
        .select("domain", "key", zeroifnull(anchor_bucket).alias("bucket"))
    )
    link_buckets = array_union(array(lit(0)), coalesce(ngram_buckets("url"), array()))
    links = skew_join(links, large_shops, "domain", "left").select(
        "domain", "link_no", "url", explode(link_buckets).alias("bucket")
    )
    return keys, links


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterable[tuple]:
        return zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )

    rows = (row for batch in batches for row in iter_rows(batch))
    matches = (
        match
        for _, cell in groupby(rows, lambda row: row[:-3])
        for match in _search_cell(cell)
    )
    for match_batch in batched(matches, 10_000):
        yield pa.record_batch(
            list(zip(*match_batch)), names=["domain", "key", "link_no", "url"]
        )


def _search_cell(rows: Iterable[tuple]) -> Iterator[tuple[str, str, int, str]]:
    """Yield each key's first match. `rows` must list all keys, then the links sorted by number."""
    # Import lazily, so that only this search requires the compiled package on the executors.
    import ahocorasick

    automaton = ahocorasick.Automaton()
    unmatched_keys = set()
    for domain, *_, is_link, link_no, text in rows:
        if not is_link:
            automaton.add_word(text, text)
            unmatched_keys.add(text)
        elif unmatched_keys:
            if automaton.kind == ahocorasick.TRIE:
                automaton.make_automaton()
            matched_keys = (
                [key for _, key in automaton.iter(text)] if len(automaton) else []
            )
            for key in unmatched_keys.intersection(["", *matched_keys]):
                unmatched_keys.remove(key)
                yield domain, key, link_no, text
