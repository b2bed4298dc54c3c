"""Detect mirror shops, whose product catalogs are nearly identical."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from linkhealth.operators.matching import HANDLE_KEY
from linkhealth.operators.skew import semi_join, pair_join, skew_join
from linkhealth.sources.scratch import materialize

MIN_SIMILARITY = 0.6
MIN_HANDLES = 5

# For a pair of shops exactly at the similarity threshold: the probability that a given LSH band
# matches, and the probability that no band matches (a false negative).
_BAND_PROBABILITY = 0.1
_MISS_PROBABILITY = 0.0001


def distinct_shop_handles(observations: DataFrame) -> DataFrame:
    """Return the distinct `domain, producthandle` pairs, excluding nulls and empty handles."""
    is_valid = col("domain").isNotNull() & (col("producthandle") != "")
    return observations.filter(is_valid).select(*HANDLE_KEY).distinct()


def find_mirror_pairs(
    observations: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_handles: int = MIN_HANDLES,
) -> DataFrame:
    """Return `domain_a, domain_b, n_shared, similarity` for shops with similar handle sets.

    Candidates are verified on all their handles, so the Jaccard similarity is exact. At any size,
    the probability of missing a pair is at most 1 in 10,000, and far lower above the threshold.
    """
    # Co-locate each shop's handles so that most of its signature is aggregated before the shuffle.
    handles = materialize(
        distinct_shop_handles(observations).hint("rebalance", "domain")
    )
    candidates = materialize(
        find_mirror_candidates(handles, min_similarity, min_handles)
    )
    handles_a, handles_b = (
        handles.withColumnRenamed("domain", side) for side in ("domain_a", "domain_b")
    )
    shared_handles = semi_join(
        skew_join(candidates, handles_a, "domain_a"),
        handles_b,
        "domain_b",
        "producthandle",
    )
    similarity = col("n_shared") / (col("size_a") + col("size_b") - col("n_shared"))
    return (
        shared_handles.groupBy(candidates.columns)
        .agg(count("*").alias("n_shared"))
        .select("domain_a", "domain_b", "n_shared", similarity.alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )


def find_mirror_candidates(
    handles: DataFrame, min_similarity: float, min_handles: int
) -> DataFrame:
    """Return candidate shop pairs as `domain_a, size_a, domain_b, size_b`, using MinHash LSH.

    Each band of a shop's signature combines several MinHash values, and two shops must match on a
    whole band. Sharing a few common handles is therefore not enough to become a candidate pair.
    """
    threshold = min(min_similarity, 0.9)
    hashes_per_band = max(round(math.log(_BAND_PROBABILITY, threshold)), 1)
    n_bands = math.ceil(math.log(_MISS_PROBABILITY, 1 - threshold**hashes_per_band))
    min_hashes = (
        F.min(xxhash64("handle", "band", lit(seed))) for seed in range(hashes_per_band)
    )
    bands = materialize(
        handles.select("domain", xxhash64("producthandle").alias("handle"))
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("domain", "band")
        .agg(xxhash64(*min_hashes).alias("signature"), count("*").alias("size"))
        .filter(col("size") >= min_handles)
    )
    # Mirrors match in many bands, so deduplicate buckets with the same shops before pairing.
    buckets = (
        bands.groupBy("signature")
        .agg(bit_xor(xxhash64("domain")).alias("bucket"), count("*").alias("n_shops"))
        .filter(col("n_shops") > 1)
    )
    members = skew_join(bands, buckets, "signature").select("bucket", "domain", "size")
    members = materialize(members.distinct())
    members_a, members_b = (
        members.toDF("bucket", f"domain_{side}", f"size_{side}") for side in "ab"
    )
    similarity_upper_bound = least("size_a", "size_b") / greatest("size_a", "size_b")
    pairs = pair_join(members_a, members_b, ["bucket"]).filter(
        col("domain_a") < col("domain_b")
    )
    return (
        pairs.filter(similarity_upper_bound >= min_similarity).drop("bucket").distinct()
    )
