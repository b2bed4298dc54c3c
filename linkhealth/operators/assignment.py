"""One-to-one assignment of URLs to products without enumerating the candidate pairs.

The result equals a greedy pass over all pairs, ordered by best URL and smallest id. Equivalently,
products are processed in id order and each is assigned its best available URL.

URLs with the same candidate products form a pool, and the n-th product assigned to a pool gets its
n-th URL, so the problem reduces to selecting a pool for each product. Products in several pools
connect those pools into groups (connected components). A group that fits in one task is assigned
sequentially. A larger group is pruned once by `_prune_memberships`, which usually splits it into
smaller groups. Groups that are still too large are assigned one block of products per pass.
"""

from collections import defaultdict, deque
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from linkhealth.functions.preference import url_preference
from linkhealth.operators.components import connected_components
from linkhealth.operators.matching import HANDLE_KEY, filter_valid_links
from linkhealth.operators.skew import (
    MAX_SORT_GROUP_ROWS,
    semi_join,
    anti_join,
    find_hot_keys,
    with_running_counts,
    skew_join,
)
from linkhealth.sources.formats import PARQUET
from linkhealth.sources.scratch import materialize, new_scratch_folder


def assign_one_to_one(
    catalog: DataFrame, links: DataFrame, sortable_rows: int = MAX_SORT_GROUP_ROWS
) -> DataFrame:
    """Return `id, url, choice_no` for each product with a candidate link.

    `choice_no` is the assigned URL's rank among the product's candidates. Both `url` and
    `choice_no` are null if every candidate was assigned to another product.
    """
    members, pool_urls = _build_pools(catalog, links)
    split = (
        find_hot_keys(
            _union_members_and_offers(members, pool_urls), ["pool"], sortable_rows
        )
        is not None
    )
    pool_assignments = _assign_pools(members, pool_urls, sortable_rows)
    assigned = _with_pool_rank(pool_assignments, "id", split).join(
        _with_pool_rank(pool_urls, "link", split), ["pool", "place"]
    )

    # Sort each product's assigned URL into all of its pools to count its candidates up to that URL.
    combined = _union_members_and_offers(
        skew_join(members, assigned.select("id", "link"), "id", "left"), pool_urls
    )
    counts = with_running_counts(
        combined, ["pool"], ["link", "id"], {"n_urls": isnull("id")}, split
    )
    return (
        counts.filter(col("id").isNotNull())
        .groupBy("id", col("link.url").alias("url"))
        .agg(nullifzero(F.sum("n_urls")).cast("int").alias("choice_no"))
    )


def _build_pools(catalog: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pool members (`pool, id`) and the URLs each pool offers (`pool, link`).

    The pool key is a 128-bit hash of the set of handles under which its URLs are listed.
    """
    valid_links = filter_valid_links(links).select(*HANDLE_KEY, "url").distinct()
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), *HANDLE_KEY))) for seed in (0, 1))
    pool_urls = materialize(
        valid_links.groupBy("url").agg(concat_ws("-", *hashes).alias("pool"))
    )
    handles = (
        skew_join(valid_links, pool_urls, "url").select(*HANDLE_KEY, "pool").distinct()
    )
    members = skew_join(catalog, handles, HANDLE_KEY).select("pool", "id").distinct()
    return materialize(members), pool_urls.select(
        "pool", url_preference(col("url")).alias("link")
    )


def _union_members_and_offers(members: DataFrame, pool_urls: DataFrame) -> DataFrame:
    """Union pool members with pool URLs. URL rows have a null `id`."""
    return members.unionByName(pool_urls, allowMissingColumns=True)


def _with_pool_rank(rows: DataFrame, order_by: str, split: bool) -> DataFrame:
    return with_running_counts(rows, ["pool"], [order_by], {"place": lit(True)}, split)


def _assign_pools(
    members: DataFrame, pool_urls: DataFrame, sortable_rows: int
) -> DataFrame:
    """Reduce the memberships to at most one pool per product."""
    assigned, remaining = _assign_small_groups(members, pool_urls, sortable_rows)
    if remaining is None:
        return assigned
    pool_urls = remaining.filter(isnull("id")).select("pool", "link")
    members = _prune_memberships(
        remaining.filter(isnotnull("id")).select("pool", "id"), pool_urls
    )
    newly_assigned, remaining = _assign_small_groups(members, pool_urls, sortable_rows)
    if remaining is not None:
        newly_assigned = newly_assigned.unionByName(
            _assign_in_blocks(remaining, sortable_rows)
        )
    return assigned.unionByName(newly_assigned)


def _assign_small_groups(
    members: DataFrame, pool_urls: DataFrame, sortable_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return assignments for groups that fit in a task, and the members and URLs of any others."""
    is_connected = col("group").isNotNull()
    rows = skew_join(
        _union_members_and_offers(members, pool_urls),
        _find_connected_pools(members),
        "pool",
        "left",
    )
    rows = materialize(rows.filter(isnotnull("id") | is_connected))
    connected = rows.filter(is_connected)
    oversized = find_hot_keys(connected, ["group"], sortable_rows)
    small_groups = (
        connected if oversized is None else anti_join(connected, oversized, "group")
    )

    # Groups are independent, so they can be bucketed to process many in one UDF call.
    bucket = pmod(xxhash64("group"), lit(1 + rows.count() // sortable_rows))
    group_assignments = small_groups.groupBy(bucket).applyInArrow(
        _assign_greedily, members.schema
    )
    assigned = (
        rows.filter(~is_connected).select("pool", "id").unionByName(group_assignments)
    )
    return assigned, (
        None if oversized is None else semi_join(connected, oversized, "group")
    )


def _assign_in_blocks(rows: DataFrame, sortable_rows: int) -> DataFrame:
    """Assign the products of large groups in id order, one block of each group per pass.

    From each pool, a block receives only as many unassigned URLs as it has members in that pool.
    This limits a task to about `sortable_rows` rows, no matter how far conflicts over URLs cascade.
    """
    members = rows.filter(isnotnull("id")).select("group", "pool", "id")
    ranked = with_running_counts(
        members, ["group"], ["id", "pool"], {"place": lit(True)}, True
    )
    block = floor((F.min("place") - 1) / max(sortable_rows // 2, 1)).alias("block")
    members = skew_join(members, ranked.groupBy("id").agg(block), "id")
    members = materialize(members.orderBy("block", "id"))
    pool_urls = rows.filter(isnull("id")).select("pool", "link")
    pool_urls = materialize(_with_pool_rank(pool_urls, "link", split=True))

    folder = new_scratch_folder(rows.sparkSession)
    assigned = members.select("pool", "id").limit(0)
    for block_no in range(members.agg(F.max("block")).first()[0] + 1):
        block_members = members.filter(col("block") == block_no).drop("block")
        assigned_counts = assigned.groupBy("pool").agg(count("*").alias("n_taken"))
        n_taken = zeroifnull("n_taken")
        available_urls = (
            block_members.groupBy("group", "pool")
            .count()
            .join(assigned_counts, "pool", "left")
            .withColumn("place", explode(sequence(n_taken + 1, n_taken + col("count"))))
            .join(pool_urls, ["pool", "place"])
            .select("group", "pool", "link")
        )
        blocks = _union_members_and_offers(block_members, available_urls).groupBy(
            "group"
        )
        PARQUET.write(
            blocks.applyInArrow(_assign_greedily, assigned.schema), folder, append=True
        )
        assigned = PARQUET.read(folder, assigned.schema)
    return assigned


def _find_connected_pools(members: DataFrame) -> DataFrame:
    """Return `pool, group` for the pools that share a member with another pool."""
    first_pools = members.groupBy("id").agg(F.min("pool").alias("b"))
    edges = skew_join(members.withColumnRenamed("pool", "a"), first_pools, "id")
    return connected_components(edges).drop("size").toDF("pool", "group")


def _assign_greedily(rows: pa.Table) -> pa.Table:
    """Assign each product, in id order, to its pool with the best available URL."""
    sort_keys = [(name, "ascending") for name in ("id", "link.locale_rank", "link.url")]
    urls_first = (
        rows.flatten()
        .sort_by(sort_keys, null_placement="at_start")
        .select(["pool", "id"])
    )
    free_ranks, assignments = defaultdict(deque), []
    for product_id, entries in groupby(urls_first.to_pylist(), itemgetter("id")):
        pools = [entry["pool"] for entry in entries]
        if product_id is None:
            for rank, pool in enumerate(pools):
                free_ranks[pool].append(rank)
        elif candidates := [
            (free_ranks[pool][0], pool) for pool in pools if free_ranks[pool]
        ]:
            _, best_pool = min(candidates)
            free_ranks[best_pool].popleft()
            assignments.append({"pool": best_pool, "id": product_id})
    return pa.Table.from_pylist(assignments, urls_first.schema)


def _prune_memberships(members: DataFrame, pool_urls: DataFrame) -> DataFrame:
    """Drop memberships that cannot yield an assignment, without loading a group into one task.

    At best, a product ranks in a pool right after the earlier members that have no other pool; at
    worst, it ranks after all earlier members. A membership is dropped if its best-case URL is worse
    than the URL the product is guaranteed in another pool.
    """
    multi_pool_flags = members.groupBy("id").agg((count("*") > 1).alias("undecided"))
    counts = {"n_decided": ~col("undecided"), "worst_place": lit(True)}
    bounds = with_running_counts(
        skew_join(members, multi_pool_flags, "id"),
        ["pool"],
        ["id"],
        counts,
        split_groups=True,
    ).withColumn("best_place", col("n_decided") + col("undecided").cast("int"))
    ranked = _with_pool_rank(pool_urls, "link", split=True)
    for case in ("best", "worst"):
        case_urls = ranked.withColumnsRenamed(
            {"place": f"{case}_place", "link": f"{case}_link"}
        )
        bounds = skew_join(bounds, case_urls, ["pool", f"{case}_place"], "left")
    bounds = materialize(bounds.filter(col("best_link").isNotNull()))

    guaranteed = bounds.groupBy("id").agg(F.min("worst_link").alias("assured"))
    is_viable = col("assured").isNull() | (col("best_link") <= col("assured"))
    return materialize(
        skew_join(bounds, guaranteed, "id").filter(is_viable).select("pool", "id")
    )
