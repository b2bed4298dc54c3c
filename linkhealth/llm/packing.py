"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A document is split only if
it exceeds the sequence length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from linkhealth.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    replace_column,
    numpy_to_binary,
    binary_to_numpy,
)
from linkhealth.llm.columns import quote_identifier
from linkhealth.llm.tokenizer import (
    TOKEN_ID,
    BroadcastTokenizer,
    count_token_ids,
    to_valid_utf8,
)
from linkhealth.operators.skew import find_hot_keys, skew_join
from linkhealth.sources.scratch import materialize


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize `text`, append `eos_id` and split into `capacity`-token pieces plus a remainder.

    Returns one row per piece, replacing `text` with the piece's `ids`, its `start` and `length`
    within the document, and the document's total token count, `doc_tokens`. Null or empty text
    produces a single piece containing only `eos_id`. Texts are never truncated, and existing
    output columns are overwritten.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.caching().encode(texts)
        return _windows(pc.binary_join_element_wise(ids, eos_bytes, b""), capacity)

    schema = "doc_tokens long, ids array<binary>"
    tokenized = replace_column(
        docs.drop("start", "length"), "text", to_valid_utf8(), schema, lambda: encode
    )
    return (
        tokenized.select(
            *map(quote_identifier, tokenized.columns[:-1]),
            posexplode("ids").alias("start", "ids"),
        )
        .withColumn("start", col("start").cast("long") * capacity)
        .withColumn("length", count_token_ids("ids"))
    )


def _windows(ids: pa.Array, capacity: int) -> list[pa.Array]:
    """Return each document's token count and its ids split into windows of up to `capacity`."""
    data, offsets = binary_to_numpy(ids)
    offsets = offsets // TOKEN_ID.itemsize
    n_windows = -(-np.diff(offsets) // capacity)
    starts = np.repeat(offsets[:-1], n_windows) + capacity * concat_ranges(
        0 * n_windows, n_windows
    )
    windows = numpy_to_binary(data.view(TOKEN_ID), np.append(starts, offsets[-1]))
    return [
        pa.array(np.diff(offsets)),
        pa.ListArray.from_arrays(lengths_to_offsets(n_windows), windows),
    ]


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 20_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Pieces are hash-partitioned by `doc_id` and `start` into groups of about `group_pieces`, and
    each group is packed independently. The packing UDF receives lengths, not token data. Sequence
    ids are unique but not consecutive. Ties on length are broken by `doc_id` and `start`.

    Duplicate rows and null ids are packed like any other row, and ids may be numeric or strings.
    Empty input produces empty output. Existing `sequence_id` and `offset` columns are overwritten.
    """
    # Materialize so the generated row ids stay stable across task retries.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("number"), struct("*").alias("piece")
        )
    )
    n_groups = indexed.count() // group_pieces + 1
    lengths = indexed.select("number", "piece.doc_id", "piece.start", "piece.length")

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        group = group.sort_by([*sort_keys, ("number", "ascending")])
        bin_ids, offsets = best_fit(group["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) * n_groups + group["group"][0].as_py()
        return pa.table(
            {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        _assign_groups(lengths, n_groups, 2 * group_pieces)
        .groupBy("group")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    packed = indexed.join(assignments, "number")
    return packed.select("piece.*", "sequence_id", "offset")


def _assign_groups(lengths: DataFrame, n_groups: int, max_group_size: int) -> DataFrame:
    """Add a hash-based `group` column.

    If duplicate ids skew a group past `max_group_size`, its rows are rehashed across all groups.
    """
    null_salt = when(isnull("doc_id"), col("number"))
    hash_group = pmod(xxhash64("doc_id", null_salt, "start"), n_groups)
    assigned = lengths.withColumn("group", hash_group)
    hot_groups = find_hot_keys(assigned, ["group"], max_group_size)
    if hot_groups is None:
        return assigned
    rehashed_group = when(col("n_rows").isNotNull(), pmod(xxhash64("number"), n_groups))
    with_counts = skew_join(assigned, hot_groups, "group", "left")
    return with_counts.withColumn("group", coalesce(rehashed_group, "group")).drop(
        "n_rows"
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id, n_tokens, ids, doc_ids, offsets`.

    The ids are padded to `capacity` unless the token count is already a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, (padded_length * TOKEN_ID.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the fullest bin it fits in, and return the bin ids and offsets."""
    open_bins = _CapacitySegmentTree(capacity)
    n_bins = 0
    bin_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {capacity}"
            )
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A max segment tree that indexes open bins, with one leaf per remaining capacity."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows = [[] for _ in range(capacity)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._windows[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting bin and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        remaining = node - self._first_leaf
        bin_id = self._windows[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        subtree_max = remaining if self._windows[remaining] else 0
        while node and self._most_room[node] != subtree_max:
            self._most_room[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._most_room[node ^ 1])
