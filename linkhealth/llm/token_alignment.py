"""Token alignment between two tokenizers, for projecting labels or logits from one to the other.

Two tokens are *linked* if their byte spans overlap. A *group* ends at each token boundary shared
by both sides. A corpus is tokenized once, materialized, and then summarized without shuffling it:

    aligned = materialize_alignments(align_tokens(docs, path_a, path_b))
    describe_alignments(aligned, count_links(aligned))
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from linkhealth.llm.batches import (
    lengths_to_offsets,
    replace_column,
    iter_slices,
    numpy_to_binary,
    binary_to_numpy,
)
from linkhealth.llm.columns import quote_identifier
from linkhealth.llm.token_spans import (
    SPAN_COLUMNS,
    TOKEN_WIDTH,
    ByteLevelTokenizer,
    PieceTokenizer,
    TokenizerPair,
)
from linkhealth.llm.tokenizer import TOKEN_ID, to_valid_utf8
from linkhealth.operators.skew import skew_join
from linkhealth.sources.formats import PARQUET
from linkhealth.sources.scratch import materialize, new_scratch_folder

# Broadcast link counts up to this many id pairs (17 bytes each); fall back to a join above it.
MAX_BROADCAST_PAIRS = 4_000_000

# Ids and widths are mostly zero bytes, which Zstandard compresses well and Snappy does not. Small
# row groups limit how much a reader decompresses at once.
_ZSTD_PARQUET = replace(
    PARQUET,
    write_options={"compression": "zstd", "parquet.block.size": str(16 * 1024**2)},
)

# Delimiter after an id in `groups`: within a side, after side A, after side B, and at end of row.
_DELIMITERS = (",", "|", ";", "")

_SLICE_BYTES = 1 << 20
_PAIR_KEYS = ["a_id", "b_id"]
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Tokenize `text` with a leading space and replace it with `a_ids, a_widths, b_ids, b_widths`.

    Ids are packed into binary values as little-endian unsigned 32-bit integers. Widths are 16-bit
    and give each token's length in UTF-8 bytes. No special tokens are added, and special token
    strings in the input are treated as plain text.

    A text yields no tokens if it is null or empty, or if either tokenizer does not reproduce it
    byte for byte. Texts are never truncated or split across tasks. Rows are processed
    independently regardless of id, and empty input gives empty output. Existing columns with an
    output name are replaced.

    Args:
        tokenizer_a: Path to a `sentencepiece` model (`*.model`) or a byte-level `tokenizers` file
            for side A. The file is broadcast, so executors do not need access to the path.
        tokenizer_b: Same as `tokenizer_a`, for side B.
    """
    tokenizer_specs = [
        (
            PieceTokenizer if path.suffix == ".model" else ByteLevelTokenizer,
            path.read_bytes(),
        )
        for path in map(Path, (tokenizer_a, tokenizer_b))
    ]
    classes, definitions = zip(*tokenizer_specs)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definitions": definitions}
    )

    def load_encoder() -> Callable[[pa.Array], list[pa.Array]]:
        # Python workers reuse broadcast values across tasks, which preserves the word cache too.
        state = broadcast_state.value
        if "pair" not in state:
            tokenizers = [
                cls(definition)
                for cls, definition in zip(classes, state["definitions"])
            ]
            state["pair"] = TokenizerPair(tokenizers)
        return state["pair"].encode

    schema = ", ".join(f"{name} binary" for name in SPAN_COLUMNS)
    return replace_column(
        docs, "text", concat(lit(b" "), to_valid_utf8()), schema, load_encoder
    )


def materialize_alignments(aligned: DataFrame) -> DataFrame:
    """Materialize the alignments in shared scratch storage for the lifetime of the application."""
    folder = new_scratch_folder(aligned.sparkSession)
    _ZSTD_PARQUET.write(aligned, folder)
    return _ZSTD_PARQUET.read(folder, aligned.schema)


def explode_links(aligned: DataFrame) -> DataFrame:
    """Return one row per link, passing through the other columns of its document.

    Each link has the zero-based token positions `a_place, b_place`, the token ids `a_id, b_id`,
    and the `start` and `end` byte offsets of the overlap. The added leading space is byte 0.
    """

    def explode_batches(batches: Iterator[_LinkBatch]) -> Iterator[list]:
        for links in batches:
            row_idx = np.repeat(np.arange(len(links.bounds) - 1), np.diff(links.bounds))
            row_starts, byte_offsets = links.bounds[row_idx], np.append(0, links.ends)
            yield [
                *(column.take(row_idx) for column in links.others),
                *(
                    token_idx - token_idx[row_starts]
                    for token_idx in (links.a, links.b)
                ),
                *_unpack_id_pairs(links.pairs()),
                *(
                    pos - byte_offsets[row_starts]
                    for pos in (byte_offsets[:-1], byte_offsets[1:])
                ),
            ]

    schema = "a_place long, b_place long, a_id long, b_id long, start long, end long"
    return _map_links(aligned, schema, explode_batches)


def project_token_values(aligned: DataFrame, additive: bool) -> DataFrame:
    """Project `a_values`, one number per side A token, onto the tokens of side B.

    Replaces the id, width and `a_values` columns with `b_ids, b_values`. A null or NaN value
    propagates as null to every overlapping token. The result is null if `a_values` is null or its
    length differs from the side A token count. An existing `b_values` column is replaced. No
    shuffle is required.

    Args:
        additive: If true, split each token's value evenly across its bytes, which preserves each
            group's sum and suits log-probabilities. Otherwise, give each side B token the mean
            over its bytes, which suits loss masks and labels.
    """
    df = aligned.withColumn("a_values", col("a_values").cast("array<double>"))
    values_idx = df.drop(*SPAN_COLUMNS, "b_values").columns.index("a_values")

    def project_batches(batches: Iterator[_LinkBatch]) -> Iterator[list]:
        for links in batches:
            b_values = links.carried(links.others[values_idx], additive)
            yield [
                *links.others,
                numpy_to_binary(links.b_ids, links.b_bounds),
                b_values,
            ]

    return _map_links(df, "b_ids binary, b_values array<double>", project_batches).drop(
        "a_values"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count links per token id pair across all rows and return `a_id, b_id, count, is_best`.

    `is_best` flags the highest count for each `b_id`, including ties. The result is materialized.
    """

    def count_pairs(batches: Iterator[_LinkBatch]) -> Iterator[list]:
        for links in batches:
            pairs, counts = pc.value_counts(links.pairs()).flatten()
            yield [*_unpack_id_pairs(pairs.to_numpy()), counts]

    # Each window partition is bounded by the vocabulary size of side A.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return materialize(
        _map_links(
            aligned.select(*SPAN_COLUMNS),
            "a_id long, b_id long, count long",
            count_pairs,
        )
        .groupBy(_PAIR_KEYS)
        .agg(F.sum("count").alias("count"))
        .withColumn("is_best", col("count") == max_count)
    )


def describe_alignments(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ids and widths with `n_a, n_b, n_groups, n_links, n_best, count_sum, groups`.

    `groups` formats the ids as `a1,a2|b1;a3|b2,b3`. `n_best` and `count_sum` sum the `is_best` and
    `count` values from `count_links` over a row's links; pairs missing from `counts` contribute 0.
    Rows without tokens get zeros and an empty string. Existing columns with an output name are
    replaced.
    """
    if counts.count() <= max_broadcast_pairs:
        return _describe_with_broadcast_counts(aligned, counts)

    passthrough_cols = aligned.drop(*SPAN_COLUMNS, *_METRIC_COLUMNS, "groups").columns
    row_id = monotonically_increasing_id().alias("row_no")
    indexed = materialize_alignments(
        aligned.select(
            *_alias_passthrough_columns(passthrough_cols), *SPAN_COLUMNS, row_id
        )
    )
    links = explode_links(indexed.select("row_no", *SPAN_COLUMNS))
    row_totals = (
        skew_join(
            links.groupBy("row_no", *_PAIR_KEYS).agg(count("*").alias("n")),
            counts,
            _PAIR_KEYS,
        )
        .groupBy("row_no")
        .agg(
            F.sum(when(col("is_best"), col("n"))).alias("best"),
            F.sum(col("n") * col("count")).alias("total"),
        )
    )
    return (
        _describe_with_broadcast_counts(indexed, counts.limit(0))
        .join(row_totals, "row_no", "left")
        .withColumns({"n_best": zeroifnull("best"), "count_sum": zeroifnull("total")})
        .drop("row_no", "best", "total")
        .toDF(*passthrough_cols, *_METRIC_COLUMNS, "groups")
    )


def _describe_with_broadcast_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Implement `describe_alignments` for a `counts` table small enough to broadcast."""
    pair_key = (shiftleft("a_id", 32) + col("b_id")).alias("pair")
    lookup = counts.select(pair_key, "is_best", "count").toArrow().sort_by("pair")
    # Append a sentinel larger than any pair key so the binary search always stays in bounds.
    padded = map(
        np.append,
        (column.to_numpy() for column in lookup.columns),
        (2**63 - 1, False, 0),
    )
    broadcast_lookup = aligned.sparkSession.sparkContext.broadcast(tuple(padded))

    def describe_batches(batches: Iterator[_LinkBatch]) -> Iterator[list]:
        (keys, *metrics), id_strings = broadcast_lookup.value, _build_id_strings(0)
        for links in batches:
            pairs = pa.array(links.pairs()).dictionary_encode()
            distinct, codes = pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
            key_idx = np.searchsorted(keys, distinct)
            pair_metrics = (
                values[key_idx] * (keys[key_idx] == distinct) for values in metrics
            )
            max_id = int(max(links.a_ids.max(initial=0), links.b_ids.max(initial=0)))
            if len(id_strings) <= max_id * len(_DELIMITERS):
                id_strings = _build_id_strings(1 << max_id.bit_length())
            yield [
                *links.others,
                np.diff(links.a_bounds),
                np.diff(links.b_bounds),
                links.totals(links.ends_group),
                np.diff(links.bounds),
                *(links.totals(values[codes]) for values in pair_metrics),
                links.groups(id_strings),
            ]

    schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    return _map_links(aligned, f"{schema}, groups string", describe_batches)


class _LinkBatch:
    """The links for a batch of rows, with links, tokens and bytes indexed across the whole batch.

    Every token end offset, on either side, is the end of exactly one link.

    Attributes:
        a, b: The side A and side B token index of each link.
        a_bounds, b_bounds, bounds: Per-row offsets into the side A tokens, side B tokens and
            links. The last element of each is the total count.
    """

    def __init__(self, batch: pa.RecordBatch):
        *self.others, a_ids, a_widths, b_ids, b_widths = batch.columns
        self.a_ids, self.a_bounds = _unpack_binary(a_ids, TOKEN_ID)
        self.b_ids, self.b_bounds = _unpack_binary(b_ids, TOKEN_ID)
        a_offsets, b_offsets = (
            lengths_to_offsets(_unpack_binary(w, TOKEN_WIDTH)[0])
            for w in (a_widths, b_widths)
        )
        is_boundary = np.zeros((2, a_offsets[-1] + 1), bool)
        is_boundary[0][a_offsets[1:]] = is_boundary[1][b_offsets[1:]] = True
        self.ends = np.flatnonzero(is_boundary[0] | is_boundary[1])
        is_a_end, is_b_end = (side[self.ends] for side in is_boundary)
        self.a = lengths_to_offsets(is_a_end)[:-1]
        self.b = lengths_to_offsets(is_b_end)[:-1]
        self.ends_group = is_a_end & is_b_end
        self.bounds = np.searchsorted(self.a, self.a_bounds)

    def pairs(self) -> np.ndarray:
        """Pack the two token ids of each link into one 64-bit integer."""
        return self.a_ids[self.a].astype(np.int64) << 32 | self.b_ids[self.b]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link values for each row."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def carried(self, a_values: pa.ListArray, additive: bool) -> pa.ListArray:
        """Project values onto side B, weighting each link by its fraction of a token's bytes."""
        n_a = np.diff(self.a_bounds)
        is_valid = pc.list_value_length(a_values).fill_null(-1).to_numpy() == n_a
        flat_values = np.zeros(len(self.a_ids))
        flat_values[np.repeat(is_valid, n_a)] = (
            a_values.filter(is_valid).flatten().fill_null(np.nan).to_numpy()
        )
        n_bytes = np.diff(self.ends, prepend=0)
        token_idx = self.a if additive else self.b
        weights = n_bytes / np.bincount(token_idx, n_bytes)[token_idx]
        sums = np.bincount(self.b, flat_values[self.a] * weights).astype(np.float64)
        b_values = pa.array(sums, mask=np.isnan(sums))
        return pa.ListArray.from_arrays(
            self.b_bounds, b_values, mask=pa.array(~is_valid)
        )

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Format each row's alignment groups as a delimited string."""
        last_a = self.a[self.ends_group]
        last_b = self.b[self.ends_group]
        a_codes = self.a_ids * len(_DELIMITERS)
        b_codes = self.b_ids * len(_DELIMITERS)
        a_codes[last_a] += 1
        b_codes[last_b] += 2
        b_codes[self.b_bounds[1:][np.diff(self.b_bounds) > 0] - 1] += 1
        sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        )
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        interleaved = np.empty(len(is_a), a_codes.dtype)
        interleaved[is_a], interleaved[~is_a] = a_codes, b_codes
        text, offsets = binary_to_numpy(id_strings.take(interleaved))
        return numpy_to_binary(text, offsets[self.a_bounds + self.b_bounds]).cast(
            pa.string()
        )


def _map_links(
    aligned: DataFrame,
    schema: str,
    func: Callable[[Iterator[_LinkBatch]], Iterator[list]],
) -> DataFrame:
    """Apply `func` to link batches. It must yield passthrough columns, then those in `schema`."""
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = aligned.drop(*SPAN_COLUMNS, *added_schema.names).columns
    input_df = aligned.select(
        *_alias_passthrough_columns(passthrough_cols), *SPAN_COLUMNS
    )
    output_schema = StructType(
        input_df.schema.fields[: len(passthrough_cols)] + added_schema.fields
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["a_ids"], _SLICE_BYTES)
        )
        for columns in func(map(_LinkBatch, chunks)):
            yield pa.record_batch(columns, names=output_schema.names)

    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def _alias_passthrough_columns(names: list[str]) -> list[Column]:
    """Alias columns by position to avoid collisions with internal column names."""
    return [col(quote_identifier(name)).alias(f"_{i}") for i, name in enumerate(names)]


def _unpack_binary(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = binary_to_numpy(values)
    return data.view(dtype), offsets // dtype.itemsize


def _unpack_id_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup array of every decimal id below `n_ids` followed by each of `_DELIMITERS`."""
    ids, delimiter_idx = np.divmod(
        np.arange(n_ids * len(_DELIMITERS)), len(_DELIMITERS)
    )
    digits = pa.array(ids).cast(pa.string())
    return pc.binary_join_element_wise(
        digits, pa.array(_DELIMITERS).take(delimiter_idx), ""
    )
