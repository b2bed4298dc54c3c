"""Repair chat transcripts into an optional system turn followed by user/assistant turn pairs.

Conversations are split into parts of bounded size, and most fit in a single part. The parts of a
longer conversation are the chunks of a parallel Viterbi across tasks, analogous to the chunks
`role_viterbi` uses within a task. Its passes use two one-letter codes per turn and shuffle no text.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_subtract,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from linkhealth.llm.batches import iter_slices
from linkhealth.llm.columns import text_or_empty, bind_once
from linkhealth.llm.role_viterbi import (
    BLANK,
    DUPLICATE,
    END,
    NOTHING,
    OTHER_ROLE,
    SOUND,
    STATES,
    TRUNCATED,
    EditCosts,
    RoleViterbi,
)
from linkhealth.operators.skew import (
    semi_join,
    anti_join,
    find_hot_keys,
    with_running_counts,
)
from linkhealth.sources.scratch import iterate, materialize

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# `conversation` wraps the id in a struct to make it a null-safe join key.
_PART_KEYS = ["conversation", "part"]

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TURNS_PER_BATCH = 1 << 16
_ZERO_EXIT_COSTS = [0.0 for _ in STATES]
_INITIAL_ENTRY_COSTS = [0.0 if state == NOTHING else inf for state in STATES]


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_rows: int = 1_024,
    chunk_rows: int = 16,
) -> DataFrame:
    """Apply minimum-cost repairs to `conv_id, turn, role, text` rows, returning one row per part.

    Each turn gets the first matching fault: blank, duplicate (same role and text as an earlier
    turn), or truncated (does not end in `.`, `!` or `?`). Each turn is kept (K), deleted (D) or
    relabeled with the other role (R), and empty turns may be inserted (I). Blank and duplicate
    turns are always deleted. Roles are identified by their first character. Cost ties are broken
    by the lexicographically smallest sequence of edit codes.

    Turns are ordered by turn number (nulls first), then by role and text. A null role or text is
    treated as empty, and rows with a null id form one conversation. Text of any length is read in
    full. Empty input produces empty output, and extra columns are ignored regardless of name.

    Args:
        part_rows: Maximum number of turns from one conversation that a task holds. Only affects
            how the result is split into parts.
        chunk_rows: Chunk length within a task. Does not affect the result.

    Returns:
        `conv_id`, zero-based `part`, and `is_last`; `repaired`, an array of `turn, role, text`;
        `audit`, the edit codes; `faults`, one code per turn; and the `COUNT_COLUMNS`, which are
        additive across parts. Of these, `gaps` counts missing turn numbers (null on long overflow),
        and `illegal` counts adjacent turn pairs whose role initials are not `su`, `ua` or `au`.
    """
    if part_rows < 1 or chunk_rows < 1:
        raise ValueError("a part and a chunk need at least one row")
    viterbi = RoleViterbi(costs, chunk_rows)
    normalized = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    hot_keys = find_hot_keys(normalized, ["conversation"], part_rows)
    if hot_keys is None:
        return _repair_parts(_build_single_parts(normalized), viterbi)
    single_parts = _build_single_parts(anti_join(normalized, hot_keys, "conversation"))
    split_parts = _split_long_conversations(
        semi_join(normalized, hot_keys, "conversation"), viterbi, part_rows
    )
    return _repair_parts(single_parts.unionByName(split_parts), viterbi)


def explode_turns(parts: DataFrame) -> DataFrame:
    """Explode repaired conversations into `conv_id, turn, role, text, old_turn` rows.

    Turns are renumbered consecutively from 0. `old_turn` is the original turn number, or null for
    an inserted turn. A conversation whose turns were all deleted produces no rows.

    `parts` is materialized first. The window runs over one turn count per part, and only text
    after a conversation's first part is shuffled, keyed by part.
    """
    conversation = struct("conv_id").alias("conversation")
    materialized = materialize(parts.select(conversation, "part", "repaired"))
    part_window = Window.partitionBy("conversation").orderBy("part")
    n_before = F.sum("n_turns").over(part_window) - col("n_turns")
    part_sizes = materialized.select(
        *_PART_KEYS, size("repaired.turn").alias("n_turns")
    )
    later_parts = materialized.filter("part > 0").join(
        part_sizes.select(*_PART_KEYS, n_before.alias("n_before")), _PART_KEYS
    )
    return (
        materialized.filter("part = 0")
        .unionByName(later_parts, allowMissingColumns=True)
        .select(
            "conversation.conv_id",
            "n_before",
            posexplode("repaired").alias("place", "row"),
        )
        .select(
            "conv_id",
            (zeroifnull("n_before") + col("place")).alias("turn"),
            "row.role",
            "row.text",
            col("row.turn").alias("old_turn"),
        )
    )


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Return `conv_id`, the `COUNT_COLUMNS`, `audit` and `repaired_sha256` per conversation.

    The digest covers the repaired `role:text` lines. SHA-256 cannot be parallelized, so the parts
    of a long conversation stream through one task, which buffers only their audits. No other text
    is shuffled.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    text = array_join(lines, "\n")
    is_single_part = col("is_last") & (col("part") == 0)
    part_summaries = parts.select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        when(is_single_part, sha2(text, 256)).alias("repaired_sha256"),
        when(~is_single_part & (size("repaired") > 0), text.cast("binary")).alias(
            "lines"
        ),
        "is_last",
        "part",
    )
    schema = part_summaries.drop("lines", "is_last", "part").schema

    def aggregate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = _SummaryAccumulator()
        for batch in batches:
            summary_rows = []
            for part in batch.drop_columns("conv_id").to_pylist():
                summary.add(part)
                if part["is_last"]:
                    summary_rows.append(summary.row(part["repaired_sha256"]))
                    summary = _SummaryAccumulator()
            last_parts = batch.select(schema.names).filter(batch["is_last"])
            summary_batch = pa.RecordBatch.from_pylist(summary_rows, last_parts.schema)
            yield summary_batch.set_column(0, "conv_id", last_parts["conv_id"])

    sorted_parts = part_summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(aggregate_parts, schema)


class _SummaryAccumulator:
    """Accumulates counts, audits and a running digest over the parts of one conversation."""

    def __init__(self) -> None:
        self._counts = dict.fromkeys(COUNT_COLUMNS, 0)
        self._audits = []
        self._digest, self._separator = sha256(), b""

    def add(self, part: dict) -> None:
        for name in COUNT_COLUMNS:
            self._counts[name] += inf if part[name] is None else part[name]
        self._audits.append(part["audit"])
        if part["lines"] is not None:
            self._digest.update(self._separator + part["lines"])
            self._separator = b"\n"

    def row(self, precomputed_digest: str | None) -> dict:
        counts = {
            name: count if count < 2**63 else None
            for name, count in self._counts.items()
        }
        digest = precomputed_digest or self._digest.hexdigest()
        return {**counts, "audit": "".join(self._audits), "repaired_sha256": digest}


def _with_turn_codes(turns: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add each turn's role `initial` and `fault` code."""
    last_char = F.right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(col("last") == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(col("last").isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    first_char = F.left("role", lit(1))
    initial = when(first_char.isin("s", "u", "a"), first_char).otherwise(OTHER_ROLE)
    return turns.withColumns({"last": last_char, "initial": initial}).withColumn(
        "fault", fault
    )


def _concat_turn_codes(turns_col: str) -> dict[str, Column]:
    return {
        f"{name}s": array_join(f"{turns_col}.{name}", "")
        for name in ("initial", "fault")
    }


def _build_single_parts(turns: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single part, using one shuffle."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    partitioned = turns.withColumn("conv_id", col("conversation.conv_id")).repartition(
        "conv_id"
    )
    numbered = partitioned.withColumn("copy", row_number().over(dedup_window))
    turn = struct("turn", "role", "text", "copy", "initial", "fault")
    return (
        _with_turn_codes(numbered, col("copy") > 1)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumns(_concat_turn_codes("turns"))
        .select(
            "conv_id",
            "initials",
            "faults",
            *(
                col(f"turns.{name}").alias(f"{name}s")
                for name in ("turn", "role", "text")
            ),
            lit(0).cast("long").alias("part"),
            lit(True).alias("is_last"),
            lit(None).cast("struct<turn: long, initial: string>").alias("previous"),
            lit(_ZERO_EXIT_COSTS).alias("exits"),
            lit(_INITIAL_ENTRY_COSTS).alias("entries"),
        )
    )


def _split_long_conversations(
    turns: DataFrame, viterbi: RoleViterbi, part_rows: int
) -> DataFrame:
    """Split long conversations into parts, with the context to repair each one independently."""
    # Break ties by source partition id so that identical rows are also spread across tasks.
    sort_keys = ["conversation", "turn", "role", "text", "source"]
    with_partition_id = turns.withColumn("source", spark_partition_id())
    sorted_turns = materialize(
        _with_turn_codes(
            with_partition_id.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            ),
            lit(False),
        )
        .withColumn("words", unhex(sha2(concat(sha2("role", 256), "text"), 256)))
        .withColumn("place", monotonically_increasing_id())
        .withColumn("stretch", expr(f"place div {part_rows}"))
    )
    group_keys = ["conversation", "stretch"]
    part_texts = (
        sorted_turns.groupBy(group_keys)
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
        .select(*group_keys, "turns.turn", "turns.role", "turns.text")
        .toDF(*group_keys, "turns", "roles", "texts")
    )
    parts = part_texts.join(
        _with_boundary_costs(_build_part_metadata(sorted_turns), viterbi), group_keys
    )
    return parts.withColumn("conv_id", col("conversation.conv_id")).drop(*group_keys)


def _build_part_metadata(sorted_turns: DataFrame) -> DataFrame:
    """Aggregate each `conversation, stretch` group into a numbered part, excluding the text."""
    first_occurrences = sorted_turns.groupBy("conversation", "words").agg(
        F.min("place").alias("first")
    )
    is_duplicate = isnull("first") & (col("fault") != BLANK)
    turn = struct("place", "turn", "initial", "fault")
    last_turn = element_at("turns", -1).dropFields("place", "fault")
    turn_groups = (
        sorted_turns.join(
            first_occurrences.select("first"), col("place") == col("first"), "left"
        )
        .withColumn("fault", when(is_duplicate, DUPLICATE).otherwise(col("fault")))
        .groupBy("conversation", "stretch")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumns({**_concat_turn_codes("turns"), "last": last_turn})
        .drop("turns")
    )
    count_conditions = {"part": lit(True)}
    numbered = with_running_counts(
        turn_groups, ["conversation"], ["stretch"], count_conditions, split_groups=True
    )
    parts = numbered.withColumn("part", col("part") - 1)
    return materialize(
        parts.join(
            _shift_part_values(parts, 1, col("last").alias("previous")),
            _PART_KEYS,
            "left",
        )
        .join(
            _shift_part_values(parts, -1, lit(False).alias("is_last")),
            _PART_KEYS,
            "left",
        )
        .fillna({"is_last": True})
        .drop("last")
    )


def _with_boundary_costs(parts: DataFrame, viterbi: RoleViterbi) -> DataFrame:
    """Add `exits` (backward costs from later parts) and `entries` (the resulting entry costs)."""
    matrix_type = "array<array<double>>"
    exit_costs = _propagate_until_converged(
        parts,
        _apply_viterbi_udf(viterbi.transfers, matrix_type),
        _ZERO_EXIT_COSTS,
        direction=-1,
    )
    parts = parts.join(exit_costs, _PART_KEYS, "left")
    parts = parts.withColumn("exits", coalesce("vector", lit(_ZERO_EXIT_COSTS))).drop(
        "vector"
    )
    forward_matrix = _apply_viterbi_udf(viterbi.passages, matrix_type, "exits")
    parts = parts.join(
        _propagate_until_converged(
            parts, forward_matrix, _INITIAL_ENTRY_COSTS, direction=1
        ),
        _PART_KEYS,
        "left",
    )
    return parts.withColumn(
        "entries", coalesce("vector", lit(_INITIAL_ENTRY_COSTS))
    ).drop("vector")


def _propagate_until_converged(
    parts: DataFrame, matrix: Column, start: list[float], direction: int
) -> DataFrame:
    """Compute each part's incoming cost `vector`, given `start` for the first part in `direction`.

    Every part speculatively uses `start` as its input. Each fix-up pass then reapplies the part's
    matrix to its incoming vector, until no vector changes by more than an additive constant. Some
    runs never become independent of their input, such as turns that must all be deleted. Each pass
    therefore also composes adjacent matrices (recursive doubling), so the number of passes is only
    logarithmic in the length of such a run.
    """

    def run_fixup_pass(df: DataFrame) -> DataFrame:
        incoming = _shift_part_values(
            df, col("reach"), struct("matrix", "vector").alias("handed")
        )
        has_incoming = isnotnull("handed")
        new_vector = when(
            has_incoming, _min_plus_matvec(col("matrix"), col("handed.vector"))
        )
        composed_matrix = when(
            has_incoming, _min_plus_matmul(col("matrix"), col("handed.matrix"))
        )
        return df.join(incoming, _PART_KEYS, "left").select(
            *_PART_KEYS,
            coalesce(composed_matrix, "matrix").alias("matrix"),
            coalesce(new_vector, "vector").alias("vector"),
            (col("reach") * 2).alias("reach"),
            (new_vector != col("vector")).alias("changed"),
        )

    initial_state = parts.select(*_PART_KEYS, matrix.alias("matrix")).select(
        "*",
        _min_plus_matvec(col("matrix"), lit(start)).alias("vector"),
        lit(direction).cast("long").alias("reach"),
    )
    converged = iterate(
        initial_state, run_fixup_pass, lambda df: df.filter("changed").isEmpty()
    )
    return _shift_part_values(converged, direction, col("vector"))


def _shift_part_values(
    parts: DataFrame, offset: Column | int, value: Column
) -> DataFrame:
    """Select `value` from each part, re-keyed to `part + offset`."""
    return parts.select("conversation", (col("part") + offset).alias("part"), value)


def _min_plus_matvec(matrix: Column, vector: Column) -> Column:
    """Return the min-plus matrix-vector product, normalized by subtracting its minimum."""
    product = transform(matrix, lambda row: _min_plus_dot(row, vector))
    return bind_once(
        product, lambda costs: transform(costs, lambda cost: cost - array_min(costs))
    )


def _min_plus_matmul(left: Column, right: Column) -> Column:
    def compute_entry(row: Column, col_idx: Column) -> Column:
        return _min_plus_dot(
            row, transform(right, lambda right_row: get(right_row, col_idx))
        )

    return transform(
        left, lambda row: transform(row, lambda _, col_idx: compute_entry(row, col_idx))
    )


def _min_plus_dot(left: Column, right: Column) -> Column:
    return array_min(zip_with(left, right, lambda a, b: a + b))


def _apply_viterbi_udf(
    method: Callable[[pa.StructArray], pa.Array], return_type: str, *vector_cols: str
) -> Column:
    """Apply a `RoleViterbi` method to each part through an Arrow UDF."""

    @arrow_udf(return_type)
    def viterbi_udf(parts: pa.Array) -> pa.Array:
        slices = iter_slices(parts.field("faults"), _TURNS_PER_BATCH)
        return pa.concat_arrays([method(parts[row_slice]) for row_slice in slices])

    end_marker = when(col("is_last"), END).otherwise("")
    code_cols = (
        concat(name, end_marker).alias(name) for name in ("initials", "faults")
    )
    return viterbi_udf(struct(*code_cols, *vector_cols))


def _repair_parts(parts: DataFrame, viterbi: RoleViterbi) -> DataFrame:
    """Decode and apply each part's minimum-cost edit sequence, breaking ties lexicographically."""

    def apply_edits(edits: Column, turn_idx: Column) -> Column:
        def build_turn(edit: Column) -> Column:
            is_original = edit["edit"] != "I"
            return struct(
                when(is_original, get("turns", turn_idx)).alias("turn"),
                coalesce(edit["role"], get("roles", turn_idx)).alias("role"),
                when(is_original, get("texts", turn_idx)).otherwise("").alias("text"),
            )

        return transform(F.filter(edits, lambda edit: edit["edit"] != "D"), build_turn)

    def count_gaps(turn_numbers: Column) -> Column:
        n_missing = try_subtract(
            array_max(turn_numbers), array_min(turn_numbers) + (size(turn_numbers) - 1)
        )
        return when(size(turn_numbers) > 1, n_missing).otherwise(0)

    def count_matches(codes: Column | str, pattern: str) -> Column:
        return regexp_count(codes, lit(pattern)).cast("long")

    edits_type = "array<array<struct<edit: string, role: string>>>"
    return_type = f"struct<cost: long, audit: string, edits: {edits_type}>"
    turn_numbers = array_distinct(
        array_compact(array_append("turns", col("previous.turn")))
    )
    role_initials = concat_ws("", "previous.initial", "initials")
    decoded_parts = parts.withColumn(
        "repair", _apply_viterbi_udf(viterbi.repairs, return_type, "exits", "entries")
    )
    return decoded_parts.select(
        "conv_id",
        "part",
        "is_last",
        flatten(transform("repair.edits", apply_edits)).alias("repaired"),
        "repair.audit",
        "faults",
        bind_once(turn_numbers, count_gaps).alias("gaps"),
        count_matches("faults", BLANK).alias("blank"),
        count_matches("faults", DUPLICATE).alias("duplicate"),
        count_matches("faults", TRUNCATED).alias("truncated"),
        count_matches(role_initials, "(?!su|ua|au).(?=.)").alias("illegal"),
        "repair.cost",
    )
