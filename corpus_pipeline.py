"""Pipeline that turns crawled documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the schema of the
documents table. The first stage drops texts that are null, empty or contain no letters, and the
second drops duplicate rows. Every stage accepts an empty table and processes texts of any length
without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from linkhealth.functions.arrow_batches import limit_arrow_batch_size
from linkhealth.llm.columns import quote_identifier
from linkhealth.llm.exact_dedup import drop_exact_duplicates
from linkhealth.llm.language_id import fit_languages, identify_languages
from linkhealth.llm.packing import pack_pieces, tokenize_into_pieces
from linkhealth.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    held_out,
    read_corpus_table,
)
from linkhealth.llm.simhash import drop_near_duplicates
from linkhealth.llm.substring_dedup import remove_repeated_passages
from linkhealth.llm.tokenizer import resolve_tokenizer_path
from linkhealth.sources.scratch import apply_with_checkpoints


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages learned from the `lang` column.

    Texts with no letters are also dropped. Long texts are classified without truncation. No column
    is overwritten.
    """
    limit_arrow_batch_size(spark)
    model = fit_languages(docs.filter(~held_out()))
    return _restore_columns(
        identify_languages(_nest_passthrough_columns(docs), model).filter(
            "NOT rejected"
        ),
        docs,
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null is treated as empty, long texts are hashed in full, and duplicate rows collapse to one. No
    column is overwritten.
    """
    return drop_exact_duplicates(docs)


def deduplicate_simhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash, keeping the document with the smallest id in each cluster.

    Texts with no words form one cluster. Long texts are hashed in full. No column is overwritten.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    Null and short texts are kept, and long texts are searched in full. Only `text` and `n_chars`
    are modified.
    """
    limit_arrow_batch_size(spark)
    deduplicated = remove_repeated_passages(_nest_passthrough_columns(docs), window=13)
    filtered_docs = _restore_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"), docs
    )
    if "n_chars" not in docs.columns:
        return filtered_docs
    return filtered_docs.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    A null text yields only the end-of-document token, and a long text spans several sequences.
    Input columns other than `doc_id` and `text` are ignored, so their names cannot collide.
    """
    limit_arrow_batch_size(spark)
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = docs.select("doc_id", "text")
    chunks = tokenize_into_pieces(
        texts, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_simhash),
    ("substring_dedup", deduplicate_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the shared folder and released once the next
    checkpoint is written.
    """
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_with_checkpoints(read_corpus_table(spark, sf_dir), steps)


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct so an operator's output cannot overwrite them."""
    passthrough = struct(*map(quote_identifier, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough.alias("others"))


def _restore_columns(nested_docs: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_docs.select("others.*", "text").select(
        *map(quote_identifier, docs.columns)
    )
