"""Corpus queries that run the operators with production parameters on a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from linkhealth.functions.arrow_batches import limit_arrow_batch_size
from linkhealth.llm.bpe import encode_documents
from linkhealth.llm.columns import to_hex64, text_or_empty
from linkhealth.llm.embedding_dedup import group_similar_vectors
from linkhealth.llm.exact_dedup import mark_exact_duplicates
from linkhealth.llm.language_id import fit_languages, identify_languages
from linkhealth.llm.packing import pack_pieces, tokenize_into_pieces
from linkhealth.llm.simhash import group_near_duplicates
from linkhealth.llm.substring_dedup import remove_repeated_passages
from linkhealth.llm.token_alignment import (
    align_tokens,
    count_links,
    describe_alignments,
    materialize_alignments,
)
from linkhealth.llm.tokenizer import count_token_ids, resolve_tokenizer_path
from linkhealth.llm.toxicity import fit_toxicity, score_toxicity
from linkhealth.llm.url_examples import generate_labelled_urls
from linkhealth.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from linkhealth.llm.warc import list_pages, write_warc
from linkhealth.llm.warc_reader import read_warc
from linkhealth.sources.folders import Folder
from linkhealth.sources.scratch import new_scratch_folder

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table such as `documents`, `labels`, `pages` or `embeddings` from `data_dir`."""
    return spark.read.parquet((Folder(spark, str(data_dir)) / f"{name}.parquet").path)


def held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training. Null ids are also held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting clause count."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", to_hex64("fingerprint"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and token checksum of each document piece."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    with_checksums = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the remaining text's hash."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-similarity predictions as rejected."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    marked = mark_exact_duplicates(read_corpus_table(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(
    spark: SparkSession, data_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a trained classifier.

    The classifier is trained on `examples` (`url, blocked`), or by default on the small dataset
    bundled with the library.
    """
    model = fit_url_model(
        generate_labelled_urls(spark) if examples is None else examples
    )
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then list the pages read back from those files."""
    pages = read_corpus_table(spark, data_dir, "pages")
    folder = new_scratch_folder(spark)
    write_warc(pages, folder.path, datetime.now(UTC), min_revisit_bytes=0)
    return list_pages(read_warc(spark, folder.path, split_bytes=1 << 22))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(docs, tokenizer_path, decoded=True).select(
        "doc_id",
        count_token_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report how common its alignment links are."""
    limit_arrow_batch_size(spark)
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (PACKING_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned = materialize_alignments(align_tokens(docs, *tokenizer_paths))
    summary = describe_alignments(aligned, count_links(aligned))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return summary.withColumn("groups_sha256", digest).drop("groups")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its group's first vector."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )
