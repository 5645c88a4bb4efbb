"""Corpus pipeline steps that apply operator results to a DataFrame of documents.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` columns. Every step
processes texts without truncation and returns empty output for empty input. All steps except
packing preserve extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, length

from clickmill.functions.values import quoted
from clickmill.llm.columns import restore_columns, alias_columns_by_position
from clickmill.llm.jaccard import find_similar_groups
from clickmill.llm.mixing import mix_sources
from clickmill.llm.packing import pack_pieces
from clickmill.llm.quality import evaluate_quality
from clickmill.llm.secret_examples import example_findings
from clickmill.llm.secret_scan import scan_secrets, train_secret_forest
from clickmill.llm.tokens import tokenize_and_split, default_tokenizer_file
from clickmill.operators.dedupe import dedupe_by_key
from clickmill.operators.skew import lookup_join
from clickmill.workspace import scratch_scope

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the documents that pass the quality rules.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and rejecting one
    row drops all rows with its id. Rows with a null id are also dropped, since they cannot be
    joined to a quality result.
    """
    with scratch_scope(docs.sparkSession) as keep:
        rejected_ids = keep(evaluate_quality(docs).filter("NOT kept").select("doc_id"))
    return _exclude_doc_ids(docs, rejected_ids)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts never match another document and are kept. Rows that share an id are
    deduplicated to the one that sorts first. Rows with a null id are dropped.
    """
    with scratch_scope(docs.sparkSession) as keep:
        groups = find_similar_groups(docs)
        near_duplicate_ids = keep(
            groups.filter("doc_id != component_id").select("doc_id")
        )
        has_repeated_ids = (
            not groups.groupBy("doc_id").count().filter("count > 1").isEmpty()
        )
    return _exclude_doc_ids(docs, near_duplicate_ids, once_each=has_repeated_ids)


def _exclude_doc_ids(
    docs: DataFrame, ids: DataFrame, once_each: bool = False
) -> DataFrame:
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), *alias_columns_by_position(docs)
    )
    remaining = lookup_join(
        keyed_docs, ids.select(col("doc_id").cast("long")), ["doc_id"], "left_anti"
    )
    return (dedupe_by_key(remaining, ["doc_id"]) if once_each else remaining).select(
        *restore_columns(docs, [])
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Run ``scan_secrets`` with a forest trained on built-in examples and ``source`` as the path."""
    forest = train_secret_forest(example_findings(docs.sparkSession))
    return scan_secrets(docs, forest, col("source"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``.

    All rows are kept, including duplicates and null ids. A null text stays null and gets a null
    ``n_chars``.
    """
    scanned = find_secrets(
        docs.select(*alias_columns_by_position(docs), "text", "source")
    )
    updates = {"text": col("redacted"), "n_chars": length("redacted").cast("long")}
    redacted = scanned.withColumns(updates).select(
        *restore_columns(docs, list(updates))
    )
    return redacted.select(*map(quoted, docs.columns))


def mix_by_temperature(docs: DataFrame, annotate: bool = False) -> DataFrame:
    """Resample sources with weights proportional to the square root of their total ``n_chars``.

    Upsampled copies keep their id. A null source is treated as a separate source, and a null or
    zero ``n_chars`` counts as 1.
    """
    return mix_sources(docs, temperature=2.0, size=col("n_chars"), annotate=annotate)


def pack_documents(
    docs: DataFrame, keep_ids: bool = True, tokenizer_file: str | None = None
) -> DataFrame:
    """Return document pieces with the CRC-32 of their token ids and their packed sequence position.

    Rows are processed independently, so copies of a document repeat its ``doc_id`` and ``piece``.
    A null or empty text produces one piece containing only the end-of-document token.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    pieces = tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids"))
    if not keep_ids:
        return pack_pieces(with_checksums.drop("ids"), SEQUENCE_TOKENS)
    packed = pack_pieces(with_checksums, SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")
