"""Run each corpus operator with production parameters over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from clickmill.llm.chat import expand_conversations
from clickmill.llm.embedding_dedup import find_near_duplicate_vectors
from clickmill.llm.jaccard import find_similar_groups
from clickmill.llm.licence_templates import FAMILY_NAMES
from clickmill.llm.licences import scan_licences
from clickmill.llm.quality import evaluate_quality
from clickmill.llm.steps import find_secrets, mix_by_temperature, pack_documents
from clickmill.llm.toxicity import train_toxicity
from clickmill.llm.urls import UrlRule, filter_urls
from clickmill.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, group and keep flag at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% from training for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scores = train_toxicity(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model learned from the rules."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and where it names the MIT, Apache or GPL family."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted example for each assistant turn of each conversation."""
    return expand_conversations(read_table(spark, data_dir, "conversations"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch, downsampling large sources and upsampling small ones."""
    return mix_by_temperature(read_table(spark, data_dir, "documents"), annotate=True)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text and credential spans, never the credential values."""
    spans = transform(
        F.filter("findings", lambda finding: finding["is_secret"]),
        lambda finding: struct(
            finding["start"].alias("start"),
            length(finding["candidate"]).alias("length"),
            finding["score"].alias("score"),
        ),
    )
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(spans).cast("long").alias("n_secrets"),
        spans.alias("secrets"),
        col("redacted").alias("text"),
    )
