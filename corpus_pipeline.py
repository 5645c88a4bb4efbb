"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the cluster's shared
directory and read back as the next stage's ``docs``, so no stage is recomputed and losing an
executor only requires retrying its running tasks.

Every stage accepts nulls, empty and long texts, duplicate rows, extra columns and empty tables. See
the underlying step for how each case is handled.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickmill.llm import steps
from clickmill.llm.packing import assemble_sequences
from clickmill.session import build_session
from clickmill.sources.tables import read_table
from clickmill.workspace import materialize, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their source."""
    return steps.drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster found by the n-gram Jaccard join."""
    return steps.drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return steps.redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the documents."""
    return steps.mix_by_temperature(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk with its token IDs and position in a sequence."""
    return steps.pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as materialize_in_parent:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_in_parent(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and store one row of token ids per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="folder or URI that holds documents.parquet")
    parser.add_argument("sequences", help="new folder for the packed sequences")
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.tables)).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
