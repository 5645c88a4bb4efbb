"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The features (see ``toxicity_features``) are the densities of built-in and learned lexicon matches,
their proximity to second-person words, and rates of capitals, punctuation and obfuscated words.
Training reads a bounded sample of labelled documents; scoring is one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    split,
    struct,
    transform,
    xxhash64,
)

from clickmill.llm.columns import null_as_empty
from clickmill.llm.toxicity_features import (
    TERM_COUNTS_SCHEMA,
    WEIGHT_TIERS,
    count_terms,
    term_weight,
    extract_text_features,
)
from clickmill.llm.words import slice_text_batches
from clickmill.workspace import materialize, scratch_scope

# One in N training documents is held out to calibrate the trees.
CALIBRATE_ONE_IN = 4
# Isotonic calibration is a step function. Blend in this share of the raw probability to break ties.
UNCALIBRATED_WEIGHT = 0.01
TRAINING_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, plus calibrated trees if there was enough training data to fit them."""

    lexicon: pa.Table
    base_rate: float
    calibrated_trees: PipelineModel | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability its full ``text`` is toxic.

        The score depends only on the text, so duplicate texts get the same score. A null text is
        scored as an empty string. Other columns are ignored, and empty input produces empty output.
        """
        if self.calibrated_trees is None:
            return docs.select("doc_id", lit(self.base_rate).alias("score"))
        features = _extract_features(_select_texts(docs), self.lexicon, self.base_rate)
        calibrated = col("score")
        uncalibrated = vector_to_array(col("probability"))[1]
        score = calibrated + UNCALIBRATED_WEIGHT * (uncalibrated - calibrated)
        return self.calibrated_trees.transform(features).select(
            "doc_id", score.alias("score")
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_terms: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 2,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) and the texts in ``docs``.

    At most ``max_rows`` labelled documents are sampled by hash, and the learned lexicon has at most
    ``max_terms`` entries. Null labels and labels with no matching document are skipped. A document
    with multiple labels gets the maximum. Unless both classes are present, every score is the
    smoothed fraction of toxic examples.
    """
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _deduplicate_sample(
                _select_texts(docs).join(broadcast(sampled_labels), "doc_id")
            )
        )
        num_rows, num_toxic = sample.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        base_rate = (num_toxic + 0.5) / (num_rows + 2)
        lexicon = _learn_lexicon(sample, base_rate, max_terms)
        if not 0 < num_toxic < num_rows:
            return ToxicityModel(lexicon, base_rate, None)
        num_partitions = -(-num_rows // TRAINING_ROWS_PER_TASK)
        examples = materialize(_extract_features(sample, lexicon, base_rate)).coalesce(
            num_partitions
        )
        return ToxicityModel(
            lexicon, base_rate, _fit_calibrated_model(examples, num_trees, max_depth)
        )


def _select_texts(docs: DataFrame) -> DataFrame:
    text = make_valid_utf8(null_as_empty("text"))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per label and sentence MinHash so duplicates don't inflate rare-term weights."""
    sentences = F.filter(
        split("text", r"\."), lambda sentence: octet_length(sentence) >= 40
    )
    min_hash = array_min(transform(sentences, lambda sentence: xxhash64(sentence)))
    return (
        sample.groupBy("label", coalesce(min_hash, xxhash64("text")))
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "label")
    )


def _learn_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> pa.Table:
    """Return the terms that indicate toxicity, with their toxic and clean document frequencies."""
    toxic, clean = col("toxic"), col("clean")
    return (
        sample.mapInArrow(count_terms, TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            term_weight(toxic, greatest(clean - 1, lit(0)), base_rate)
            >= WEIGHT_TIERS[0]
        )
        .orderBy(term_weight(toxic, clean, base_rate).desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def _extract_features(
    texts: DataFrame, lexicon: pa.Table, base_rate: float
) -> DataFrame:
    """Replace ``text`` with ``features``. Labelled rows must be the lexicon's training data."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)
    has_labels = "label" in texts.columns

    def add_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            labels = batch["label"].to_numpy() if has_labels else None
            features_by_name = extract_text_features(
                batch["text"], broadcast_lexicon.value, base_rate, labels
            )
            values = np.column_stack(list(features_by_name.values()))
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            features = pa.ListArray.from_arrays(offsets, values.ravel())
            yield batch.drop_columns("text").append_column("features", features)

    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, features array<double>"
    with_features = texts.mapInArrow(add_features, schema)
    return with_features.withColumn("features", array_to_vector(col("features")))


def _fit_calibrated_model(
    examples: DataFrame, num_trees: int, max_depth: int
) -> PipelineModel:
    examples = examples.sortWithinPartitions("doc_id")
    is_held_out = pmod(F.hash("doc_id"), lit(CALIBRATE_ONE_IN)) == 0
    training_set = examples.filter(~is_held_out)
    calibration_set = examples.filter(is_held_out)
    # With very few examples, either split may lack a class; use the full sample for both.
    if examples.select(is_held_out, "label").distinct().count() < 4:
        training_set = calibration_set = examples
    gbt_model = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.15,
        minInstancesPerNode=5,
        seed=0,
    ).fit(training_set)
    isotonic = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
    )
    return PipelineModel(
        [gbt_model, isotonic.fit(gbt_model.transform(calibration_set))]
    )
