"""Logistic regression shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, struct, zeroifnull

from clickmill.workspace import materialize, scratch_scope

# Weight of the pseudo-observation added for each class. It is negligible next to real data, but
# keeps the model defined when the training set is empty or contains only one class.
PRIOR_WEIGHT = 0.01


def one_hot_encode(
    prefix: str, value: Column, categories: Sequence[str]
) -> dict[str, Column]:
    """Return one indicator feature per category, true where ``value`` equals that category."""
    return {
        f"{prefix}_{category}": value.eqNullSafe(category) for category in categories
    }


def assemble_features(features: dict[str, Column]) -> Column:
    """Build the ``features`` struct of doubles for training and scoring, filling nulls with 0."""
    numeric_cols = (
        zeroifnull(value.cast("double")).alias(name) for name, value in features.items()
    )
    return struct(*numeric_cols).alias("features")


def train(
    examples: DataFrame,
    label_col: str,
    regularisation: float = 0.01,
    rising: bool = False,
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label_col`` from ``features``.

    ``rising`` constrains coefficients to be non-negative, so increasing a feature never lowers
    the predicted probability.
    """
    spark = examples.sparkSession
    names = examples.schema["features"].dataType.names
    prior_df = spark.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in names),
        col("id").cast("double").alias("label"),
        lit(PRIOR_WEIGHT).alias("weight"),
    )
    regression = LogisticRegression(
        featuresCol="vector", weightCol="weight", regParam=regularisation, tol=1e-5
    )
    if rising:
        regression.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(names), [0.0] * len(names))
        )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=names, outputCol="vector"), regression]
    )
    labelled_df = examples.select(
        "features.*", col(label_col).cast("double").alias("label")
    )
    with scratch_scope(spark):
        observed_df = materialize(labelled_df).withColumn("weight", lit(1.0))
        return pipeline.fit(observed_df.unionByName(prior_df))


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability as ``output_col`` and drop ``features``.

    The coefficients are applied as a column expression. ``model.transform`` would serialise the
    model with its training summary, which fails once the session has observed a write.
    """
    assembler, regression = model.stages
    weights = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    log_odds = sum(
        (col("features")[f] * w for f, w in weights), lit(regression.intercept)
    )
    return df.withColumn(output_col, 1 / (1 + exp(-log_odds))).drop("features")
