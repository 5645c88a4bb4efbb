"""A random forest that is trained by Spark ML and applied as a plain SQL expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

_SPLIT = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL expressions that predict 0 or 1 from a feature array named ``x``."""

    trees: tuple[str, ...]

    def votes(self, vectors_col: str) -> Column:
        """Return the fraction of trees that predict 1 for each feature array in ``vectors_col``."""
        predictions = f"array({', '.join(self.trees)})"
        positive_fraction = f"size(array_remove({predictions}, 0)) / {len(self.trees)}"
        return expr(f"transform({vectors_col}, x -> {positive_fraction})")


def train_forest(
    examples: DataFrame, n_trees: int, max_depth: int, max_rows: int
) -> Forest:
    """Train a random forest on a ``features`` array column and a boolean ``label`` column.

    At most ``max_rows`` examples are used. They are sampled and ordered by hash, so the model does
    not depend on the input partitioning.
    """
    sample = (
        examples.filter(col("label").isNotNull())
        .orderBy(xxhash64("features", "label"))
        .limit(max_rows)
        .select(
            array_to_vector(col("features")).alias("features"),
            col("label").cast("double"),
        )
        .persist()
    )
    try:
        if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("A forest needs examples of both labels")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        model = classifier.fit(sample)
    finally:
        sample.unpersist()
    tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
    return Forest(tuple(_tree_to_sql(map(str.strip, dump)) for dump in tree_dumps))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a tree's ``toDebugString`` lines to a SQL expression.

    Spark prints a node as ``Predict: y``, or as ``If``, a subtree, ``Else`` and another subtree.
    """
    line = next(lines)
    if not (split := _SPLIT.fullmatch(line)):
        return str(int(float(line.removeprefix("Predict: "))))
    left = _tree_to_sql(lines)
    _ = next(lines)
    right = _tree_to_sql(lines)
    return f"if(x[{split[1]}] <= {split[2]}D, {left}, {right})"
