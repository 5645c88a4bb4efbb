"""Robust per-group Mahalanobis distances using the minimum covariance determinant (MCD).

The estimate is fitted by concentration steps (Rousseeuw and Van Driessen, Technometrics 1999): take
the rows nearest to the current estimate and use their mean and covariance as the next. As in the
regularised MCD (Boudt et al., Statistics and Computing 2020), the estimate is shrunk towards a
diagonal target, here the global medians and scales, so it is defined for groups of any size.

Each step covers all rows and groups in one aggregation, using only built-in Spark functions.
Moments are summed per group and narrow distance bucket, so a group emits at most a few hundred rows
regardless of its size, and the nearest rows are selected with a running sum over its buckets.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    log2,
    percentile,
    rint,
    sqrt,
)

from clickmill.operators.skew import KeyDistribution
from clickmill.workspace import materialize, scratch_scope

BANDS_PER_DOUBLING = 8
# Row count at which the shrinkage target and a group's own estimate have equal weight. The target's
# relative weight decays with the square of the row count.
TARGET_ROWS = 20
MAX_STEPS = 20
# Stop once a step reduces the estimated scale by less than this fraction per axis, on average.
CONVERGENCE_TOLERANCE = 0.005

_STANDARD_NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty approximation."""
    return dof * _cube_root_of_chi_square(dof).inv_cdf(probability) ** 3


def _cube_root_of_chi_square(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def add_robust_distances(
    df: DataFrame,
    group_col: str,
    min_stddevs: Mapping[str, float],
    fit_condition: Column,
    support_fraction: float = 0.75,
) -> DataFrame:
    """Add each row's Mahalanobis ``distance`` from the MCD estimate for its non-null ``group_col``.

    ``min_stddevs`` maps each feature column to a standard deviation that is added to its estimate;
    without it, a mostly constant feature would make any other value an outlier. Estimates use
    ``support_fraction`` of the rows that satisfy ``fit_condition``, and the distance is null in
    groups with no such rows. ``df`` should be materialized.
    """
    sample = df.filter(fit_condition)
    standardised, ridge = _standardise(sample, min_stddevs)
    sample = sample.select(group_col, *standardised)
    key_distribution = KeyDistribution(df, [group_col])
    num_features = len(ridge)

    with scratch_scope(df.sparkSession) as retain:
        initial_distance_sql = _balanced_sum(
            [f"_z{i} * _z{i}" for i in range(num_features)]
        )
        scored = sample.withColumn("_d2", expr(initial_distance_sql))
        prev_log_det = math.inf
        for _ in range(MAX_STEPS):
            estimates = materialize(
                _run_concentration_step(scored, group_col, ridge, support_fraction)
            )
            mean_log_det = estimates.agg(
                expr("sum(_rows * _log_det) / sum(_rows)")
            ).first()[0]
            if (
                mean_log_det is None
                or prev_log_det - mean_log_det
                < 2 * num_features * CONVERGENCE_TOLERANCE
            ):
                break
            prev_log_det = mean_log_det
            scored = key_distribution.join(sample, estimates).withColumn(
                "_d2", _squared_distance(num_features)
            )
        estimates = retain(estimates.select(group_col, "_centre", "_precision"))

    distance = sqrt(F.abs(_squared_distance(num_features))).alias("distance")
    return key_distribution.join(df.select("*", *standardised), estimates).select(
        *df.columns, distance
    )


def _standardise(
    sample: DataFrame, min_stddevs: Mapping[str, float]
) -> tuple[list[Column], list[float]]:
    """Return median-centred, robustly scaled features and their minimum variances on that scale."""
    # Rounding reduces cardinality, so exact quartiles need little memory.
    quartiles = sample.agg(
        *(
            percentile(
                rint(col(name) / (min_stddev / 16)) * (min_stddev / 16),
                [0.25, 0.5, 0.75],
            )
            for name, min_stddev in min_stddevs.items()
        )
    ).first()
    standardised, ridge = [], []
    for i, (name, min_stddev) in enumerate(min_stddevs.items()):
        lower, median, upper = quartiles[i] or (0, 0, 0)
        scale = max(min_stddev, (upper - lower) / _STANDARD_NORMAL_IQR)
        standardised.append(((col(name) - median) / scale).alias(f"_z{i}"))
        ridge.append((min_stddev / scale) ** 2)
    return standardised, ridge


def _run_concentration_step(
    scored: DataFrame, group_col: str, ridge: list[float], support_fraction: float
) -> DataFrame:
    """Refit each group's estimate on the ``support_fraction`` of its rows with the lowest ``_d2``."""
    num_features = len(ridge)
    moments = {"_rows": "1"} | {f"_s{i}": f"_z{i}" for i in range(num_features)}
    moments |= {
        f"_s{i}_{j}": f"_z{i} * _z{j}" for i, j in _upper_triangle(num_features)
    }
    bucket = floor(BANDS_PER_DOUBLING * log2(1 + col("_d2"))).alias("_band")
    bucket_moments = scored.groupBy(group_col, bucket).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items())
    )

    # The bucket that straddles the support cutoff gets a fractional weight.
    group_window = Window.partitionBy(group_col)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")
    bucket_weight = (
        support_fraction * F.sum("_rows").over(group_window) - preceding_rows
    ) / col("_rows")
    support_moments = (
        bucket_moments.withColumn("_part", least(bucket_weight, lit(1.0)))
        .filter("_part > 0")
        .groupBy(group_col)
        .agg(*(expr(f"sum(_part * {name}) AS {name}") for name in moments))
    )

    # Consistency correction: trimming a normal sample reduces its covariance by a known factor.
    cutoff = (
        chi_square_quantile(support_fraction, num_features) / (num_features + 2)
    ) ** (1 / 3)
    consistency_factor = support_fraction / _cube_root_of_chi_square(
        num_features + 2
    ).cdf(cutoff)

    def build_covariance_sql(i: int, j: int) -> str:
        scatter = f"{consistency_factor}D * (_s{min(i, j)}_{max(i, j)} - _s{i} * _s{j} / _weight)"
        if i != j:
            return f"{scatter} / _weight"
        return f"({scatter} + _weight - _rows) / _weight + {ridge[i]}D"

    matrix = ", ".join(
        build_covariance_sql(i, j) for i, j in product(range(num_features), repeat=2)
    )
    centre = ", ".join(f"_s{i} / _weight" for i in range(num_features))
    return support_moments.withColumn(
        "_weight", expr(f"_rows + {TARGET_ROWS**2} / _rows")
    ).selectExpr(
        group_col,
        "_rows",
        f"array({centre}) AS _centre",
        _matrix_inverse_sql(f"array({matrix})", num_features),
    )


def _matrix_inverse_sql(matrix: str, n: int) -> str:
    """Build SQL for a covariance's ``_precision`` and ``_log_det`` by Gauss-Jordan elimination."""
    return f"""inline(array(aggregate(
        sequence(0, {n - 1}),
        named_struct('_precision', {matrix}, '_log_det', 0D),
        (m, k) -> named_struct(
            '_precision', transform(m._precision, (x, at) -> CASE
                WHEN at = k * {n + 1} THEN 1 / x
                WHEN at DIV {n} = k THEN x / m._precision[k * {n + 1}]
                WHEN at % {n} = k THEN -x / m._precision[k * {n + 1}]
                ELSE x - m._precision[at - at % {n} + k] * m._precision[k * {n} + at % {n}]
                    / m._precision[k * {n + 1}]
            END),
            '_log_det', m._log_det + ln(m._precision[k * {n + 1}])
        )
    )))"""


def _squared_distance(num_features: int) -> Column:
    terms = (
        f"{1 if i == j else 2} * _precision[{i * num_features + j}]"
        f" * (_z{i} - _centre[{i}]) * (_z{j} - _centre[{j}])"
        for i, j in _upper_triangle(num_features)
    )
    return expr(_balanced_sum(list(terms)))


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree, as Spark's analyser takes one pass per nesting level."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"


def _upper_triangle(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))
