"""Tests for text statistics against a Python reference, and quality filtering on synthetic text."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickmill.llm.quality import evaluate_quality
from clickmill.llm.robust import add_robust_distances
from tests.builders import make_df, values
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    has_no_python_udfs,
    add_conflicting_columns,
    split_on_whitespace,
)

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_python_reference(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "ab ", "\n", "\n", "\r\n", "#|", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b " * 20_000,
        prose(rng, 30_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    result_df = evaluate_quality(
        add_conflicting_columns(
            documents(spark, texts), "group", "n_words", "kept", "_z0"
        )
    )
    assert values(result_df, "doc_id", *BASE_STAT_COLUMNS) == [
        (n, *compute_base_statistics(t)) for n, t in enumerate(texts)
    ]
    assert result_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert has_no_python_udfs(result_df)


def test_outliers_are_detected_per_source(spark, as_on_a_cluster):
    rng = Random(1)
    transforms = {
        "prose": lambda text: text,
        "table": lambda text: text.replace(" ", " | "),
        "shout": str.upper,
    }
    doc_counts = [("web", "prose", 300), ("web", "table", 30), ("web", "shout", 30)]
    doc_counts += [(None, "table", 100), ("tiny", "prose", 2), ("lone", "shout", 1)]
    doc_specs = [
        (source, style) for source, style, count in doc_counts for _ in range(count)
    ]
    rows = [
        (n, transforms[style](prose(rng, rng.randint(40, 600))), None, source, None)
        for n, (source, style) in enumerate(doc_specs)
    ]
    actual = values(
        evaluate_quality(make_df(spark, rows + rows[:3], DOCUMENT_SCHEMA)),
        "doc_id",
        "kept",
    )
    expected_kept = [style == "prose" or source is None for source, style in doc_specs]
    assert actual == sorted([*enumerate(expected_kept), *enumerate(expected_kept[:3])])


def test_mahalanobis_distances_are_robust_to_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 9]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 20_000)
    # These outliers look typical on each axis but violate the correlation between x and y.
    outliers = rng.normal([3, -2, 0], 0.1, (1000, 3))
    points = np.vstack([inliers, outliers])
    rows = [(n, 1, *point) for n, point in enumerate(points.tolist())]
    points_df = make_df(spark, rows, "n long, g int, x double, y double, z double")
    result_df = add_robust_distances(
        points_df, "g", dict.fromkeys("xyz", 0.01), lit(True)
    )
    actual = np.array(values(result_df, "n", "distance"))[:, 1]
    expected = np.sqrt((points @ np.linalg.inv(covariance) * points).sum(axis=1))
    assert actual == pytest.approx(expected, rel=0.12, abs=0.1)


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
