"""Character language models of accepted and rejected URLs, and their calibrated likelihood ratio.

Each is a variable-order Markov model with Witten-Bell smoothing, trained on all labelled URLs. As
in a probabilistic suffix tree (Ron, Singer and Tishby, 1996), an n-gram is kept only if it reaches
a minimum relative frequency in its class; rarer n-grams back off to the next shorter context.
Contexts are therefore long where the data is dense, and model size is bounded for any corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from clickmill.llm.words import (
    look_up,
    concat_ranges,
    find_run_boundaries,
    texts_to_bytes,
    slice_text_batches,
)

# Maximum n-gram length: one byte plus five bytes of context.
MAX_ORDER = 6
# One in N URLs is held out from an initial pair of models to calibrate the likelihood ratio.
CALIBRATE_ONE_IN = 5

# A key packs an n-gram's bytes, its length in the higher bits, and a flag marking context counts.
_LENGTH_SHIFT, _CONTEXT_FLAG = 56, 1 << 60
_BEGIN, _END = 0x02, 0x03
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class MarkovPair:
    """The accepted and rejected models. For each key, ``values`` has one column per model, holding
    an n-gram's contribution to its last byte's probability, or a context's backoff weight.
    """

    keys: np.ndarray
    values: np.ndarray

    def log_ratio(self, spark: SparkSession, text: Column) -> Column:
        """Return the text's rejected-to-accepted log-likelihood ratio, in nats per byte."""
        broadcast_models = spark.sparkContext.broadcast((self.keys, self.values))

        @arrow_udf("double")
        def ratio(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            ratios = [
                _log_likelihood_ratios(batch["text"], *broadcast_models.value)
                for batch in slices
            ]
            return pa.array(np.concatenate([np.empty(0), *ratios]))

        return ratio(text)


@dataclass(frozen=True)
class UrlModel:
    """A pair of models and the Platt scaling that maps their log ratio to a probability."""

    pair: MarkovPair
    slope: float
    intercept: float

    def probability(self, log_ratio: Column) -> Column:
        """Return the probability that a URL with this log-likelihood ratio is rejected."""
        return 1 / (1 + exp(-self.slope * log_ratio - self.intercept))


def train_url_model(examples: DataFrame, min_share: float = 5e-5) -> UrlModel | None:
    """Fit the models to all rows of ``text`` and ``rejected``. Return None if a class is missing.

    At most 48 / ``min_share`` counts are collected to the driver.
    """
    is_held_out = pmod(xxhash64("text"), lit(CALIBRATE_ONE_IN)) == 0
    kind = col("rejected").cast("int") + 2 * is_held_out.cast("int")
    texts = examples.select("text", kind.alias("kind"))
    bytes_by_kind = dict(
        texts.groupBy("kind").agg(F.sum(octet_length("text") + 1)).collect()
    )
    kinds_by_model = {
        "accepted": [0, 2],
        "rejected": [1, 3],
        "first_accepted": [0],
        "first_rejected": [1],
    }
    min_counts = {
        name: min_share * sum(bytes_by_kind.get(k, 0) for k in kinds)
        for name, kinds in kinds_by_model.items()
    }
    if not (min_counts["accepted"] and min_counts["rejected"]):
        return None

    def count_if_frequent(name: str) -> Column:
        count = F.sum(when(col("kind").isin(kinds_by_model[name]), col("count")))
        return when(count >= min_counts[name], count).otherwise(0).alias(name)

    counts = (
        texts.mapInArrow(_count_ngrams, "key long, kind int, count long")
        .groupBy("key")
        .agg(*map(count_if_frequent, kinds_by_model))
        .filter(greatest(*kinds_by_model) > 0)
        .toArrow()
        .sort_by("key")
    )
    initial_models = _build_smoothed_models(counts, "first_accepted", "first_rejected")
    # Byte probabilities have a lower bound, so the rounded ratios have low cardinality.
    ratio = F.round(
        initial_models.log_ratio(examples.sparkSession, col("text")), 3
    ).alias("ratio")
    scored = examples.filter(is_held_out).select(ratio, "rejected")
    histogram = sorted(scored.groupBy("ratio", "rejected").count().collect())
    slope, intercept = _fit_platt_scaling(*np.array(histogram, float).reshape(-1, 3).T)
    return UrlModel(
        _build_smoothed_models(counts, "accepted", "rejected"), slope, intercept
    )


def _extract_ngram_keys(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return keys of n-grams ending at each byte or end marker, by order, and text start offsets."""
    data, offsets = texts_to_bytes(texts)
    padding = np.array([_END] + [_BEGIN] * (MAX_ORDER - 1), np.uint8)
    padded = np.insert(
        data, np.repeat(offsets, MAX_ORDER), np.tile(padding, len(offsets))
    )
    text_indices = np.arange(len(texts))
    positions = concat_ranges(
        offsets[:-1] + MAX_ORDER * (text_indices + 1), np.diff(offsets) + 1
    )
    packed = np.zeros(len(positions), np.int64)
    keys = []
    for lag in range(MAX_ORDER):
        packed |= padded[positions - lag].astype(np.int64) << 8 * lag
        keys.append(packed | (lag + 1) << _LENGTH_SHIFT)
    return keys, offsets[:-1] + text_indices


def _context_keys(keys: np.ndarray) -> np.ndarray:
    packed = keys & (1 << _LENGTH_SHIFT) - 1
    return keys - packed | packed >> 8 | _CONTEXT_FLAG


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        kinds = batch["kind"].to_numpy()
        for kind in np.unique(kinds):
            for ngram_keys in _extract_ngram_keys(batch["text"].filter(kinds == kind))[
                0
            ]:
                keys = np.sort(np.concatenate([ngram_keys, _context_keys(ngram_keys)]))
                boundaries = find_run_boundaries(keys)
                keys = keys[boundaries[:-1]]
                counts = np.diff(boundaries)
                yield pa.record_batch(
                    {"key": keys, "kind": np.full(len(keys), kind), "count": counts}
                )


def _build_smoothed_models(counts: pa.Table, *classes: str) -> MarkovPair:
    keys = counts["key"].to_numpy()
    is_context = keys >= _CONTEXT_FLAG
    columns = []
    for name in classes:
        frequencies = counts[name].to_numpy()
        ngram_indices = np.flatnonzero(~is_context & (frequencies > 0))
        context_indices = look_up(keys, _context_keys(keys[ngram_indices]))
        num_successors = np.maximum(
            1, np.bincount(context_indices, minlength=len(keys))
        )
        discounted_probs = (
            frequencies[ngram_indices] / (frequencies + num_successors)[context_indices]
        )
        values = is_context - np.bincount(
            context_indices, discounted_probs, len(keys)
        ).astype(float)
        values[ngram_indices] = discounted_probs
        columns.append(values)
    return MarkovPair(keys, np.column_stack(columns))


def _log_likelihood_ratios(
    texts: pa.Array, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    keys_by_order, starts = _extract_ngram_keys(texts)
    # Unknown n-grams contribute zero probability, and unknown contexts have a backoff weight of 1.
    discounted_probs = np.vstack([values, [0, 0]])
    backoff_weights = np.vstack([values, [1, 1]])
    probability = 1 / 256
    for ngram_keys in keys_by_order:
        weight = backoff_weights[look_up(keys, _context_keys(ngram_keys))]
        probability = discounted_probs[look_up(keys, ngram_keys)] + weight * probability
    byte_log_ratios = np.log(probability[:, 1] / probability[:, 0])
    return np.add.reduceat(byte_log_ratios, starts) / np.diff(
        starts, append=len(byte_log_ratios)
    )


def _fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a logistic regression with damped Newton steps and return its slope and intercept.

    Label smoothing and weak L2 regularisation towards slope 1 keep the fit finite for separable or
    missing data.
    """
    num_rejected = counts @ labels
    num_accepted = counts @ (1 - labels)
    targets = np.where(
        labels, (num_rejected + 1) / (num_rejected + 2), 1 / (num_accepted + 2)
    )
    inputs = np.column_stack([ratios, np.ones_like(ratios)])
    reg_param = 1e-3
    coefs = prior = np.array([1.0, 0.0])

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - targets * logits)
        return cross_entropy + reg_param / 2 * np.square(weights - prior).sum()

    for _ in range(40):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (counts * (probs - targets)) + reg_param * (coefs - prior)
        hessian = inputs.T * (
            counts * probs * (1 - probs)
        ) @ inputs + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(10)), key=loss)
    return coefs.tolist()
