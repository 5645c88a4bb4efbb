"""Tests for toxicity features and held-out model accuracy. All toxic text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm.toxicity import train_toxicity
from clickmill.llm.toxicity_features import extract_text_features
from tests.builders import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_TEMPLATES = [
    "you idiot",
    "such a m0r0n, you",
    "YOU L.O.S.E.R",
    "zorblax{}",
    "zorblax{} zorblax{}",
]
EMPTY_LEXICON = pa.schema(
    {"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
).empty_table()


def generate_labelled_texts(rng: Random, count: int) -> list[tuple[str, int]]:
    def generate_example(is_toxic: bool) -> tuple[str, int]:
        toxic_phrase = rng.choice(TOXIC_TEMPLATES).format(
            *rng.choices(["o", "en", "ish", "ful", "ette"], k=2)
        )
        context = [prose(rng, rng.randint(5, 80)) for _ in range(2)]
        return f" {toxic_phrase if is_toxic else 'thank you'} ".join(context), int(
            is_toxic
        )

    return [generate_example(rng.random() < 0.25) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(Random(0), 800))
    edge_case_labels = [(0, None), (None, 1), (10**6, 1), (1, labels[1])]
    docs = add_conflicting_columns(documents(spark, texts), "label", "features")
    return train_toxicity(
        docs, make_df(spark, [*enumerate(labels), *edge_case_labels], LABEL_SCHEMA)
    )


def test_model_is_accurate_and_calibrated_on_held_out_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts(Random(1), 500))
    scores = np.array(values(model.score(documents(spark, texts)), "doc_id", "score"))[
        :, 1
    ]
    assert np.mean((scores >= 0.5) == labels) >= 0.97
    assert scores.mean() == pytest.approx(np.mean(labels), abs=0.03)


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = prose(Random(2), 20_000)
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS * 2, f"{long_text} you idiot"]), "score"
    )
    *edge_case_scores, toxic_score = (
        score for _, score in values(model.score(docs), "doc_id", "score")
    )
    assert edge_case_scores[: len(EDGE_CASE_TEXTS)] * 2 == edge_case_scores and all(
        0 <= score < 0.5 for score in edge_case_scores
    )
    assert 0.5 <= toxic_score <= 1
    nulls_df = make_df(spark, [(None, None)], "doc_id long, text string")
    assert model.score(nulls_df).collect() == [(None, edge_case_scores[0])]
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels, score", [([], 0.25), ([(0, 0)], 0.5 / 3), ([(0, 1)], 0.5)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ["a", None])
    assert (
        values(
            train_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA)).score(docs),
            "score",
        )
        == [score] * 2
    )


def test_features_match_hand_computed_values():
    texts = ["You STUPID 1d10t!!", "idiot", "you a b c d e f idiot", ""]
    features = extract_text_features(pa.array(texts), EMPTY_LEXICON, base_rate=0.1)
    assert features["insults"].tolist() == [2, 1, 1, 0]
    assert features["insults_density"].tolist() == [2 / 3, 1, 1 / 8, 0]
    assert features["addressed"].tolist() == [2, 0, 0, 0]
    assert features["nearness"].tolist() == [1 / 2, 0, 1 / 8, 0]
    assert features["disguised_listed"].tolist() == [1, 0, 0, 0]
    assert features["capitals"].tolist() == [7 / 18, 0, 0, 0]
    assert features["exclamations"].tolist() == [2 / 18, 0, 0, 0]


def test_leave_one_out_features_prevent_label_leakage():
    lexicon = pa.table({"term": ["zork"], "toxic": [1], "clean": [0]})
    inference_features = extract_text_features(pa.array(["zork"]), lexicon, 0.1)
    training_features = extract_text_features(
        pa.array(["zork"]), lexicon, 0.1, labels=np.array([1])
    )
    assert (
        inference_features["strongest_0"][0],
        training_features["strongest_0"][0],
    ) == (0.25, 0)
