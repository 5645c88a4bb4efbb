"""Tests for URL rule matching and held-out language model accuracy. All URLs are synthetic."""

from collections import Counter
from math import log
from random import Random

import pytest
from pyspark.sql.functions import col

from clickmill.llm.queries import URL_RULES
from clickmill.llm.url_model import MAX_ORDER, train_url_model
from clickmill.llm.urls import UrlRule, filter_urls
from tests.builders import make_df, values
from tests.llm.corpus import add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"


def test_parses_urls_and_matches_rules(spark):
    cases = [
        (None, "", "", None),
        ("example.org/es/", "", "", None),
        ("http://example.org", "example.org", "", None),
        ("http://example.org?a=/es/", "example.org", "", None),
        (
            "HTTP://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/"),
        ("http://example.org/en/17#a", "example.org", "/en/17", "example.org/en/1"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("a://Ä.com/de/\nb://c", "Ä.com", "/de/\nb://c", "com/de/"),
        (f"://com/fr/{'x' * 600_000}", "com", f"/fr/{'x' * 600_000}", "com/fr/"),
    ]
    pages_df = make_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)] * 2, PAGE_SCHEMA
    )
    result_df = filter_urls(
        add_conflicting_columns(pages_df, "host", "rule", "text"), URL_RULES
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases) for _ in range(2)]
    assert values(result_df, "page_id", "host", "path", "rule") == expected
    valid_outcomes = {(rule.name, rule.verdict) for rule in URL_RULES} | {
        (None, "allow"),
        (None, "block"),
    }
    assert set(values(result_df, "rule", "verdict")) <= valid_outcomes


def test_model_generalizes_rules_to_unseen_hosts(spark):
    rng = Random(0)
    topics = {
        "allow": "news science library recipes".split(),
        "block": "casino bets pills".split(),
    }
    labels = rng.choices(list(topics), k=900)

    def make_url(page_id: int, label: str) -> str:
        domain = "new" if page_id >= 700 else label
        return f"https://s{page_id}.{domain}.test/{'-'.join(rng.choices(topics[label], k=4))}"

    pages_df = make_df(
        spark, [(n, make_url(n, label)) for n, label in enumerate(labels)], PAGE_SCHEMA
    )
    result_df = filter_urls(
        pages_df, [UrlRule(label, f"{label}.test") for label in topics]
    )
    assert (
        values(result_df.filter("rule IS NULL"), "page_id", "verdict")
        == list(enumerate(labels))[700:]
    )


def test_log_ratios_match_witten_bell_reference(spark):
    corpora = {False: ["abab", "abc", ""], True: ["xyxy", "abx"]}

    def make_ngrams(text: str) -> list[str]:
        padded = "^" * (MAX_ORDER - 1) + text + "$"
        return [padded[i : i + MAX_ORDER] for i in range(len(text) + 1)]

    def log_likelihood(text: str, corpus: list[str]) -> float:
        ngram_counts = Counter(
            ngram[i:]
            for sample in corpus
            for ngram in make_ngrams(sample)
            for i in range(MAX_ORDER)
        )
        total = 0.0
        for ngram in make_ngrams(text):
            prob = 1 / 256
            for i in reversed(range(MAX_ORDER)):
                if counts := [
                    n for other, n in ngram_counts.items() if other[:-1] == ngram[i:-1]
                ]:
                    num_types = len(counts)
                    prob = (ngram_counts[ngram[i:]] + num_types * prob) / (
                        sum(counts) + num_types
                    )
            total += log(prob)
        return total / (len(text) + 1)

    rows = [(text, label) for label, corpus in corpora.items() for text in corpus]
    model = train_url_model(make_df(spark, rows, "text string, rejected boolean"))
    test_texts = ["", "abab", "abxy", "q"]
    scored_df = make_df(
        spark, [(text,) for text in test_texts], "text string"
    ).withColumn("ratio", model.pair.log_ratio(spark, col("text")))
    expected = [
        log_likelihood(t, corpora[True]) - log_likelihood(t, corpora[False])
        for t in test_texts
    ]
    assert [ratio for _, ratio in values(scored_df, "text", "ratio")] == pytest.approx(
        expected
    )


def test_unmatched_urls_are_allowed_when_a_class_is_missing(spark):
    pages_df = make_df(
        spark, [(1, "http://a.com/de/"), (None, "http://a.net/de/")], PAGE_SCHEMA
    )
    actual = values(filter_urls(pages_df, URL_RULES), "page_id", "verdict", "log_ratio")
    assert actual == [(None, "allow", None), (1, "block", None)]
    assert filter_urls(make_df(spark, [], PAGE_SCHEMA), []).isEmpty()
