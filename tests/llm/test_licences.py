"""Tests for the licence index against a brute-force scan and on synthetically edited notices."""

import re
from random import Random

import pytest

from clickmill.llm.licence_templates import FAMILY_NAMES, TEMPLATES, LicenceTemplate
from clickmill.llm.licences import scan_licences
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    prose,
    add_conflicting_columns,
)


def collect_licence_scan(docs, *templates) -> list:
    return scan_licences(docs, *templates).orderBy("doc_id").collect()


def test_licence_names_match_brute_force_phrase_search(spark):
    rng = Random(0)
    fragments = [
        *"MIT mit license License apache general public é".split(),
        *" " * 7,
        "_",
        "-",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        "general public",
        "license",
        "mit license " * 20_000,
    ]
    texts += [f"{prose(rng, 30_000)} GENERAL-public\nlicense"]
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(300)]

    def scan_brute_force(text: str | None) -> tuple[int, list[tuple[int, str]]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        phrases = [(name.text.split(), name.label) for name in FAMILY_NAMES]
        return len(words), [
            (start, label)
            for start in range(len(words))
            for phrase, label in phrases
            if words[start : start + len(phrase)] == phrase
        ]

    rows = collect_licence_scan(
        add_conflicting_columns(documents(spark, texts), "matches", "n_words"),
        FAMILY_NAMES,
    )
    actual = [
        (row.n_words, [(match.word, match.label) for match in row.matches])
        for row in rows
    ]
    assert actual == list(map(scan_brute_force, texts))


def test_every_template_matches_its_own_text(spark):
    rows = collect_licence_scan(
        documents(spark, [f"Intro. {template.text} Outro." for template in TEMPLATES])
    )
    for row in rows:
        assert (row.doc_id, 1.0) in [
            (match.template, match.score) for match in row.matches
        ]


def test_fuzzy_match_allows_edits_only_outside_key_phrases(spark):
    notice = "permission is hereby granted, free of charge, to any person obtaining a copy of this"
    notice += " software and associated documentation files"
    texts = [
        notice.replace("any person", "each and every person").replace(
            "associated ", ""
        ),
        notice.replace("is hereby", "is not hereby"),
        notice.replace("to any person", "x " * 30),
        " ".join(reversed(notice.split())),
    ]
    docs = documents(spark, texts)
    edited, duplicate, *unmatched = collect_licence_scan(
        docs.union(docs.filter("doc_id = 0"))
    )
    assert edited == duplicate and [(m.label, m.word) for m in edited.matches] == [
        ("mit", 0)
    ]
    assert 0 < edited.matches[0].score < 1
    assert [row.matches for row in unmatched] == [[], [], []]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="not a phrase"):
        scan_licences(
            documents(spark, []), [LicenceTemplate("x", "some words", ("other",))]
        )


def test_null_row_and_empty_input(spark):
    assert collect_licence_scan(
        make_df(spark, [(None, None)], "doc_id long, text string")
    ) == [(None, 0, [])]
    assert collect_licence_scan(documents(spark, [])) == []
