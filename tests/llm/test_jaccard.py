"""Tests for the Jaccard similarity join against a brute-force baseline."""

from collections import Counter
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest

from clickmill.llm import shingles as sharding
from clickmill.llm.jaccard import find_similar_groups, find_similar_pairs
from clickmill.llm.prefixes import compute_signatures
from clickmill.llm.shingles import SimilarityRules
from tests.builders import make_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    lower,
    prose,
    add_conflicting_columns,
    split_on_whitespace,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def make_shingles(text: str | None, width: int) -> set[str]:
    words = split_on_whitespace(lower(text))
    num_shingles = max(len(words) - width + 1, bool(words))
    return {" ".join(words[start : start + width]) for start in range(num_shingles)}


def meets_jaccard_threshold(a: set, b: set, percent: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def cluster_brute_force(
    texts: list[str | None], rules: SimilarityRules = SimilarityRules()
) -> list[tuple]:
    sets = [make_shingles(text, rules.shingle_words) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if meets_jaccard_threshold(sets[a], sets[b], rules.percent)
    ]
    return [
        (n, len(sets[n]), component_id)
        for n, component_id in components(range(len(sets)), edges).items()
    ]


def generate_near_duplicate_texts(rng: Random) -> list[str]:
    """Generate edit chains near the similarity threshold, plus texts dominated by boilerplate."""
    texts, boilerplate = [], prose(rng, 70)
    for length in (6, 12, 30, 66, 130, 400):
        variants = [prose(rng, length).split()]
        for _ in range(40):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 25)):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randint(0, 2)] = rng.choices(
                    "abc", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    suffixes = [prose(rng, rng.randint(3, 16)) for _ in range(12)]
    texts += [" ".join([boilerplate, *rng.sample(suffixes, 2)]) for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "rules", [SimilarityRules(), SimilarityRules(3, 80, class_limits=(3, 12))]
)
def test_groups_match_brute_force(spark, rules, as_on_a_cluster):
    rng = Random(1)
    long_text = prose(rng, 30_000)
    # Sharing 3 of 4 shingles just meets the default threshold; 5 of 7 does not.
    boundary_texts = [
        "a b c d e f g",
        "A B C D E F G h",
        "p q r s t u v w x",
        "p q r s t u v w x y z",
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "two\u00a0words äö",
        *boundary_texts,
        long_text,
        long_text[900:],
        *generate_near_duplicate_texts(rng),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "node", "shard", "digest", "component_id"
    )
    result_df = find_similar_groups(docs, rules, shard_bytes=40_000)
    assert values(result_df, *RESULT_COLUMNS) == cluster_brute_force(texts, rules)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicate_texts(Random(2))
    sets = [make_shingles(text, 5) for text in texts]
    nodes = [sets.index(shingle_set) for shingle_set in sets]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SimilarityRules(class_limits=(5, 20))
    )
    assert values(members_df, "doc_id", "node") == list(enumerate(nodes))
    assert values(pairs_df, "node", "neighbour", "similarity") == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(nodes)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], 75)
    ]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_similar_sets_share_a_signature_within_size_bounds(percent):
    rng = Random(percent)
    rules = SimilarityRules(percent=percent, class_limits=(3, 12))
    for size in [*range(1, 24), 31, 40, 64, 75, 130, 300]:
        pool = [rng.getrandbits(64) for _ in range(size + size // 3)]
        probabilities = [rng.choice([0.1, 0.4, 0.95, 0.95, 1, 1]) for _ in pool]
        sets = [
            {t for t, p in zip(pool, probabilities) if rng.random() < p}
            for _ in range(20)
        ]
        counts = Counter(token for tokens in sets for token in tokens)

        @cache
        def get_signatures(tokens: frozenset) -> dict[int, int]:
            shared = sorted(
                (t for t in tokens if counts[t] > 1), key=lambda t: (counts[t], t)
            )
            class_sizes = np.bincount(
                np.searchsorted(rules.class_limits, [counts[t] for t in shared])
            )
            return dict(
                zip(
                    *compute_signatures(
                        np.array(shared, np.uint64), class_sizes, len(tokens), rules
                    )
                )
            )

        for a, b in combinations(sets, 2):
            if meets_jaccard_threshold(a, b, percent):
                sigs_a, sigs_b = get_signatures(frozenset(a)), get_signatures(
                    frozenset(b)
                )
                assert any(
                    sigs_a[s] >= len(b) and sigs_b[s] >= len(a)
                    for s in sigs_a.keys() & sigs_b
                )


def test_frequent_tokens_are_combined_with_bounded_signature_count():
    tokens = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    rare_sigs, _ = compute_signatures(tokens, [20_000], 20_000, SimilarityRules())
    frequent_sigs, _ = compute_signatures(
        tokens, [0, 0, 20_000], 20_000, SimilarityRules()
    )
    assert set(rare_sigs) == set(tokens[:5001])
    assert set(frequent_sigs).isdisjoint(tokens) and len(frequent_sigs) < 6 * len(
        tokens
    )


def test_null_and_duplicate_ids(spark):
    rows = [(None, "a b"), (5, "a b"), (5, "a b"), (7, "A  b"), (None, None)]
    actual = values(
        find_similar_groups(make_df(spark, rows, "doc_id long, text string")),
        *RESULT_COLUMNS,
    )
    assert actual == [(None, 0, None), (None, 1, None), (5, 1, 5), (5, 1, 5), (7, 1, 5)]


def test_duplicate_rows_are_sharded_once_but_kept_in_output(
    spark, monkeypatch, as_on_a_cluster
):
    sharded_row_counts = []
    original_in_shards = sharding._in_shards

    def spy_in_shards(df, *args):
        sharded_row_counts.append(df.count())
        return original_in_shards(df, *args)

    monkeypatch.setattr(sharding, "_in_shards", spy_in_shards)
    rows = [(5, "a b"), (None, "a b"), (None, None), (9, "z")] * 200 + [
        (3, "A b"),
        (9, ""),
    ]
    result_df = find_similar_groups(
        make_df(spark, rows, "doc_id long, text string"), shard_bytes=2000
    )
    duplicate_counts = dict.fromkeys(
        [(5, 1, 3), (None, 1, None), (None, 0, None), (9, 1, 9)], 200
    )
    assert Counter(values(result_df, *RESULT_COLUMNS)) == duplicate_counts | {
        (3, 1, 3): 1,
        (9, 0, 9): 1,
    }
    assert sharded_row_counts == [6]


def test_empty_input(spark):
    assert values(find_similar_groups(documents(spark, [])), *RESULT_COLUMNS) == []
