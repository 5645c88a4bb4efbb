"""Tests for the cleaning rules, using small batches and hand-computed results."""

from datetime import timedelta

import pytest

from clickmill.plans.cleaning.accounting import compute_daily_metrics
from clickmill.plans.cleaning.clean import CleaningRules, clean_batch, clean_batches
from clickmill.plans.identity.imputation import impute_users
from clickmill.schemas import EVENT_COLUMNS
from clickmill.sources.metrics import read_daily_metrics, write_daily_metrics
from tests.builders import BATCH_DATE, RUN_DATE, make_event, make_df, values

FIRST, SECOND, THIRD = (f"fake_id_{n}_2024-01-31" for n in (1, 2, 3))

# One user has three sessions and one has two, so the imputation group size is two. The five
# anonymous sessions (a1, a2, a3, m1 and z1) form two full groups, leaving one unassigned.
BATCH = [
    make_event(1, "u1", "k1"),
    make_event(2, "u1", "k2"),
    make_event(3, "u1", "m1"),
    make_event(4, None, "m1"),
    make_event(5, "u2", "k3", traffic_source="organic"),
    make_event(6, "u2", "k4", event_type="error"),
    make_event(7, None, "a1"),
    make_event(7, None, "a1"),
    make_event(8, None, "a2"),
    make_event(9, None, "a3", traffic_source=None),
    make_event(10, None, "a3"),
    make_event(11, None, "z1"),
]
COMMON_EXPECTED_USER_IDS = {1: "u1", 2: "u1", 7: FIRST, 8: FIRST}


def cleaned(spark, rows: list[dict], *columns: str, **rules) -> list:
    result = clean_batch(make_df(spark, rows), RUN_DATE, CleaningRules(**rules))
    assert tuple(result.columns) == EVENT_COLUMNS
    return values(result, *(columns or ("id", "user_id")))


@pytest.mark.parametrize(
    ("rules", "users"),
    [
        ({}, {3: "u1", 4: SECOND, 10: SECOND, 11: None}),
        ({"assign_leftovers": True}, {3: "u1", 4: SECOND, 10: SECOND, 11: THIRD}),
        ({"mixed": "drop_session"}, {10: SECOND, 11: SECOND}),
        ({"mixed": "drop_identified"}, {4: SECOND, 10: SECOND, 11: None}),
        ({"mixed": "backfill"}, {3: "u1", 4: "u1", 10: SECOND, 11: SECOND}),
    ],
)
def test_cleaning_rules_produce_expected_user_ids(spark, rules, users):
    assert cleaned(spark, BATCH, **rules) == sorted(
        (COMMON_EXPECTED_USER_IDS | users).items()
    )


def test_batch_without_anonymous_rows_is_cleaned_only_with_clean_always(spark):
    rows = [
        make_event(1, "u", "s"),
        make_event(1, "u", "s"),
        make_event(2, "u", "s", event_type="error"),
    ]
    assert cleaned(spark, rows, "id") == [1, 1, 2]
    assert cleaned(spark, rows, "id", clean_always=True) == [1]


def test_batch_is_cleaned_when_mixed_session_policy_drops_all_anonymous_rows(spark):
    rows = [
        make_event(1, "u", "mixed"),
        make_event(2, None, "mixed"),
        *[make_event(3, "u", "s")] * 2,
    ]
    assert cleaned(spark, rows, "id", mixed="drop_session") == [3]


def test_null_session_ranks_first_but_is_not_imputed(spark):
    rows = [
        make_event(1, None, None),
        make_event(2, None, "a"),
        make_event(3, None, "B"),
    ]
    assert cleaned(spark, rows) == [(1, None), (2, THIRD), (3, SECOND)]


def test_incomplete_session_group_is_not_imputed(spark):
    rows = [
        make_event(1, "u", "k1"),
        make_event(2, "u", "k2"),
        make_event(3, None, "a"),
    ]
    assert cleaned(spark, rows)[-1] == (3, None)


def test_deduplicates_by_id_and_user_before_validating_categories(spark):
    rows = [
        *[make_event(1, user, None) for user in ("u", "v")],
        *[make_event(None, "u", None, uri=uri) for uri in ("/b", "/a")],
        *[
            make_event(2, "u", None, event_type=event_type)
            for event_type in ("home", "Home")
        ],
        make_event(3, None, "a"),
    ]
    assert cleaned(spark, rows, "id", "user_id", "uri") == [
        (None, "u", "/a"),
        (1, "u", None),
        (1, "v", None),
        (3, FIRST, None),
    ]


def test_allowed_values_can_be_overridden(spark):
    assert cleaned(spark, BATCH, "id", allowed_values={"event_type": ["error"]}) == [6]


def test_normalization_repairs_malformed_values_before_deduplication(spark):
    session_id = "0a1b2c3d-0000-4000-8000-00000000abcd"
    rows = [
        make_event(1, " 7", session_id, traffic_source="youtube "),
        make_event(1, "7.0", session_id),
        make_event(2, None, session_id.upper(), event_type="CART"),
        make_event(3, "7.5", "NOT-A-UUID"),
        make_event(4, "7", session_id, event_type="cart/add"),
    ]
    assert cleaned(
        spark, rows, "user_id", "session_id", "event_type", respell=True
    ) == [
        ("7", session_id, "home"),
        ("7.5", "NOT-A-UUID", "home"),
        (FIRST, session_id, "cart"),
    ]


def test_rejects_null_batch_date(spark):
    with pytest.raises(ValueError, match="batch_date"):
        clean_batches(make_df(spark, [make_event(1, None, "s", batch_date=None)]))


def test_rejects_unknown_mixed_session_policy():
    with pytest.raises(ValueError, match="drop_session"):
        CleaningRules(mixed="ignore")


@pytest.mark.parametrize("policy", ["drop_session", "drop_identified", "backfill"])
def test_daily_batches_are_cleaned_independently(spark, policy):
    rows = [
        make_event(1, None, "s"),
        make_event(1, "u", "s", batch_date=BATCH_DATE + timedelta(days=1)),
    ]
    result = clean_batches(make_df(spark, rows), CleaningRules(mixed=policy)).events
    assert values(result, "user_id") == [FIRST, "u"]


def test_imputation_preserves_rows_and_known_user_ids(spark, as_on_a_cluster):
    events = make_df(spark, BATCH).repartition(5)
    imputed = impute_users(events)
    assert values(imputed, "id") == values(events, "id")
    assert values(imputed.filter("imputed"), "id") == [4, 7, 7, 8, 9, 10]
    identified = imputed.filter("NOT imputed").dropna(subset="user_id")
    assert values(identified, "id", "user_id") == values(
        events.dropna(subset="user_id"), "id", "user_id"
    )


def test_rerun_overwrites_metrics_for_that_day_only(spark, tmp_path):
    other_day_event = make_event(1, "u", "s", batch_date=RUN_DATE)
    for rows in ([*BATCH, other_day_event], BATCH[6:8]):
        events = make_df(spark, rows)
        write_daily_metrics(
            compute_daily_metrics(events, clean_batches(events)), str(tmp_path)
        )
    counts = read_daily_metrics(spark, str(tmp_path)).filter("metric = 'row_count'")
    assert values(counts, "batch_date", "stage", "value") == [
        (BATCH_DATE, "cleaned", 1),
        (BATCH_DATE, "raw", 2),
        (RUN_DATE, "cleaned", 1),
        (RUN_DATE, "raw", 1),
    ]
