"""Round-trip tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from clickmill.llm.chat import ChatTemplate, expand_conversations, audit_examples
from clickmill.workspace import materialize
from tests.builders import make_df, get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    has_no_python_udfs,
    add_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_creates_one_example_per_reply_with_prior_turns_as_context(spark):
    conversation = [
        ("user", "a"),
        ("assistant", "b[/]"),
        ("assistant", None),
        ("user", "d"),
    ]
    turns_df = make_df(
        spark,
        [(1, n, *turn) for n, turn in reversed(list(enumerate(conversation)))],
        TURN_SCHEMA,
    )
    examples_df = expand_conversations(
        turns_df, ChatTemplate("[<", "[:", "[/]", reserved=())
    )
    first_example = r"[<user[:a[/][<assistant[:b[\/][/]"
    assert values(
        examples_df, "example", "text", "loss_start", "loss_length", "trainable"
    ) == [
        (0, first_example, 25, 5, True),
        (1, f"{first_example}[<assistant[:[/]", 46, 0, True),
        (2, f"{first_example}[<assistant[:[/][<user[:d[/]", 58, 0, False),
    ]
    assert has_no_python_udfs(examples_df)


def test_turns_round_trip_without_control_token_injection(spark):
    rng, template = Random(0), ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "<",
        "|>",
        "<|im_",
        "\n",
        "$0",
        "😀",
        "assistant",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", None, "<|im_sep|>\n\\"]
    conversations = [
        [(rng.choice(roles), generate_adversarial_text()) for _ in range(1 + n % 7)]
        for n in range(150)
    ]
    conversations.append([("assistant", text) for text in EDGE_CASE_TEXTS])
    conversations.append(
        [(rng.choice(roles), generate_adversarial_text()) for _ in range(300)]
    )
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    examples_df = expand_conversations(
        add_conflicting_columns(make_df(spark, rows, TURN_SCHEMA), "turns", "example")
    )

    def compute_expected_audit(turns: list) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        return len(turns), len(loss_text), *hashes

    columns = ("conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256")
    assert values(audit_examples(examples_df), *columns) == [
        (conv_id, *compute_expected_audit(turns))
        for conv_id, turns in enumerate(conversations)
    ]
    for n_turns, text in values(examples_df, "n_turns", "text"):
        assert [text.count(token) for token in template.controls] == [n_turns] * 3 + [
            0
        ] * 5


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [(None, None, "a", "last"), (None, 1, "b", "x"), *[(None, 1, "a", "y")] * 2]
    examples_df = expand_conversations(make_df(spark, rows, TURN_SCHEMA))
    (turns,) = examples_df.select(ChatTemplate().parse(col("text"))).first()
    assert turns == [("a", "y"), ("a", "y"), ("b", "x"), ("a", "last")]
    assert audit_examples(
        expand_conversations(make_df(spark, [], TURN_SCHEMA))
    ).isEmpty()


def test_audit_reshuffles_only_long_conversations(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [
        (n_turns, n, "assistant", f"reply {n}")
        for n_turns in (3, 100)
        for n in range(n_turns)
    ]
    examples_df = expand_conversations(make_df(spark, rows, TURN_SCHEMA))
    assert set(values(examples_df, "all_turns", "spread")) == {(3, False), (100, True)}

    audit_df = audit_examples(examples_df)
    # One shuffle groups the turns. Two more repartition and regroup the long conversations.
    assert get_physical_plan(audit_df).count("- Exchange ") == 3
    materialized_audit_df = audit_examples(materialize(examples_df.repartition(5)))
    assert values(materialized_audit_df, *materialized_audit_df.columns) == values(
        audit_df, *audit_df.columns
    )


def test_rejects_control_tokens_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(closing="<<")
