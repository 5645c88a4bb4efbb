"""Format conversations for fine-tuning by prefix-target expansion, using only Spark built-ins.

Each assistant turn becomes a separate example, with all earlier turns as context. The loss mask
covers only the reply, so each reply is trained on exactly once.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from clickmill.llm.columns import bind_once, null_as_empty
from clickmill.operators.skew import get_shuffle_partitions

EXAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening + role + separator + text + closing``.

    These markers and the ``reserved`` strings are control tokens. Inside a role or text, each is
    escaped with a backslash after its first character, and backslashes are doubled. This prevents
    text from injecting a turn, and unescaping restores the original.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        leading_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or leading_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} could overlap an escape or another control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return concat(lit(self.opening), self.escape(role), lit(self.separator))

    def parse(self, formatted_text: Column) -> Column:
        """Parse a formatted example into an array of ``role`` and ``text`` structs."""

        def parse_turn(formatted_turn: Column) -> Column:
            content = substr(formatted_turn, lit(len(self.opening) + 1))
            role, text = (
                substring_index(content, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted_text, re.escape(self.closing)), ""), parse_turn
        )

    def loss_text(self) -> Column:
        """Extract the unescaped text covered by the loss mask of an ``expand_conversations`` row."""
        return self.unescape(substr("text", col("loss_start") + 1, "loss_length"))


def expand_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``example`` (0-based), ``n_turns``, the formatted ``text``, its loss mask
    as ``loss_start`` (0-based) and ``loss_length`` in code points, and ``trainable``. A
    conversation that does not end in a reply gets a final non-trainable example containing every
    turn, so that none is lost. ``all_turns`` is the conversation's total turn count, and
    ``spread`` flags conversations long enough to have their examples repartitioned across tasks.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input yields no examples. Each example
    includes its full context, so a conversation must fit in one row; the examples of a long
    conversation are built by multiple tasks.
    """
    role = null_as_empty("role")
    text = null_as_empty("text")
    sortable_turn = struct(
        isnull("turn"), "turn", role.alias("role"), text.alias("text")
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn)).alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        body = template.escape(turn["text"])
        return concat(template.header(turn["role"]), body, lit(template.closing))

    def get_example_end(turn: Column, index: Column) -> Column:
        trainable = turn["role"] == trained_role
        end = struct((index + 1).alias("n_turns"), trainable.alias("trainable"))
        return when(trainable | (index + 1 == size("turns")), end)

    example_ends = array_compact(transform("turns", get_example_end))
    formatted_df = conversations_df.select(
        "conv_id",
        transform("turns", format_turn).alias("marked"),
        transform(
            example_ends, lambda end, index: end.withField("example", index)
        ).alias("ends"),
        size("turns").alias("all_turns"),
    )
    examples_df = _repartition_long_conversations(formatted_df).select(
        "*", inline("ends")
    )

    n_turns = col("n_turns")
    trainable = col("trainable")
    markup_length = length(template.header(lit(trained_role))) + len(template.closing)
    reply_length = when(
        trainable, length(element_at("marked", n_turns)) - markup_length
    ).otherwise(0)

    def add_loss_mask(formatted_text: Column) -> Column:
        start = length(formatted_text) - len(template.closing) - reply_length
        fields = (
            formatted_text.alias("text"),
            start.alias("loss_start"),
            reply_length.alias("loss_length"),
        )
        return array(struct(*fields))

    text_and_mask = inline(
        bind_once(array_join(F.slice("marked", 1, n_turns), ""), add_loss_mask)
    )
    return examples_df.select(
        "conv_id", "example", n_turns, text_and_mask, trainable, "all_turns", "spread"
    )


def _repartition_long_conversations(conversations_df: DataFrame) -> DataFrame:
    """Repartition long conversations in blocks of examples, as output is quadratic in turn count."""
    is_long = col("all_turns") > 2 * EXAMPLES_PER_BLOCK
    block_starts = sequence(lit(1), size("ends"), lit(EXAMPLES_PER_BLOCK))
    blocks_df = (
        conversations_df.filter(is_long)
        .withColumn("first", explode(block_starts))
        .withColumn("ends", F.slice("ends", "first", EXAMPLES_PER_BLOCK))
        .withColumn("marked", F.slice("marked", 1, element_at("ends", -1)["n_turns"]))
        .repartition(get_shuffle_partitions(conversations_df), "conv_id", "first")
        .select(*conversations_df.columns, lit(True).alias("spread"))
    )
    return (
        conversations_df.filter(~is_long)
        .withColumn("spread", lit(False))
        .union(blocks_df)
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the turns and training targets in formatted examples.

    ``turns_sha256`` hashes the role, newline, text and newline of each turn in the last example,
    and is null if that example is missing. ``loss_sha256`` and ``loss_chars`` are the hash and
    length of the text covered by the loss masks, concatenated in example order.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def summarize_turns(turns: Column) -> Column:
        digest = sha2(array_join(transform(turns, serialize_turn), ""), 256)
        return struct(
            size(turns).cast("long").alias("n_turns"), digest.alias("turns_sha256")
        )

    is_last = col("n_turns") == col("all_turns")
    parsed_df = examples_df.select(
        "conv_id",
        "spread",
        when(is_last, bind_once(template.parse(col("text")), summarize_turns)).alias(
            "whole"
        ),
        struct("example", template.loss_text().alias("text")).alias("masked"),
        length("text").alias("chars"),
    )
    # Newly expanded short conversations are still partitioned by conv_id, so aggregating them
    # separately avoids a shuffle.
    return _compute_digests(parsed_df.filter("NOT spread")).union(
        _compute_digests(parsed_df.filter("spread"))
    )


def _compute_digests(parsed_df: DataFrame) -> DataFrame:
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        array_join(sort_array(collect_list("masked"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return aggregated_df.select(
        "conv_id",
        "whole.*",
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
