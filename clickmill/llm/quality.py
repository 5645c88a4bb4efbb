"""Quality rules: reject documents whose statistics are outliers in their language and source.

Fixed thresholds only suit one language and one kind of text. Instead, a robust baseline is
estimated for each language and source, and a document is rejected if its multivariate distance
from that baseline is too large. Everything is computed with built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from clickmill.llm.columns import (
    array_sum,
    count_matching_chars,
    bind_once,
    null_as_empty,
)
from clickmill.llm.robust import chi_square_quantile, add_robust_distances
from clickmill.workspace import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Feature name -> (SQL expression, minimum standard deviation). Log and square-root transforms make
# the features roughly normal. Smoothed denominators suppress noise from short texts.
FEATURES = {
    "length": ("ln(1 + n_words)", 0.7),
    "word_length": ("ln((50 + word_chars) / (10 + n_words))", 0.08),
    "symbols": ("sqrt(n_symbols / (50 + word_chars))", 0.03),
    "capitals": ("sqrt(n_capitals / (50 + word_chars))", 0.05),
    "non_letters": ("sqrt(n_non_letters / (50 + word_chars))", 0.07),
    "repeated_lines": ("sqrt(n_dup_lines / (1 + n_lines))", 0.12),
    "stutter": ("sqrt(n_doubled_words / (5 + n_words))", 0.06),
    "repeated_words": ("sqrt(n_repeat_words / (1 + n_words))", 0.12),
}


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-6,
) -> DataFrame:
    """Evaluate the quality of each row of ``doc_id``, ``text`` and ``group_cols``.

    Returns ``doc_id``, the counts from ``text_statistics``, ``base_failed`` (too short or too
    repetitive for any source), the robust ``distance``, and ``kept``. A document is kept if it
    passes the base rules and is within the distance cutoff that gives ``false_positive_rate`` on
    normal data. Each group's estimate tolerates an outlier fraction up to 1 - ``support_fraction``.

    Texts are never truncated. Null text is treated as empty and fails the base rules. Null ids and
    group keys are treated as ordinary values. Small groups rely mostly on the global estimate.
    Duplicate rows are each counted and evaluated, other columns are ignored, and empty input
    produces empty output.
    """
    group_key = xxhash64(to_json(struct(*group_cols))).alias("group")
    counts = materialize(
        docs.select("doc_id", group_key, text_statistics(null_as_empty("text")))
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    features = {name: expr(formula) for name, (formula, _) in FEATURES.items()}
    min_stddevs = {name: stddev for name, (_, stddev) in FEATURES.items()}

    with_features = counts.withColumns({"base_failed": base_failed, **features})
    scored = add_robust_distances(
        with_features, "group", min_stddevs, ~col("base_failed"), support_fraction
    )
    cutoff = chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5
    passes_quality = ~col("base_failed") & (col("distance") <= cutoff)
    return scored.withColumn("kept", passes_quality).drop("group", *FEATURES)


def text_statistics(text: Column) -> Column:
    """Return a ``select`` expression with one column per statistic of the full, non-null text.

    Words are separated by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines equal to an earlier one, and ``n_repeat_words`` the words covered by any 5-gram that
    occurs at least twice. ``n_doubled_words`` counts words equal to the previous word.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matching_chars(text, SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_doubled_words": size(
                F.filter(words, lambda w, i: w == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_capitals": count_matching_chars(text, r"\p{Lu}"),
            "n_non_letters": count_matching_chars(
                text, rf"[^\p{{L}}{WHITE_SPACE}\p{{M}}]"
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = array_remove(split(text, f"[{WHITE_SPACE}]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    parts = struct(words.alias("words"), lines.alias("lines"))
    return inline(transform(array(parts), compute_counts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n) by sorting the n-gram hashes."""
    positions = sequence(lit(1), size(words) - WINDOW_WORDS + 1)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

        return array_sum(transform(starts, count_newly_covered))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("place"))
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            bind_once(
                bind_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            ),
        )

    hashes = transform(
        positions, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    return coalesce(
        when(size(words) > WINDOW_WORDS, bind_once(hashes, count_from_hashes)), lit(0)
    )
