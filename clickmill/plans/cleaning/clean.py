"""Clean event batches: impute user ids, then deduplicate, then apply the allow-lists.

The order matters. Synthetic ids are derived from the raw batch, so rows that are dropped later
still affect them. Deduplication runs before category validation, so an invalid duplicate can be
kept in place of a valid one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from clickmill.functions.conditions import has_allowed_values, all_null
from clickmill.operators.dedupe import dedupe_by_key, dedupe_in_groups
from clickmill.operators.key_filter import KeyFilter
from clickmill.operators.skew import KeyDistribution
from clickmill.parallel import run_in_parallel
from clickmill.plans.cleaning.spelling import normalize_event_values
from clickmill.plans.identity.imputation import Imputation, assign_single_batch, visits
from clickmill.plans.identity.mixed import MIXED_POLICIES, Unmixing
from clickmill.schemas import ALLOWED_EVENT_VALUES, EVENT_KEY
from clickmill.workspace import materialize


@dataclass(frozen=True, kw_only=True)
class CleaningRules:
    """Configuration for event cleaning.

    Attributes:
        respell: Normalize user ids, session ids and category values first.
        mixed: The policy for mixed sessions; a key of ``MIXED_POLICIES``.
        assign_leftovers: Also assign a synthetic user to sessions after the last full group.
        clean_always: Also deduplicate and validate batches with no anonymous rows. By default
            such batches are assumed to be clean and pass through unchanged.
        allowed_values: The allow-list for each column. Rows with other values are dropped.
    """

    respell: bool = False
    mixed: str = "keep"
    assign_leftovers: bool = False
    clean_always: bool = False
    allowed_values: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_EVENT_VALUES.copy
    )

    def __post_init__(self) -> None:
        if self.mixed not in MIXED_POLICIES:
            raise ValueError(
                f"mixed must be one of {list(MIXED_POLICIES)}, not {self.mixed!r}"
            )


DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class CleaningResult:
    """The result of cleaning a set of batches.

    Attributes:
        events: The output rows of all batches.
        deduplicated: The rows of the cleaned batches before the allow-lists were applied.
        days: Every batch date in the input, including those with no rows left.
        untouched_days: The dates of the batches that passed through unchanged.
    """

    events: DataFrame
    deduplicated: DataFrame
    days: Sequence[date]
    untouched_days: Sequence[date]


def clean_batches(
    events: DataFrame, rules: CleaningRules = DEFAULT_RULES, by_day: bool = False
) -> CleaningResult:
    """Clean each ``batch_date`` independently, sharing the same few Spark jobs across batches.

    With ``by_day``, deduplication leaves few dates in each task, ready for a date-partitioned write.
    """
    if rules.respell:
        events = normalize_event_values(events).select(*events.columns)
    # These two policies keep or drop whole visits, so they only need the unfiltered visits.
    visit_policies = {"keep": Imputation, "drop_session": Unmixing}
    prepared = events
    if rules.mixed not in visit_policies:
        prepared = MIXED_POLICIES[rules.mixed](events, ["batch_date"])
    visit_counts = materialize(visits(prepared, "batch_date"))
    input_counts = (
        visit_counts if prepared is events else events.withColumn("row_count", lit(1))
    )
    imputation, batches = run_in_parallel(
        events.sparkSession,
        partial(visit_policies.get(rules.mixed, Imputation).from_visits, visit_counts),
        partial(_collect_batch_stats, input_counts),
    )
    passthrough_days = [
        b.batch_date for b in batches if not (b.anonymous or rules.clean_always)
    ]

    def impute_users(df: DataFrame) -> DataFrame:
        return imputation.apply(df, rules.assign_leftovers).select(*events.columns)

    is_passthrough = col("batch_date").isin(passthrough_days)
    to_clean = prepared.filter(~is_passthrough)
    if by_day:
        batch_sizes = {batch.batch_date: batch.row_count for batch in batches}
        key_dist = KeyDistribution(events.filter(~is_passthrough), ["id"])
        deduplicated = dedupe_in_groups(
            impute_users(to_clean), EVENT_KEY, "batch_date", batch_sizes, key_dist
        )
    elif rules.mixed != "keep":
        # These policies join the events, so splitting the input would repeat the join per branch.
        deduplicated = dedupe_by_key(impute_users(to_clean), [*EVENT_KEY, "batch_date"])
    else:
        # An id that occurs once in its batch cannot be a duplicate, regardless of the imputed user.
        duplicate_filter = KeyFilter.of_repeated(
            events.filter(~is_passthrough), ["id", "batch_date"]
        )
        candidates, unique = map(impute_users, duplicate_filter.split(to_clean))
        deduplicated = dedupe_by_key(
            candidates, [*EVENT_KEY, "batch_date"]
        ).unionByName(unique)
    cleaned = deduplicated.filter(has_allowed_values(rules.allowed_values)).unionByName(
        events.filter(is_passthrough)
    )
    return CleaningResult(
        cleaned, deduplicated, [batch.batch_date for batch in batches], passthrough_days
    )


def get_passthrough_events(events: DataFrame) -> DataFrame:
    """Return the events of batches with no anonymous rows, which cleaning skips by default."""
    batches = _collect_batch_stats(events.withColumn("row_count", lit(1)))
    passthrough_days = [batch.batch_date for batch in batches if not batch.anonymous]
    return events.filter(col("batch_date").isin(passthrough_days))


def _collect_batch_stats(counted: DataFrame) -> list[Row]:
    """Collect each batch's ``row_count`` and whether any row is ``anonymous``, sorted by date."""
    row_count = F.sum("row_count").alias("row_count")
    has_anonymous = bool_or(all_null("user_id"))
    batches = (
        counted.groupBy("batch_date")
        .agg(row_count, has_anonymous.alias("anonymous"))
        .collect()
    )
    if any(batch.batch_date is None for batch in batches):
        raise ValueError("Every event needs a batch_date")
    return sorted(batches)


def clean_batch(
    events: DataFrame, run_date: date, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean all of ``events`` as a single batch. Synthetic ids include ``run_date``."""
    return clean_batches(assign_single_batch(events, run_date), rules).events.drop(
        "batch_date"
    )
