"""Predict whether a session will end in a purchase from its prefix (the first three events)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log1p, when

from clickmill.functions.conditions import all_not_null
from clickmill.functions.times import seconds_between, utc_time
from clickmill.functions.values import is_event
from clickmill.models import classifier
from clickmill.schemas import EVENT_TYPES, TRAFFIC_SOURCES
from clickmill.workspace import materialize

SESSION_PREFIX_LENGTH = 3


def build_session_examples(events: DataFrame) -> DataFrame:
    """Build examples, labelled ``purchased``, for sessions that finish the prefix without buying.

    ``started_at`` and ``features`` are computed from the prefix only.
    """
    seq_num = col("sequence_number")
    in_prefix = seq_num <= SESSION_PREFIX_LENGTH
    prefix_ts = when(in_prefix, col("created_at"))
    features = {
        "identified": bool_or(in_prefix & all_not_null("user_id")),
        "seconds": log1p(seconds_between(F.min(prefix_ts), F.max(prefix_ts))),
        **{
            f"from_{source}": bool_or(in_prefix & (col("traffic_source") == source))
            for source in TRAFFIC_SOURCES
        },
        **{
            f"{event_type}_at_{position}": bool_or(
                (seq_num == position) & is_event(event_type)
            )
            for position in range(1, SESSION_PREFIX_LENGTH + 1)
            for event_type in EVENT_TYPES
            if event_type != "purchase"
        },
    }
    is_eligible = bool_or(seq_num == SESSION_PREFIX_LENGTH) & ~bool_or(
        in_prefix & is_event("purchase")
    )
    return (
        events.filter(all_not_null("session_id", "sequence_number", "created_at"))
        .groupBy("session_id")
        .agg(
            is_eligible.alias("eligible"),
            F.min(prefix_ts).alias("started_at"),
            bool_or(~in_prefix & is_event("purchase")).alias("purchased"),
            classifier.assemble_features(features),
        )
        .filter("eligible")
        .drop("eligible")
    )


def predict_purchases(events: DataFrame, cutoff: date) -> DataFrame:
    """Train on sessions that started before ``cutoff`` and score the rest."""
    examples = materialize(build_session_examples(events))
    before_cutoff = col("started_at") < utc_time(cutoff)
    model = classifier.train(examples.filter(before_cutoff), "purchased")
    scoring_df = examples.filter(~before_cutoff).drop("started_at")
    return classifier.score(model, scoring_df, "purchase_probability")
