"""Match each anonymous session to the most likely registered user.

A match key is a combination of attributes, such as IP address and browser. Each match key value
votes for the user most often seen with it. Aggregating first avoids joining a session to every
user in a city or behind a gateway. A logistic regression, trained on held-out identified sessions,
weights the votes. Its coefficients are constrained so that a vote can only raise a candidate's
score, which means no user without a vote could have scored higher.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickmill.functions.conditions import concat_matching_names, all_not_null
from clickmill.functions.values import (
    parse_canonical_id,
    first_non_null_by,
    is_event,
    strip_query_string,
)
from clickmill.models import classifier
from clickmill.operators.dedupe import first_per_key
from clickmill.operators.frames import explode_records
from clickmill.operators.skew import lookup_join
from clickmill.parallel import run_in_parallel
from clickmill.plans.identity.places import LOCATION_KEY
from clickmill.workspace import materialize

# Match keys derived from identified sessions.
VISIT_MATCH_KEYS = {
    "device": ["ip_address", "browser"],
    "address": ["ip_address"],
    "place_browser_interest": [*LOCATION_KEY, "browser", "interest"],
    "place_browser": [*LOCATION_KEY, "browser"],
}

# Match keys derived from accounts, which also cover users who have never visited while signed in.
ACCOUNT_MATCH_KEYS = {
    "home_channel": [*LOCATION_KEY, "traffic_source"],
    "home": LOCATION_KEY,
}

MATCH_KEYS = VISIT_MATCH_KEYS | ACCOUNT_MATCH_KEYS

# Training holds out 1 in N users (to simulate unregistered visitors) and 1 in N sessions.
HOLDOUT_ONE_IN = 4


def match_sessions(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the best match for each session that has no identified event.

    ``user_id`` is the most likely user, ``probability`` the model's confidence and ``evidence`` the
    match keys that voted for that user. Unmatched sessions get a null user and probability 0.
    Probabilities are overestimated if unregistered visitors are more common than in training.
    """
    sessions = materialize(extract_session_attributes(events))
    accounts = users.select(col("id").alias("user_id"), *LOCATION_KEY, "traffic_source")
    identified = materialize(
        lookup_join(
            sessions.filter(all_not_null("user_id")), accounts, ["user_id"], "left_semi"
        )
    )
    anonymous = sessions.filter("anonymous")

    model, candidates = run_in_parallel(
        events.sparkSession,
        lambda: _train_match_model(identified, accounts),
        lambda: _generate_candidates(anonymous, identified, accounts),
    )
    scored = classifier.score(model, candidates, "probability")
    best_matches = first_per_key(
        scored, ["session_id"], [desc("probability"), "nominee"]
    )
    return (
        anonymous.select("session_id")
        .join(best_matches, "session_id", "left")
        .select(
            "session_id",
            col("nominee").alias("user_id"),
            zeroifnull("probability").alias("probability"),
            "evidence",
        )
    )


def extract_session_attributes(events: DataFrame) -> DataFrame:
    """Return each session's user, IP address, browser, location, source and department of interest.

    These rarely change within a session; when they do, the minimum is used. All location fields
    come from the single most complete row, so the result is a location the session actually had.
    """
    interest = when(is_event("department"), strip_query_string("uri"))
    null_count = sum(isnull(name).cast("int") for name in LOCATION_KEY)
    location = F.min(struct(null_count, *LOCATION_KEY))
    return (
        events.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            (count("user_id") == 0).alias("anonymous"),
            F.min(parse_canonical_id(col("user_id"))).alias("user_id"),
            F.min(interest).alias("interest"),
            *(location[name].alias(name) for name in LOCATION_KEY),
            *(
                F.min(name).alias(name)
                for name in ("ip_address", "browser", "traffic_source")
            ),
        )
    )


def _train_match_model(identified: DataFrame, accounts: DataFrame) -> PipelineModel:
    """Train the candidate classifier on held-out sessions whose true user is known.

    Many anonymous visitors have no account. Holding out some users entirely simulates them, so
    the model learns how often a vote is a false positive.
    """

    def is_sampled(col_name: str) -> Column:
        return pmod(xxhash64(col_name), lit(HOLDOUT_ONE_IN)) == 0

    is_holdout = is_sampled("user_id") | is_sampled("session_id")
    candidates = _generate_candidates(
        identified.filter(is_holdout),
        identified.filter(~is_holdout),
        accounts.filter(~is_sampled("user_id")),
    )
    examples = candidates.withColumn("correct", col("nominee") == col("user_id"))
    return classifier.train(examples, "correct", regularisation=0.001, rising=True)


def _generate_candidates(
    sessions: DataFrame, identified: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return one row, with model ``features``, per session-user pair that has at least one vote."""
    votes = lookup_join(
        _explode_match_keys(sessions, MATCH_KEYS),
        _compute_votes(identified, accounts),
        ["clue"],
        "inner",
    )
    session_votes = votes.groupBy("session_id", "user_id").agg(
        *(
            F.max(when(col("kind") == kind, col("vote"))).alias(kind)
            for kind in MATCH_KEYS
        )
    )
    candidate_ids = array_distinct(
        array_compact(array(*(f"{kind}.user_id" for kind in MATCH_KEYS)))
    )
    match_conditions = {
        kind: col(f"{kind}.user_id") == col("nominee") for kind in MATCH_KEYS
    }
    features = {}
    for kind, is_match in match_conditions.items():
        features[f"{kind}_share"] = when(is_match, col(f"{kind}.share"))
        features[f"{kind}_sightings"] = when(is_match, log1p(f"{kind}.sightings"))
        features[f"{kind}_against"] = when(~is_match, -col(f"{kind}.share"))
    return session_votes.withColumn("nominee", explode(candidate_ids)).select(
        "session_id",
        "user_id",
        "nominee",
        concat_matching_names(match_conditions).alias("evidence"),
        classifier.assemble_features(features),
    )


def _compute_votes(identified: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each match key value's most frequent user, with their occurrence count and share."""
    visit_keys = _explode_match_keys(identified, VISIT_MATCH_KEYS).select(
        "clue", "user_id"
    )
    account_keys = _explode_match_keys(accounts, ACCOUNT_MATCH_KEYS).select(
        "clue", "user_id"
    )
    top_user = first_non_null_by("user_id", (-col("count")).alias("rarity"))
    vote = struct(
        top_user.alias("user_id"),
        F.max("count").alias("sightings"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    key_user_counts = (
        visit_keys.unionByName(account_keys).groupBy("clue", "user_id").count()
    )
    return materialize(key_user_counts.groupBy("clue").agg(vote.alias("vote")))


def _explode_match_keys(df: DataFrame, match_keys: dict[str, list[str]]) -> DataFrame:
    """Explode each row into one row per match key (``kind``) whose columns are all non-null.

    ``clue`` holds a 64-bit hash of the key to reduce shuffle size. A hash collision only causes
    one spurious vote.
    """
    exploded_keys = explode_records(
        {"kind": kind, "clue": when(all_not_null(*cols), xxhash64(lit(kind), *cols))}
        for kind, cols in match_keys.items()
    )
    return df.select("*", exploded_keys).filter(all_not_null("clue"))
