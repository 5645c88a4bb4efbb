"""Match anonymous visitors to candidate registered users by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, when

from clickmill.functions.conditions import all_null, all_not_null
from clickmill.operators.skew import lookup_join
from clickmill.workspace import materialize

CITY_KEY = ["state", "city"]
LOCATION_KEY = [*CITY_KEY, "postal_code"]


def count_location_candidates(events: DataFrame, users: DataFrame) -> DataFrame:
    """For each location with anonymous traffic, count registered users there and in its city."""
    sessions_by_location = (
        events.filter(all_null("user_id") & all_not_null(*LOCATION_KEY))
        .groupBy(*LOCATION_KEY)
        .agg(count_distinct("session_id").alias("anonymous_sessions"))
    )
    users_by_location = users.groupBy(*LOCATION_KEY).agg(
        count("*").alias("place_users"),
        when(count("*") == 1, F.min("id")).alias("only_user_id"),
    )
    users_by_city = users.groupBy(*CITY_KEY).agg(count("*").alias("city_users"))
    locations = materialize(
        sessions_by_location.join(users_by_location, LOCATION_KEY, "left")
    )
    return (
        lookup_join(locations, users_by_city, CITY_KEY)
        .fillna(0, ["place_users", "city_users"])
        .select(
            *LOCATION_KEY,
            "anonymous_sessions",
            "place_users",
            "city_users",
            "only_user_id"
        )
    )
