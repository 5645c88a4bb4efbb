"""Data quality checks for user accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, regexp_extract, trim

from clickmill.functions.conditions import explode_matching_names, null_as_false
from clickmill.operators.skew import lookup_join
from clickmill.schemas import GENDERS
from clickmill.workspace import materialize

VALID_AGE_RANGE = (1, 120)
POINT_TOLERANCE_DEGREES = 0.001

_DECIMAL_PATTERN = r"(-?\d+(?:\.\d+)?)"
_WKT_POINT_PATTERN = rf"\APOINT\({_DECIMAL_PATTERN} {_DECIMAL_PATTERN}\)\z"


def find_user_violations(users: DataFrame) -> DataFrame:
    """Return one row per user ``id`` and ``problem``: age, gender, coordinates, geom or shared_email.

    A null age, gender or coordinate is a violation. The point in ``user_geom`` is compared with the
    coordinates only when they are valid. Emails are trimmed and compared case-insensitively.
    """
    has_valid_coordinates = null_as_false(
        (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    )
    geom_matches = null_as_false(
        _is_within_point_tolerance(1, "longitude")
        & _is_within_point_tolerance(2, "latitude")
    )
    row_violations = explode_matching_names(
        {
            "age": ~null_as_false(col("age").between(*VALID_AGE_RANGE)),
            "gender": ~null_as_false(col("gender").isin(*GENDERS)),
            "coordinates": ~has_valid_coordinates,
            "geom": has_valid_coordinates & ~geom_matches,
        }
    )
    return users.select("id", row_violations.alias("problem")).unionByName(
        _find_users_with_duplicate_email(users).select(
            "id", lit("shared_email").alias("problem")
        )
    )


def _is_within_point_tolerance(group_index: int, coordinate_col: str) -> Column:
    wkt_coordinate = regexp_extract(
        "user_geom", _WKT_POINT_PATTERN, group_index
    ).try_cast("double")
    return F.abs(wkt_coordinate - col(coordinate_col)) <= POINT_TOLERANCE_DEGREES


def _find_users_with_duplicate_email(users: DataFrame) -> DataFrame:
    emails = users.select("id", lower(trim("email")).alias("email")).filter(
        col("email") != ""
    )
    duplicate_emails = materialize(
        emails.groupBy("email").count().filter(col("count") > 1)
    )
    return lookup_join(emails, duplicate_emails, ["email"], "left_semi")
