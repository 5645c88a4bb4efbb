"""Report values that violate per-column validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from clickmill.functions.conditions import all_of, null_as_false
from clickmill.operators.frames import explode_records


def count_domain_violations(
    df: DataFrame, rules: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Count the rows for each distinct value whose column rule evaluates to false or null.

    Returns ``column_name``, ``value`` as a string, ``row_count``, and any ``extra_aggs``.
    """
    checks = explode_records(
        {
            "_column": name,
            "_value": col(name).cast("string"),
            "_valid": null_as_false(rule),
        }
        for name, rule in rules.items()
    )
    return (
        df.filter(~null_as_false(all_of(rules.values())))
        .select("*", checks)
        .filter(~col("_valid"))
        .groupBy(col("_column").alias("column_name"), col("_value").alias("value"))
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
