"""Bitmask-based exact distinct counts for clustered ids, such as those within a session.

``count_distinct`` shuffles one row per id. Grouping by ``id_block`` and pre-aggregating with
``id_bitmask`` packs up to 64 consecutive ids into a row; ``count_bitmask_ids`` then counts them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    when,
    zeroifnull,
)


def id_block(id_col: str) -> Column:
    """Return the index of the block of 64 consecutive ids that contains the id."""
    return shiftright(id_col, 6)


def id_bitmask(id_col: str, condition: Column | bool = True) -> Column:
    """Aggregate a block's ids into a bitmask, using only rows that match the condition."""
    bit_position = col(id_col).bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_position)
    return bit_or(when(lit(condition), bit))


def count_bitmask_ids(bitmask_col: str) -> Column:
    """Count distinct ids by summing the set bits of each block's bitmask."""
    return zeroifnull(F.sum(bit_count(bitmask_col)))
