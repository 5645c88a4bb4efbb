"""Pack document pieces into as few fixed-capacity sequences as possible.

Only the length histogram is collected to the driver. From it ``configurations`` plans how many
sequences use each packing configuration, which gives each length a numbered list of slots. Each
piece is then assigned the slot that matches its rank among the pieces of the same length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clickmill.llm.columns import restore_columns, alias_columns_by_position
from clickmill.llm.configurations import Configuration, plan_packing
from clickmill.operators.skew import get_shuffle_partitions
from clickmill.workspace import materialize

# Pieces of each length are ranked in salt buckets, so a common length is not ranked by one task.
# Capping the bucket count keeps the size of the bucket offset table bounded by the capacity.
MAX_SALT_BUCKETS = 1024


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    The pieces of a sequence are contiguous from offset 0 and fit within ``capacity``. Every row is
    assigned, including duplicates and rows with a null id. Empty input produces no sequences. Other
    columns are preserved unless they share a name with an added column. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``.
    """
    num_buckets = min(MAX_SALT_BUCKETS, get_shuffle_partitions(pieces))
    salt = pmod(xxhash64("doc_id", "piece", spark_partition_id()), lit(num_buckets))
    keys = "doc_id", "piece", "length", salt.alias("lane")
    salted = materialize(pieces.select(*alias_columns_by_position(pieces), *keys))
    bucket_counts = materialize(salted.groupBy("length", "lane").count())

    histogram = np.zeros(capacity + 1, np.int64)
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for piece_length, count in bucket_counts.groupBy(length).sum("count").collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(plan_packing(histogram))
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = bucket_counts.select(
        "length", "lane", (running_count - col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    ranked = (
        salted.withColumn("in_lane", row_number().over(bucket_window) - 1)
        .join(broadcast(offsets), ["length", "lane"])
        .withColumn("rank", col("earlier") + col("in_lane"))
    )
    slot_index = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast(placements), "length")
        .filter((slot_index >= 0) & (slot_index < col("sequences") * col("each")))
        .withColumn(
            "sequence_id", col("first_sequence") + slot_index % col("sequences")
        )
        .withColumn(
            "offset",
            expr("first_offset + length * ((rank - first_rank) DIV sequences)"),
        )
        .select(*restore_columns(pieces, ["sequence_id", "offset"]))
    )


def _build_placement_table(plan: dict[Configuration, int]) -> pa.Table:
    """Build the rank range for each configuration and length; ``each`` is pieces per sequence."""
    names = [
        "length",
        "first_rank",
        "first_sequence",
        "sequences",
        "each",
        "first_offset",
    ]
    rows, next_rank, next_sequence = [], {}, 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            per_sequence = lengths.count(length)
            rank = next_rank.get(length, 0)
            rows.append(
                dict(
                    zip(
                        names,
                        (
                            length,
                            rank,
                            next_sequence,
                            num_sequences,
                            per_sequence,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] = rank + num_sequences * per_sequence
            offset += length * per_sequence
        next_sequence += num_sequences
    return pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(names, pa.int64())))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    pieces = col("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            pieces["doc_id"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
        )
    )
