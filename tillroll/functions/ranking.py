"""Top-k and global positions without single-partition windows over big inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RECORD_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column first.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition; the rank window then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in df.columns])


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order, computed distributedly.

    The input is range-partitioned by the sort, each partition counts its rows,
    the per-partition counts (one row per partition) become offsets, and every
    row adds its index within the partition. No task ever holds all rows.
    The order must be total (unique keys) for positions to be repeatable.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .persist())
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _RECORD_BITS)
    # One offset row per partition: the broadcast is bounded by the partition count.
    out = (ordered.join(F.broadcast(offsets), "_pid")
           .withColumn(name, F.col("_offset") + local_index + 1)
           .drop("_pid", "_mid", "_offset"))
    return out
