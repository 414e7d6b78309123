"""Row numbers within groups that may be too large for one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every group inside
one task. When a group can hold a large share of a table (one band holding
most airports, say), the rows are instead range-partitioned on (g, o), so a
large group is spread over many tasks, and each row's number is

    rows of its group in earlier partitions + its position in its partition.

The sorted rows are written once (with their partition and a position id)
and read back, so every later step sees the same partitioning; the per
(partition, group) counts are a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distributed_row_number(df: DataFrame, group: list[str], order: list[Column], folder: str,
                           name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = row number within ``group`` by ``order`` (1-based, no gaps).

    ``order`` must make rows of a group unique (add a key column last), as
    for any deterministic row number.
    """
    spark = df.sparkSession
    keys = [F.col(c).asc_nulls_first() for c in group] + order
    # no fixed partition count: adaptive execution sizes the range partitions
    # by data (merging neighbours keeps the order), so small tables stay in
    # few tasks and large groups still spread over many
    staged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    path = f"{folder}/{name}-sorted"
    staged.write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)

    pieces = staged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    p = pieces.select(F.col("_part").alias("_p_part"), *[F.col(c).alias(f"_p_{c}") for c in group],
                      "_offset", "_first")
    cond = F.col("_part") == F.col("_p_part")
    for c in group:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    joined = staged.join(p, cond, "inner")
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.withColumn(name, number).select(*df.columns, name)
