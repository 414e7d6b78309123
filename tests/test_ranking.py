"""Distributed row numbers equal the window row numbers, also when one group holds most rows."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyband.operators.ranking import distributed_row_number


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_distributed_row_number_matches_window(spark, coalesce):
    # one hot group with most rows, a few small groups, ties on the value and a null group key
    rows = [("hot", i % 7, f"k{i:05d}") for i in range(3000)]
    rows += [("small", i % 3, f"s{i:03d}") for i in range(25)] + [(None, 1, "n1"), (None, 0, "n2")]
    df = spark.createDataFrame(rows, "g string, v int, k string").repartition(5)
    order = [F.desc("v"), F.asc("k")]
    folder = tempfile.mkdtemp(prefix="rank-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = distributed_row_number(df, ["g"], order, folder, "rn").cache()
        got.count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    if coalesce == "false":
        # the hot group really was split over several sorted partitions
        assert len(glob.glob(f"{folder}/rn-sorted/part-*.parquet")) > 1
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
