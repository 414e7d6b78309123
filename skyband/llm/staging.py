"""Written intermediate tables and row identity shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyband.session import run_folder


class Stage:
    """A folder of one run under the shared checkpoint folder; each table is written once and read back.

    Reading back cuts the lineage: a lost executor costs the re-reading of a
    table, not the repetition of all earlier steps.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def text_bytes(column: str | Column = "text") -> Column:
    """A text as its UTF-8 bytes; null counts as empty."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c.cast("binary"), F.lit(b""))


def row_identity() -> Column:
    """Id and text hash of a row as one join key; it tells texts under one id or without an id apart, and is never null."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def same(left: Column, right: Column) -> Column:
    """Equality under which null equals null."""
    return left.eqNullSafe(right)
