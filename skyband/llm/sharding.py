"""Shards whose files can be skipped by several metadata columns at once.

Each row's metadata are quantised to a cell of a cube, cells are numbered along
a Hilbert curve, and the rows in curve order are cut into runs of near equal
bytes. Neighbours on the curve are neighbours in every dimension, so each shard
covers a small range of each column and a reader can skip most files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyband.llm.staging import Stage

#: Bits for each dimension.
BITS = 5
#: A text is common if it makes up more than one in this many rows.
COMMON = 1000


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place of a cell on the Hilbert curve, after Skilling (2004): undo excess work, then Gray-encode."""
    n = len(cells)
    steps = F.array(*(F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)))

    def turn(x: Column, step: Column) -> Column:
        q, i, mask = step["q"], step["i"], step["q"] - 1
        own, first = F.get(x, i), F.get(x, F.lit(0))
        swap = first.bitwiseXOR(own).bitwiseAND(mask)
        return F.transform(x, lambda v, j: F.when(own.bitwiseAND(q) != 0, F.when(j == 0, v.bitwiseXOR(mask)).otherwise(v))
                           .when((j == 0) | (j == i), v.bitwiseXOR(swap)).otherwise(v))

    def number(x: Column) -> Column:
        gray = [reduce(lambda a, b: a.bitwiseXOR(b), [F.get(x, F.lit(j)) for j in range(i + 1)]) for i in range(n)]
        flip = reduce(lambda a, b: a.bitwiseXOR(b), [
            F.when(gray[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(0) for b in range(1, bits)])
        return reduce(lambda a, b: a + b, [
            F.shiftleft(F.shiftright(g.bitwiseXOR(flip), b).bitwiseAND(F.lit(1)), b * n + n - 1 - i)
            for b in range(bits) for i, g in enumerate(gray)])

    return F.aggregate(steps, F.array(*(c.cast("int") for c in cells)), turn, number)


def _string_cell(column: str, low: str | None, high: str | None, bits: int) -> Column:
    """Order-preserving cell of a string: its bytes after the prefix that all values share."""
    low, high = (low or "").encode(), (high or "").encode()
    shared = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    value = lambda s: int.from_bytes(s[shared:shared + 3].ljust(3, b"\0"), "big")
    own = F.conv(F.rpad(F.hex(F.substring(F.col(column).cast("binary"), shared + 1, 3)), 6, "0"), 16, 10).cast("long")
    spread = value(high) - value(low) + 1
    return F.coalesce(F.floor((own - value(low)) * (1 << bits) / spread), F.lit(0))


def _with_group(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """``rows`` with their group's values; no task gets all rows of a very common text.

    Fewer than ``COMMON`` texts can each make up more than one in ``COMMON``
    rows, so those are sent to the rows, and only the rest is shuffled.
    """
    is_common = F.col("n") * COMMON > total
    common = F.broadcast(groups.where(is_common).drop("n"))
    rest = rows.join(common.select("content"), "content", "left_anti")
    return rows.join(common, "content").unionByName(rest.join(groups.where(~is_common).drop("n"), "content"))


def _cuts(numbered: DataFrame, total: int, shards: int, unevenness: float) -> list[float]:
    """Where each shard begins, in bytes along the curve: at the edge of a text's copies if one is near enough."""
    share = total / shards
    start = F.col("upto") - F.col("size")
    crossed = numbered.where(F.floor(F.col("upto") / share) > F.floor(start / share)).select("content").distinct()
    edges = numbered.join(F.broadcast(crossed), "content").groupBy("content") \
        .agg(F.min(start).alias("start"), F.max("upto").alias("end")).collect()
    cuts = [0.0]
    for target in (i * share for i in range(1, shards)):
        near = [e for g in edges if g["start"] <= target <= g["end"] for e in (g["start"], g["end"])]
        edge = min(near, key=lambda e: abs(e - target), default=target)
        cuts.append(float(edge if abs(edge - target) <= unevenness * share / 2 else target))
    return cuts


def hilbert_shards(docs: DataFrame, shards: int = 8, columns: tuple[str, ...] = ("lang", "source"),
                   unevenness: float = 0.01) -> DataFrame:
    """Shard and slot of every row of ``docs``, with near equal bytes in each shard.

    The dimensions are the size of the text and the string ``columns``. Rows
    with equal texts lie together, at the cell of their smallest metadata.
    Where a shard's end falls among them, it moves to their nearest edge if
    that changes no shard by more than the share ``unevenness`` of its bytes;
    otherwise the copies are cut there. Returns ``doc_id``, ``size`` (UTF-8
    bytes and one more; a null text has 1), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0 in each shard, in curve order).
    """
    stage = Stage(docs.sparkSession, "hilbert-shards")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stage(docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
                             F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("content"), *columns), "rows")
    bounds = rows.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)),
                      F.coalesce(F.sum("size"), F.lit(1)).alias("total"), F.count(F.lit(1)).alias("n")).first()
    groups = rows.groupBy("content").agg(F.first("size").alias("one"), F.count(F.lit(1)).alias("n"),
                                         *(F.min(c).alias(c) for c in columns))
    cells = [F.least(F.floor(F.log2("one")), F.lit((1 << BITS) - 1)),
             *(_string_cell(c, bounds[f"min_{c}"], bounds[f"max_{c}"], BITS) for c in columns)]
    groups = stage(groups.select("content", "n", hilbert_index(cells).alias("curve")), "groups")

    order = ["curve", "content", "doc_id", "row"]
    placed = _with_group(rows.drop(*columns).withColumn("row", F.monotonically_increasing_id()), groups, bounds["n"])
    placed = stage(placed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    parts = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "n")))
    here = Window.partitionBy("part").orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = placed.withColumns({"upto": F.sum("size").over(so_far), "nth": F.row_number().over(here)}) \
        .join(F.broadcast(parts), "part") \
        .withColumns({"upto": F.col("upto") + F.col("bytes_before"), "nth": F.col("nth") + F.col("n_before")})
    numbered = stage(numbered.select("doc_id", "size", "text_crc32", "content", "upto", "nth"), "numbered")

    cuts = F.array(*map(F.lit, _cuts(numbered, bounds["total"], shards, unevenness)))
    middle = F.col("upto") - F.col("size") / 2
    dealt = numbered.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= middle)) - 1)
    first = dealt.groupBy("shard").agg(F.min("nth").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot"))
