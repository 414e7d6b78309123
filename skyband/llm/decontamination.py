"""Documents that contain benchmark passages, found with spaced seeds.

A spaced seed hashes a few neighbouring words and ignores the positions that
its mask leaves out, so a replaced word spoils only the seeds that look at it.
Equal hashes of a document and a benchmark item propose an alignment of the
two; the words around the hit are then compared one by one, and an overlap
counts if enough of them agree. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, row_identity, same

#: Word positions that a seed looks at (1) or ignores (0). Between them the masks find an overlap of 13 words or
#: more even if every fifth word of it is replaced; ``short_mask`` serves the item lengths at which they miss some.
MASKS = ("111101", "110111")
SHORT_ITEMS = (1, 2, 3, 4, 5, 6, 7, 10, 11, 12)


def word_codes(text: Column) -> Column:
    """Hash of each word of a text in order; words are lower-cased runs of letters and digits."""
    return F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.hash(w))


def short_mask(words: int, similarity: float) -> str:
    """Successive positions, as many as stay together in an item of so many words however the allowed replacements fall."""
    same_words = math.ceil(words * similarity)
    return "1" * math.ceil(same_words / (words - same_words + 1))


def seeds(codes: Column, masks: tuple[str, ...] = MASKS) -> Column:
    """Seed hashes at each position, those of one mask after those of another."""
    def of(mask: str, number: int) -> Column:
        offsets = [i for i, x in enumerate(mask) if x == "1"]
        return F.transform(F.sequence(F.lit(0), F.size(codes) - len(mask)),
                           lambda i: F.xxhash64(F.lit(number), *(F.get(codes, i + o) for o in offsets)))

    longest = max(map(len, masks))
    return F.when(F.size(codes) >= longest, F.concat(*(of(m.ljust(longest, "0"), n) for n, m in enumerate(masks))))


def _hits(read: DataFrame, items: DataFrame, masks: tuple[str, ...], keys_stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Where in a document an item of so many ``words`` may begin (``first_word``), by equal seeds of the two."""
    span = max(map(len, masks))
    keys = items.select("item_id", "item", F.size("item").alias("words"), F.posexplode(seeds(F.col("item"), masks)).alias("at", "seed")) \
        .select("seed", "item_id", "words", (F.col("at") % (F.col("words") - span + 1)).alias("item_at"))
    return read.select("doc_id", "version", (F.size("codes") - span + 1).alias("n"),
                       F.posexplode(seeds(F.col("codes"), masks)).alias("at", "seed")) \
        .join(keys_stage(keys), "seed") \
        .select("doc_id", "version", "item_id", "words", (F.col("at") % F.col("n") - F.col("item_at")).alias("first_word"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13,
                       similarity: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    They overlap if, aligned word by word, some stretch of ``min_words`` words
    (the whole item, if shorter) agrees in at least the share ``similarity``.
    Returns ``doc_id``, ``item_id``, ``item_words``, ``matched_words`` (of the
    best alignment), ``first_word`` (where the item's first word falls in the
    document) and ``version`` (hash of the text, which tells texts under one id
    apart). Items of up to four words must stand there whole. Items and
    texts without words have no overlaps. Repeated rows give one row. Columns
    other than the ids and texts are ignored.
    """
    stage = Stage(docs.sparkSession, "benchmark-overlaps")
    item_codes = F.filter(word_codes(F.col("text")), lambda c: c != F.hash(F.lit("")))
    items = stage(benchmark.select("item_id", item_codes.alias("item")).where(F.size("item") > 0).distinct(), "items")
    read = docs.select("doc_id", F.xxhash64("text").alias("version"), word_codes(F.col("text")).alias("codes"))
    words = F.size("item")
    hits = _hits(read, items.where(~words.isin(*SHORT_ITEMS)), MASKS, lambda keys: stage(keys, "item-seeds"))
    masks: dict[str, list[int]] = {}
    for r in items.where(words.isin(*SHORT_ITEMS)).select(words).distinct().collect():
        masks.setdefault(short_mask(r[0], similarity), []).append(r[0])
    for mask, sizes in masks.items():
        hits = hits.unionByName(_hits(read, items.where(words.isin(sizes)), (mask,), lambda keys: stage(keys, f"item-seeds-{mask}")))
    hits = hits.distinct()
    hits = stage(hits, "hits")

    proposed = hits.groupBy("doc_id", "version").agg(F.collect_list(F.struct("item_id", "first_word", "words")).alias("proposed")) \
        .select(F.struct("doc_id", "version").alias("row"), "proposed")
    met = docs.select(row_identity().alias("row"), "text").join(proposed, "row")

    def cut(codes: Column, hit: Column) -> Column:
        stretch = F.transform(F.sequence(F.lit(0), hit["words"] - 1), lambda i: F.get(codes, hit["first_word"] + i))
        return F.struct(hit["item_id"].alias("item_id"), hit["first_word"].alias("first_word"), stretch.alias("stretch"))

    stretches = F.transform(F.array(word_codes(F.col("text"))),
                            lambda codes: F.transform("proposed", lambda hit: cut(codes, hit)))[0]
    rows = met.select("row.*", F.inline(stretches)) \
        .join(items.withColumnRenamed("item_id", "_item"), same(F.col("item_id"), F.col("_item")) & (F.size("stretch") == words)) \
        .withColumn("agree", F.zip_with("item", "stretch", lambda a, b: F.when(a == b, 1).otherwise(0)))
    size = F.least(F.lit(min_words), words)
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    enough = F.exists(F.sequence(F.lit(1), words - size + 1),
                      lambda i: total(F.slice("agree", i, size)) >= size * similarity)
    return rows.where(enough) \
        .groupBy("doc_id", "version", "item_id", words.alias("item_words")) \
        .agg(F.max(F.struct(total(F.col("agree")).alias("matched_words"), (-F.col("first_word")).alias("back"))).alias("best")) \
        .select("doc_id", "item_id", "item_words", "best.matched_words", (-F.col("best.back")).alias("first_word"), "version")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text overlaps with a benchmark item; other texts under the same ``doc_id`` stay."""
    found = benchmark_overlaps(docs, benchmark, min_words, similarity).select(F.struct("doc_id", "version").alias("_row")).distinct()
    return docs.withColumn("_row", row_identity()).join(found, "_row", "left_anti").drop("_row")
