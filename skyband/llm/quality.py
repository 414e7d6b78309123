"""Selection of documents that read like known good text, by importance resampling.

Two generative models over hashed n-grams (words and word pairs in a fixed
number of buckets) describe good text and the raw corpus. The ratio of a
document's probabilities under them is its importance weight; adding Gumbel
noise to the log weights and taking the largest is the same as sampling without
replacement in proportion to the weights (Xie et al., 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, same, text_bytes
from skyband.llm.text_arrays import chunks, pair_hashes, word_hashes

BUCKET_BITS = 14
#: The model of good text is fitted on about this many documents at most, unless told otherwise.
TARGET_DOCUMENTS = 20_000
#: Keys that are sorted on the driver once the search for the last selected one has come down to so few.
_SORTED_KEYS = 10_000


def _gram_buckets(texts: pa.BinaryArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and word pairs of groups of texts, and each text's first word."""
    shift = np.uint64(64 - BUCKET_BITS)
    for _, _, data, offsets in chunks(texts):
        words, first = word_hashes(data, offsets)
        yield np.stack([words >> shift, pair_hashes(words, first) >> shift]).astype(np.int64), first


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts; each task sends one count for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for grams, _ in _gram_buckets(batch.column(0)):
                total += np.bincount(grams.ravel(), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(1 << BUCKET_BITS)
    for r in docs.select(text_bytes()).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[r[0]] = r[1]
    return out


def importance(docs: DataFrame, good_ids: DataFrame, target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``version`` (text hash) and ``log_weight`` of every row.

    The weight is the ratio of the text's probabilities under both models, the
    product over all its words and word pairs; a text without words weighs 1.
    """
    n = good_ids.count()
    rate = int(min(1.0, target_documents / max(1, n)) * 2**20)
    sample = good_ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < rate)
    good = gram_counts(docs.join(F.broadcast(sample), "doc_id", "left_semi"))
    raw = gram_counts(docs)
    ratio = np.log((good + 1) / (good.sum() + len(good))) - np.log((raw + 1) / (raw.sum() + len(raw)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for grams, first in _gram_buckets(batch.column(2)):
                upto = np.concatenate([[0.0], np.cumsum(ratio[grams].sum(0))])
                parts.append(upto[first[1:]] - upto[first[:-1]])
            weights = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(weights)], ["doc_id", "version", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text"), text_bytes()).mapInArrow(
        weigh, f"doc_id {kind}, version long, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a column without nulls, narrowed down by histograms."""
    if k <= 0:
        return float("inf")
    low, high, above = *df.agg(F.min(column), F.max(column)).first(), 0
    while low is not None and low < high:
        inside = df.where(F.col(column).between(low, high))
        width = (high - low) / 4096
        bins = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        counts = {r[0]: r[1:] for r in inside.groupBy(bins.alias("bin")).agg(
            F.count(F.lit(1)), F.min(column), F.max(column)).collect()}
        for b in sorted(counts, reverse=True):
            if above + counts[b][0] >= k:
                break
            above += counts[b][0]
        n, low, high = counts[b]
        if above + n < k:
            return low
        if n <= _SORTED_KEYS:
            keys = sorted((r[0] for r in df.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)
            return keys[k - above - 1]
    return low if low is not None else float("inf")


def resample(docs: DataFrame, labels: DataFrame, slack: float = 0.02,
             target_documents: int = TARGET_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``version``, ``log_weight``, ``sample_key`` and ``kept`` of every row of ``docs``.

    ``labels`` marks good documents with ``quality`` 1 and others with 0. The
    number of documents kept is the share of good ones among the labels, and
    ``slack`` more, of all rows. The model of good text is fitted on about
    ``target_documents`` good ones at most, that of raw text on all rows. The
    noise depends on id and text alone, so a repeated task draws it again; rows
    that agree in both share one fate. If no
    document is labelled good, all are kept. Null texts count as empty, other
    columns are ignored.
    """
    stage = Stage(docs.sparkSession, "quality")
    marks = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = marks.agg(F.avg("quality")).first()[0]
    uniform = (F.pmod(F.xxhash64("doc_id", "version", F.lit("gumbel")), F.lit(2**52)) + 0.5) / 2**52
    scored = stage(importance(docs, marks.where("quality = 1").select("doc_id"), target_documents)
                   .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "scored")
    rows = scored.count()
    last = kth_largest(scored, "sample_key", min(rows, round(rows * (share + slack)))) if share else float("-inf")
    return scored.withColumn("kept", F.col("sample_key") >= last)


def keep_good(docs: DataFrame, labels: DataFrame, slack: float = 0.02) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps."""
    rejected = resample(docs, labels, slack).where("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    return docs.join(rejected, same(docs["doc_id"], F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left_anti")
