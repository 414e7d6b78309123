"""Removal of passages that repeat earlier text, line by line.

Lines are hashed and winnowed: from every line a window runs over as few lines
as hold ``min_words`` words, and the line with the smallest hash of a window
becomes an anchor. Two copies of a passage of that many words share a window,
hence an anchor. From each anchor, matches are extended over the following and
the preceding lines up to the reach of the next anchor, by hashing each
extended run as a whole. Runs are then looked up by hash: one that also stands
earlier is a repeat. Looking up runs rather than comparing pairs of documents
finds the longest match with any earlier text, in work that grows with the
number of lines however often a passage is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyband.llm.staging import Stage, same, text_bytes

_STEP = np.array([0x9E3779B97F4A7C15], np.uint64)


def _anchors(hashes: np.ndarray, begin: np.ndarray, min_words: int) -> np.ndarray:
    """Lines with the smallest hash (the last of equals) of a window of ``min_words`` words."""
    ends = np.searchsorted(begin, begin[:-1] + min_words)
    found = {int(e) - 1 - int(np.argmin(hashes[i:e][::-1])) for i, e in enumerate(ends) if e < len(begin)}
    return np.array(sorted(found), np.int64)


def line_runs(text: bytes, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of lines around anchors: hash, first line, last line, words before the run, words up to its end.

    Lines without words are passed over, so a window spans ``min_words`` lines at most.
    """
    lines = text.split(b"\n")
    words = np.fromiter((len(x.split()) for x in lines), np.int64, len(lines))
    number = np.flatnonzero(words)
    begin = np.concatenate([[0], np.cumsum(words[number])])
    if begin[-1] < min_words:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    lines = [lines[i] for i in number]
    hashes = np.fromiter((xxh64_intdigest(x.strip()) for x in lines), np.uint64, len(lines))
    anchors = _anchors(hashes, begin, min_words)
    runs = [(hashes[anchors], anchors, anchors)]
    for way in (1, -1):
        first, last, key, power = anchors, anchors, hashes[anchors], _STEP
        while len(first):
            edge = (last if way == 1 else first) + way
            between = begin[edge] - begin[first + 1] if way == 1 else begin[last] - begin[edge + 1]
            go = (edge >= 0) & (edge < len(lines)) & (between < min_words)
            first, last, key, edge = first[go], last[go], key[go], edge[go]
            if way == 1:
                key, last, power = key + hashes[edge] * power, edge, power * _STEP
            else:
                key, first = hashes[edge] + key * _STEP, edge
            runs.append((key, first, last))
    key, first, last = (np.concatenate(x) for x in zip(*runs))
    _, once = np.unique(first * len(lines) + last, return_index=True)
    key, first, last = key[once], first[once], last[once]
    return key.view(np.int64), number[first], number[last], begin[first], begin[last + 1]


def removed_ranges(runs: np.ndarray, min_words: int) -> tuple[list[dict], int]:
    """Line ranges to delete, and their words, from one document's repeated runs.

    Runs that share a line are one repeat. ``runs`` has the columns first line,
    last line, words before, words up to the end.
    """
    out, words = [], 0
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    last = np.maximum.accumulate(runs[:, 1])
    cuts = np.flatnonzero(np.append(True, runs[1:, 0] > last[:-1]))
    for i, j in zip(cuts, np.append(cuts[1:], len(runs))):
        size = int(runs[i:j, 3].max() - runs[i, 2])
        if size >= min_words:
            out.append({"first": int(runs[i, 0]), "last": int(last[j - 1])})
            words += size
    return out, words


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without runs of lines that repeat earlier text, plus ``removed_lines`` and ``removed_words``.

    A run is deleted if it has at least ``min_words`` words and each stretch of
    it stands earlier, in a document with a smaller ``doc_id`` or further up in
    the same one. Surrounding white space of a line doesn't matter, nor do
    lines without words; those within a deleted run go with it. A row whose
    lines are all deleted stays with an empty text, and null texts stay null.
    Rows that agree in ``doc_id`` and text are one document delivered twice and
    are treated alike. A null ``doc_id`` comes before all others.
    """
    stage = Stage(docs.sparkSession, "line-runs")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, parts = [], []
            for i, text in enumerate(batch.column(2)):
                parts.append(line_runs(text.as_py(), min_words))
                at.append(np.full(len(parts[-1][0]), i))
            rows = pa.array(np.concatenate(at)) if at else pa.array([], pa.int64())
            values = [np.concatenate(x) for x in zip(*parts)]
            for i in range(0, len(rows), 100_000):
                part = slice(i, i + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[0][part]), batch.column(0).take(rows[part]), batch.column(1).take(rows[part]),
                     *(pa.array(v[part].astype(np.int32)) for v in values[1:])],
                    ["key", "doc_id", "version", "first", "last", "before", "upto"])

    version = F.xxhash64("text")
    found = stage(docs.select("doc_id", version, text_bytes()).mapInArrow(
        runs, f"key long, doc_id {kind}, version long, first int, last int, before int, upto int"), "runs")
    place = F.struct("doc_id", "version", "first")
    seen = found.groupBy("key").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")) \
        .where("earliest <> latest").select("key", "earliest")
    repeats = found.join(seen, "key").where(place > F.col("earliest")) \
        .select("doc_id", "version", F.array("first", "last", "before", "upto").alias("run"))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [removed_ranges(np.stack(x), min_words) for x in batch.pop("runs")]
            batch["removed"], batch["removed_words"] = [p[0] for p in parts], [p[1] for p in parts]
            yield batch[[bool(p[0]) for p in parts]]

    removed = stage(
        repeats.groupBy("doc_id", "version").agg(F.collect_list("run").alias("runs")).mapInPandas(
            ranges, f"doc_id {kind}, version long, removed array<struct<first:int,last:int>>, removed_words long"),
        "removed").withColumnsRenamed({"doc_id": "_id", "version": "_version", "removed": "_removed",
                                       "removed_words": "_words"})
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(
        "_removed", lambda r: (i >= r["first"]) & (i <= r["last"])))
    count = F.aggregate("_removed", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    joined = docs.drop("removed_lines", "removed_words") \
        .join(removed.hint("merge"), same(docs["doc_id"], F.col("_id")) & (version == F.col("_version")), "left")
    return joined.withColumns({
        "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "removed_lines": F.coalesce(count, F.lit(0)),
        "removed_words": F.coalesce("_words", F.lit(0)),
    }).drop("_id", "_version", "_removed", "_words")
