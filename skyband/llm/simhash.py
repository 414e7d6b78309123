"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles; near copies differ in few bits. Fingerprints within a small Hamming
distance are linked, and linked documents form a group.

The search is exact. A tree of vantage points, fitted on a bounded sample,
splits the space of fingerprints: a node sends a fingerprint inwards or
outwards by its distance to the node's vantage point. By the triangle bound
only fingerprints within the search radius of a node's border can have
partners on the other side, so just those go both ways. Every linked pair thus
meets in at least one shard, and shards are searched independently, again with
vantage points until pieces are small. A shard reports one link from each
fingerprint to its local group, never all pairs, so a group of many near
copies costs no more than its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyband.llm.components import connected_components
from skyband.llm.staging import Stage, row_identity, text_bytes

#: Fingerprints per shard that the tree aims at.
SHARD_ROWS = 4096
#: One fingerprint in so many is used to fit the tree, and at most SAMPLE_ROWS are.
SAMPLE_SHARE, SAMPLE_ROWS = 64, 65_536
#: Pieces of a shard that are compared directly.
PIECE_ROWS = 1024

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_OFFSETS = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text; 0 if it has no words.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space, and shingles are joined by single spaces. A text shorter than one
    shingle is hashed whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
        else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _OFFSETS).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ _BITS) * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and ``fp`` (the fingerprint as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(fps.view(np.int64))], ["doc_id", "version", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text"), text_bytes()).mapInArrow(compute, f"doc_id {kind}, version long, fp long")


def _distance(x: np.ndarray, y) -> np.ndarray:
    return np.bitwise_count(x ^ y)


def _best_split(x: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and border that leave the least work; None if no split lowers it much."""
    best, found = 0.9 * float(len(x)) ** 2, None
    for v in x[rng.choice(len(x), min(len(x), 12), replace=False)]:
        below = np.cumsum(np.bincount(_distance(x, v), minlength=65 + radius)).astype(float)
        inside, outside = below[radius:], len(x) - below[:len(below) - radius]
        work = inside ** 2 + outside ** 2
        if work[at := int(np.argmin(work))] < best:
            best, found = work[at], (v, at)
    return found


def fit_tree(sample: np.ndarray, rows: int, radius: int, shard_rows: int = SHARD_ROWS) -> list[tuple]:
    """Nodes (vantage point, border, inner child, outer child); a shard is a node (None, shard number, 0, 0)."""
    rng, nodes, shards = np.random.default_rng(7), [()], 0
    scale, todo = rows / max(1, len(sample)), [(0, sample)]
    while todo:
        at, x = todo.pop()
        split = _best_split(x, radius, rng) if len(x) > 8 and len(x) * scale > shard_rows else None
        if split is None:
            nodes[at] = (None, shards, 0, 0)
            shards += 1
            continue
        d = _distance(x, split[0])
        nodes[at] = (*split, len(nodes), len(nodes) + 1)
        todo += [(len(nodes), x[d <= split[1] + radius]), (len(nodes) + 1, x[d > split[1]])]
        nodes += [(), ()]
    return nodes


def route(tree: list[tuple], x: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers with the fingerprints that belong there, those near a border in both shards."""
    todo = [(0, x)]
    while todo:
        at, x = todo.pop()
        if not len(x):
            continue
        vantage, border, inner, outer = tree[at]
        if vantage is None:
            yield border, x
        else:
            d = _distance(x, vantage)
            todo += [(inner, x[d <= border + radius]), (outer, x[d > border])]


def local_links(x: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, smaller member of its group) that connect all of ``x`` within ``radius``."""
    rng, todo, a, b = np.random.default_rng(7), [np.unique(x)], [], []
    while todo:
        x = todo.pop()
        split = _best_split(x, radius, rng) if len(x) > PIECE_ROWS else None
        if split is not None:
            d = _distance(x, split[0])
            todo += [x[d <= split[1] + radius], x[d > split[1]]]
            continue
        labels = np.arange(len(x))
        while True:
            low = labels.copy()
            for i in range(0, len(x), PIECE_ROWS):
                near = _distance(x[i:i + PIECE_ROWS, None], x[None]) <= radius
                rows = np.flatnonzero(near.sum(1) > 1)
                if len(rows):
                    low[i + rows] = np.where(near[rows], labels, len(x)).min(1)
            low = np.minimum(low, low[low])
            if (low == labels).all():
                break
            labels = low
        linked = labels != np.arange(len(x))
        a.append(x[linked])
        b.append(x[labels[linked]])
    return np.concatenate(a), np.concatenate(b)


def link_fingerprints(distinct: DataFrame, radius: int, stage: Stage, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Edges ``a``, ``b`` whose components are those of all fingerprints ``fp`` within ``radius`` bits."""
    rows = distinct.count()
    share = max(SAMPLE_SHARE, -(-rows // SAMPLE_ROWS))
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(share)) == 0).toPandas()["fp"].to_numpy(np.int64)
    tree = distinct.sparkSession.sparkContext.broadcast(
        fit_tree(np.sort(sample).view(np.uint64), rows, radius, shard_rows))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, x in route(tree.value, batch["fp"].to_numpy(np.int64).view(np.uint64), radius):
                yield pd.DataFrame({"shard": shard, "fp": x.view(np.int64)})

    def search(group: pd.DataFrame) -> pd.DataFrame:
        a, b = local_links(group["fp"].to_numpy(np.int64).view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fp").mapInPandas(deal, "shard int, fp long")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long")


def _members(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id``, ``version`` and ``fp`` of every row, and the ``first`` row of its group (ids before none, then by text hash)."""
    stage = Stage(docs.sparkSession, "near-duplicates")
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version"))
    distinct = stage(prints.groupBy("fp").agg(first.alias("first")), "distinct")
    roots = connected_components(link_fingerprints(distinct, radius, stage), stage)
    member = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))
    member = stage(member, "members")
    names = member.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(stage(member.drop("first").join(names, "root").select("fp", "first"), "groups"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``radius`` bits apart. Null and empty texts
    have fingerprint zero and are linked like any other. Rows repeated under
    one ``doc_id`` each give a row. Rows without a ``doc_id`` take part, but
    never name a group unless no member has an id. Other columns are ignored.
    """
    return _members(docs, shingle_words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest ``doc_id``, or any id rather than none.

    Different texts under one ``doc_id``, or without one, are documents of
    their own. Rows that agree in both are one document, which stays once.
    """
    row = F.struct("doc_id", "version")
    copies = _members(docs, shingle_words, radius).where(row != F.struct("first.doc_id", "first.version")) \
        .select(F.struct("doc_id", F.coalesce("version", F.lit(0)).alias("version")).alias("_row")).distinct()
    # a merge join on keys of one type (hashes are never null) deals the texts as dropDuplicates needs them: one shuffle
    return docs.withColumn("_row", row_identity()).join(copies.hint("merge"), "_row", "left_anti").dropDuplicates(["_row"]).drop("_row")
