"""What each filter of a document clean-up removes, alone and in every order of application.

Five filters are audited. A document fails

- A if it has too few words,
- B if too few of its words are distinct,
- C if too many of its characters are capital letters A-Z,
- D if it holds a mark of code or tables, such as ``#`` or ``|``,
- E if a document with a smaller id has exactly the same text.

Copies are found in radix tries, which hold each text once and the smallest
document id at its end. Every task first puts its own texts into a trie, so a
text that is repeated a million times leaves a task once. The rest is dealt
out by ranges of text. Their borders are the shortest prefixes that part
neighbouring texts, taken from the tries at even distances in bytes, so they
grow longer where many texts begin alike. One trie for each range then settles
which document is the first of its text.

A document is thus reduced to the letters of the filters that it fails. Their
counts are all that the comparison of the orders needs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, text_bytes

FILTERS = "ABCDE"
#: Bytes of text that a task gathers in one trie before it passes them on.
TRIE_BYTES = 32 << 20
#: Bytes of text between two possible borders of ranges, and the most borders that are looked at.
BORDER_BYTES, MOST_BORDERS = 64 << 10, 1 << 20

_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(128, 192))
_LABEL, _END, _CHILDREN = range(3)


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Whole texts on compressed edges; whatever is kept for a text stands at its end."""

    def __init__(self):
        self.root = [b"", None, {}]

    def end(self, text: bytes) -> list:
        """The node where ``text`` ends, made if there is none."""
        node, at = self.root, 0
        while at < len(text):
            child = node[_CHILDREN].get(text[at])
            if child is None:
                child = node[_CHILDREN][text[at]] = [text[at:], None, {}]
            elif not text.startswith(child[_LABEL], at):
                label = child[_LABEL]
                shared = common_length(label, text[at:at + len(label)])
                child[_LABEL] = label[shared:]
                child = node[_CHILDREN][text[at]] = [label[:shared], None, {label[shared]: child}]
            node, at = child, at + len(child[_LABEL])
        return node

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        """Texts in byte order, with what stands at their ends."""
        todo = [(b"", self.root)]
        while todo:
            before, (label, kept, children) = todo.pop()
            text = before + label
            if kept is not None:
                yield text, kept
            todo += [(text, children[c]) for c in sorted(children, reverse=True)]


def failed_filters(text: bytes, min_words: int, distinct_percent: int, capital_percent: int, marks: bytes) -> str:
    """Letters of the filters A to D that a text fails."""
    words = text.split()
    return "".join(letter for letter, fails in (
        ("A", len(words) < min_words),
        ("B", 100 * len(set(words)) < distinct_percent * len(words)),
        ("C", 100 * (len(text) - len(text.translate(None, _CAPITALS)))
            > capital_percent * len(text.translate(None, _CONTINUATION))),
        ("D", len(text.translate(None, marks)) < len(text))) if fails)


class _Copies:
    """A trie with the rows of the smallest id at the end of each text; rows of larger ids are settled at once."""

    def __init__(self):
        self.trie, self.settled, self.bytes = RadixTrie(), [], 0

    def add(self, text: bytes, doc_id, part: str, copies: int, fails) -> None:
        """``fails`` gives the letters of the other filters; it is called once for each text."""
        node = self.trie.end(text)
        if node[_END] is None:
            node[_END] = [None, fails(text), {}]
            self.bytes += len(text) + 200
        first, letters, parts = node[_END]
        if doc_id is None:
            self.settled.append((None, part, letters, copies))
        elif first is None or doc_id < first:
            self.settled += [(first, p, letters + "E", n) for p, n in parts.items()]
            node[_END] = [doc_id, letters, {part: copies}]
        elif doc_id == first:
            parts[part] = parts.get(part, 0) + copies
        else:
            self.settled.append((doc_id, part, letters + "E", copies))

    def firsts(self) -> Iterator[tuple]:
        """(id, part, letters, rows, text) of the smallest id of each text, in the order of the texts."""
        for text, (first, letters, parts) in self.trie:
            for part, copies in parts.items():
                yield first, part, letters, copies, text


def document_failures(docs: DataFrame, stage: Stage, part: str = "lang", min_words: int = 200, distinct_percent: int = 50,
                      capital_percent: int = 3, marks: str = "#$%&*|") -> DataFrame:
    """``doc_id``, ``part``, ``fails`` (letters of the failed filters) and ``copies`` (rows this stands for) of all rows."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    settings = min_words, distinct_percent, capital_percent, marks.encode()

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def schema_of(rows: pa.RecordBatch, *more: str) -> pa.Schema:
        return pa.schema([("doc_id", rows.schema.field(0).type), ("part", pa.string()), ("fails", pa.string()),
                          ("copies", pa.int64()), *((name, pa.binary()) for name in more)])

    def passed_on(found: _Copies, schema: pa.Schema) -> pa.RecordBatch:
        rows, since, last = [(*row, None, None) for row in found.settled], hash_offset(found), b""
        for row in found.firsts():
            text, border = row[-1], None
            since += len(text)
            if since >= BORDER_BYTES:
                since, border = since % BORDER_BYTES, text[:common_length(last, text) + 1]
            rows.append((*row, border))
            last = text
        return batch(rows, schema)

    def hash_offset(found: _Copies) -> int:
        return found.bytes * 0x9E3779B1 % BORDER_BYTES

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, schema = _Copies(), None
        for rows in batches:
            schema = schema_of(rows, "text", "border")
            for doc_id, part, text in zip(*(column.to_pylist() for column in rows.columns[:2]), rows.column(2)):
                found.add(text.as_py(), doc_id, part, 1, lambda t: failed_filters(t, *settings))
                if found.bytes > TRIE_BYTES:
                    yield passed_on(found, schema)
                    found = _Copies()
        if schema is not None:
            yield passed_on(found, schema)

    columns = f"doc_id {kind}, part string, fails string, copies long"
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text_bytes())
    rows = stage(rows.mapInArrow(gather, f"{columns}, text binary, border binary"), "texts")
    borders = _range_borders(rows)
    shared = docs.sparkSession.sparkContext.broadcast(borders)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ranges = pa.array([bisect_right(shared.value, text.as_py()) for text in rows.column(4)], pa.int32())
            yield pa.RecordBatch.from_arrays([*rows.columns, ranges], [*rows.schema.names, "range"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, schema = _Copies(), None
        for rows in batches:
            schema = schema_of(rows)
            for doc_id, part, fails, copies, text in zip(*(c.to_pylist() for c in rows.columns[:4]), rows.column(4)):
                found.add(text.as_py(), doc_id, part, copies, lambda _: fails)
        if schema is not None:
            yield batch(found.settled + [row[:-1] for row in found.firsts()], schema)

    firsts = rows.where("text is not null").drop("border").mapInArrow(deal, f"{columns}, text binary, range int") \
        .repartitionById(len(borders) + 1, "range").drop("range").mapInArrow(settle, columns)
    return rows.where("text is null").select("doc_id", "part", "fails", "copies").unionByName(firsts)


def _range_borders(rows: DataFrame) -> list[bytes]:
    """Borders that cut the texts into ranges of near equal bytes, at least one range for each shuffle partition."""
    borders = rows.where("border is not null").select("border", "doc_id")
    found = borders.count()
    every = max(1, -(-found // MOST_BORDERS))
    sample = sorted(bytes(r.border) for r in borders.where(F.pmod(F.xxhash64("border", "doc_id"), F.lit(every)) == 0).collect())
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), found * BORDER_BYTES // TRIE_BYTES)
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)} if sample else ())


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", **settings) -> DataFrame:
    """Effect of each filter at each step of all 120 orders, for each value of the column ``part``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Returns one row for
    each part, ``filter_order`` (such as ``BADCE``) and ``step`` (1 to 5):

    - ``kept``: documents left after the step
    - ``removed``: documents that the step's filter removes here
    - ``redundant``: documents that fail it, but were removed earlier
    - ``unique_fails``: documents that fail only this filter
    - ``good_lost``, ``toxic_lost``: removed documents labelled ``quality`` 1 and ``toxic`` 1
    - ``shapley``: what the filter removes, summed over all orders

    ``settings`` are the limits of ``document_failures``. Null and empty texts
    are equal; a null part counts as the empty string. Every repeated row
    counts; rows under one id and text are not copies of each other. Rows
    without an id neither are copies nor make others copies. A document with
    several labels counts as good or toxic if any says so. No documents give
    no rows.
    """
    failures = document_failures(docs, Stage(docs.sparkSession, "filter-audit"), part, **settings)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.sum("copies").alias("n"),
        F.sum(F.when(F.col("good"), F.col("copies")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("copies")).otherwise(0)).alias("toxic"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5)))) \
        .withColumn("letter", F.expr("substring(filter_order, step, 1)")) \
        .withColumn("fails_this", F.expr("contains(fails, letter)")) \
        .withColumn("gone_before", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') <> fails"))

    def total(condition: str, value: str = "n"):
        return F.expr(f"sum(if({condition}, {value}, 0L))").cast("long")

    removed = "fails_this and not gone_before"
    return steps.groupBy("part", "filter_order", "step").agg(
        total("not fails_this and not gone_before").alias("kept"),
        total(removed).alias("removed"),
        total("fails_this and gone_before").alias("redundant"),
        total("fails = letter").alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        total("fails_this", "n * (120 div length(fails))").alias("shapley"))
