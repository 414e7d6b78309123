"""Groups of spelling variants: words one letter apart, with the frequent form that a rare one goes back to.

The search walks a trie that is a distributed table of edges. Its frontier
holds states (word, node, letters left): the part of a word before an edit has
led to a node, and the letters after the edit must lead on from there to the
end of another word. Each round joins all states with the edges and keeps
those that find one.

- Both the words and their reversals are in the trie. An edit in the first
  half of a word is one in the second half of its reversal, so every edit
  starts from a node that few words share, and no node near the root is hot.
- An edge leads over the largest power of two of letters that fits into the
  rest of a word. The rounds thus grow with the logarithm of the word length.
- A missing letter is an added letter seen from the other word, and a
  replacement shows from both sides, so each pair is searched from one side.

Nodes and edge labels are 64-bit hashes; every pair found is compared letter
by letter in the end, so an equal hash of different letters changes nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, text_bytes

LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 150_000

_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def word_counts(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts; A-Z are lower-cased."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(runs.findall(text.as_py().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text_bytes()).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _paths(word: str, powers: list[int]) -> Iterator[tuple]:
    """For a word and its reversal: the trie path through each letter of the second half.

    Gives (node before the letter, letters left there, letter, node after it,
    label and target of the long edge from the node before, labels of the long
    edges from the node after to the end), and first of all the last node.
    """
    n = len(word)
    while len(powers) <= n:
        powers.append(powers[-1] * _BASE & _MASK)
    for root, letters in ((1, word), (2, word[::-1])):
        nodes = [root]
        for c in letters:
            nodes.append((nodes[-1] * _BASE + ord(c)) & _MASK)
        labels: list = [()] * (n + 1)
        rows = []
        for at in range(n - 1, n // 2 - 1, -1):
            step = 1 << (n - at).bit_length() - 1
            label = (nodes[at + step] - nodes[at] * powers[step]) & _MASK
            labels[at] = (label, *labels[at + step])
            rows.append((nodes[at], n - at, ord(letters[at]), nodes[at + 1], label, nodes[at + step], labels[at + 1]))
        yield nodes[n], rows


def trie_paths(words: DataFrame) -> DataFrame:
    """One row for each letter of the second halves of all ``word`` and their reversals, as ``_paths`` gives them.

    ``id`` is the last node of the word itself; ``end`` is that of the word or
    its reversal, whichever the row belongs to.
    """

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [1]
        for batch in batches:
            for start in range(0, len(batch), 2000):
                ids, rows = [], []
                for word in batch.column(0)[start:start + 2000]:
                    both = list(_paths(word.as_py(), powers))
                    for end, found in both:
                        ids += [(both[0][0], end)] * len(found)
                        rows += found
                node, left, letter, child, label, target, rest = zip(*rows) if rows else [()] * 7
                word_id, end = zip(*ids) if ids else [()] * 2
                hashed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
                offsets = np.cumsum([0, *map(len, rest)])
                yield pa.RecordBatch.from_arrays(
                    [hashed(word_id), hashed(end), hashed(node), pa.array(left, pa.int32()), pa.array(letter, pa.int32()),
                     hashed(child), hashed(label), hashed(target),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), hashed([x for r in rest for x in r]))],
                    ["id", "end", "node", "left", "letter", "child", "label", "target", "rest"])

    return words.select("word").mapInArrow(
        paths, "id long, end long, node long, left int, letter int, child long, label long, target long, rest array<long>")


def near_words(words: DataFrame, stage: Stage) -> DataFrame:
    """Pairs ``a``, ``b`` of different words that one inserted, deleted or replaced letter parts; each pair once."""
    paths = stage(trie_paths(words), "paths")
    letters = paths.select("node", "left", F.col("letter").alias("other"), F.col("child").alias("next")).distinct()
    edges = stage(paths.select("node", "left", "label", "target").distinct(), "edges")
    left = F.col("left") - 1
    dropped = paths.select("id", "node", left.alias("left"), "rest")
    replaced = paths.join(letters, ["node", "left"]).where("other > letter") \
        .select("id", F.col("next").alias("node"), left.alias("left"), "rest")
    frontier = stage(dropped.unionByName(replaced), "frontier-0")
    rounds = frontier.agg(F.max(F.size("rest"))).first()[0] or 0
    found = frontier.where("left = 0").select("id", "node")
    for i in range(1, rounds + 1):
        frontier = stage(
            frontier.where("left > 0").withColumn("label", F.col("rest")[0]).join(edges, ["node", "left", "label"]).select(
                "id", F.col("target").alias("node"),
                F.expr("left - cast(shiftleft(1, length(bin(left)) - 1) as int)").alias("left"),
                F.expr("slice(rest, 2, size(rest))").alias("rest")), f"frontier-{i}")
        found = found.unionByName(frontier.where("left = 0").select("id", "node"))
    return found.distinct()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with its near words and the form it is a variant of.

    Words are maximal runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of
    at least ``min_length`` code points that occur at least ``min_count`` times
    in all texts; only A-Z are lower-cased. Two words are near if exactly one
    inserted, deleted or replaced code point parts them. Returns:

    - ``word``, ``n``: the word and its occurrences
    - ``n_near``: how many near words it has
    - ``form``, ``form_n``: its most frequent near word (of several, the first
      in code point order), if that is at least ``ratio`` times as frequent
    - ``root``: the last word when forms are followed; the word itself if it has none

    Null and empty texts have no words; every repeated row counts. Columns
    other than ``text`` are ignored. No words give no rows.
    """
    stage = Stage(docs.sparkSession, "spelling")
    words = stage(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    near = stage(_compared(words, near_words(words, stage), stage), "near")
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy("a", "a_n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best")) \
        .select(F.col("a").alias("word"), "n_near", F.when(-F.col("best.col1") >= ratio * F.col("a_n"), F.col("best.b")).alias("form"),
                (-F.col("best.col1")).alias("form_n"))
    best = stage(best, "forms")
    roots = _last_forms(best.where("form is not null").select("word", F.col("form").alias("root")), stage)
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("form").isNotNull(), F.col("form_n")).alias("form_n"))


def _compared(words: DataFrame, found: DataFrame, stage: Stage) -> DataFrame:
    """The pairs of node hashes ``found`` as words with their counts, if one letter does part them."""
    ends = stage(trie_ends(words), "ends")
    a = ends.where("id = end").select("id", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = ends.select(F.col("end").alias("node"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    return found.join(b, "node").join(a, "id").where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def trie_ends(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``id`` and ``end``: the last nodes of each word and of its reversal."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [1]
        for batch in batches:
            nodes = np.array([[end for end, _ in _paths(w.as_py(), powers)] for w in batch.column(0)], np.uint64).reshape(-1, 2)
            for column in (0, 1):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(np.ascontiguousarray(nodes[:, c]).view(np.int64)) for c in (0, column))],
                    ["word", "n", "id", "end"])

    return words.select("word", "n").mapInArrow(ends, "word string, n long, id long, end long")


def _last_forms(links: DataFrame, stage: Stage) -> DataFrame:
    """``word`` and the last word that its chain of forms leads to; every round doubles the length followed."""
    links, step = stage(links, "roots-0"), 0
    while True:
        step += 1
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stage(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"),
                                                                F.col("onward").isNotNull().alias("moved")), f"roots-{step}")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
