"""Toxicity scores from two class-conditional Kneser-Ney language models.

One bigram model is fitted on toxic and one on ordinary documents. A text's
score compares its log-likelihoods under both, divided by its length. As in
Kneser-Ney smoothing, a word's lower-order probability counts the different
words it follows, every count is discounted, and what the discount takes goes
to a backoff distribution. Here both classes share that
distribution, the word frequencies of the whole corpus, and also leave to it
what it explains: only expressions that are much more frequent in one class
than in the corpus keep mass of their own, however rare they are. Names and
the mix of languages thus weigh the same in both models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyband.llm.staging import Stage, text_bytes
from skyband.llm.text_arrays import chunks, pair_hashes, word_hashes, words_before

#: The models are fitted on about this many labelled documents of each class at most, unless told otherwise.
CLASS_DOCUMENTS = 5000
#: Discounts of the number of words that a word follows, and of the documents that hold a pair of words. Smaller ones
#: let chance decide: most words of a text are so rare that a sample of one class has them once and the other never.
WORD_DISCOUNT, PAIR_DISCOUNT = 1.0, 2.0
#: Besides the discount, a count leaves so many times its expectation from the shared frequencies to the backoff.
EXPLAINED = 6.0
#: One labelled document in so many is left out of the models and only used to turn ratios into scores.
CURVE_SHARE = 5
#: Counts that a task gathers before it adds them up and passes them on.
COUNTED_KEYS = 1 << 20
#: A document counts as toxic from this score on.
THRESHOLD = 0.3

CLASSES = ("toxic", "ordinary")

_CONTEXT = np.uint64(0xD6E8FEB86659FD93)


class _Table:
    """Values of 64-bit keys; a bitmap answers most lookups of absent keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.bitmap = np.zeros(1 << 22, bool)
        self.bitmap[keys >> np.uint64(42)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``keys`` that are present, and their values."""
        at = np.flatnonzero(self.bitmap[keys >> np.uint64(42)])
        i = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        hit = self.keys[i] == keys[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[hit], self.values[i[hit]]


@dataclass
class Model:
    """Log-likelihood ratios: of an unknown word, and differences by word, context and pair."""

    unknown: float
    words: _Table
    contexts: _Table
    pairs: _Table
    slope: float = 1.0
    shift: float = 0.0

    def ratios(self, texts: pa.BinaryArray) -> np.ndarray:
        """Mean log-likelihood ratio (toxic to ordinary) of the words of each text."""
        out = []
        for _, _, data, offsets in chunks(texts):
            words, first = word_hashes(data, offsets, plain=True)
            ratio = np.full(len(words), self.unknown)
            at, value = self.words.find(words)
            ratio[at] = value
            at, value = self.contexts.find(_contexts(words, first))
            ratio[at] += value
            at, value = self.pairs.find(pair_hashes(words, first))
            ratio[at] = value
            upto = np.concatenate([[0.0], np.cumsum(ratio)])
            n = np.diff(first)
            out.append(np.where(n > 0, (upto[first[1:]] - upto[first[:-1]]) / np.maximum(n, 1), self.unknown))
        return np.concatenate(out) if out else np.zeros(0)


def _contexts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word, as a key of its own kind."""
    return words_before(words, first) ^ _CONTEXT


def _class_counts(sample: DataFrame, stage: Stage) -> DataFrame:
    """In how many toxic and ordinary documents each pair (with its word and context) occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(0)).astype(bool)
            for i, j, data, offsets in chunks(batch.column(1)):
                words, first = word_hashes(data, offsets, plain=True)
                row = np.repeat(np.arange(i, j), np.diff(first))
                pairs, at, which = np.unique(pair_hashes(words, first), return_index=True, return_inverse=True)
                once = np.unique(np.stack([which, row]), axis=1) if len(words) else np.zeros((2, 0), np.int64)
                n = [np.bincount(once[0][toxic[once[1]] == c], minlength=len(pairs)).astype(np.int32)
                     for c in (True, False)]
                keys = [pairs, words[at], _contexts(words, first)[at]]
                yield pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)) for k in keys] + [pa.array(x) for x in n],
                                                 ["pair", "word", "context", "toxic", "ordinary"])

    counted = sample.select("toxic", text_bytes()).mapInArrow(
        count, "pair long, word long, context long, toxic int, ordinary int")
    return stage(counted.groupBy("pair", "word", "context").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "pairs")


def _corpus_counts(docs: DataFrame, pairs: np.ndarray, stage: Stage) -> DataFrame:
    """Occurrences ``n`` in all documents: of every word, and of the given pairs (``is_pair``)."""
    wanted = docs.sparkSession.sparkContext.broadcast(_Table(pairs, np.ones(len(pairs), bool)))

    def summed(is_pair: bool, parts: list[tuple]) -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_pair)), pa.array(keys.view(np.int64)), pa.array(n)],
                                          ["is_pair", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple]] = {False: [], True: []}
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                words, first = word_hashes(data, offsets, plain=True)
                both = pair_hashes(words, first)
                for is_pair, keys in ((False, words), (True, both[wanted.value.find(both)[0]])):
                    held[is_pair].append(np.unique(keys, return_counts=True))
                    if sum(len(k) for k, _ in held[is_pair]) > COUNTED_KEYS:
                        yield summed(is_pair, held[is_pair])
                        held[is_pair] = []
        yield from (summed(is_pair, parts) for is_pair, parts in held.items() if parts)

    return stage(docs.select(text_bytes()).mapInArrow(count, "is_pair boolean, key long, n long")
                 .groupBy("is_pair", "key").agg(F.sum("n").alias("n")), "corpus")


def _discounted(counts: DataFrame, discount: float, total: dict[str, int], corpus_words: int) -> DataFrame:
    """``counts`` with ``own_toxic`` and ``own_ordinary``: what the classes' counts keep beyond the shared frequency ``n``."""
    return counts.withColumns({f"own_{c}": F.greatest(F.lit(0.0), F.col(c) - discount - EXPLAINED * total[c] * F.col("n") / corpus_words)
                               for c in CLASSES})


def fit(docs: DataFrame, labels: DataFrame, class_documents: int = CLASS_DOCUMENTS) -> Model | None:
    """Models of the documents that ``labels`` marks in ``toxic``; None unless both classes have words.

    Labelled documents are drawn by a hash of their id, about ``class_documents``
    of each class at most; the shared frequencies come from all of ``docs``.
    What comes to the driver are expressions of the labelled sample, whose size
    is bounded, that are much more frequent in one class than in the corpus.
    """
    stage = Stage(docs.sparkSession, "toxicity")
    marks = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r[0]: r[1] for r in marks.groupBy("toxic").count().collect()}
    if set(sizes) != {0, 1}:
        return None
    rates = {c: min(1.0, class_documents / n) for c, n in sizes.items()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0]) * 2**20
    ids = F.broadcast(stage(marks.where(drawn), "sample"))
    sample = docs.select("doc_id", "text").join(ids, "doc_id")
    judged = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(CURVE_SHARE)) == 0
    pairs = _class_counts(sample.where(~judged), stage)
    totals = pairs.agg(*(F.sum(c).alias(c) for c in CLASSES)).first()
    if not totals["toxic"] or not totals["ordinary"]:
        return None

    corpus = _corpus_counts(docs, _arrays(pairs.select("pair"))[0].view(np.uint64), stage)
    corpus_words = corpus.where("not is_pair").agg(F.sum("n")).first()[0]
    shared = lambda is_pair, name: corpus.where(F.col("is_pair") == is_pair).select(F.col("key").alias(name), "n")
    words = pairs.groupBy("word").agg(*(F.count_if(F.col(c) > 0).alias(c) for c in CLASSES)).join(shared(False, "word"), "word")
    follows = words.agg(*(F.sum(c).alias(c) for c in CLASSES)).first()
    words = stage(_discounted(words, WORD_DISCOUNT, follows, corpus_words), "words")
    kept = words.agg(*(F.sum(f"own_{c}").alias(c) for c in CLASSES)).first()
    unknown = {c: 1 - kept[c] / follows[c] for c in CLASSES}
    words = words.select("word", "n", *((F.col(f"own_{c}") / follows[c] + unknown[c] * F.col("n") / corpus_words).alias(f"low_{c}")
                                   for c in CLASSES), (F.col("own_toxic") + F.col("own_ordinary") > 0).alias("telling"))

    own = stage(_discounted(pairs.join(shared(True, "pair"), "pair"), PAIR_DISCOUNT, totals, corpus_words), "own-pairs")
    contexts = own.groupBy("context").agg(*(F.sum(c).alias(f"size_{c}") for c in CLASSES),
                                          *(F.sum(f"own_{c}").alias(f"kept_{c}") for c in CLASSES)) \
        .where("kept_toxic + kept_ordinary > 0").select("context", *(f"size_{c}" for c in CLASSES), *(
            F.greatest(F.lit(1e-6), 1 - F.col(f"kept_{c}") / F.greatest(f"size_{c}", F.lit(1))).alias(f"rest_{c}") for c in CLASSES))
    # how much more often than by chance the whole corpus has the word there; 1 at the start of a text
    bound = F.coalesce(F.col("n") / F.col("n_before") * corpus_words / F.col("n_word"), F.lit(1.0))
    likely = {c: F.col(f"own_{c}") / F.greatest(f"size_{c}", F.lit(1)) + F.col(f"rest_{c}") * F.col(f"low_{c}") * bound for c in CLASSES}
    told = own.where("own_toxic + own_ordinary > 0").join(contexts, "context").join(words.withColumnRenamed("n", "n_word"), "word") \
        .withColumn("before", F.col("context").bitwiseXOR(F.lit(int(_CONTEXT.astype(np.int64))))) \
        .join(shared(False, "before").withColumnRenamed("n", "n_before"), "before", "left") \
        .select(F.col("pair").alias("key"), F.log(likely["toxic"] / likely["ordinary"]).alias("ratio"))
    alone = words.where("telling").select(F.col("word").alias("key"), F.log(F.col("low_toxic") / F.col("low_ordinary")).alias("ratio"))
    before = contexts.select(F.col("context").alias("key"), F.log(F.col("rest_toxic") / F.col("rest_ordinary")).alias("ratio"))
    tables = [_Table(keys.view(np.uint64), ratios) for keys, ratios in map(_arrays, (alone, before, told))]
    model = Model(float(np.log(unknown["toxic"] / unknown["ordinary"])), *tables)
    toxic, ratios = _arrays(_ratios(sample.where(judged), model, "toxic"))
    if len(np.unique(toxic)) < 2:
        toxic, ratios = _arrays(_ratios(sample, model, "toxic"))
    model.slope, model.shift = _calibrate(ratios, toxic.astype(float), np.where(toxic == 1, 1 / rates[1], 1 / rates[0]))
    return model


def _arrays(rows: DataFrame) -> list[np.ndarray]:
    """Columns of a table of bounded size, brought to the driver as Arrow data."""
    return [column.to_numpy() for column in rows.toArrow().columns]


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from ratios to the share of toxic documents (Newton's method)."""
    scale = max(float(x.std()), 1e-9)
    a, at = np.stack([x / scale, np.ones(len(x))]), np.zeros(2)
    ridge = np.diag([0.01, 1e-6]) * weight.sum() / len(x)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ a, -30, 30)))
        step = np.linalg.solve((a * weight * p * (1 - p)) @ a.T + ridge, a @ (weight * (y - p)) - ridge @ at)
        at = at + np.clip(step, -2, 2)
    return float(at[0] / scale), float(at[1])


def _ratios(docs: DataFrame, model: Model, *columns: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.ratios(batch.column(len(columns))))],
                                             [*columns, "ratio"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns, text_bytes()).mapInArrow(score, f"{kinds}, ratio double")


def score_toxicity(docs: DataFrame, labels: DataFrame, class_documents: int = CLASS_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on) of every row of ``docs``.

    The models are fitted on about ``class_documents`` labelled documents of
    each class at most. Texts without words, null ones included, score like a text of unknown
    words. If ``labels`` lacks one of the classes there is nothing to compare,
    and all scores are 0. Other columns are ignored.
    """
    model = fit(docs, labels, class_documents)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    score = 1 / (1 + F.exp(-(F.col("ratio") * model.slope + model.shift)))
    return _ratios(docs, model, "doc_id").select("doc_id", score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
