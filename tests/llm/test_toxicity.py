"""Class-conditional likelihoods against a direct count over texts made up for the test."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from skyband.llm import toxicity
from skyband.llm.toxicity import EXPLAINED, PAIR_DISCOUNT, WORD_DISCOUNT, fit, score_toxicity

RNG = np.random.default_rng(8)
WORDS = [f"w{i}" for i in range(300)]


def texts(n: int, *more: str) -> list[str]:
    """Random texts, each with the expression ``more`` somewhere in it."""
    out = []
    for _ in range(n):
        words = list(RNG.choice(WORDS, 30, p=np.arange(300, 0, -1) / 45150))
        words[RNG.integers(30):0] = more
        out.append(" ".join(words))
    return out


def direct_ratios(corpus: list[str], toxic: list[str], ordinary: list[str]) -> list[float]:
    """Mean log-likelihood ratio of the words of each text, from dictionaries."""
    pairs_of = lambda t: list(zip(["", *t.split()], t.split()))
    n_word, n_pair = Counter(w for t in corpus for w in t.split()), Counter(p for t in corpus for p in pairs_of(t))
    n = n_word.total()
    likelihood = []
    for sample in (toxic, ordinary):
        pair = Counter(p for t in sample for p in set(pairs_of(t)))
        follows, size = Counter(w for _, w in pair), Counter()
        for (v, _), k in pair.items():
            size[v] += k
        keep = lambda c, shared, discount: {x: max(0.0, k - discount - EXPLAINED * c.total() * shared[x] / n) for x, k in c.items()}
        own_word, own_pair = keep(follows, n_word, WORD_DISCOUNT), keep(pair, n_pair, PAIR_DISCOUNT)
        unknown = 1 - sum(own_word.values()) / follows.total()
        kept = Counter()
        for (v, _), k in own_pair.items():
            kept[v] += k
        likelihood.append((own_pair, size, kept, lambda w, own=own_word, all=follows.total(), u=unknown:
                           own.get(w, 0) / all + u * n_word[w] / n))

    def ratio(v: str, w: str) -> float:
        bound = n_pair[v, w] * n / (n_word[v] * n_word[w]) if v else 1.0
        told = any(own.get((v, w), 0) for own, *_ in likelihood)
        p = [own.get((v, w), 0) / max(1, size[v]) + max(1e-6, 1 - kept[v] / max(1, size[v])) * low(w) * (bound if told else 1)
             for own, size, kept, low in likelihood]
        return log(p[0] / p[1])

    return [float(np.mean([ratio(*pair) for pair in pairs_of(t)])) for t in corpus]


def test_ratios_equal_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CURVE_SHARE", 1 << 40)
    toxic, ordinary = texts(20, "bad") + texts(20, "go", "away"), texts(60) + texts(2, "bad")
    corpus = toxic + ordinary + texts(300) + texts(5, "bad")
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(102)], "doc_id long, toxic int")
    got = fit(docs, labels).ratios(pa.array([t.encode() for t in corpus], pa.binary()))
    assert got == pytest.approx(direct_ratios(corpus, toxic, ordinary), abs=1e-9)


def test_expression_seen_twice_raises_a_score(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CURVE_SHARE", 1 << 40)
    toxic, ordinary = texts(40, "bad") + texts(2, "rare", "insult"), texts(200)
    plain = texts(1)[0]
    more = [plain, f"{plain} rare insult"]
    docs = spark.createDataFrame(list(enumerate(toxic + ordinary + texts(2500) + more)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 42)) for i in range(242)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert scores[2743] > scores[2742]
