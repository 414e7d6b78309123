"""Effects of filters in all orders against a direct count, on rows made up for the test."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from skyband.llm import filter_audit
from skyband.llm.filter_audit import RadixTrie, audit_filters

RNG = np.random.default_rng(5)


def directly(rows, labels, **limits):
    """Every order applied to every row, one step after the other."""
    first, fails, words = {}, [], re.compile(r"[^\x20\x09-\x0D]+")
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in rows:
        text = text or ""
        w = words.findall(text)
        letters = {"A"} if len(w) < limits.get("min_words", 200) else set()
        letters |= {"B"} if 100 * len(set(w)) < 50 * len(w) else set()
        letters |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        letters |= {"D"} if re.search("[#$%&*|]", text) else set()
        letters |= {"E"} if doc_id is not None and first[text] < doc_id else set()
        fails.append((lang or "", letters, labels.get(doc_id, (0, 0))))
    out = {}
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                failing = [f for f in fails if f[0] == part and letter in f[1]]
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f[1] == {letter} for f in failing),
                    sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone)]
    total = Counter()
    for (part, order, step), counts in out.items():
        total[part, order[step - 1]] += counts[1]
    return {k: (*counts, total[k[0], k[1][k[2] - 1]]) for k, counts in out.items()}


@pytest.mark.parametrize("trie_bytes", [1 << 20, 500])
def test_orders_equal_a_direct_count(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", trie_bytes)
    monkeypatch.setattr(filter_audit, "BORDER_BYTES", 100)
    pool = ["".join(RNG.choice(list("abC é#\n "), RNG.integers(0, 40))) for _ in range(60)]
    pool += [None, "", "same start " * 30, "same start " * 30 + "x", "same start " * 29, "漢字 " * 300]
    rows = [(int(i), pool[RNG.integers(len(pool))], [None, "", "en", "de"][RNG.integers(4)]) for i in RNG.permutation(400)]
    rows += rows[:20] + [(None, pool[0], "en"), (None, pool[0], "de"), (7, "another text", "en")]
    marks = {int(i): (int(q), int(t)) for i, q, t in zip(range(0, 400, 3), RNG.integers(0, 2, 200), RNG.integers(0, 2, 200))}
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, n int")
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(None, 1, 1), (1, None, None), (0, None, 0)],
                                   "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(df.repartition(5), labels, min_words=5).collect()}
    assert got == directly(rows, marks, min_words=5)
    assert audit_filters(df.limit(0), labels).collect() == []


def test_trie_holds_texts_in_order():
    texts = {bytes(RNG.choice(list(b"ab\xc3"), RNG.integers(0, 12)).tolist()) for _ in range(3000)} | {b"a" * 50_000, b"a" * 49_999}
    trie = RadixTrie()
    for i, text in enumerate(texts):
        trie.end(text)[1] = i
    assert list(trie) == sorted((t, i) for i, t in enumerate(texts))
