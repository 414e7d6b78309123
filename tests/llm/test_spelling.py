"""Spelling variants against a comparison of all words, on texts made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np

from skyband.llm.spelling import spelling_variants

RNG = np.random.default_rng(3)


def apart_by_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def directly(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: sorted((v for v in counts if apart_by_one(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= ratio * counts[w] else None for w, vs in near.items()}
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_a_comparison_of_all_words(spark):
    words = {"".join(RNG.choice(list("abcé"), RNG.integers(3, 10))) for _ in range(500)}
    words |= {"y" * 3000, "y" * 2999, "y" * 1500 + "z" + "y" * 1499, "x" * 40, "x" * 41, "ab" * 8, "ba" * 8, "a" + "ab" * 8}
    used = Counter({w: int(5 ** RNG.uniform(0, 4)) for w in sorted(words)})
    stream = [w.replace("a", "A") for w in used.elements()]
    RNG.shuffle(stream)
    texts = [" ,1".join(part) for part in np.array_split(np.array(stream, object), 40)] + [None, "", "ÀÉ 漢字 _ ab"]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = [tuple(r) for r in spelling_variants(df, min_length=4, min_count=3, ratio=4).collect()]
    expected = directly({w: n for w, n in used.items() if len(w) >= 4 and n >= 3}, 4)
    assert len(got) == len(expected) and set(got) == expected
    assert spelling_variants(df.limit(0)).collect() == []
