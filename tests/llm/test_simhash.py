from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skyband.llm.simhash import drop_near_duplicates, fit_tree, local_links, near_duplicate_groups, route


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] if len(words) >= k else \
        [" ".join(words)] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    """Smallest reachable id of each (id, fingerprint) by comparing all pairs."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in prints:
        for j, y in prints:
            if (x ^ y).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i, _ in prints}


@pytest.fixture(scope="module")
def odd_docs():
    rng = np.random.default_rng(3)
    base = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    texts = [None, "", " \n ", "One", "one", "two\x0bwords", "É É É é", "a b c " * 3000]
    for _ in range(12):
        words = list(rng.choice(base, 150))
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.integers(150)] = "changed"
    return [(i * 3, t, "x") for i, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark, odd_docs):
    df = spark.createDataFrame(odd_docs, "doc_id long, text string, fp string")
    rows = near_duplicate_groups(df).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in odd_docs}
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(list(prints.items()))


def test_one_document_of_each_group_stays(spark, odd_docs):
    rows = [*odd_docs, odd_docs[-1], (None, "without an id", None), (None, "without an id", None), (None, "One", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    left = drop_near_duplicates(df)
    groups = plain_groups([(i, plain_fingerprint(t)) for i, t, _ in odd_docs])
    assert left.columns == df.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left.collect()) == sorted([-1, *set(groups.values())])


def test_texts_under_one_id_are_told_apart(spark):
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(1, long), (1, "another text under this id"), (2, long), (2, "a third text"), (None, long), (None, "a fourth text")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left} == {rows[0], rows[1], rows[3], rows[5]} and len(left) == 4


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(df).collect() == []


@pytest.mark.parametrize("shard_rows", [50, 100_000])
def test_every_close_pair_meets_in_a_shard(shard_rows):
    """Fingerprints made up for the test: a dense ball, a chain of single-bit steps and random ones."""
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    ball = centre ^ (np.uint64(1) << rng.integers(0, 64, (1500, 4)).astype(np.uint64)).sum(1).astype(np.uint64)
    chain = np.cumsum(np.uint64(1) << np.arange(40, dtype=np.uint64), dtype=np.uint64)
    x = np.unique(np.concatenate([ball, chain, rng.integers(0, 2**63, 1500, dtype=np.uint64)]))
    links = [p for _, s in route(fit_tree(x, len(x), 2, shard_rows), x, 2) for p in zip(*local_links(s, 2))]
    root = {v: v for v in x.tolist()}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    def union(pairs):
        for a, b in pairs:
            a, b = sorted((find(int(a)), find(int(b))))
            root[b] = a
        return {v: find(v) for v in x.tolist()}

    assert all((int(a) ^ int(b)).bit_count() <= 64 for a, b in links)
    got = union(links)
    i, j = np.nonzero(np.bitwise_count(x[:, None] ^ x[None]) <= 2)
    root = {v: v for v in x.tolist()}
    assert got == union(zip(x[i], x[j]))
