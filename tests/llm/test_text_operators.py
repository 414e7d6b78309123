"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyband.llm import queries
from skyband.llm.decontamination import benchmark_overlaps, drop_contaminated
from skyband.llm.licenses import KNOWN_TEXTS, scan_licenses
from skyband.llm.lines import drop_repeated_lines
from skyband.llm.pieces import MODEL_FILE, PieceModel, decode, encode
from skyband.llm.quality import keep_good, kth_largest, resample
from skyband.llm.sharding import hilbert_index, hilbert_shards
from skyband.llm.toxicity import score_toxicity

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefghij"), RNG.integers(2, 9))) for _ in range(3000)]
ODD = [None, "", " \n\n ", "word", "é 漢字 ▁x\r\n\ttab", "long " * 40_000, "x" * 5000]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


def documents(spark, texts, start=0):
    """The texts with columns whose names operators use themselves."""
    rows = [(start + i, t, "en", "s", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, version int, key string")


def test_repeated_lines_go(spark):
    passage, short = "\n".join(prose(20) for _ in range(5)), prose(12)
    single = prose(60)
    texts = [f"{prose(30)}\n{passage}\n{prose(9)}\n{short}", f"{prose(9)}\n {passage}\n{prose(70)}\n{short}",
             f"{single}\nend", f"start\n{single}\n{passage}", passage, *ODD, *ODD]
    df = documents(spark, texts)
    got = {r.doc_id: r for r in drop_repeated_lines(df.union(df.where("doc_id = 1"))).collect()}
    lines = [t if t is None else t.split("\n") for t in texts]
    assert got[0].text == texts[0] and got[2].text == texts[2]
    assert got[1].text == "\n".join([lines[1][0], *lines[1][6:]]) and got[1].removed_lines == 5
    assert got[3].text == "start" and got[3].removed_words == 160
    assert got[4].text == ""
    for i, t in enumerate(ODD):
        assert got[5 + i].text == t
        assert got[5 + len(ODD) + i].text == ("" if t and len(t.split()) >= 50 else t)
    assert drop_repeated_lines(df.limit(0)).collect() == []


def test_blank_lines_do_not_matter(spark):
    """They part no passage and cost next to nothing."""
    passage = [prose(20) for _ in range(5)]
    texts = ["\n".join(passage), f"{prose(9)}\n" + "\n \n".join(passage) + "\nend", "\n" * 1_000_000 + prose(60)]
    started = time.time()
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert time.time() - started < 60
    assert [got[i].removed_words for i in range(3)] == [0, 100, 0]
    assert got[1].text == f"{texts[1].splitlines()[0]}\nend"


def test_line_runs_equal_brute_force(spark):
    """Few different short lines: every line of a long enough repeated run must go, and no line that is new."""
    pool = [prose(int(n)) for n in RNG.integers(1, 30, 40)]
    blocks = ["\n".join(RNG.choice(pool, 12)) for _ in range(6)]
    texts = ["\n".join([prose(8), RNG.choice(blocks), prose(8)]) for _ in range(25)]
    got = {r.doc_id: r.text.split("\n") for r in drop_repeated_lines(documents(spark, texts)).collect()}
    runs = set()
    for i, t in enumerate(texts):
        lines, known = t.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = "\n".join(lines[a:b])
                if len(run.split()) >= 50:
                    if run in runs:
                        known |= set(range(a, b))
                    runs.add(run)
        assert got[i] == [line for n, line in enumerate(lines) if n not in known]


def test_benchmark_passages_are_found(spark):
    items = [prose(40), prose(14), prose(7), "too short", None, ""]
    bench = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    changed = items[0].split()
    changed[4::5] = ["other"] * len(changed[4::5])
    half = " ".join(items[0].split()[:20])
    texts = [f"{prose(200)} {items[0].upper()}! {prose(50)}", f"{prose(30)} {' '.join(changed)} {prose(30)}", half,
             f"{items[1]}\n{items[2]}", prose(300), " ".join(items[0].split()[:8]), *ODD]
    df = documents(spark, texts)
    got = {(r.doc_id, r.item_id): (r.matched_words, r.first_word) for r in benchmark_overlaps(df, bench).collect()}
    assert got == {(0, 0): (40, 200), (1, 0): (32, 30), (2, 0): (20, 0), (3, 1): (14, 0), (3, 2): (7, 14)}
    assert {r.doc_id for r in drop_contaminated(df, bench).collect()} == set(range(len(texts))) - {0, 1, 2, 3}
    assert benchmark_overlaps(df.limit(0), bench).collect() == benchmark_overlaps(df, bench.limit(0)).collect() == []


def test_only_the_text_with_the_passage_goes(spark):
    item = prose(20)
    bench = spark.createDataFrame([(None, item)], "item_id long, text string")
    rows = [(1, f"{prose(9)} {item}"), (1, prose(30)), (None, item), (None, prose(30)), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in drop_contaminated(df, bench).collect()} == {rows[1], rows[3], rows[4]}


def test_short_items_with_every_allowed_replacement(spark):
    """Items of 1 to 13 words, each in texts with every set of words replaced that leaves four in five."""
    vocabulary = [f"item{i}" for i in range(200)]
    items = {n: " ".join(vocabulary[n * 13:n * 13 + n]) for n in range(1, 14)}
    texts, expected = [], set()
    for n, item in items.items():
        for k in range(n + 1):
            for places in combinations(range(n), k) if k <= 3 else []:
                words = ["other" if i in places else w for i, w in enumerate(item.split())]
                if n - k >= 0.8 * n:
                    expected.add((len(texts), n))
                texts.append(f"{prose(3)} {' '.join(words)} {prose(3)}")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(spark, texts), bench).collect()}
    assert got == expected


def test_neighbours_on_the_curve_touch(spark):
    cells = spark.range(8 ** 3).select(*(F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).cast("int").alias(f"x{i}") for i in range(3)))
    rows = sorted((r.at, r.x0, r.x1, r.x2) for r in cells.withColumn(
        "at", hilbert_index([F.col(f"x{i}") for i in range(3)], 3)).collect())
    assert [r[0] for r in rows] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p[1:], q[1:])) == 1 for p, q in zip(rows, rows[1:]))


def test_shards_are_even_and_whole(spark):
    texts = [prose(int(n)) for n in RNG.integers(1, 60, 3000)] + ["same text"] * 4 + ["hot " * 40] * 1500 + ODD[:5]
    rows = hilbert_shards(documents(spark, texts)).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [
        (i, size(t), zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    total = np.bincount([r.shard for r in rows], [r["size"] for r in rows], 8)
    assert total.max() - total.min() < 0.03 * total.mean()
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if texts[r.doc_id] == "same text"}) == 1
    assert hilbert_shards(documents(spark, texts).limit(0)).collect() == []


def test_copies_are_cut_only_where_sizes_ask_for_it(spark):
    docs = documents(spark, [f"text {i % 20 + 10}" for i in range(1000)])
    whole = hilbert_shards(docs, unevenness=1).collect()
    shards = {}
    for r in whole:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert len(shards) == 20 and all(len(s) == 1 for s in shards.values())
    even = np.bincount([r.shard for r in hilbert_shards(docs, unevenness=0).collect()])
    assert even.tolist() == [125] * 8


def test_licenses(spark):
    mit = dict(reversed(KNOWN_TEXTS[:1]))["MIT"]
    variant = "THE MIT LICENCE (MIT)\n\nCopyright (c) 2020 Some One\nAll rights reserved.\n\n" + mit.replace("\n", " ").upper()
    texts = [variant, mit.replace("publish", "burn"), f"{prose(20)}\n -- Released under the MIT Licence!\n{prose(3)}", *ODD]
    df = documents(spark, texts)
    got = {r.doc_id: (r.license, r.notices) for r in scan_licenses(df).collect()}
    # the first text holds the licence in one line, which is thus found as a line too
    assert got == {0: ("MIT", ["MIT"]), 2: (None, ["MIT"])} | {i: (None, []) for i in range(len(texts)) if i not in (0, 2)}
    assert scan_licenses(df.limit(0)).collect() == []


@pytest.mark.parametrize("name, notice", [
    ("Apache-2.0", "Distributed under the Apache License, version 2.0"),
    ("GPL-2.0-only", "Licensed under the GNU GPL v2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1-only", "This library is released under the terms of the LGPL 2.1"),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License v3.0"),
    ("MPL-2.0", "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not"
                " distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC-BY-SA-4.0", "This article is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License"),
])
def test_license_families(spark, name, notice):
    """The whole text in other lines and capitals, and a notice within prose."""
    whole = next(t for n, t in KNOWN_TEXTS if n == name)
    texts = [re.sub(r"(?<=[a-z,]) *\n *(?=[a-z])", " ", whole), f"{prose(9)}\n\n{notice}\n\n{prose(9)}", f"{whole}\nand more"]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[i].license for i in range(3)] == [name, None, None]
    assert got[1].notices == [name]


def test_notice_without_commercial_use(spark):
    got = scan_licenses(documents(spark, [f"{prose(9)}\nLicensed under CC BY-NC 4.0.", "Mit."])).collect()
    assert {r.doc_id: r.notices for r in got} == {0: ["CC-BY-NC-4.0"], 1: []}


def test_owners_without_a_year(spark):
    mit, bsd = (next(t for n, t in KNOWN_TEXTS if n == name) for name in ("MIT", "BSD-2-Clause"))
    wrapped = bsd.replace("copyright notice", "\ncopyright notice").replace("COPYRIGHT HOLDER", "\nCOPYRIGHT HOLDER")
    texts = [f"Copyright Jane Doe\n\n{mit}", f"Copyright Joyent, Inc. and other Node contributors.\n{mit}", wrapped]
    got = {r.doc_id: r.license for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: "MIT", 1: "MIT", 2: "BSD-2-Clause"}


def test_segmentations_come_back_and_are_the_best(spark):
    texts = [*ODD, "hello  world\nfoo bar", "the", prose(30), "don't  stop\n\n now"]
    df = documents(spark, texts)
    rows = decode(encode(df, n_best=4)).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in rows)
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for i in range(len(ODD), len(texts)):
        expected = model.best_paths((" " + texts[i]).encode(), 4)
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r["rank"])
        assert [r.score for r in own] == pytest.approx([s for s, _ in expected])
        assert len({tuple(r.pieces) for r in own}) == len(own) == 4
    assert [r.pieces for r in rows if r.doc_id < 2] == [[], []]
    assert encode(df.limit(0)).collect() == []


def test_every_segmentation_is_decoded(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = queries.piece_segmentations(spark, folder).select("rank", "exact").collect()
        assert all(r.exact for r in rows)
        assert sum(r["rank"] == 1 for r in rows) == docs.count()


def test_kth_largest(spark):
    values = [float(x) for x in [*RNG.normal(size=500), *[0.25] * 30_000, -1e9, 1e9]]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranked = sorted(values, reverse=True)
    assert all(kth_largest(df, "v", k) == ranked[k - 1] for k in (1, 2, 100, 20_000, len(values)))


def test_inclusion_follows_the_weights(spark):
    """Two kinds of one-word texts, one three times as common in good text: the draw takes each by its weight."""
    texts = ["good", "other"] * 2000
    good = [i for i in range(0, 60, 2)] + [i for i in range(1, 21, 2)]
    labels = spark.createDataFrame([(i, int(i in good), 0) for i in good + list(range(100, 860))], "doc_id long, quality int, toxic int")
    rows = resample(documents(spark, texts), labels).collect()
    # a text counts its word and the pair of nothing and the word
    ratio = 2 * (np.log(30 + 1) - np.log(10 + 1))
    weight = {texts[r.doc_id]: r.log_weight for r in rows}
    assert weight["good"] - weight["other"] == pytest.approx(ratio)
    kept = Counter(texts[r.doc_id] for r in rows if r.kept)
    assert kept.total() == round(4000 * (40 / 800 + 0.02))
    one_by_one = np.array([2000.0, 2000.0])
    for _ in range(kept.total()):
        one_by_one -= (share := one_by_one * [np.exp(ratio), 1]) / share.sum()
    assert abs(kept["good"] - (2000 - one_by_one[0])) < 20


def test_good_documents_are_kept(spark):
    texts = [prose(80) for _ in range(180)] + [" ".join(RNG.choice(["BUY!!", "NOW!!", "$$$"], 80)) for _ in range(20)]
    df = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i < 180), 0) for i in range(0, 200, 2)] + [(None, 1, 0), (1, None, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in keep_good(df, labels).collect()}
    assert set(range(180)) <= kept and len(kept & set(range(180, 200))) <= 10
    assert resample(df, labels.limit(0)).where("kept").count() == df.count()
    assert resample(df.limit(0), labels).collect() == []


def test_toxicity_without_labels_or_documents(spark):
    df = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(df, none).collect()} == {0.0}
    both = spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in score_toxicity(df, both).collect())
    assert score_toxicity(df.limit(0), both).collect() == []


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.predicted for r in rows) > 0.85
    assert hits / sum(r.toxic for r in rows) > 0.8
