"""Best segmentations of texts into the pieces of a SentencePiece model, and back.

All ways to write a text as pieces form a lattice whose paths score the sum of
their pieces' scores. A forward Viterbi pass finds the best score from the
start to every place; a backward A* search that uses these scores as its
heuristic, which is exact, then meets whole paths in order of their score.

No piece reaches over the start of a word or a line, so the lattice of a text is a chain
of small ones. Each different word of a batch is solved once, for all words
together as arrays. The runner-up of a text changes only words whose best two
paths are closest, so the A* search runs on those alone.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyband.llm.staging import text_bytes
from skyband.llm.text_arrays import chunks, mix, span_hashes

_BASE = np.uint64(0x100000001B3)
#: A byte outside all pieces costs this much more than the least likely piece.
_BYTE_PENALTY = 10.0
#: Longer words (links, runs of symbols) are solved one by one.
_SHORT_BYTES = 48
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class PieceModel:
    """Pieces as UTF-8 (word starts as spaces) with their ids and scores, and the ids of the 256 byte pieces."""

    pieces: dict[bytes, tuple[int, float]]
    byte_ids: np.ndarray
    byte_score: float

    @classmethod
    def load(cls, path: str) -> PieceModel:
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i).replace("▁", " ").encode(): (i, model.get_score(i)) for i in ids}
        if any(b" " in p.lstrip(b" ") or b"\n" in p for p in pieces):
            raise ValueError("the model has pieces that reach over the start of a word or a line")
        usual = min(s for _, s in pieces.values() if s > -1e8)
        return cls(pieces, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]), usual - _BYTE_PENALTY)

    def __post_init__(self):
        known = {p[:i]: (-1, 0.0) for p in self.pieces for i in range(1, len(p))} | self.pieces
        text = list(known)
        length = np.array([len(p) for p in text])
        keys = span_hashes(np.frombuffer(b"".join(text), np.uint8), np.cumsum(length) - length, length)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([v[0] for v in known.values()])[order]
        self.scores = np.array([v[1] for v in known.values()])[order]
        self.longest = int(length.max())
        slot, at, uses = np.unique(self.keys >> np.uint64(44), return_index=True, return_counts=True)
        self.slots = np.full(1 << 20, -1)
        self.slots[slot] = np.where(uses == 1, at, -2)
        self.texts = {i: p for p, (i, _) in self.pieces.items()} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}

    def decode(self, ids) -> bytes:
        """The text that ``ids`` spell."""
        return b"".join(map(self.texts.__getitem__, ids))[1:]

    def best_paths(self, text: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a short text (fewer if there are no more), best first."""
        score, into = [0.0] + [-np.inf] * len(text), [[] for _ in range(len(text) + 1)]
        for i in range(len(text)):
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                if (found := self.pieces.get(text[i:j])) is not None:
                    into[j].append((i, *found))
            into[i + 1].append((i, int(self.byte_ids[text[i]]), self.byte_score))
            score[i + 1] = max(score[a] + s for a, _, s in into[i + 1])
        ties, out = count(), []
        queue = [(-score[-1], next(ties), len(text), 0.0, None)]
        while queue and len(out) < n:
            total, _, at, behind, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path is not None:
                    ids.append(path[0])
                    path = path[1]
                out.append((-total, ids))
            for a, piece, s in into[at]:
                heapq.heappush(queue, (-(score[a] + s + behind), next(ties), a, behind + s, (piece, path)))
        return out

    def solve(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Best path of each word: score, distance to the second best, number of pieces, and all pieces.

        Short words are solved side by side, longest first, so that those that
        reach a place are always the first ones of an array.
        """
        order = np.argsort(-length, kind="stable")
        long = int(np.searchsorted(-length[order], -_SHORT_BYTES))
        solved = [self.best_paths(data[start[w]:start[w] + length[w]].tobytes(), 2) for w in order[:long]]
        best, gap, owner, ids = self._solve_short(data, start[order[long:]], length[order[long:]])
        best = np.concatenate([[p[0][0] for p in solved], best])
        gap = np.concatenate([[p[0][0] - p[1][0] if len(p) > 1 else np.inf for p in solved], gap])
        owner = np.concatenate([np.repeat(np.arange(long), [len(p[0][1]) for p in solved]), owner + long]).astype(np.int64)
        ids = np.concatenate([*(p[0][1] for p in solved), ids]).astype(np.int32)
        back = np.argsort(order)
        owner = order[owner]
        return best[back], gap[back], np.bincount(owner, minlength=len(order)), ids[np.argsort(owner, kind="stable")]

    def _solve_short(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        n, longest = len(start), int(length.max(initial=0))
        best, second = np.full((2, longest + 1, n), -np.inf)
        size, piece = np.zeros((longest + 1, n), np.int8), np.zeros((longest + 1, n), np.int32)
        best[0] = 0

        def reach(frm: int, to: int, who, score, ids) -> None:
            one, two = best[frm][who] + score, second[frm][who] + score
            old = best[to][who]
            second[to][who] = np.maximum(np.minimum(old, one), np.maximum(second[to][who], two))
            won = one > old
            who = who[won]
            best[to][who], size[to][who], piece[to][who] = one[won], to - frm, ids[won]

        for at in range(longest):
            who = np.arange(np.searchsorted(-length, -at))
            reach(at, at + 1, who, self.byte_score, self.byte_ids[data[start[who] + at]])
            key, power, to = np.zeros(len(who), np.uint64), np.full(1, _BASE), at
            while fits := int(np.searchsorted(who, np.searchsorted(-length, -to))):
                who, key = who[:fits], key[:fits] + (data[start[who[:fits]] + to].astype(np.uint64) + np.uint64(1)) * power
                power, to = power * _BASE, to + 1
                known, i = self._find(mix(key))
                who, key = who[known], key[known]
                whole = self.ids[i] >= 0
                reach(at, to, who[whole], self.scores[i[whole]], self.ids[i[whole]])

        words, steps, at = np.arange(n), [], length.copy()
        while len(words):
            steps.append((words, piece[at, words]))
            at = at - size[at, words]
            words, at = words[at > 0], at[at > 0]
        owner, ids = (np.concatenate(x) for x in zip(*reversed(steps))) if steps else (words, words)
        ends = best[length, np.arange(n)]
        return ends, ends - second[length, np.arange(n)], owner, ids

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` begin or are a piece, and their places in the table."""
        i = self.slots[keys >> np.uint64(44)]
        shared = np.flatnonzero(i == -2)
        i[shared] = np.minimum(np.searchsorted(self.keys, keys[shared]), len(self.keys) - 1)
        known = (i >= 0) & (self.keys[i] == keys)
        return known, i[known]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts with a space put before each, cut where no piece can reach over: starts, lengths, each text's first."""
    data = np.insert(data, offsets[:-1], 32)
    offsets = offsets + np.arange(len(offsets))
    space, line = data == 32, data == 10
    cut = np.append(True, (space[1:] & ~space[:-1]) | line[1:] | line[:-1])
    cut[offsets[:-1]] = True
    start = np.flatnonzero(cut)
    return data, start, np.diff(np.append(start, len(data))), np.searchsorted(start, offsets)


def _runners_up(gaps: np.ndarray, words: np.ndarray, paths, n: int) -> list[tuple[float, dict[int, list[int]]]]:
    """The best ``n - 1`` changes to a text's best path: what they cost, and the pieces of the words they change."""
    close = np.argpartition(gaps, n - 2)[:n - 1] if len(gaps) > n - 1 else np.arange(len(gaps))
    found = [(0.0, {})]
    for w in close[np.argsort(gaps[close], kind="stable")]:
        best, *others = paths(int(words[w]), n)
        found += [(cost + best[0] - score, change | {int(w): ids}) for cost, change in found for score, ids in others]
        found = heapq.nsmallest(n, found, key=lambda x: x[0])
    return found[1:]


def encode(docs: DataFrame, model_path: str | None = None, n_best: int = 2) -> DataFrame:
    """The ``n_best`` best segmentations of every text of ``docs``, one row each.

    Returns ``doc_id``, ``rank`` (from 1), ``score`` and ``pieces`` (ids). Every
    segmentation decodes to exactly the text. Characters outside the model are
    written as bytes. An empty or null text has the one segmentation of no
    pieces. Equal scores are ranked in a fixed order. ``model_path`` is read on
    the driver and defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    Other columns are ignored.
    """
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column(1)):
                yield _segment_chunk(model, batch.column(0).slice(i, j - i), data, offsets, n_best)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes()).mapInArrow(
        segment, f"doc_id {kind}, rank int, score double, pieces array<int>")


def _segment_chunk(model: PieceModel, ids: pa.Array, data: np.ndarray, offsets: np.ndarray, n_best: int) -> pa.RecordBatch:
    empty = np.diff(offsets) == 0
    data, start, length, first = _words(data, offsets)
    _, place, which = np.unique(span_hashes(data, start, length), return_index=True, return_inverse=True)
    best, gap, size, pieces = model.solve(data, start[place], length[place])
    begin = np.cumsum(size) - size

    total = np.concatenate([[0], np.cumsum(size[which])])
    flat = pieces[np.arange(total[-1]) - np.repeat(total[:-1] - begin[which], size[which])].astype(np.int32)
    upto = np.concatenate([[0.0], np.cumsum(best[which])])

    @lru_cache(maxsize=None)
    def paths(word: int, n: int):
        at = start[place[word]]
        return model.best_paths(data[at:at + length[place[word]]].tobytes(), n)

    rows, ranks, scores, parts = [], [], [], []
    for d in range(len(ids)):
        a, b = first[d], first[d + 1]
        own = flat[total[a]:total[b]]
        score = upto[b] - upto[a]
        found = [(0.0, {})] + (_runners_up(gap[which[a:b]], which[a:b], paths, n_best) if n_best > 1 and not empty[d] else [])
        for rank, (cost, change) in enumerate(found, 1):
            rows.append(d)
            ranks.append(rank)
            scores.append(0.0 if empty[d] else score - cost)
            at = total[a]
            for w in sorted(change):
                parts += [flat[at:total[a + w]], np.array(change[w], np.int32)]
                at = total[a + w + 1]
            parts.append(flat[at:total[b]] if not empty[d] else own[:0])
            parts.append(None)
    ends = np.cumsum([0 if p is None else len(p) for p in parts])[[i for i, p in enumerate(parts) if p is None]]
    values = np.concatenate([p for p in parts if p is not None])
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(ranks, pa.int32()), pa.array(scores), lists],
                                      ["doc_id", "rank", "score", "pieces"])


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its ``pieces`` spell; null pieces give a null text."""
    model = PieceModel.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    spelt = pa.array([model.texts.get(i) for i in range(max(model.texts) + 1)], pa.binary())
    shared = encoded.sparkSession.sparkContext.broadcast(spelt)

    @F.arrow_udf("string")
    def text(pieces: pa.Array) -> pa.Array:
        parts = shared.value.take(pieces.values)
        _, upto, data = parts.buffers()
        upto = np.frombuffer(upto, np.int32)[np.asarray(pieces.offsets)] if len(parts) else np.zeros(len(pieces) + 1, np.int32)
        data = np.frombuffer(data, np.uint8)[upto[0]:upto[-1]] if len(parts) else np.zeros(0, np.uint8)
        upto = upto - upto[0]
        filled = upto[1:] > upto[:-1]
        data = np.delete(data, upto[:-1][filled])  # the space before the first word
        upto = upto - np.append(0, np.cumsum(filled))
        texts = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(upto.astype(np.int32)), pa.py_buffer(data)])
        return pc.if_else(pieces.is_null(), None, texts.cast(pa.string()))

    return encoded.withColumn("text", text("pieces"))
