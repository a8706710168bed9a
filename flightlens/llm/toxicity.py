"""Toxic documents by a string-kernel support vector machine that sees through altered spellings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.words import LOWER, Words, hash_spans, runs_of, split_words

#: Offsets of the 2nd to 4th character of a subsequence: up to two characters may lie between its four.
OFFSETS = [o for o in combinations(range(1, 6), 3)]
DECAY = 0.6  #: a subsequence counts less for each character it spans
TABLE_BITS = 18


@dataclass(frozen=True)
class TrainingLimits:
    """How much the classifier learns from."""

    most_documents: int = 8000  #: labelled documents used, chosen by a hash of their id
    hard_sentences: int = 4000  #: sentences of clean documents, those nearest to the toxic side, in each fit
    landmarks: int = 192
    rounds: int = 3  #: times that the sentences' telling words are chosen anew
    penalty: float = 1e-3


def _subsequences(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """For each offset pattern: the four-byte codes in all words, the word of each, and the pattern's weight.

    A blank stands before and after each word, so that its beginning and end are characters too.
    """
    size = end - start + 2
    first = np.concatenate(([0], np.cumsum(size)))
    owner = np.repeat(np.arange(len(start)), size)
    place = np.arange(first[-1]) - first[owner]
    inner = (place > 0) & (place < size[owner] - 1)
    text = np.full(first[-1] + 6, 32, np.uint32)
    text[:-6][inner] = data[(start[owner] + place - 1)[inner]]
    left = size[owner] - place
    for offsets in OFFSETS:
        at = np.flatnonzero(left > offsets[-1])
        code = text[at]
        for o in offsets:
            code = (code << np.uint32(8)) | text[at + o]
        yield code, owner[at], DECAY ** (offsets[-1] - 3)


class Scorer:
    """The trained machine as one weight per subsequence: the landmarks' kernel values, summed up in advance."""

    def __init__(self, weights: dict[int, float], bias: float = 0.0):
        self.codes = np.zeros(1 << TABLE_BITS, np.uint32)
        self.weights = np.zeros(1 << TABLE_BITS, np.float32)
        for code, weight in sorted(weights.items(), key=lambda x: (abs(x[1]), x[0])):  # of colliding codes the weightiest stays
            at = int(self._place(np.array([code], np.uint32))[0])
            self.codes[at], self.weights[at] = code, weight
        self.bias, self.slope, self.shift = bias, 1.0, 0.0

    @staticmethod
    def _place(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435769)) >> np.uint32(32 - TABLE_BITS)

    def of_words(self, words: Words) -> np.ndarray:
        """The margin of every word; equal words are worked out once."""
        _, some, every = np.unique(words.hash, return_index=True, return_inverse=True)
        total, norm = np.zeros(len(some)), np.full(len(some), 1e-9)
        for code, owner, weight in _subsequences(words.data, words.start[some], words.end[some]):
            at = self._place(code)
            hit = self.codes[at] == code
            total += np.bincount(owner[hit], self.weights[at[hit]] * weight, len(some))
            norm += np.bincount(owner, minlength=len(some)) * weight**2
        return (total / np.sqrt(norm) + self.bias)[every]

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The greatest margin in each text; -1 without words."""
        words = split_words(texts, LOWER)
        out, some = np.full(len(texts), -1.0), np.flatnonzero(np.diff(words.first))
        if len(some):
            out[some] = np.maximum.reduceat(self.of_words(words), words.first[some])
        return out

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _features(words: list[bytes]) -> list[dict[int, float]]:
    """Each word's normalised subsequence weights."""
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    starts = np.concatenate(([0], ends[:-1])).astype(int)
    out: list[dict[int, float]] = [{} for _ in words]
    norm = np.zeros(len(words))
    for codes, owner, weight in _subsequences(data, starts, ends):
        for code, o in zip(codes.tolist(), owner.tolist()):
            out[o][code] = out[o].get(code, 0.0) + weight
        norm += np.bincount(owner, minlength=len(words)) * weight**2
    return [{c: v / n for c, v in f.items()} for f, n in zip(out, np.sqrt(norm + 1e-9))]


def _kernel(rows: list[dict[int, float]], columns: list[dict[int, float]]) -> np.ndarray:
    """Kernel values between two lists of words."""
    where: dict[int, list[tuple[int, float]]] = {}
    for j, f in enumerate(columns):
        for code, v in f.items():
            where.setdefault(code, []).append((j, v))
    out = np.zeros((len(rows), len(columns)))
    for i, f in enumerate(rows):
        for code, v in f.items():
            for j, w in where.get(code, ()):
                out[i, j] += v * w
    return out


def _fit_margin(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, classes weighing alike, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = 0.5 * w + 0.5 * new
    return w[:-1], float(w[-1])


def _fit_scale(scorer: Scorer, margins: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic scale from margins to probabilities."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - toxic) + 1e-3 * w)
    scorer.slope, scorer.shift = float(w[0]), float(w[1])


class Sentences(NamedTuple):
    """Documents as sentences of word numbers, and the distinct words by number."""

    word: np.ndarray  #: the number of each word in text order
    bounds: np.ndarray  #: each sentence's first word, and one past the last
    owner: np.ndarray  #: the document that each sentence belongs to
    distinct: Words


def _packed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given spans side by side, and where each ends there."""
    size = end - start
    ends = np.cumsum(size)
    return data[np.repeat(start - ends + size, size) + np.arange(size.sum())], ends


def _read(texts: Iterable[pa.Array]) -> Sentences:
    """Split arrays of texts at lines' ends and after words that end in a full stop, or in an exclamation or question mark."""
    none = np.zeros(0, np.int64)
    hashes, begins, owners, words, docs = [], [none], [none], 0, 0
    names, data, ends = none.view(np.uint64), none.astype(np.uint8), none  # the distinct words so far, by hash
    for i, j, array in ((i, j, a) for a in texts for i, j in runs_of(a)):
        found = split_words(array[i:j], LOWER)
        if len(found.hash):
            new = np.isin(found.data[found.end - 1], np.frombuffer(b".!?", np.uint8))
            lines = np.concatenate(([0], np.cumsum(found.data == 10)))
            new = np.append(True, new[:-1] | (lines[found.start[1:]] > lines[found.end[:-1]]))
            new[found.first[:-1][np.diff(found.first) > 0]] = True
            at = np.flatnonzero(new)
            begins.append(at + words)
            owners.append(np.searchsorted(found.first, at, "right") - 1 + docs)
            starts = np.append(np.append(0, ends)[: len(ends)], found.start + len(data))
            names, some = np.unique(np.append(names, found.hash), return_index=True)
            data, ends = _packed(np.append(data, found.data), starts[some], np.append(ends, found.end + len(data))[some])
            hashes.append(found.hash)
        words, docs = words + len(found.hash), docs + j - i
    numbers = [np.searchsorted(names, h).astype(np.int32) for h in hashes]
    distinct = Words(names, np.append(0, ends)[: len(ends)], ends, np.array([0, len(names)]), data)
    return Sentences(np.concatenate([none, *numbers]).astype(np.int32), np.append(np.concatenate(begins), words), np.concatenate(owners), distinct)


def _bare(words: Words) -> Words:
    """The words without punctuation at their edges."""
    marks = np.zeros(256, bool)
    marks[list(b".,;:!?")] = True
    start, end = words.start.copy(), words.end.copy()
    while len(some := np.flatnonzero((start < end) & marks[words.data[np.minimum(start, len(words.data) - 1)]])):
        start[some] += 1
    while len(some := np.flatnonzero((start < end) & marks[words.data[end - 1]])):
        end[some] -= 1
    return Words(hash_spans(words.data, start, end), start, end, words.first, words.data)


def _telling_words(read: Sentences, toxic: np.ndarray, most: int) -> list[bytes]:
    """The words that tell toxic documents from others best, by the documents that have them."""
    bare = _bare(read.distinct)
    names, some, number = np.unique(bare.hash, return_index=True, return_inverse=True)
    owner = np.repeat(read.owner, np.diff(read.bounds))
    pairs = np.unique(number[read.word].astype(np.int64) * len(toxic) + owner)
    seen = [np.bincount(pairs[toxic[pairs % len(toxic)] == k] // len(toxic), minlength=len(names)) for k in (0, 1)]
    many = [max(1, int((toxic == k).sum())) for k in (0, 1)]
    excess = (seen[1] / many[1] - seen[0] / many[0]) / np.sqrt((seen[0] + seen[1] + 1) / len(toxic))
    long = bare.end[some] - bare.start[some] > 2
    good = np.flatnonzero(long & (seen[1] > 1) & (seen[1] * many[0] > 20 * seen[0] * many[1]))
    words = [(-excess[k], bare.data[bare.start[some[k]] : bare.end[some[k]]].tobytes()) for k in good]
    return [w for _, w in sorted(words)[:most]]


def train(texts: Iterable[pa.Array], toxic: np.ndarray, limits: TrainingLimits = TrainingLimits()) -> Scorer:
    """Learn from documents' labels which sentences, and which words in them, are toxic.

    ``texts`` are arrays of texts; ``toxic`` has a 0 or 1 for each text of all arrays together. Landmarks are the words
    that tell toxic documents from others best, and the clean words most like these. Each sentence is represented by its
    word nearest to the toxic side. Only the worst sentence of a toxic document must be toxic, while every sentence of a
    clean one is clean; so the choice of words and the fit take turns.
    """
    read = _read(texts)
    flat, bounds, owner, data = read.word, read.bounds, read.owner, read.distinct
    telling = _telling_words(read, toxic, limits.landmarks // 2) if len(flat) else []
    if not telling:
        scorer = Scorer({})
        scorer.slope, scorer.shift = 0.0, float(np.log((toxic.sum() + 0.5) / ((1 - toxic).sum() + 0.5))) if len(toxic) else -3.0
        return scorer
    listed = lambda k: data.data[data.start[flat[k]] : data.end[flat[k]]].tobytes()
    marks = _features(telling)
    scorer = Scorer(_summed(marks, np.full(len(marks), 1 / len(marks))))
    for turn in range(limits.rounds):
        score = scorer.of_words(data)[flat]
        worst = np.array([a + int(np.argmax(score[a:b])) for a, b in zip(bounds, bounds[1:])])
        order = np.lexsort((-score[worst], owner))
        leads = order[np.unique(owner[order], return_index=True)[1]]  # the worst sentence of each document
        clean = order[toxic[owner[order]] == 0]
        hard = clean[np.argsort(-score[worst[clean]], kind="stable")][: limits.hard_sentences]
        chosen = np.concatenate([leads[toxic[owner[leads]] == 1], np.union1d(leads[toxic[owner[leads]] == 0], hard)])
        words = [listed(k) for k in worst[chosen]]
        label = np.where(toxic[owner[chosen]] == 1, 1.0, -1.0)
        if turn == 0:
            near = list(dict.fromkeys(listed(k) for k in worst[hard]))[: limits.landmarks - len(marks)]
            marks += _features(near)
            values, vectors = np.linalg.eigh(_kernel(marks, marks))
            kept = values > 1e-6 * values[-1]
            half = vectors[:, kept] / np.sqrt(values[kept])
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        mapped = _kernel(_features(list(distinct)), marks) @ half
        weights, bias = _fit_margin(mapped[[distinct[w] for w in words]], label, limits.penalty)
        scorer = Scorer(_summed(marks, half @ weights), bias)
    score, margins = scorer.of_words(data)[flat], np.full(len(toxic), -1.0)
    places = np.searchsorted(owner, np.unique(owner))
    margins[np.unique(owner)] = np.maximum.reduceat(score, bounds[:-1][places])
    _fit_scale(scorer, margins, toxic)
    return scorer


def _summed(marks: list[dict[int, float]], weights: np.ndarray) -> dict[int, float]:
    out: dict[int, float] = {}
    for f, weight in zip(marks, weights.tolist()):
        for code, v in f.items():
            out[code] = out.get(code, 0.0) + weight * v
    return out


def toxicity(docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()) -> Column:
    """Column expression over ``text``: how likely a document is toxic (0 to 1), learnt from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out) for some of ``docs``, of which at most
    ``limits.most_documents`` are used. Every whole text is scored; one without words scores lowest.
    """
    some = labels.select("doc_id", F.col("toxic").cast("int").alias("is_toxic")).dropna().distinct()
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id", "is_toxic").limit(limits.most_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").toArrow()  # no more labels than the limit
    rows = rows.take(pa.compute.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending"), ("is_toxic", "ascending")]))
    scorer = train(rows["text"].chunks, rows["is_toxic"].to_numpy().astype(int), limits)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.probability(shared.value.of_texts(texts[i:j])) for i, j in runs_of(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(score, "double")("text")
