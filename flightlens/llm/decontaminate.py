"""Finding benchmark items in documents, reworded ones included, by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.rows import fresh_name
from flightlens.llm.words import PLAIN, Words, runs_of, split_words

LEAKS = "array<struct<item_id:bigint,similarity:double,common:double,first_word:int,n_words:int>>"


@dataclass(frozen=True)
class LeakRules:
    """How passages are cut and when one counts as an item."""

    step_words: int = 48  #: a passage is two steps long
    least_similarity: float = 0.45  #: cosine in the latent space that makes a passage a candidate
    least_common: float = 0.6  #: share of the item's words in the longest common subsequence
    least_answer: float = 0.5  #: the same for the item's last sentence, which holds its answer
    least_item_words: int = 6  #: shorter items are no evidence of a leak
    dimensions: int = 256  #: of the latent space; items are handled in blocks of about as many pieces, so none is blurred


def _pieces(words: int, rules: LeakRules) -> int:
    """Into how many pieces an item of so many words is cut."""
    return max(1, -(-words // (2 * rules.step_words)))


class _Block:
    """A block of benchmark items in the latent space."""

    def __init__(self, items: list[tuple[int, str]], rules: LeakRules):
        texts = pa.array([t for _, t in items])
        words = split_words(texts, PLAIN)
        self.rules, self.ids = rules, [i for i, _ in items]
        self.words = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
        last = split_words(pa.array([re.split(r"(?<=[.!?])\s+", t.strip())[-1] for _, t in items]), PLAIN)
        self.answers = np.diff(last.first).tolist()
        self.terms = np.unique(words.hash)
        # A passage holds only a part of a long item, so it is held against pieces no longer than itself.
        cuts = [np.linspace(0, len(w), _pieces(len(w), rules) + 1).astype(int).tolist() for w in self.words]
        self.pieces = [(k, a, b) for k, cut in enumerate(cuts) for a, b in zip(cut, cut[1:])]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms of the block, and their places in ``terms``."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        return known, at

    def weigh(self, frequency: np.ndarray, documents: int) -> None:
        """Set the terms' inverse document frequencies."""
        self.weight = np.log((1 + documents) / (1 + frequency)) + 0.1

    def vector(self, words: np.ndarray) -> np.ndarray:
        """TF-IDF of a passage over the block's terms; a repeated word counts once."""
        known, at = self.find(words)
        out = np.zeros(len(self.terms))
        out[at[known]] = self.weight[at[known]]
        return out

    def rotate(self, basis: np.ndarray) -> None:
        """Take the leading right singular vectors, given a basis that spans them."""
        rows = np.array([self.vector(self.words[k][a:b]) for k, a, b in self.pieces])
        _, size, turn = np.linalg.svd(rows @ basis, full_matrices=False)
        self.space = (basis @ turn[size > 1e-9 * size[0]].T).astype(np.float32)
        self.space *= self.weight[:, None].astype(np.float32)  # a passage's latent place is then a sum over its terms
        latent = (rows > 0).astype(np.float32) @ self.space
        length = np.linalg.norm(latent, axis=1)
        self.latent = latent / length[:, None]


def _common(a: np.ndarray, b: np.ndarray, tail: int) -> tuple[int, int]:
    """Length of the longest common subsequence of ``a`` and ``b``, and how much of it lies in the last ``tail`` of ``b``."""
    places: dict[int, int] = {}
    for i, w in enumerate(b.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(b)) - 1
    row = full
    for w in a.tolist():
        hit = row & places.get(w, 0)
        row = ((row + hit) | (row - hit)) & full
    taken = ~row & full
    return taken.bit_count(), (taken >> (len(b) - tail)).bit_count()


def _steps(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The step of ``size`` words that each word lies in, counted over all texts, and each text's first step."""
    counts = np.maximum(1, -(-np.diff(words.first) // size))
    first = np.concatenate(([0], np.cumsum(counts)))
    owner = np.repeat(np.arange(len(counts)), np.diff(words.first))
    return first[owner] + (np.arange(len(owner)) - words.first[owner]) // size, first


def _leaks(block: _Block, texts: pa.Array) -> Iterator[list[dict]]:
    """Each text's items. A passage is two neighbouring steps of a text, so each word is placed only once."""
    rules = block.rules
    for i, j in runs_of(texts):
        words = split_words(texts[i:j], PLAIN)
        known, at = block.find(words.hash)
        step, first = _steps(words, rules.step_words)
        cells = np.sort(step[known] * len(block.terms) + at[known])
        step, term = np.divmod(cells[np.diff(cells, prepend=-1) > 0], len(block.terms))  # each term once a step
        places = np.zeros((first[-1] + 1, block.space.shape[1]), np.float32)
        begins = np.flatnonzero(np.diff(step, prepend=-1)).tolist()
        for low, high in zip(begins, [*begins[1:], len(step)]):
            places[step[low]] = block.space[term[low:high]].sum(0)
        joined = places[:-1] + places[1:]
        joined[first[1:] - 1] = places[first[1:] - 1]  # the last step of a text has no next
        near = joined @ block.latent.T / np.maximum(np.linalg.norm(joined, axis=1), 1e-9)[:, None]
        found: dict[int, dict[int, dict]] = {}
        for s, piece in np.argwhere(near >= rules.least_similarity).tolist():
            text = int(np.searchsorted(first, s, "right")) - 1
            k, low, high = block.pieces[piece]
            item, tail = block.words[k], block.answers[k]
            # An item may go on beside the passage: by a step, and by its other pieces, which rewording may lengthen.
            before, after = low + low // 4, len(item) - high + (len(item) - high) // 4
            start = max(0, (s - 1 - int(first[text])) * rules.step_words - before)
            begin = int(words.first[text]) + start
            end = min(begin + before + 4 * rules.step_words + after, int(words.first[text + 1]))
            shared, answered = _common(words.hash[begin:end], item, tail)
            best = found.setdefault(text, {})
            if shared >= rules.least_common * len(item) and answered >= rules.least_answer * tail and (k not in best or shared / len(item) > best[k]["common"]):
                where = {"first_word": begin - int(words.first[text]), "n_words": end - begin}
                best[k] = {"item_id": block.ids[k], "similarity": float(near[s, piece]), "common": shared / len(item), **where}
        yield from ([found[t][k] for k in sorted(found[t])] if t in found else [] for t in range(j - i))


def _frequencies(docs: DataFrame, blocks: list[_Block]) -> tuple[int, list[np.ndarray]]:
    """The number of documents, and for each block in how many of them each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(len(b.terms) + 1, np.int64) for b in blocks]
        for batch in batches:
            texts = batch.column(0)
            for i, j in runs_of(texts):
                words = split_words(texts[i:j], PLAIN)
                owner = np.repeat(np.arange(j - i), np.diff(words.first))
                for block, total in zip(blocks, sums):
                    known, at = block.find(words.hash)
                    cells = np.sort(owner[known] * len(block.terms) + at[known])
                    total[:-1] += np.bincount(cells[np.diff(cells, prepend=-1) > 0] % len(block.terms), minlength=len(block.terms))
                    total[-1] += j - i
        for k, total in enumerate(sums):
            seen = np.flatnonzero(total)
            yield pa.record_batch({"block": pa.array(np.full(len(seen), k, np.int32)), "term": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})

    out = [np.zeros(len(b.terms) + 1, np.int64) for b in blocks]
    counted = docs.select("text").mapInArrow(count, "block int, term int, n long").groupBy("block", "term").agg(F.sum("n").alias("n"))
    for row in counted.toLocalIterator():
        out[row["block"]][row["term"]] = row["n"]
    return int(out[0][-1]), [o[:-1] for o in out]


def _basis(spark: SparkSession, block: _Block, seed: int = 5) -> np.ndarray:
    """An orthonormal basis of the items' TF-IDF rows by a randomised sketch, summed over the items' terms by Spark."""
    width = min(len(block.pieces), len(block.terms))
    rng = np.random.default_rng(seed)
    blur = rng.standard_normal((len(block.terms), width))
    rows = []
    for k, a, b in block.pieces:
        vector = block.vector(block.words[k][a:b])
        rows.append((vector @ blur, np.flatnonzero(vector), vector[vector > 0]))
    sketch = spark.createDataFrame([(s.tolist(), t.tolist(), v.tolist()) for s, t, v in rows], "sketch array<double>, terms array<int>, weights array<double>")
    cells = sketch.select("sketch", F.explode(F.arrays_zip("terms", "weights")).alias("cell"))
    cells = cells.select(F.col("cell.terms").alias("term"), array_to_vector(F.transform("sketch", lambda x: x * F.col("cell.weights"))).alias("part"))
    summed = cells.groupBy("term").agg(vector_to_array(Summarizer.sum(F.col("part"))).alias("total")).collect()
    total = np.zeros((len(block.terms), width))
    for row in summed:
        total[row["term"]] = row["total"]
    return np.linalg.qr(total)[0]


def leak_finder(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> Column:
    """Column expression over ``text``: the benchmark items each document holds, as ``LEAKS``.

    Items (``item_id``, ``text``) come in blocks of ``rules.dimensions`` pieces, each of which fits on every executor. Per
    block, terms are weighed by their document frequency over all of ``docs``, a randomised singular value
    decomposition gives the latent space, and overlapping passages of each document near an item are compared with
    it word by word. A null text, or a benchmark without usable items, gives an empty list.
    """
    spark, parts, blocks = docs.sparkSession, [], []
    block: list[tuple[int, str]] = []
    pieces = 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        size = split_words(pa.array([row["text"]]), PLAIN).hash.size
        if size >= rules.least_item_words:
            block.append((row["item_id"], row["text"]))
            pieces += _pieces(size, rules)
        if pieces >= rules.dimensions:
            blocks.append(_Block(block, rules))
            block, pieces = [], 0
    blocks += [_Block(block, rules)] if block else []
    if not blocks:
        return F.array().cast(LEAKS)
    total, frequencies = _frequencies(docs, blocks)
    for one, frequency in zip(blocks, frequencies):
        one.weigh(frequency, total)
        one.rotate(_basis(spark, one))
        shared = spark.sparkContext.broadcast(one)
        kind = pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "common": pa.float64(), "first_word": pa.int32(), "n_words": pa.int32()}))
        parts.append(F.arrow_udf(lambda texts, shared=shared, kind=kind: pa.array(list(_leaks(shared.value, texts)), kind), LEAKS)("text"))
    return F.concat(*parts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id`` and the fields of ``LEAKS``.

    ``first_word`` and ``n_words`` tell the passage. Repeated rows are reported each; an empty table gives no rows.
    """
    found = docs.select("doc_id", F.explode(leak_finder(docs, benchmark, rules)).alias("leak"))
    return found.select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    (leaks,) = fresh_name(docs, "leaks")
    return docs.withColumn(leaks, leak_finder(docs, benchmark, rules)).where(F.size(leaks) == 0).drop(leaks)
