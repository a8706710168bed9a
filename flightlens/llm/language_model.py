"""Scoring documents with a small gated recurrent network over word classes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import saved, text_key
from flightlens.llm.words import LOWER, Words, runs_of, split_words

#: The token after each text's last word.
END = 0


@dataclass(frozen=True)
class ModelSize:
    """Size and training of the network."""

    frequent: int = 4096  #: words with an output of their own; the end is one of them
    groups: int = 64  #: classes of frequent words, and as many of the others
    state: int = 24
    unroll: int = 16  #: steps through which errors are sent back
    streams: int = 256  #: texts read side by side
    part_words: int = 600_000  #: words for each of the networks that train side by side in a round and are then averaged
    rounds: int = 3  #: each takes its own share of the training documents
    rate: float = 0.01


def _class_of(words: Words, groups: int) -> np.ndarray:
    """A class by spelling for words that have no output of their own: last two bytes and length."""
    last = words.data[words.end - 1].astype(np.int64)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.int64)
    return (last * 31 + before * 7 + np.minimum(words.end - words.start, 12) // 4) % groups


class Vocabulary:
    """The frequent words, dealt to classes by rank so that these weigh about alike, and the figures of the others."""

    def __init__(self, names: np.ndarray, counts: np.ndarray, rest: np.ndarray, total: int, distinct: int, size: ModelSize):
        share = np.cumsum(counts) / max(1, counts.sum())
        group = np.minimum((np.sqrt(share) * size.groups).astype(int), size.groups - 1)
        by_name = np.argsort(names)
        self.names, self.counts, self.group = names[by_name], counts[by_name], group[by_name]
        self.member = (np.arange(len(names)) - np.searchsorted(group, group))[by_name]
        self.members = np.bincount(group, minlength=size.groups)
        self.rest, self.total, self.distinct, self.groups = rest, total, distinct, size.groups

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's class, its place in it (-1 for words without an output of their own) and its count (or 0)."""
        at = np.minimum(np.searchsorted(self.names, words.hash), len(self.names) - 1)
        known = self.names[at] == words.hash
        group = np.where(known, self.group[at], self.groups + _class_of(words, self.groups))
        return group, np.where(known, self.member[at], -1), np.where(known, self.counts[at], 0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _raised(scores: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of a linear layer's scores and their sums.

    States lie between -1 and 1, so the weights bound the scores; only where these could leave the range of single
    precision is each row's maximum taken off first.
    """
    if (np.abs(weights).sum(0) + np.abs(bias)).max() > 60:
        scores -= scores.max(1, keepdims=True)
    raised = np.exp(scores)
    return raised, raised @ np.ones(raised.shape[1], np.float32)


class Network:
    """Gated recurrent unit; the output first names the next word's class, then the word within the class."""

    def __init__(self, vocabulary: Vocabulary, size: ModelSize):
        rng, h, g = np.random.default_rng(3), size.state, size.groups
        draw = lambda *s: (rng.standard_normal(s) / np.sqrt(h)).astype(np.float32)
        self.vocabulary, self.size = vocabulary, size
        self.offset = np.concatenate(([0], np.cumsum(vocabulary.members)))
        inputs = int(self.offset[-1]) + g + 1  # frequent words, classes of the others, a text's beginning
        first = np.zeros(2 * g, np.float32)
        np.add.at(first, vocabulary.group, vocabulary.counts)
        first[g:] = vocabulary.rest
        self.weights = {
            "embed": 0.3 * draw(inputs, 3 * h),
            "gates": draw(h, 2 * h),
            "turn": draw(h, h),
            "classes": 0.1 * draw(h, 2 * g),
            "class_bias": np.log((first + 0.5) / (first + 0.5).sum()),
            "words": 0.1 * draw(int(self.offset[-1]), h),
            "word_bias": np.zeros(int(self.offset[-1]), np.float32),
        }
        place = self.offset[vocabulary.group] + vocabulary.member
        self.weights["word_bias"][place] = np.log(vocabulary.counts + 0.1)

    def step(self, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        w, h = self.weights, self.size.state
        given = w["embed"][token]
        gates = _sigmoid(given[:, : 2 * h] + state @ w["gates"])
        kept, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(given[:, 2 * h :] + (reset * state) @ w["turn"])
        return kept * state + (1 - kept) * new, (token, state, kept, reset, new)

    def inputs(self, group: np.ndarray, member: np.ndarray) -> np.ndarray:
        return np.where(member >= 0, self.offset[np.minimum(group, self.size.groups)] + member, self.offset[-1] + group - self.size.groups)

    def output(self, states: np.ndarray, group: np.ndarray, member: np.ndarray, learn: dict | None = None) -> np.ndarray:
        """Natural log-probability of each next word's class and, for frequent words, of the word in it.

        With ``learn``, adds the gradients there and returns those of the states instead.
        """
        w = self.weights
        scores = states @ w["classes"] + w["class_bias"]
        raised, total = _raised(scores, w["classes"], w["class_bias"])
        rows = np.arange(len(group))
        out = scores[rows, group] - np.log(total)
        if learn is not None:
            error = raised / total[:, None]
            error[rows, group] -= 1
            learn["classes"] += states.T @ error
            learn["class_bias"] += error.sum(0)
            back = error @ w["classes"].T
        order = np.argsort(np.where(member >= 0, group, self.size.groups), kind="stable")
        bounds = np.searchsorted(group[order[: int((member >= 0).sum())]], np.arange(self.size.groups + 1))
        for g in np.flatnonzero(np.diff(bounds)):
            some, own = order[bounds[g] : bounds[g + 1]], slice(self.offset[g], self.offset[g + 1])
            scores = states[some] @ w["words"][own].T + w["word_bias"][own]
            raised, total = _raised(scores, w["words"][own].T, w["word_bias"][own])
            out[some] += scores[np.arange(len(some)), member[some]] - np.log(total)
            if learn is not None:
                error = raised / total[:, None]
                error[np.arange(len(some)), member[some]] -= 1
                learn["words"][own] += error.T @ states[some]
                learn["word_bias"][own] += error.sum(0)
                back[some] += error @ w["words"][own]
        return out if learn is None else back

    def back(self, steps: list[tuple], errors: np.ndarray, learn: dict) -> None:
        """Send the states' errors back through the steps."""
        w, later, given = self.weights, 0, []
        for (token, state, kept, reset, new), error in zip(reversed(steps), errors[::-1]):
            error = error + later
            turned = error * (1 - kept) * (1 - new**2)
            held = turned @ w["turn"].T
            gates = np.concatenate([error * (state - new) * kept * (1 - kept), held * state * reset * (1 - reset)], 1)
            learn["turn"] += (reset * state).T @ turned
            learn["gates"] += state.T @ gates
            given.append(np.concatenate([gates, turned], 1))
            later = error * kept + held * reset + gates @ w["gates"].T
        tokens = np.concatenate([step[0] for step in reversed(steps)])
        order = np.argsort(tokens, kind="stable")
        first = np.flatnonzero(np.diff(tokens[order], prepend=-1))
        learn["embed"][tokens[order[first]]] += np.add.reduceat(np.concatenate(given)[order], first)


def _lanes(first: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts end to end in lanes of about equal length: each text's lane and its beginning there.

    The longest texts come first, each in the shortest lane so far; lanes are numbered from the longest down."""
    import heapq

    size = np.diff(first)
    lane, begin = np.zeros(len(size), int), np.zeros(len(size), int)
    heap = [(0, k) for k in range(lanes)]
    for i in np.argsort(-size, kind="stable").tolist():
        used, k = heapq.heappop(heap)
        lane[i], begin[i] = k, used
        heapq.heappush(heap, (used + int(size[i]), k))
    rank = np.empty(lanes, int)
    rank[[k for _, k in sorted(heap, reverse=True)]] = np.arange(lanes)
    return rank[lane], begin


def _laid_out(network: Network, words: Words) -> tuple[np.ndarray, ...]:
    """Words and ends as a table of steps by lanes: input, class, place, text (-1: nothing); and all words' counts."""
    group, member, count = network.vocabulary.encode(words)
    texts = len(words.first) - 1
    size = np.diff(words.first) + 1  # with the end
    first = np.concatenate(([0], np.cumsum(size)))
    owner = np.repeat(np.arange(texts), size)
    ends = first[1:] - 1
    word = np.ones(first[-1], bool)
    word[ends] = False
    end = np.searchsorted(network.vocabulary.names, np.uint64(END))
    groups, members = np.full(first[-1], network.vocabulary.group[end]), np.full(first[-1], network.vocabulary.member[end])
    groups[word], members[word] = group, member
    given = np.roll(network.inputs(groups, members), 1)
    given[first[:-1]] = len(network.weights["embed"]) - 1
    lanes = max(1, min(network.size.streams, texts))
    lane, begin = _lanes(first, lanes)
    at = begin[owner] + np.arange(first[-1]) - first[owner], lane[owner]
    shape = int(at[0].max(initial=-1)) + 1, lanes
    tables = []
    for values, empty in ((given, 0), (groups, 0), (members, -1), (owner, -1)):
        table = np.full(shape, empty, np.int32)
        table[at] = values
        tables.append(table)
    return *tables, count


def _windows(owner: np.ndarray, steps: int) -> Iterator[tuple[slice, slice]]:
    """Windows of ``steps`` steps over the lanes that have not ended before."""
    for low in range(0, len(owner), steps):
        yield slice(low, low + steps), slice(0, int((owner[low] >= 0).sum()))


def log_probability(network: Network, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log10 probability of classes and frequent words, its end included; and all words' counts.

    Texts are read whole; the state goes on from window to window and starts anew with each text.
    """
    given, group, member, owner, count = _laid_out(network, words)
    total = np.zeros(len(words.first) - 1)
    state, start = np.zeros((given.shape[1], network.size.state), np.float32), len(network.weights["embed"]) - 1
    for part in _windows(owner, 4 * network.size.unroll):
        state, states = state[part[1]], []
        for token in given[part]:
            state, _ = network.step(token, state * (token != start)[:, None])
            states.append(state)
        real = owner[part] >= 0
        scores = network.output(np.array(states)[real], group[part][real], member[part][real])
        total += np.bincount(owner[part][real], scores, len(total))
    return total / np.log(10), count


def train(network: Network, words: Words, least: int = 2048) -> None:
    """One pass over the texts by truncated backpropagation through time, with Adam's step sizes.

    The weights change whenever errors of ``least`` words have come together, however few texts are side by side.
    """
    given, group, member, owner, _ = _laid_out(network, words)
    start, weights = len(network.weights["embed"]) - 1, network.weights
    mean, spread, learn = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(3))
    state, tokens, turn = np.zeros((given.shape[1], network.size.state), np.float32), 0, 0
    for part in _windows(owner, network.size.unroll):
        state, steps, states = state[part[1]], [], []
        for token in given[part]:
            state, step = network.step(token, state * (token != start)[:, None])
            steps.append(step)
            states.append(state)
        real = owner[part] >= 0
        errors = np.zeros((len(steps), *state.shape), np.float32)
        errors[real] = network.output(np.array(states)[real], group[part][real], member[part][real], learn)
        network.back(steps, errors, learn)
        tokens += int(real.sum())
        if tokens < least and part[0].stop < len(owner):
            continue
        turn += 1
        rate = network.size.rate * min(1.0, tokens / least)  # few words say little about the way
        for name, weight in weights.items():
            slope = learn[name] / max(1, tokens)
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            spread[name] = 0.99 * spread[name] + 0.01 * slope**2
            weight -= rate * (mean[name] / (1 - 0.9**turn)) / (np.sqrt(spread[name] / (1 - 0.99**turn)) + 1e-6)
            learn[name][:] = 0
        tokens = 0


def _word_counts(texts: DataFrame, groups: int) -> DataFrame:
    """``word`` (its hash), ``n`` and ``kind`` (its class by spelling) for every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in runs_of(batch.column(0), 16 << 20):
                words = split_words(batch.column(0)[i:j], LOWER)
                order = np.argsort(words.hash)
                names = words.hash[order]
                first = np.flatnonzero(np.append(True, names[1:] != names[:-1])[: len(names)])
                kind = _class_of(words, groups)[order[first]]
                n = np.diff(np.append(first, len(names)))
                yield pa.record_batch({"word": pa.array(names[first].view(np.int64)), "kind": pa.array(kind, pa.int32()), "n": pa.array(n, pa.int64())})

    return texts.select("text").mapInArrow(count, "word long, kind int, n long").groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


def _added(one: tuple | None, other: tuple | None) -> tuple | None:
    """Sums of two parts' weights and words; None stands for no part."""
    return one or other if one is None or other is None else (one[0] + other[0], one[1] + other[1])


def _fit(texts: DataFrame, network: Network) -> Network:
    """Train copies of the network on their own documents and average them, ``rounds`` times over.

    Every text is in one round, by its ``turn``. The number of copies grows with the words of the corpus.
    """
    size = network.size
    parts = max(1, -(-network.vocabulary.total // (size.part_words * size.rounds)))
    for turn in range(size.rounds):
        shared = texts.sparkSession.sparkContext.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value, 0
            own.weights = {k: v.copy() for k, v in own.weights.items()}
            for batch in batches:
                for i, j in runs_of(batch.column(0)):
                    words = split_words(batch.column(0)[i:j], LOWER)
                    train(own, words)
                    seen += len(words.hash)
            if seen:
                flat = np.concatenate([v.ravel() for v in own.weights.values()]).astype(np.float32)
                yield pa.record_batch({"weights": pa.array([flat.tobytes()], pa.binary()), "seen": pa.array([seen], pa.int64())})

        trained = texts.where(F.col("turn") == turn).select("text").repartition(parts).mapInArrow(learn, "weights binary, seen long")
        weighed = trained.rdd.map(lambda r: (np.frombuffer(r["weights"], np.float32).astype(float) * r["seen"], r["seen"]))
        summed = weighed.treeAggregate(None, _added, _added)
        if summed:
            flat = (summed[0] / summed[1]).astype(np.float32)
            ends = np.cumsum([v.size for v in network.weights.values()])[:-1]
            network.weights = {k: p.reshape(v.shape).copy() for (k, v), p in zip(network.weights.items(), np.split(flat, ends))}
    return network


def score_documents(docs: DataFrame, held_out: Column, size: ModelSize = ModelSize()) -> DataFrame:
    """Log10 probability of every whole text under a network that learns from the documents not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (each word by its smoothed frequency alone) and ``score``.

    The ``frequent`` most frequent words have outputs of their own. Any other word's probability is that of its class
    in its place, times its share of the class by smoothed count, so all words of the corpus are counted and looked
    up. A null text is an empty one, whose end is scored. Without training documents all words are unknown.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = saved(_word_counts(docs.where(~F.col("held_out")), size.groups))
    ends = docs.where(~F.col("held_out")).count()
    top = counts.orderBy(F.desc("n"), "word").limit(size.frequent - 1).collect()
    names = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    n = np.array([r["n"] for r in top], np.int64)
    at = int(np.searchsorted(-n, -ends))
    names, n = np.insert(names, at, np.uint64(END)), np.insert(n, at, ends)
    figures = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    mass, kinds = np.full(size.groups, 0.1), 0.1 * np.ones(size.groups)
    for r in figures:
        mass[r["kind"]] += r["n"] + 0.1 * r["v"]
    total, distinct = int(sum(r["n"] for r in figures)) + ends, sum(r["v"] for r in figures) + (ends > 0)
    for r in top:
        mass[r["kind"]] -= r["n"] + 0.1
    mass = np.maximum(mass, kinds)
    learnt = docs.where(~F.col("held_out")).withColumn("turn", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size.rounds)))
    network = _fit(learnt, Network(Vocabulary(names, n, mass, total, distinct, size), size))
    shared = docs.sparkSession.sparkContext.broadcast(network)
    base = np.log10(total + 0.1 * (distinct + 1))

    def read(texts: pa.Array) -> pa.Array:
        """What the network and the frequent words say, and the other words with their numbers."""
        out, v = [], shared.value.vocabulary
        for i, j in runs_of(texts):
            words = split_words(texts[i:j], LOWER)
            score, count = log_probability(shared.value, words)
            rare = count == 0
            owner = np.repeat(np.arange(j - i), np.diff(words.first))
            lost = np.bincount(owner[rare], np.log10(v.rest[_class_of(words, v.groups)[rare]]), j - i)
            plain = np.bincount(owner[~rare], np.log10(count[~rare] + 0.1), j - i) + np.log10(ends + 0.1)
            known = np.bincount(owner[~rare], minlength=j - i) + (ends > 0)
            bounds = np.searchsorted(owner[rare], np.arange(j - i + 1))
            others = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.hash[rare].view(np.int64)))
            size_ = np.diff(words.first) + 1
            fields = [pa.array(size_), pa.array(known), pa.array(score - lost), pa.array(plain - size_ * base), others]
            out.append(pa.StructArray.from_arrays(fields, ["n_tokens", "known", "score", "base", "others"]))
        return pa.concat_arrays(out) if out else pa.array([], kind)

    kind = pa.struct({"n_tokens": pa.int64(), "known": pa.int64(), "score": pa.float64(), "base": pa.float64(), "others": pa.list_(pa.int64())})
    ddl = "struct<n_tokens:bigint,known:bigint,score:double,base:double,others:array<bigint>>"
    read_docs = saved(docs.select("doc_id", "held_out", text_key("text").alias("key"), F.arrow_udf(read, ddl)("text").alias("r")))
    some = read_docs.groupBy("key").agg(F.first("r.others").alias("others")).select("key", F.explode("others").alias("word"))
    looked = some.join(counts.select("word", "n"), "word", "left").groupBy("key").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("counted"), F.count("n").alias("seen")
    )
    joined, rest = read_docs.join(looked, "key", "left"), F.coalesce("counted", F.lit(0.0))
    return joined.select(
        "doc_id", "held_out", "r.n_tokens", (F.col("r.known") + F.coalesce("seen", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("r.base") + rest).alias("base_score"), (F.col("r.score") + rest).alias("score"),
    )
