"""Long passages that documents share, from a sparse array of their suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.repeats import Anchors, covered, repeated_windows
from flightlens.llm.rows import text_key
from flightlens.llm.words import window_hashes

SPANS = "array<struct<first_word:int,n_words:int>>"


def minimisers(words: np.ndarray, first: np.ndarray, width: int, seed_words: int) -> Anchors:
    """For the window from each word, the least hash among its runs of ``seed_words`` words.

    The suffixes that begin at these runs are the ones retained. The choice depends on the window's words alone, so a
    passage of ``width`` words retains the same suffix wherever it occurs.
    """
    seeds = np.full(len(words), np.iinfo(np.uint64).max)
    found = window_hashes(words, seed_words)
    seeds[: len(found)] = found
    least, size, span = seeds.copy(), 1, width - seed_words + 1
    while size < span:
        step = min(size, span - size)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        size += step
    return Anchors(least, seeds, np.repeat(np.arange(len(first) - 1), np.diff(first)))


def _spans(places: pa.Array, width: int) -> pa.Array:
    """Join windows from the given places to passages."""

    def of(starts: np.ndarray) -> Iterator[dict]:
        edges = np.flatnonzero(np.diff(covered(starts, width, int(starts.max()) + width).astype(np.int8), prepend=0, append=0))
        return ({"first_word": int(a), "n_words": int(b - a)} for a, b in zip(edges[::2], edges[1::2]))

    kind = pa.list_(pa.struct({"first_word": pa.int32(), "n_words": pa.int32()}))
    return pa.array([list(of(p.values.to_numpy(zero_copy_only=False).astype(np.int64))) for p in places], kind)


def shared_passages(docs: DataFrame, width: int = 50, seed_words: int = 25) -> DataFrame:
    """One row per passage of ``width`` words or more that occurs more than once: ``doc_id``, ``first_word``, ``n_words``.

    Suffixes are retained at minimisers only, some 7 % of them, and brought together by their first ``seed_words``
    words. Where neighbours agree on these, the match is extended to both sides: every window around the seed is
    compared, and matching windows join to passages. Passages shared with any document, the same one included, count;
    texts shorter than ``width`` have none. Copies of a document are reported each.
    """
    places = repeated_windows(docs, width, lambda words, first: minimisers(words, first, width, seed_words))
    spans = places.select("key", F.arrow_udf(lambda p: _spans(p, width), SPANS)("places").alias("spans"))
    found = docs.select("doc_id", text_key("text").alias("key")).join(spans, "key").select("doc_id", F.explode("spans").alias("span"))
    return found.select("doc_id", "span.*")
