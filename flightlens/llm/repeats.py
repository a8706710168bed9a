"""Finding windows of words that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.rows import saved, text_key
from flightlens.llm.words import Words, runs_of, split_words, window_hashes

#: Stands in for the anchor of a window without one; such windows are always compared.
UNSURE = 0


class Anchors(NamedTuple):
    """Names by which equal windows meet."""

    window: np.ndarray  #: the anchor of the window from each word
    name: np.ndarray  #: every name that occurs, in text order, and
    text: np.ndarray  #: the text that it occurs in


#: From word hashes and the index of each text's first word (and one past the last) to anchors.
Anchoring = Callable[[np.ndarray, np.ndarray], Anchors]


def _whole(words: Words, width: int) -> np.ndarray:
    """Whether the text goes on for ``width`` words from each word."""
    return np.arange(len(words.hash)) + width <= np.repeat(words.first[1:], np.diff(words.first))


def _anchor_lists(texts: pa.Array, width: int, anchoring: Anchoring) -> pa.Array:
    """The names of each text's anchors, twice if the text holds the name more than once."""
    out = []
    for i, j in runs_of(texts):
        words = split_words(texts[i:j])
        anchors, name, text = anchoring(words.hash, words.first)
        whole, places = _whole(words, width), np.searchsorted(text, np.arange(j - i + 1))
        for a, b, c, d in zip(words.first, words.first[1:], places, places[1:]):
            names, own = np.unique(anchors[a:b][whole[a:b]]), np.sort(name[c:d])
            again = np.append(own[1:][own[1:] == own[:-1]], np.uint64(UNSURE))
            out.append(np.concatenate([names, np.intersect1d(names, again)]).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _window_lists(texts: pa.Array, repeated: pa.Array, width: int, anchoring: Anchoring) -> pa.Array:
    """The windows whose anchors are repeated, with their places."""
    out = []
    for i, j in runs_of(texts):
        words = split_words(texts[i:j])
        anchors, whole = anchoring(words.hash, words.first).window, _whole(words, width)
        for a, b, names in zip(words.first, words.first[1:], repeated[i:j]):
            known = np.asarray(names.values.to_numpy(zero_copy_only=False), np.int64).view(np.uint64)
            at = np.flatnonzero(whole[a:b] & np.isin(anchors[a:b], known))
            hashes = window_hashes(words.hash[a:b], width)[at] if len(at) else np.zeros(0, np.uint64)
            out.append({"place": at.astype(np.int32), "window": hashes.view(np.int64)})
    return pa.array(out, pa.struct({"place": pa.list_(pa.int32()), "window": pa.list_(pa.int64())}))


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``width`` words from one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change)[:-1] > 0


def repeated_windows(docs: DataFrame, width: int, anchoring: Anchoring) -> DataFrame:
    """``key`` and ``places``: where windows of ``width`` words begin that occur anywhere else too, for each distinct
    text that has any.

    ``anchoring`` names an anchor for each window, the same for equal windows. Only windows whose anchor occurs more
    than once are compared. Copies of a text are read once and count as often as they occur.
    """
    keyed = docs.select("doc_id", text_key("text").alias("key"), "text")
    texts = keyed.select("key", "doc_id", F.arrow_udf(lambda t: _anchor_lists(t, width, anchoring), "array<long>")("text").alias("names"))
    texts = saved(texts.groupBy("key").agg(F.first("names").alias("names"), F.min("doc_id").alias("reader"), F.count("*").alias("copies")))
    named = texts.select("key", "copies", F.explode("names").alias("name"))
    twice = named.groupBy("name").agg(F.sum("copies").alias("n")).where("n > 1").select("name")
    hits = named.join(twice, "name").groupBy("key").agg(F.collect_set("name").alias("names"))
    hits = hits.join(texts.select("key", "reader", "copies"), "key")
    same = (keyed["key"] == hits["key"]) & keyed["doc_id"].eqNullSafe(hits["reader"])
    kind = "struct<place:array<int>,window:array<long>>"
    found = keyed.join(hits, same).select(keyed["key"], "copies", F.arrow_udf(lambda t, names: _window_lists(t, names, width, anchoring), kind)("text", "names").alias("w"))
    # Windows travel with a short number for their text in place of its key.
    found = saved(found.dropDuplicates(["key"]).where(F.size("w.place") > 0)).withColumn("row", F.monotonically_increasing_id())
    cells = found.select("row", "copies", F.explode(F.arrays_zip("w.place", "w.window")).alias("c"))
    again = cells.groupBy(F.col("c.window").alias("window")).agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    cells = cells.select("row", F.col("c.place").alias("place"), F.col("c.window").alias("window"))
    places = cells.join(again, "window").groupBy("row").agg(F.collect_list("place").alias("places"))
    return found.select("row", "key").join(places, "row").select("key", "places")


CUT = pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string(), "sha256": pa.string()})
CUT_DDL = "struct<n_words:bigint,n_removed:bigint,text:string,sha256:string>"


def cut_words(texts: pa.Array, places: pa.Array, width: int) -> pa.Array:
    """The words that stay and how many go."""
    out = []
    for text, starts in zip(texts.to_pylist(), places):
        words = (text or "").encode().split()
        if starts.is_valid:
            gone = covered(starts.values.to_numpy(zero_copy_only=False).astype(np.int64), width, len(words))
            kept = [w for w, g in zip(words, gone.tolist()) if not g]
        else:
            kept = words
        line = b" ".join(kept)
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": line.decode(), "sha256": hashlib.sha256(line).hexdigest()})
    return pa.array(out, CUT)
