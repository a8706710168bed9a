"""Removing long repeated passages, found by recompression: equal texts get equal names, whatever stands around them.

Naming replaces runs of one word, and then in rounds pairs of neighbours, by new symbols. A name is a hash of what it
stands for, so all tasks agree on it without a dictionary. Whether two neighbours join depends on them alone; thus a
passage that occurs twice is named alike in both places, but for a few symbols at its edges. Only where a high-level
symbol occurs more than once can a passage repeat, and only there are the windows themselves compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.repeats import CUT_DDL, UNSURE, Anchors, cut_words, repeated_windows
from flightlens.llm.rows import text_key
from flightlens.llm.words import join_hashes, mix

FAR = 1 << 40


class Symbols(NamedTuple):
    """Symbols in text order; ``low``-``high`` are the words that a symbol's being there depends on."""

    name: np.ndarray
    size: np.ndarray  #: words
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray  #: the text it belongs to


def _merged(s: Symbols, starts: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
    return Symbols(name, np.add.reduceat(s.size, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts), s.text[starts])


def _name_runs(s: Symbols, most: int) -> Symbols:
    """Name runs of two to ``most`` equal symbols; longer ones stay, as their ends may lie far away."""
    new = np.ones(len(s.name), bool)
    new[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    starts = np.flatnonzero(new)
    length = np.diff(np.append(starts, len(new)))
    run = np.cumsum(new) - 1
    many, place = length[run], np.arange(len(new)) - starts[run]
    low, high = s.low.copy(), s.high.copy()
    before, after = _neighbours(s)
    # A run, or a lone symbol, shows by what stands before and after it, a long run by any most + 1 of its symbols.
    short = many <= most
    first, last = starts[run], starts[run] + many - 1
    low[short], high[short] = before[first[short]], after[last[short]]
    long = many > most
    witness = first[long] + np.clip(place[long] - most // 2, 0, many[long] - most - 1)
    low[long], high[long] = np.minimum(low[long], s.low[witness]), np.maximum(high[long], s.high[witness + most])
    keep = new | long
    at = np.flatnonzero(keep)
    name = s.name[at].copy()
    named = (short & (many > 1))[at]
    name[named] = join_hashes(name[named], mix(many[at][named].astype(np.uint64)))
    return _merged(s, at, name, low, high)


def _neighbours(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """How far back the symbol before each one depends on words, and how far ahead the one after; a text's end is far."""
    inner = s.text[1:] == s.text[:-1]
    before, after = np.full(len(s.name), -FAR), np.full(len(s.name), FAR)
    before[1:][inner] = s.low[:-1][inner]
    after[:-1][inner] = s.high[1:][inner]
    return before, after


def _name_pairs(s: Symbols, turn: int, most_words: int) -> Symbols:
    """Join each symbol of one half of the alphabet with a following one of the other half."""
    left = (mix(s.name + np.uint64(turn)) >> np.uint64(63)).astype(bool)
    joins = np.zeros(len(s.name), bool)
    joins[:-1] = left[:-1] & ~left[1:] & (s.text[1:] == s.text[:-1]) & (s.size[:-1] + s.size[1:] <= most_words)
    before, after = _neighbours(s)
    low, high = np.where(left, s.low, np.minimum(s.low, before)), np.where(left, np.maximum(s.high, after), s.high)
    keep = np.ones(len(joins), bool)
    keep[1:] = ~joins[:-1]
    at = np.flatnonzero(keep)
    name = s.name[at].copy()
    pair = joins[at]
    name[pair] = join_hashes(name[pair], s.name[at[pair] + 1])
    return _merged(s, at, name, low, high)


def compress(words: np.ndarray, first: np.ndarray, rounds: int, most_words: int = 14, most_run: int = 4) -> Symbols:
    """Name the words' runs, then pairs ``rounds`` times; ``first`` tells where each text begins."""
    n = len(words)
    s = Symbols(words, np.ones(n, np.int64), np.arange(n), np.arange(1, n + 1), np.repeat(np.arange(len(first) - 1), np.diff(first)))
    if n:
        s = _name_runs(s, most_run)
        for turn in range(rounds):
            s = _name_pairs(s, turn, most_words)
    return s


def symbol_anchors(words: np.ndarray, first: np.ndarray, width: int, rounds: int) -> Anchors:
    """The anchor of the window from each word, from the symbols of a compressed text.

    It is the longest symbol, by name among equally long ones, that depends on nothing outside the window; so equal
    windows have equal anchors, and few others share them. ``UNSURE`` if there is none.
    """
    s = compress(words, first, rounds)
    s = s._replace(name=(np.uint64(63) - s.size.astype(np.uint64) << np.uint64(58)) | (s.name >> np.uint64(6)))
    best = np.full(len(words) + 1, np.iinfo(np.uint64).max)
    order = np.argsort(s.name)[::-1]  # of several symbols for a window, the last one written, and so the least, stays
    low, name = s.low[order], s.name[order]
    reach = np.minimum(low, low - (s.high[order] - width))  # how many windows, less one, contain all it depends on
    for shift in range(int(reach.max(initial=-1)) + 1):
        some = np.flatnonzero(reach >= shift)
        at = low[some] - shift
        best[at] = np.minimum(best[at], name[some])
    best = best[:-1]
    return Anchors(np.where(best == np.iinfo(np.uint64).max, np.uint64(UNSURE), best), s.name, s.text)


def remove_repeats(docs: DataFrame, width: int = 35, rounds: int = 4) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words which also occurs elsewhere, in any document.

    All occurrences go, as judged on the input. Returns one row per document: ``doc_id`` and ``cut`` with ``n_words``,
    ``n_removed``, the remaining ``text`` (words joined by single spaces) and its ``sha256``. Texts with fewer words,
    empty and null ones keep what they have.
    """
    places = repeated_windows(docs, width, lambda words, first: symbol_anchors(words, first, width, rounds))
    none = F.lit(None).cast("array<int>")
    cut = F.arrow_udf(lambda t, p: cut_words(t, p, width), CUT_DDL)
    keyed = docs.select("doc_id", text_key("text").alias("key"), "text")
    return keyed.join(places, "key", "left").select("doc_id", cut("text", F.coalesce("places", none)).alias("cut"))
