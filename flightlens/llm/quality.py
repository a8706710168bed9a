"""Cleaning documents line by line with built-in functions only, and rejecting those that lose too much."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm import WORD
from flightlens.llm.rows import fresh_name

#: Phrases of pages around a text rather than of the text itself.
BOILERPLATE = (
    "all rights reserved|cookie policy|uses? cookies|accept cookies|privacy policy|terms of (use|service)|lorem ipsum|"
    "enable javascript|javascript is disabled|subscribe to our newsletter|sign up for our newsletter|share this (page|article)|"
    "back to top|skip to (main )?content|click here to"
)
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules."""

    most_symbols: float = 0.05  #: share of a line's characters that are symbols (``SYMBOLS``)
    most_separators: float = 0.03  #: share that are menu separators (``|`` and the like)
    shouting_chars: int = 12  #: a line without small letters fails from this length on
    most_lost: float = 0.5  #: share of a document's characters that its failed lines may hold
    window: int = 8  #: words of a window when repeated passages are counted
    least_words: int = 20
    most_repeated: int = 30  #: percent of words in repeated windows


def _count(text: Column, characters: str) -> Column:
    """How many of these characters a text holds; most texts hold none and are only searched once."""
    found = F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]", ""))
    return F.when(text.rlike(f"[{characters}]"), found).otherwise(0)


def _line_passes(line: Column, rules: LineRules) -> Column:
    """Whether a line with at least one word reads like part of a text."""
    ended = F.right(F.rtrim(line), F.lit(4)).rlike(r"[.!?:;…。！？][\"'”’»)\]]*[\x20\x09-\x0D]*$")
    shouted = ~line.rlike(r"[a-z\p{Ll}]") & line.rlike(r"\p{Lu}") & (F.length(line) >= rules.shouting_chars)
    return (
        ended
        & (_count(line, "|›»·•") <= rules.most_separators * F.length(line))
        & (_count(line, SYMBOLS) <= rules.most_symbols * F.length(line))
        & ~shouted
        & ~F.lower(line).rlike(rf"(?:^|[^a-z])(?:{BOILERPLATE})")
    )


def _repeated_words(df: DataFrame, words: str, name: str, width: int) -> DataFrame:
    """Add how many words of an array lie in a run of ``width`` words (a power of two) that the array holds twice or more.

    Equal runs get adjacent by sorting their hashes, and each repeated run adds the words up to the next one.
    """
    hashes, runs, order, places = fresh_name(df, "word_hashes", "runs", "run_order", "run_places")
    df = df.withColumn(runs, F.transform(words, lambda w: F.xxhash64(w)))
    for size in (2**k for k in range(width.bit_length() - 1)):  # each step joins two neighbouring runs
        df = df.withColumn(hashes, F.col(runs))
        df = df.withColumn(runs, F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + size))))
    df = df.withColumn(runs, F.slice(runs, 1, F.greatest(F.lit(0), F.size(words) - width + 1)))
    numbered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    df = df.withColumn(order, F.when(F.size(F.array_distinct(runs)) < F.size(runs), numbered).otherwise(none))
    same = lambda e, i: F.coalesce(F.get(F.col(order), i)["h"] == e["h"], F.lit(False))
    twice = F.filter(order, lambda e, i: same(e, i + 1) | same(e, i - 1))
    df = df.withColumn(places, F.sort_array(F.transform(twice, lambda e: e["i"])))
    added = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(F.col(places), i + 1) - p, F.lit(width))))
    return df.withColumn(name, F.aggregate(added, F.lit(0).cast("long"), lambda a, b: a + b)).drop(hashes, runs, order, places)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Every document with a struct ``quality`` of its figures, the text of its passing lines and the verdict.

    Lines without a word are dropped without counting as a loss; so is a line that equals an earlier one, which does
    count. A null or empty text has no words and is not kept. A column named ``quality`` is replaced.
    """
    docs = docs.drop("quality") if "quality" in docs.columns else docs
    own = docs.columns
    words, lines, good, repeated = fresh_name(docs, "words", "lines", "good_lines", "n_repeat_words")
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.withColumn(words, F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    df = _repeated_words(df, words, repeated, rules.window)
    df = df.withColumn(lines, F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)))
    df = df.withColumn(good, F.filter(F.array_distinct(lines), lambda x: _line_passes(x, rules)))
    total, left = F.length(F.array_join(lines, "")), F.length(F.array_join(good, ""))
    n_words = F.size(words).cast("long")
    failed = (n_words < rules.least_words) | (100 * F.col(repeated) > rules.most_repeated * n_words)
    quality = F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.col(repeated).alias("n_repeat_words"),
        (F.size(lines) - F.size(good)).cast("long").alias("n_dropped_lines"),
        failed.alias("base_failed"),
        (~failed & (left >= (1 - rules.most_lost) * total)).alias("kept"),
        F.array_join(good, "\n").alias("text"),
    )
    # As a generated row, the struct is computed once; filters on it are not pushed into copies of its expressions.
    return df.select(*[F.col(f"`{c}`") for c in own], F.explode(F.array(quality)).alias("quality"))


def keep_good(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, reduced to their passing lines; ``n_chars`` follows the text where it exists."""
    new = {"text": F.col("quality.text"), "n_chars": F.length("quality.text").cast("long")}
    cleaned = clean_lines(docs, rules).where("quality.kept")
    return cleaned.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])
