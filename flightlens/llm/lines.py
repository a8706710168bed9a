"""Removing lines that repeat across a corpus with small changes, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.rows import saved

#: Neighbouring words of a line by which it meets others.
MEETINGS = 12


def normal_line(line: Column) -> Column:
    """Small letters, digits as 0, and single spaces for all that is neither letter nor digit."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), r"[^\p{L}\p{M}0]+", " "))


def _meetings(line: Column) -> Column:
    """Numbers for the longest pairs of neighbouring words of a line, ``MEETINGS`` at most, and for pairs with a word between.

    Long pairs are rare, so few other lines have them; and as all lines choose by the same order, lines that differ in
    some words still choose pairs in common. In a line of few words small changes can touch every second one, which leaves
    no neighbours as they were; so lines of up to ``MEETINGS`` words also meet on words with one other between them.
    """
    words = F.split(line, " ")
    pairs = lambda gap: F.zip_with(F.slice(words, F.lit(1), F.size(words) - gap), F.slice(words, F.lit(1 + gap), F.size(words) - gap), number)
    brevity = lambda a, b: F.lit(63) - F.least(F.length(a) + F.length(b), F.lit(63))
    number = lambda a, b: F.shiftleft(brevity(a, b).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(a, b), 8))
    longest = F.slice(F.sort_array(F.array_distinct(pairs(1))), 1, MEETINGS)
    return F.when(F.size(words).between(3, MEETINGS), F.array_union(longest, pairs(2))).otherwise(longest)


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``-``b`` whose lines differ in few letters. Only lines in a pair are read again."""
    pairs = saved(pairs.distinct())
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select(F.col("b").alias("key"))).distinct()
    texts = saved(lines.join(wanted, "key", "left_semi").select("key", "line"))
    one, two = texts.select(F.col("key").alias("a"), F.col("line").alias("x")), texts.select(F.col("key").alias("b"), F.col("line").alias("y"))
    both = pairs.join(one, "a").join(two, "b")
    limit = F.floor(F.lit(round(1 - similarity, 9)) * F.greatest(F.length("x"), F.length("y"))).cast("int")
    return saved(both.where(F.levenshtein("x", "y") <= limit).select("a", "b"))


def line_groups(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``node`` and ``component`` for lines (``key``, ``line``) linked to others that are alike in letters.

    Lines meet on their longest pairs of neighbouring words. At first every line is compared with one line of each
    meeting only. Meetings whose lines are all in one group by then are done; in the others, lines of different groups
    are compared in pairs. So the versions of a common line are not all held against each other, yet no link between
    groups is missed.
    """
    met = saved(lines.select("key", F.length("line").alias("size"), F.explode(_meetings(F.col("line"))).alias("meeting")))
    near = F.least("size", "other") >= F.lit(similarity) * F.greatest("size", "other") - 1e-6

    least = met.groupBy("meeting").agg(F.min(F.struct("key", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")
    least = saved(least.select("meeting", F.col("first.key").alias("a"), F.col("first.size").alias("other")))
    met = saved(met.join(least, "meeting"))
    stars = _alike(met.where((F.col("key") != F.col("a")) & near).select("a", F.col("key").alias("b")), lines, similarity)
    groups = connected_components(stars)

    met = met.select("key", "size", "meeting").join(groups.withColumnRenamed("node", "key"), "key", "left")
    met = saved(met.withColumn("component", F.coalesce("component", "key")))
    open_ = met.groupBy("meeting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    met = saved(met.join(open_.select("meeting"), "meeting"))
    other = met.select(F.col("key").alias("b"), F.col("size").alias("other"), F.col("component").alias("apart"), "meeting")
    rest = met.join(other, "meeting").where((F.col("key") < F.col("b")) & (F.col("component") != F.col("apart")) & near)
    return connected_components(stars.union(_alike(rest.select(F.col("key").alias("a"), "b"), lines, similarity)))


def drop_repeated_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Keep one occurrence of each line in the corpus, lines with small changes included.

    Lines are compared without case, digits' values and punctuation; those of fewer than ``least_words`` words must then
    be equal, as one changed letter can make another word of them. Lines without a letter always stay. Lines alike are
    linked, and of all that links reach the first one stays, by document id (null last) and place. Returns ``doc_id``, ``n_lines`` and ``dropped`` (the numbers of the lines to drop, from 0) per document; a
    null or empty text has one empty line. ``without_lines`` applies it.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    placed = split.select("doc_id", "version", F.posexplode("lines").alias("place", "line")).withColumn("line", normal_line(F.col("line")))
    placed = placed.where(F.col("line").rlike(r"\p{L}"))
    at = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "version", "place")
    narrow = saved(placed.select(F.xxhash64("line").alias("key"), at.alias("at")))
    long = placed.where(F.size(F.split("line", " ")) >= least_words)
    lines = long.select(F.xxhash64("line").alias("key"), "line").groupBy("key").agg(F.first("line").alias("line"))
    groups = line_groups(lines, similarity).select(F.col("node").alias("key"), "component")
    first = narrow.groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("n")).join(groups, "key", "left")
    first = saved(first.withColumn("component", F.coalesce("component", "key")))
    kept = first.groupBy(F.struct("component").alias("k")).agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    kept = first.join(kept.select(F.col("k.component").alias("component"), "kept"), "component").select("key", "kept")
    gone = narrow.join(kept, "key").where(F.col("at") != F.col("kept")).groupBy("at.doc_id", "at.version").agg(F.sort_array(F.collect_set("at.place")).alias("dropped"))
    gone = gone.select(F.struct("doc_id", "version").alias("of"), "dropped")
    every = split.select("doc_id", F.size("lines").alias("n_lines"), F.struct("doc_id", "version").alias("document"))
    none = F.array().cast("array<int>")
    return every.join(gone, F.col("document").eqNullSafe(F.col("of")), "left").select("doc_id", "n_lines", F.coalesce("dropped", none).alias("dropped"), "document.version")


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents without the lines that ``drop_repeated_lines`` names, with all their columns."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("version")).alias("document"))
    lost = dropped.where(F.size("dropped") > 0).select(F.struct("doc_id", "version").alias("of"), "dropped").dropDuplicates(["of"])
    both = row.join(lost, F.col("document").eqNullSafe(F.col("of")), "left")
    left = F.filter(F.split(F.col("row.text"), "\n"), lambda line, i: ~F.array_contains("dropped", i))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return both.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
