"""Mixing text sources to target weights with a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.rows import fresh_name, running_total, saved

#: Step of the golden-ratio sequence: the fractional parts of its multiples fill [0, 1) evenly, whatever their number.
GOLDEN = 0.6180339887498949
SPREAD = 2**62
#: Blocks that a source may give beyond its slots. Golden-ratio points fill any interval evenly but for a number of
#: points that grows with the logarithm of their count, and stays below this for any count that can occur.
SPARE_BLOCKS = 32


def word_count(text: str | Column) -> Column:
    """Number of words; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add to ``source``, ``source_size`` the words to take from each source, as ``target``.

    Sources in code-point order, null last, get the weights in turn and split ``share`` times all words by them. No
    target passes ``most`` times its source's size: what is over goes to the others by weight, until none is above.
    Ordered by size per weight, the capped sources come first, so running sums give the level of the rest at once.
    """
    turn = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    listed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(turn) - 1) % len(weights)))
    listed = listed.withColumn("cap", most * F.col("source_size"))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    listed = listed.withColumn("level", rest / weight).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    level = F.coalesce(F.max(F.when(~F.col("capped"), F.col("level"))).over(everything), F.lit(0.0))
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", level * F.col("weight")))
    return listed.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 64, seed: int = 17
) -> DataFrame:
    """Say how much of each document a mixture takes.

    Each source's documents are shuffled by a hash and laid end to end, as often over as ``most`` allows, and cut
    into blocks of ``block_words``. Slot n of the schedule belongs to the source whose share of the cumulated targets
    holds the fractional part of n times the golden ratio; the k-th slot of a source takes its k-th block. So the mix
    keeps to the weights in every stretch, not only overall. A source's last block is cut at its target. Where the
    schedule ends a few slots short of it, the source's last slot takes the blocks left, ``SPARE_BLOCKS`` at most; a very
    small source without any slot gives its blocks at the end.

    Returns ``doc_id``, ``source``, ``key`` (a hash of the text), ``copies`` (equal rows, which share alike), ``size``,
    ``source_size``, ``target``, ``taken`` (words of each copy, repeats counted) and ``first_slot``. Null sources are
    one source. A text without words takes nothing; if no document has any, all figures are 0.
    """
    units = docs.select("doc_id", "source", F.xxhash64("text").alias("key"), word_count("text").alias("size"))
    units = saved(units.groupBy("doc_id", "source", "key", "size").agg(F.count("*").alias("copies")))
    units = units.withColumn("length", F.col("size") * F.col("copies"))
    by_source = units.groupBy("source").agg(F.sum("length").alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(by_source, weights, share, most)
    targets = saved(targets.withColumn("name", F.xxhash64(F.col("source").isNull(), "source")))
    total, rows = units.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()

    # Where each document begins in its source's stream; name stands for the source, null included.
    placed = units.withColumn("name", F.xxhash64(F.col("source").isNull(), "source")).where("length > 0")
    shuffled = F.pmod(F.xxhash64("key", "doc_id", F.lit(seed)), F.lit(SPREAD))
    placed = running_total(placed, ["name"], shuffled, "length", rows, "begin")
    count = int(share * total) // block_words + 1 if total else 0
    slots = saved(schedule(targets, count))
    served = slots.groupBy("name").agg(F.count("*").alias("served"), F.max("slot").alias("last_slot"))
    served = targets.select("name", "source_size", "target").join(served, "name", "left").fillna({"served": 0, "last_slot": count})
    placed = placed.join(served, "name")
    passes = F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)))
    stream = placed.withColumn("pass", passes).withColumn("begin", F.col("begin") + F.col("pass") * F.col("source_size"))
    stream = stream.withColumn("end", F.least(F.col("begin") + F.col("length"), F.round("target").cast("long"), F.floor(most * F.col("source_size"))))
    first, last = F.floor(F.col("begin") / block_words), F.least(F.floor((F.col("end") - 1) / block_words), F.col("served") + SPARE_BLOCKS - 1)
    pieces = stream.where((F.col("begin") < F.col("end")) & (first <= last)).withColumn("block", F.explode(F.sequence(first, last)))
    piece = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)
    pieces = pieces.select("name", "block", "doc_id", "key", "last_slot", piece.alias("words"))
    mixed = pieces.join(slots, ["name", "block"], "left").withColumn("slot", F.coalesce("slot", "last_slot"))
    mixed = mixed.groupBy("name", "doc_id", "key").agg(F.sum("words").alias("words"), F.min("slot").alias("first_slot"))
    every = units.withColumn("name", F.xxhash64(F.col("source").isNull(), "source")).join(targets.drop("source"), "name")
    same = [every[c].eqNullSafe(mixed[c]) for c in ("name", "doc_id", "key")]
    taken = F.floor(F.coalesce("words", F.lit(0)) / F.col("copies")).alias("taken")
    return every.join(mixed, same, "left").select(every["doc_id"], "source", every["key"], "copies", "size", "source_size", "target", taken, "first_slot")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``name`` and ``block``: which source each slot serves and how many slots it had before.

    Sources lie side by side on [0, 1), each as wide as its share of the targets. As many equal bins as there are
    sources bring a slot's point together with the few sources that it can fall on.
    """
    order, everything = Window.partitionBy(F.lit(0)).orderBy("name"), Window.partitionBy(F.lit(0))
    parts = targets.where("target > 0").select("name", (F.sum("target").over(order) / F.sum("target").over(everything)).alias("high"))
    parts = parts.select("name", F.lag("high", 1, 0.0).over(order).alias("low"), F.when(F.lead("name").over(order).isNotNull(), F.col("high")).otherwise(2.0).alias("high"))
    bins = max(1, parts.count())
    bin_of = lambda point: F.least(F.floor(point * bins), F.lit(bins - 1))
    spans = parts.withColumn("bin", F.explode(F.sequence(bin_of(F.col("low")), bin_of(F.col("high")))))
    point = F.col("id") * F.lit(GOLDEN) - F.floor(F.col("id") * F.lit(GOLDEN))
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"), bin_of(point).alias("bin"))
    dealt = points.join(spans, "bin").where("point >= low and point < high").select("slot", "name", F.lit(1).alias("one"))
    place = F.floor(F.col("slot") / F.lit(float(max(1, slots))) * F.lit(float(SPREAD))).cast("long")
    return running_total(dealt, ["name"], place, "one", slots, "block").select("slot", "name", "block")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixture itself: each document as often as ``mix_sources`` takes it, with all its columns.

    A document taken in part ends with the last word taken, its words then joined by single spaces; ``n_chars``
    follows the text where it exists. Documents of which nothing is taken are left out.
    """
    settings.setdefault("share", 1.5)
    mixed = mix_sources(docs, **settings).where("taken > 0").select(F.struct("doc_id", "source", "key").alias("mix"), "size", "taken")
    row, mix = fresh_name(docs, "row", "mix")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(row), F.struct("doc_id", "source", F.xxhash64("text").alias("key")).alias(mix))
    both = whole.join(mixed.withColumnRenamed("mix", "taken_mix"), F.col(mix).eqNullSafe(F.col("taken_mix")))
    both = both.withColumn("times", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
    part = F.least("size", F.col("taken") - (F.col("times") - 1) * F.col("size")).cast("int")
    words = F.array_remove(F.split(F.col(row)["text"], r"[\x20\x09-\x0D]+"), "")
    text = F.when(part == F.col("size"), F.col(row)["text"]).otherwise(F.array_join(F.slice(words, 1, part), " "))
    both = both.withColumn("new_text", text)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return both.select(*[new.get(c, F.col(row)[c]).alias(c) for c in docs.columns])
