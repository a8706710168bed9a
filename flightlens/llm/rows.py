"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.plans.workspace import shared_root


def fresh_name(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not use yet, whatever their letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder, so a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def text_key(text: str | Column) -> Column:
    """96 bits that stand for a text: equal texts share them, others practically never do."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text, F.length(text)).alias("b"))


def running_total(df: DataFrame, group: list[str], order: Column, value: str, rows: int, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the rows of the same group that come before, by ``order`` (a non-negative long
    spread over [0, 2**62)).

    Sums run inside about sqrt(rows) ranges of the order, on top of totals of the ranges before, so that neither a
    group with most rows nor the list of ranges meets in one task.
    """
    ranges = max(1, int(rows**0.5))
    at, part, own, base = fresh_name(df, "order_at", "order_range", "range_sum", "range_before")
    df = df.withColumn(at, order).withColumn(part, F.floor(F.col(at) / F.lit(float(2**62)) * ranges).cast("int"))
    totals = df.groupBy(*group, part).agg(F.sum(value).alias(own))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, part, F.coalesce(F.sum(own).over(earlier), F.lit(0)).alias(base))
    inside = Window.partitionBy(*group, part).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return df.join(totals, [*group, part]).withColumn(name, F.col(name) + F.col(base)).drop(at, part, base)
