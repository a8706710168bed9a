"""Column statistics, null and duplicate checks.

Every profile is a single aggregation pass over its input (all columns in one
``agg``), never one job per column. Exact percentiles use Spark's
``percentile`` aggregate, whose partial state is a value -> count map merged
map-side; its memory grows with the number of *distinct* values, which is
small for minute-resolution delays and a few hundred coordinates. For columns
with many distinct values use ``approx=True`` (``percentile_approx``, a
fixed-size sketch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000


class AllNullColumn(ValueError):
    """A column has no non-null value, so no statistic can be derived from it."""


class NullsInNeverImputedColumns(ValueError):
    """A feature column that is never imputed holds nulls."""


def column_profile(df: DataFrame, columns: list[str], approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row per column: column, mean, stddev (sample), q1, median, q3.

    Exact quartiles interpolate linearly at position (n-1)p of the sorted
    non-null values; approximate ones come from a quantile sketch with rank
    error at most n/accuracy. Nulls are ignored; an all-null column gives
    nulls.
    """
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    aggs = []
    for c in columns:
        q = (
            F.percentile_approx(F.col(c), probs, accuracy)
            if approx
            else F.percentile(F.col(c), probs)
        )
        aggs.append(
            F.struct(
                F.lit(c).alias("column"),
                F.avg(c).cast("double").alias("mean"),
                F.stddev_samp(c).cast("double").alias("stddev"),
                q.alias("q"),
            ).alias(c)
        )
    one_row = df.agg(*aggs)
    return one_row.select(F.inline(F.array(*[F.col(c) for c in columns]))).select(
        "column",
        "mean",
        "stddev",
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column, rows, nulls."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("__rows")] + [
        F.count_if(F.col(c).isNull()).cast("bigint").alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    one_row = df.agg(*aggs)
    return one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col("__rows").alias("rows"),
                        F.col(f"__n{i}").alias("nulls"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        )
    )


def check_no_nulls(profile: DataFrame, columns: list[str]) -> None:
    """Raise naming every listed column whose null count is above zero."""
    bad = [
        r["column"]
        for r in profile.where(F.col("column").isin(columns) & (F.col("nulls") > 0)).collect()
    ]
    if bad:
        raise NullsInNeverImputedColumns(
            "never-imputed feature columns hold nulls: " + ", ".join(sorted(bad))
        )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows (all columns, null equals null), duplicate_rows.

    One grouping over all columns (partially aggregated map-side), then a
    global sum of group sizes: a single shuffle of the distinct rows.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (partial aggregation map-side)."""
    return df.dropDuplicates()


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """Rows (statistic, value): count, mean, stddev (sample), min, max, as doubles."""
    c = F.col(column)
    one = df.agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )
    return _stack_stats(one, ["count", "mean", "stddev", "min", "max"])


def summary_column(df: DataFrame, column: str, accuracy: int = 20_000) -> DataFrame:
    """Rows (statistic, value): count, mean, stddev, min, 25%, 50%, 75%, max.

    Quartiles come from a quantile sketch with rank error at most
    n/accuracy; the other statistics are exact.
    """
    c = F.col(column)
    q = F.percentile_approx(c, F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
    one = df.agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        q.alias("q"),
        F.max(c).cast("double").alias("max"),
    ).select(
        "count",
        "mean",
        "stddev",
        "min",
        F.col("q")[0].cast("double").alias("25%"),
        F.col("q")[1].cast("double").alias("50%"),
        F.col("q")[2].cast("double").alias("75%"),
        "max",
    )
    return _stack_stats(one, ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"])


def _stack_stats(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(n).alias("statistic"), F.col(f"`{n}`").alias("value")) for n in names]
            )
        )
    )
