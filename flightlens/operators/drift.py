"""How far each month's flights differ from all earlier ones that models learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.expressions import hhmm_hour
from flightlens.operators.clean import CATEGORICAL_COLUMNS, UNKNOWN
from flightlens.operators.features import DISTANCE_SPLITS


def _values(flights: DataFrame) -> DataFrame:
    """YEAR, MONTH, FEATURE and VALUE (as text) for every feature of every enriched flight."""
    distance = F.col("DISTANCE")
    bucket = F.coalesce(*[F.when(distance < high, F.lit(i)) for i, high in enumerate(DISTANCE_SPLITS[1:-1])], F.lit(len(DISTANCE_SPLITS) - 2))
    features = {
        **{c: F.coalesce(c, F.lit(UNKNOWN)) for c in CATEGORICAL_COLUMNS},
        "DAY_OF_WEEK": F.col("DAY_OF_WEEK"),
        "DEPARTURE_HOUR": hhmm_hour("SCHEDULED_DEPARTURE"),
        "ARRIVAL_HOUR": hhmm_hour("SCHEDULED_ARRIVAL"),
        "DISTANCE_BUCKET": F.when(distance >= 0, bucket),
    }
    pairs = [F.struct(F.lit(name).alias("FEATURE"), value.cast("string").alias("VALUE")) for name, value in features.items()]
    return flights.select("YEAR", "MONTH", F.inline(F.array(*pairs)))


def monthly_drift(flights: DataFrame) -> DataFrame:
    """One row per calendar month but the first, and feature: FLIGHTS, NEW_SHARE and DRIFT against all earlier months.

    NEW_SHARE is the share of the month's flights whose value no earlier flight has. DRIFT is half the sum of the
    differences between the values' shares in the month and before; values that the month lacks differ by their whole
    earlier share. ``flights`` are enriched. They are counted once; all else works on the counts of distinct values.
    """
    counts = _values(flights).groupBy("YEAR", "MONTH", "FEATURE", "VALUE").agg(F.count("*").alias("n"))
    before = Window.orderBy("YEAR", "MONTH").rowsBetween(Window.unboundedPreceding, -1)
    of_value = Window.partitionBy("FEATURE", "VALUE").orderBy("YEAR", "MONTH").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("known", F.coalesce(F.sum("n").over(of_value), F.lit(0)))
    months = flights.groupBy("YEAR", "MONTH").agg(F.count("*").alias("FLIGHTS"))
    months = months.withColumn("earlier", F.sum("FLIGHTS").over(before)).where("earlier > 0")
    share, known = F.col("n") / F.col("FLIGHTS"), F.col("known") / F.col("earlier")
    return counts.join(months, ["YEAR", "MONTH"]).groupBy("YEAR", "MONTH", "FEATURE").agg(
        F.first("FLIGHTS").alias("FLIGHTS"),
        (F.sum(F.when(F.col("known") == 0, F.col("n")).otherwise(0)) / F.first("FLIGHTS")).alias("NEW_SHARE"),
        ((F.sum(F.abs(share - known)) + F.lit(1.0) - F.sum(known)) / 2).alias("DRIFT"),
    )
