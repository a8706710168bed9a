"""Delay-propagation analysis: patterns, conditional probabilities, flags.

All of these are projections or one grouped aggregation with partial
(map-side) combine; the grouped ones shuffle only one row per group per
partition, so skewed groups (a hub airport, a large carrier) cost no more
than small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.expressions import (
    PATTERNS,
    delay_flag,
    delay_pattern,
    haversine_km,
    hhmm_hour,
    is_delayed,
    pearson,
)


def delay_diff(df: DataFrame) -> DataFrame:
    """FLIGHT_ID, delays, DEPARTURE_VS_ARRIVAL_DIFF = ARRIVAL_DELAY - DEPARTURE_DELAY."""
    return df.select(
        "FLIGHT_ID",
        "DEPARTURE_DELAY",
        "ARRIVAL_DELAY",
        (F.col("ARRIVAL_DELAY") - F.col("DEPARTURE_DELAY")).alias("DEPARTURE_VS_ARRIVAL_DIFF"),
    )


def with_delay_pattern(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    return df.withColumn("delay_pattern", delay_pattern(threshold=threshold))


def delay_patterns(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """FLIGHT_ID, delays and delay_pattern per row."""
    return with_delay_pattern(df, threshold).select(
        "FLIGHT_ID", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "delay_pattern"
    )


def pattern_counts(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """delay_pattern, count for each pattern present."""
    return (
        with_delay_pattern(df, threshold)
        .groupBy("delay_pattern")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def _conditional_aggs(threshold: float):
    dep = is_delayed("DEPARTURE_DELAY", threshold)
    both = dep & is_delayed("ARRIVAL_DELAY", threshold)
    d = F.count_if(dep).cast("bigint")
    b = F.count_if(both).cast("bigint")
    return d, b


def _probability(both: str, dep: str):
    return F.when(F.col(dep) > 0, F.col(both).cast("double") / F.col(dep)).alias("probability")


def conditional_delay_prob(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """One row: delayed_departures, delayed_both, probability (null when no late departure)."""
    d, b = _conditional_aggs(threshold)
    return df.agg(d.alias("delayed_departures"), b.alias("delayed_both")).select(
        "delayed_departures", "delayed_both", _probability("delayed_both", "delayed_departures")
    )


def delayed_departures(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Rows that left late, with ARRIVAL_ALSO_DELAYED (false for a null arrival delay)."""
    return df.where(F.col("DEPARTURE_DELAY") > threshold).select(
        "FLIGHT_ID",
        "DEPARTURE_DELAY",
        "ARRIVAL_DELAY",
        is_delayed("ARRIVAL_DELAY", threshold).alias("ARRIVAL_ALSO_DELAYED"),
    )


def delay_flags(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """FLIGHT_ID with 'SIM' / 'NÃO' departure and arrival flags from actual delays."""
    return df.select(
        "FLIGHT_ID",
        delay_flag("DEPARTURE_DELAY", threshold).alias("LIKELY_DEPARTURE_DELAY"),
        delay_flag("ARRIVAL_DELAY", threshold).alias("LIKELY_ARRIVAL_DELAY"),
    )


def propagation_report(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Rows (metric, value): the four pattern counts and P(late arrival | late departure).

    One pass: every count is a conditional count in the same aggregation.
    """
    pattern = delay_pattern(threshold=threshold)
    d, b = _conditional_aggs(threshold)
    one = df.agg(
        *[F.count_if(pattern == p).cast("double").alias(p) for p in PATTERNS],
        d.alias("_dep"),
        b.alias("_both"),
    ).withColumn("P_ARRIVAL_GIVEN_DEPARTURE", _probability("_both", "_dep"))
    names = PATTERNS + ["P_ARRIVAL_GIVEN_DEPARTURE"]
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names]))
    )


def pattern_counts_by_airline(flights: DataFrame, airlines: DataFrame, threshold: float = 0.0) -> DataFrame:
    """AIRLINE, AIRLINE_NAME, delay_pattern, flights.

    Counts are aggregated first (one row per carrier and pattern), and only
    then looked up against the carrier list, so the join sees a handful of
    rows instead of every flight.
    """
    counts = (
        with_delay_pattern(flights, threshold)
        .groupBy("AIRLINE", "delay_pattern")
        .agg(F.count(F.lit(1)).cast("bigint").alias("flights"))
    )
    names = airlines.select(F.col("IATA_CODE").alias("_CODE"), F.col("AIRLINE").alias("AIRLINE_NAME"))
    return counts.join(names, counts["AIRLINE"] == names["_CODE"], "left").select(
        "AIRLINE", "AIRLINE_NAME", "delay_pattern", "flights"
    )


def conditional_prob_by_origin(flights: DataFrame, airports: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per ORIGIN_AIRPORT: name, flights, delayed_departures, delayed_both, probability."""
    d, b = _conditional_aggs(threshold)
    per_origin = flights.groupBy("ORIGIN_AIRPORT").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        d.alias("delayed_departures"),
        b.alias("delayed_both"),
    )
    names = airports.select(F.col("IATA_CODE").alias("_CODE"), F.col("AIRPORT").alias("ORIGIN_AIRPORT_NAME"))
    return per_origin.join(names, per_origin["ORIGIN_AIRPORT"] == names["_CODE"], "left").select(
        "ORIGIN_AIRPORT",
        "ORIGIN_AIRPORT_NAME",
        "flights",
        "delayed_departures",
        "delayed_both",
        _probability("delayed_both", "delayed_departures"),
    )


def route_distance_check(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per route: flights, mean reported distance (miles), great-circle km from raw coordinates."""
    routes = (
        flights.where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull())
        .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.avg("DISTANCE").cast("double").alias("mean_distance_miles"),
        )
    )
    o = airports.select(F.col("IATA_CODE").alias("_O"), F.col("LATITUDE").alias("_OLAT"), F.col("LONGITUDE").alias("_OLON"))
    d = airports.select(F.col("IATA_CODE").alias("_D"), F.col("LATITUDE").alias("_DLAT"), F.col("LONGITUDE").alias("_DLON"))
    joined = routes.join(o, routes["ORIGIN_AIRPORT"] == o["_O"], "left").join(
        d, routes["DESTINATION_AIRPORT"] == d["_D"], "left"
    )
    return joined.select(
        "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT",
        "flights",
        "mean_distance_miles",
        haversine_km("_OLAT", "_OLON", "_DLAT", "_DLON").alias("haversine_km"),
    )


def delay_by_departure_hour(flights: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per scheduled departure hour: flights, mean delays, share of late departures."""
    return (
        flights.withColumn("DEPARTURE_HOUR", hhmm_hour("SCHEDULED_DEPARTURE"))
        .groupBy("DEPARTURE_HOUR")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.avg("DEPARTURE_DELAY").cast("double").alias("mean_departure_delay"),
            F.avg("ARRIVAL_DELAY").cast("double").alias("mean_arrival_delay"),
            F.count_if(is_delayed("DEPARTURE_DELAY", threshold)).cast("bigint").alias("_late"),
        )
        .select(
            "DEPARTURE_HOUR",
            "flights",
            "mean_departure_delay",
            "mean_arrival_delay",
            (F.col("_late") / F.col("flights")).cast("double").alias("delayed_share"),
        )
    )


def corr_delays(df: DataFrame, x: str = "DEPARTURE_DELAY", y: str = "ARRIVAL_DELAY", name: str = "corr") -> DataFrame:
    """One row: Pearson correlation over rows where both are non-null (null if undefined)."""
    return df.agg(pearson(x, y).alias(name))


LATE_ARRIVAL_MINUTES = 15  #: from here on an arrival counts as late, and its delay has reported causes
CAUSES = ["AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY"]


def delay_causes(flights: DataFrame) -> DataFrame:
    """Per YEAR, MONTH and AIRLINE: late arrivals and the minutes that each cause adds to them (0 if none is given)."""
    return (
        flights.where(F.col("ARRIVAL_DELAY") >= LATE_ARRIVAL_MINUTES)
        .groupBy("YEAR", "MONTH", "AIRLINE")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("FLIGHTS"),
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in CAUSES],
        )
    )


#: The flights of one aircraft on one day.
AIRCRAFT_DAY = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]


def _flown(flights: DataFrame) -> DataFrame:
    """Each flight that an aircraft made, once."""
    return flights.where(F.col("TAIL_NUMBER").isNotNull() & (F.col("CANCELLED") == 0)).dropDuplicates(["FLIGHT_ID"])


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each flown flight with the flight that the same aircraft made just before on that day.

    Copies of a flight count once. The first flight of the day (LEG 1) has no previous one.
    """
    day = Window.partitionBy(*AIRCRAFT_DAY).orderBy("SCHEDULED_DEPARTURE", "FLIGHT_ID")
    return _flown(flights).select(
        "FLIGHT_ID",
        "TAIL_NUMBER",
        F.row_number().over(day).alias("LEG"),
        F.lag("FLIGHT_ID").over(day).alias("PREVIOUS_FLIGHT_ID"),
        F.lag("ARRIVAL_DELAY").over(day).alias("PREVIOUS_ARRIVAL_DELAY"),
        "DEPARTURE_DELAY",
    )


def delay_cascades(flights: DataFrame) -> DataFrame:
    """How far each late arrival carries through the rest of the aircraft's day.

    A flight is knocked on if it departs late after a late arrival of the flight before. Flights between two that are
    not knocked on belong together; they are a cascade if the first one arrives late. One shuffle serves the order of
    the day and the sums, and one sort both passes over the day.
    """
    day = Window.partitionBy(*AIRCRAFT_DAY).orderBy("SCHEDULED_DEPARTURE", "FLIGHT_ID")
    knocked = is_delayed("DEPARTURE_DELAY") & is_delayed(F.lag("ARRIVAL_DELAY").over(day))
    legs = _flown(flights).select(*AIRCRAFT_DAY, "SCHEDULED_DEPARTURE", "FLIGHT_ID", "ARRIVAL_DELAY", "DEPARTURE_DELAY", F.row_number().over(day).alias("LEG"), knocked.alias("KNOCKED"))
    runs = legs.withColumn("RUN", F.count_if(~F.col("KNOCKED")).over(day.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*AIRCRAFT_DAY, "RUN").agg(
        F.min_by("FLIGHT_ID", "LEG").alias("FIRST_FLIGHT_ID"),
        F.max_by("FLIGHT_ID", "LEG").alias("LAST_FLIGHT_ID"),
        F.count("*").alias("FLIGHTS"),
        F.min_by("ARRIVAL_DELAY", "LEG").alias("FIRST_ARRIVAL_DELAY"),
        F.coalesce(F.sum(F.when(F.col("KNOCKED"), F.col("DEPARTURE_DELAY"))), F.lit(0.0)).alias("KNOCK_ON_MINUTES"),
    ).where("FIRST_ARRIVAL_DELAY > 0").select(
        "FIRST_FLIGHT_ID", "LAST_FLIGHT_ID", "TAIL_NUMBER", "FLIGHTS", "FIRST_ARRIVAL_DELAY", "KNOCK_ON_MINUTES"
    )


def fanout_size(df: DataFrame, key: str = "FLIGHT_NUMBER") -> DataFrame:
    """Size of the many-to-many self-join on ``key`` without building it.

    One row: rows, distinct keys, the join's row count sum(n_k^2) and the
    largest per-key fan-out max(n_k^2). Useful to show why joining
    departure and arrival predictions on a non-unique flight number
    multiplies rows.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.max(F.col("n") * F.col("n")), F.lit(0)).cast("bigint").alias("largest_key_rows"),
    )
