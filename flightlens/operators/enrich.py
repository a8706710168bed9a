"""Lookup joins of flights with the carrier and airport lists.

Each lookup is a left equi-join on an exact code: case and blanks matter,
a null code matches nothing, and an unmatched flight keeps its row with null
attributes. The airport list plays two roles (origin and destination).

Scale: the lookup lists are dimensions. Before joining, one small aggregate
over each list proves its keys unique (a repeated key would multiply flights).
Spark broadcasts a list whose size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, so the fact table is not shuffled
and hub-airport skew costs nothing; a larger one takes a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AIRPORT_ATTRIBUTES = {
    "AIRPORT": "AIRPORT_NAME",
    "CITY": "CITY",
    "STATE": "STATE",
    "COUNTRY": "COUNTRY",
    "LATITUDE": "LATITUDE",
    "LONGITUDE": "LONGITUDE",
}
ROLE_PREFIX = {"origin": "ORIGIN_", "dest": "DEST_"}
ROLE_KEY = {"origin": "ORIGIN_AIRPORT", "dest": "DESTINATION_AIRPORT"}

ENRICHED_EXTRA_COLUMNS = (
    ["AIRLINE_IATA_CODE", "AIRLINE_NAME"]
    + [f"ORIGIN_{v}" for v in AIRPORT_ATTRIBUTES.values()]
    + [f"DEST_{v}" for v in AIRPORT_ATTRIBUTES.values()]
)


class RepeatedLookupKey(ValueError):
    """A lookup list holds a code twice (or a null code)."""


@dataclass(frozen=True)
class KeyStats:
    table: str
    rows: int
    distinct_codes: int
    repeated_codes: int
    null_codes: int


def key_stats_frame(dim: DataFrame, key: str, table: str) -> DataFrame:
    """One row: rows, distinct non-null codes, codes seen twice or more, null codes."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table).alias("table"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(key).cast("bigint").alias("distinct_codes"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_codes"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_codes"),
    )


def key_stats(dim: DataFrame, key: str, table: str) -> KeyStats:
    row = key_stats_frame(dim, key, table).first()
    return KeyStats(table, row["rows"], row["distinct_codes"], row["repeated_codes"], row["null_codes"])


def check_lookup(dim: DataFrame, key: str, table: str) -> None:
    """Raise ``RepeatedLookupKey`` when a non-null code repeats."""
    stats = key_stats(dim, key, table)
    if stats.repeated_codes > 0:
        raise RepeatedLookupKey(f"{table}: {stats.repeated_codes} code(s) of {key} appear more than once")


def rename_airlines(airlines: DataFrame) -> DataFrame:
    """IATA_CODE -> AIRLINE_IATA_CODE and AIRLINE -> AIRLINE_NAME (no collision with flights.AIRLINE)."""
    return airlines.select(
        F.col("IATA_CODE").alias("AIRLINE_IATA_CODE"), F.col("AIRLINE").alias("AIRLINE_NAME")
    )


def airport_role(airports: DataFrame, role: str) -> DataFrame:
    """The airport list under a role's column names: ``<role key>_CODE`` and prefixed attributes."""
    prefix = ROLE_PREFIX[role]
    return airports.select(
        F.col("IATA_CODE").alias(f"_{prefix}CODE"),
        *[F.col(src).alias(prefix + dst) for src, dst in AIRPORT_ATTRIBUTES.items()],
    )


def _left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, keep_key: bool) -> DataFrame:
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    return joined if keep_key else joined.drop(dim[dim_key])


def enrich_airline(flights: DataFrame, airlines: DataFrame, *, checked: bool = True) -> DataFrame:
    """Add AIRLINE_IATA_CODE and AIRLINE_NAME by a left lookup on AIRLINE."""
    dim = rename_airlines(airlines)
    if checked:
        check_lookup(dim, "AIRLINE_IATA_CODE", "airlines")
    return _left_lookup(flights, dim, "AIRLINE", "AIRLINE_IATA_CODE", keep_key=True)


def enrich_airport(flights: DataFrame, airports: DataFrame, role: str, *, checked: bool = True) -> DataFrame:
    """Add the six ``ORIGIN_``/``DEST_`` airport attributes for one role."""
    dim = airport_role(airports, role)
    code = f"_{ROLE_PREFIX[role]}CODE"
    if checked:
        check_lookup(dim, code, "airports")
    return _left_lookup(flights, dim, ROLE_KEY[role], code, keep_key=False)


def enrich_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """All flight columns, then carrier name and origin and destination attributes.

    Fails (``RepeatedLookupKey``) if a lookup list repeats a code. The airport
    list is checked once and serves both roles.
    """
    air = rename_airlines(airlines)
    check_lookup(air, "AIRLINE_IATA_CODE", "airlines")
    check_lookup(airports, "IATA_CODE", "airports")
    out = _left_lookup(flights, air, "AIRLINE", "AIRLINE_IATA_CODE", keep_key=True)
    for role in ("origin", "dest"):
        out = _left_lookup(out, airport_role(airports, role), ROLE_KEY[role], f"_{ROLE_PREFIX[role]}CODE", keep_key=False)
    return out.select(*flights.columns, *ENRICHED_EXTRA_COLUMNS)


def dimension_key_report(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per lookup list: rows, distinct_codes, repeated_codes, null_codes."""
    return key_stats_frame(airlines, "IATA_CODE", "airlines").unionByName(
        key_stats_frame(airports, "IATA_CODE", "airports")
    )


def unmatched_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by flights that the lookup lists lack, with flight counts per role.

    Flights are first reduced to (role, code, count) with a partial
    aggregation, so the anti-join only sees distinct codes.
    """
    roles = F.array(
        F.struct(F.lit("AIRLINE").alias("role"), F.col("AIRLINE").alias("code")),
        F.struct(F.lit("ORIGIN").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("DESTINATION").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
    )
    used = (
        flights.select(F.inline(roles))
        .groupBy("role", "code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("flights"))
    )
    known = (
        airlines.select(F.lit("AIRLINE").alias("role"), F.col("IATA_CODE").alias("code"))
        .unionByName(airports.select(F.lit("ORIGIN").alias("role"), F.col("IATA_CODE").alias("code")))
        .unionByName(airports.select(F.lit("DESTINATION").alias("role"), F.col("IATA_CODE").alias("code")))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return used.join(known, ["role", "code"], "left_anti").select("role", "code", "flights")
