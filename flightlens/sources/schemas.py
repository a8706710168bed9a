"""Explicit schemas of every input table.

Nothing is inferred: codes (carrier, airport, tail number, cancellation
reason) are strings even when a file holds only digits, and every numeric
column has a fixed type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    """Build a StructType from ``"NAME type, NAME type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# The 31 columns of the carrier export, in file order (YEAR .. WEATHER_DELAY).
EXPORT_COLUMNS_SPEC = (
    "YEAR int, MONTH int, DAY int, DAY_OF_WEEK int, AIRLINE string, "
    "FLIGHT_NUMBER bigint, TAIL_NUMBER string, ORIGIN_AIRPORT string, "
    "DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, DEPARTURE_TIME int, "
    "DEPARTURE_DELAY double, TAXI_OUT double, WHEELS_OFF int, SCHEDULED_TIME double, "
    "ELAPSED_TIME double, AIR_TIME double, DISTANCE double, WHEELS_ON int, "
    "TAXI_IN double, SCHEDULED_ARRIVAL int, ARRIVAL_TIME int, ARRIVAL_DELAY double, "
    "DIVERTED int, CANCELLED int, CANCELLATION_REASON string, "
    "AIR_SYSTEM_DELAY double, SECURITY_DELAY double, AIRLINE_DELAY double, "
    "LATE_AIRCRAFT_DELAY double, WEATHER_DELAY double"
)

EXPORT_SCHEMA = _schema(EXPORT_COLUMNS_SPEC)
EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]

FLIGHTS_SCHEMA = _schema("FLIGHT_ID bigint, " + EXPORT_COLUMNS_SPEC)
FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields]

AIRLINES_SCHEMA = _schema("IATA_CODE string, AIRLINE string")

AIRPORTS_SCHEMA = _schema(
    "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, "
    "LATITUDE double, LONGITUDE double"
)

# Feed times are wall-clock UTC values without a zone (timestamp_ntz).
FEED_SCHEMA = _schema(
    "FEED_SEQ bigint, FLIGHT_ID bigint, EVENT_TIME timestamp_ntz, INGEST_TIME timestamp_ntz, "
    "STATUS string, AIRLINE string, FLIGHT_NUMBER bigint, ORIGIN_AIRPORT string, "
    "DESTINATION_AIRPORT string, YEAR int, MONTH int, DAY int, DAY_OF_WEEK int, "
    "SCHEDULED_DEPARTURE int, SCHEDULED_ARRIVAL int, SCHEDULED_TIME double, "
    "DISTANCE double, DEPARTURE_DELAY double, ARRIVAL_DELAY double, "
    "ELAPSED_TIME double, AIR_TIME double, REMARKS string"
)

UPCOMING_SCHEMA = _schema(
    "FLIGHT_ID bigint, YEAR int, MONTH int, DAY int, DAY_OF_WEEK int, AIRLINE string, "
    "FLIGHT_NUMBER bigint, TAIL_NUMBER string, ORIGIN_AIRPORT string, "
    "DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, SCHEDULED_TIME double, "
    "DISTANCE double, SCHEDULED_ARRIVAL int"
)

CSV_LINES_SCHEMA = _schema("LINE_NO bigint, FILE_NAME string, LINE string")

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
    "flight_feed": FEED_SCHEMA,
    "upcoming_flights": UPCOMING_SCHEMA,
    "flight_csv_lines": CSV_LINES_SCHEMA,
}
