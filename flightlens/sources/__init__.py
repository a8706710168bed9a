"""Input schemas and table readers."""

from flightlens.sources.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    CSV_LINES_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    FLIGHT_COLUMNS,
    FLIGHTS_SCHEMA,
    UPCOMING_SCHEMA,
)
from flightlens.sources.tables import FlightTables, SchemaMismatch, nan_to_null, read_table

__all__ = [
    "AIRLINES_SCHEMA",
    "AIRPORTS_SCHEMA",
    "CSV_LINES_SCHEMA",
    "EXPORT_COLUMNS",
    "EXPORT_SCHEMA",
    "FEED_SCHEMA",
    "FLIGHT_COLUMNS",
    "FLIGHTS_SCHEMA",
    "UPCOMING_SCHEMA",
    "FlightTables",
    "SchemaMismatch",
    "nan_to_null",
    "read_table",
]
