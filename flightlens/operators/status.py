"""Latest known state of every flight, from the flights table and status messages.

A flight's state comes from its latest message (greatest EVENT_TIME, then
greatest FEED_SEQ) when it has one, else from its flights row. The latest
message per flight is one ``max_by`` aggregation, combined map-side, so a
flight with many messages (or a replayed message) costs one small partial row
per partition; base flights and latest messages then meet in one join on
FLIGHT_ID. Replays and message order cannot change the result, and merging
the same messages again leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.expressions import normalized_status

STATE_COLUMNS = [
    "FLIGHT_ID", "STATUS", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "LAST_EVENT_TIME",
]
# Columns copied from the latest message (or the flights row).
VALUE_COLUMNS = [
    "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "SCHEDULED_DEPARTURE", "DEPARTURE_DELAY", "ARRIVAL_DELAY",
]


def latest_messages(messages: DataFrame) -> DataFrame:
    """One row per FLIGHT_ID: the values of its latest message, plus EVENT_TIME and FEED_SEQ."""
    payload = F.struct(
        normalized_status("STATUS").alias("STATUS"),
        *[F.col(c) for c in VALUE_COLUMNS],
        F.col("EVENT_TIME").alias("LAST_EVENT_TIME"),
        F.col("FEED_SEQ"),
    )
    order = F.struct(F.col("EVENT_TIME"), F.col("FEED_SEQ"))
    return messages.groupBy("FLIGHT_ID").agg(F.max_by(payload, order).alias("m")).select("FLIGHT_ID", "m.*")


def base_state(flights: DataFrame) -> DataFrame:
    """One row per FLIGHT_ID of flights (its rows are copies), STATUS from the outcome flags."""
    status = (
        F.when(F.col("CANCELLED") == 1, F.lit("CANCELLED"))
        .when(F.col("DIVERTED") == 1, F.lit("DIVERTED"))
        .otherwise(F.lit("ARRIVED"))
    )
    return (
        flights.select("FLIGHT_ID", *VALUE_COLUMNS, "CANCELLED", "DIVERTED")
        .dropDuplicates(["FLIGHT_ID"])
        .select("FLIGHT_ID", status.alias("STATUS"), *VALUE_COLUMNS,
                F.lit(None).cast("timestamp_ntz").alias("LAST_EVENT_TIME"))
    )


def merge_status(flights: DataFrame, messages: DataFrame) -> DataFrame:
    """The state table: every FLIGHT_ID of either input, latest message values first."""
    base = base_state(flights).alias("b")
    latest = latest_messages(messages).alias("m")
    joined = base.join(latest, F.col("b.FLIGHT_ID") == F.col("m.FLIGHT_ID"), "full_outer")
    has_msg = F.col("m.FLIGHT_ID").isNotNull()

    def pick(c):
        return F.when(has_msg, F.col(f"m.{c}")).otherwise(F.col(f"b.{c}")).alias(c)

    return joined.select(
        F.coalesce(F.col("m.FLIGHT_ID"), F.col("b.FLIGHT_ID")).alias("FLIGHT_ID"),
        pick("STATUS"), *[pick(c) for c in VALUE_COLUMNS], pick("LAST_EVENT_TIME"),
    )
