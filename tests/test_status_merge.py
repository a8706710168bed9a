"""The flights state merge: hand-made messages and the given tables against SQL."""

from __future__ import annotations

import datetime as dt

from flightlens.operators.status import STATE_COLUMNS, merge_status
from flightlens.plans import batch
from flightlens.plans.batch_sql import FLIGHT_STATUS_UPSERT_SQL
from tests.conftest import duck, rows_equal

FLIGHTS = "FLIGHT_ID bigint, AIRLINE string, FLIGHT_NUMBER bigint, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, DEPARTURE_DELAY double, ARRIVAL_DELAY double, CANCELLED int, DIVERTED int"
MSGS = "FEED_SEQ bigint, FLIGHT_ID bigint, EVENT_TIME timestamp_ntz, STATUS string, AIRLINE string, FLIGHT_NUMBER bigint, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, SCHEDULED_DEPARTURE int, DEPARTURE_DELAY double, ARRIVAL_DELAY double"


def _t(h):
    return dt.datetime(2025, 3, 1, h)


def test_latest_message_wins(spark):
    # Made-up flights and status messages.
    flights = spark.createDataFrame(
        [(1, "AA", 10, "X", "Y", 900, 5.0, 7.0, 0, 0), (1, "AA", 10, "X", "Y", 900, 5.0, 7.0, 0, 0),
         (2, "BB", 20, "X", "Z", 1000, None, None, 1, 0), (3, "CC", 30, "Y", "Z", 1100, None, None, 0, 1)],
        FLIGHTS,
    )
    msgs = spark.createDataFrame(
        [
            (10, 1, _t(9), " departed", "AA", 10, "X", "Y", 900, 15.0, None),
            (12, 1, _t(12), "ARRIVED", "AA", 10, "X", "Y", 900, 15.0, 20.0),
            (11, 1, _t(12), "arrived", "AA", 10, "X", "Y", 900, 15.0, 21.0),
            (12, 1, _t(12), "ARRIVED", "AA", 10, "X", "Y", 900, 15.0, 20.0),
            (13, 4, _t(8), "SCHEDULED", "DD", 40, None, "Q", 800, None, None),
        ],
        MSGS,
    )
    state = {r["FLIGHT_ID"]: r for r in merge_status(flights, msgs).select(*STATE_COLUMNS).collect()}
    assert sorted(state) == [1, 2, 3, 4]
    assert state[1]["STATUS"] == "ARRIVED" and state[1]["ARRIVAL_DELAY"] == 20.0
    assert state[1]["LAST_EVENT_TIME"] == _t(12)
    assert state[2]["STATUS"] == "CANCELLED" and state[2]["LAST_EVENT_TIME"] is None
    assert state[3]["STATUS"] == "DIVERTED"
    assert state[4]["ORIGIN_AIRPORT"] is None and state[4]["STATUS"] == "SCHEDULED"
    again = merge_status(flights, msgs.unionByName(msgs)).select(*STATE_COLUMNS).collect()
    assert sorted(again) == sorted(state.values())


def test_given_tables_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        df = batch.flight_status_upsert(spark, folder)
        assert df.columns == STATE_COLUMNS
        rows_equal(df.collect(), duck(folder).execute(FLIGHT_STATUS_UPSERT_SQL).fetchall(), df.columns)
