"""Parsing the raw CSV export: hand-made odd lines and a brute-force check on the given lines."""

from __future__ import annotations

import os
import re

import pytest

from flightlens.plans import batch
from flightlens.sources import csv_export
from flightlens.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA
from flightlens.sources.tables import CSV_OPTIONS, FlightTables, SchemaMismatch

GOOD = "2025,1,2,4,AA,12,N1,ABC,10397,905,910,5,12,922,120,118,100,700,1102,6,1105,1108,3,0,0,,,,,,"


def _lines(spark, texts):
    rows = [(i + 1, "f.csv", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "LINE_NO bigint, FILE_NAME string, LINE string")


def test_odd_lines(spark):
    # Made-up export lines covering each way a line can be valid, skipped or bad.
    texts = [
        csv_export.HEADER,
        "",
        GOOD,
        GOOD + "\r",
        GOOD.replace(",N1,", ',"N 1",'),
        GOOD.replace(",905,", ",905.0,"),
        GOOD.replace(",AA,", ",aa ,"),
        GOOD.replace(",5,12,", ",N/A,12,"),
        GOOD + ",extra",
        "2025,1,2",
        csv_export.HEADER + "\r",
        "\r",
    ]
    rows = {r["LINE_NO"]: r for r in csv_export.parse_lines(_lines(spark, texts)).collect()}
    outcome = {k: r["outcome"] for k, r in rows.items()}
    assert outcome == {
        1: "skipped", 2: "skipped", 3: "valid", 4: "valid", 5: "valid", 6: "valid", 7: "valid",
        8: "quarantined", 9: "quarantined", 10: "quarantined", 11: "skipped", 12: "skipped",
    }
    assert rows[3]["DESTINATION_AIRPORT"] == "10397"
    assert rows[3]["DEPARTURE_DELAY"] == 5.0 and rows[3]["CANCELLATION_REASON"] is None
    assert rows[4]["TAIL_NUMBER"] == "N1"
    assert rows[5]["TAIL_NUMBER"] == "N 1"
    assert rows[6]["SCHEDULED_DEPARTURE"] == 905
    assert rows[7]["AIRLINE"] == "aa "
    assert "DEPARTURE_DELAY" in rows[8]["reason"]
    assert "32" in rows[9]["reason"] and "3" in rows[10]["reason"]
    assert all(rows[k]["YEAR"] is None for k in (8, 9, 10))


def test_whole_numbers_stay_exact(spark):
    # Made-up numbers at and beyond the edges of their columns.
    texts = [
        GOOD.replace(",AA,12,", ",AA,9007199254740993,"),
        GOOD.replace(",905,", ",99999999999,"),
        GOOD.replace(",905,", ",905.7,"),
        GOOD + "\r\r",
    ]
    rows = {r["LINE_NO"]: r for r in csv_export.parse_lines(_lines(spark, texts)).collect()}
    assert rows[1]["outcome"] == "valid" and rows[1]["FLIGHT_NUMBER"] == 9007199254740993
    assert [rows[k]["outcome"] for k in (2, 3, 4)] == ["quarantined"] * 3
    assert "SCHEDULED_DEPARTURE" in rows[2]["reason"] and "SCHEDULED_DEPARTURE" in rows[3]["reason"]


def test_csv_tables_are_read_by_header(spark, tmp_path):
    # Made-up carriers with blanks, commas, quotes and a missing name.
    rows = [("AA", 'The "Best", Air'), ("B ", " Blank "), ("CC", None)]
    made = spark.createDataFrame([(name, 1, code) for code, name in rows], "AIRLINE string, EXTRA int, IATA_CODE string")
    made.write.options(**CSV_OPTIONS).csv(f"file://{tmp_path}/airlines.csv")
    read = FlightTables(spark, f"file://{tmp_path}", "csv").airlines()
    assert read.columns == ["IATA_CODE", "AIRLINE"] and sorted(map(tuple, read.collect())) == sorted(rows)
    made.drop("AIRLINE").write.options(**CSV_OPTIONS).csv(f"file://{tmp_path}/other/airlines.csv")
    with pytest.raises(SchemaMismatch, match="AIRLINE"):
        FlightTables(spark, f"file://{tmp_path}/other", "csv").airlines()


def _brute_force(line: str):
    """Independent per-line rules, in plain Python."""
    text = line[:-1] if line.endswith("\r") else line
    if text == ",".join(EXPORT_COLUMNS) or text == "":
        return "skipped", None
    fields = text.split(",")
    if len(fields) != 31:
        return "quarantined", None
    fields = [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]
    out = []
    for f, field in zip(fields, EXPORT_SCHEMA.fields):
        kind = field.dataType.simpleString()
        if kind == "string":
            out.append(f or None)
        elif f == "":
            out.append(None)
        elif not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f):
            return "quarantined", None
        else:
            out.append(float(f) if kind == "double" else int(float(f)))
    return "valid", tuple(out)


def test_given_lines_match_brute_force(spark, sf001):
    lines = batch._t(spark, sf001).csv_lines().collect()
    expected = {r["LINE_NO"]: _brute_force(r["LINE"]) for r in lines}
    typed = {r["LINE_NO"]: tuple(r[c] for c in EXPORT_COLUMNS) for r in batch.flights_csv_ingest(spark, sf001).collect()}
    quarantined = {r["LINE_NO"] for r in batch.csv_quarantine(spark, sf001).collect()}
    assert typed == {k: v for k, (o, v) in expected.items() if o == "valid"}
    assert quarantined == {k for k, (o, _) in expected.items() if o == "quarantined"}
    counts = batch.csv_line_counts(spark, sf001).first()
    assert counts["lines_read"] == len(lines) == counts["valid"] + counts["quarantined"] + counts["skipped"]


def test_odd_folder_runs(spark, odd):
    counts = batch.csv_line_counts(spark, odd).first()
    assert counts["lines_read"] == counts["valid"] + counts["quarantined"] + counts["skipped"]
    assert os.path.isdir(odd)
