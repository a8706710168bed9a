"""Parsing the raw comma-separated flights export, with a quarantine for bad lines.

Each text line is classified and typed in one projection of built-in
expressions (split, regular expressions, ``try_cast``), so parsing is a
map-only pass that never leaves the JVM and never infers a type:

* one trailing carriage return is removed first;
* the header line (the 31 column names joined by commas) and empty lines are
  skipped;
* a data line is valid when it has exactly 31 comma-separated fields and
  every numeric field is empty or a decimal number literal that its column
  can hold exactly (a whole number in range for integer columns); a field
  wrapped in double quotes counts without them;
* valid lines become typed rows (empty field = null; text kept exactly as
  written, codes stay strings even when all digits); invalid lines keep their
  text and a reason.

``ingest`` writes all three outcomes in one pass into one table partitioned
by outcome, so the typed table, the quarantine and the line counts are read
back by partition without parsing the input again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from flightlens.sources.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA

HEADER = ",".join(EXPORT_COLUMNS)
# Optional sign, digits with an optional fraction, or a bare fraction; or nothing.
NUMBER = r"(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))?"
VALID, QUARANTINED, SKIPPED = "valid", "quarantined", "skipped"
OUTCOME = "outcome"

_TEXTS = {f.name for f in EXPORT_SCHEMA.fields if isinstance(f.dataType, StringType)}
_NUMBERS = [c for c in EXPORT_COLUMNS if c not in _TEXTS]
#: A line whose number fields all hold numbers, in quotes or not.
WELL_FORMED = r"\A" + ",".join("[^,]*" if c in _TEXTS else f'(?:{NUMBER}|"{NUMBER}")' for c in EXPORT_COLUMNS) + r"\z"


def _typed(text: Column, data_type) -> Column:
    """The value of a field; null if it is empty or, for a whole number, doesn't fit its column."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(data_type, DoubleType):
        return text.try_cast("double")
    exact = text.try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact).try_cast(data_type)


def parse_lines(lines: DataFrame) -> DataFrame:
    """LINE_NO, FILE_NAME, LINE, outcome, reason and the 31 typed columns (null unless valid)."""
    text, fields = F.col("_text"), F.col("_fields")
    plain = F.split(text, ",", -1)
    unquoted = F.transform(plain, lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))
    # Staged projections: the text, its fields and their values are worked out once per line.
    staged = (
        lines.select("LINE_NO", "FILE_NAME", "LINE", F.regexp_replace("LINE", r"\r\z", "").alias("_text"))
        .select("*", F.when(text.contains('"'), unquoted).otherwise(plain).alias("_fields"), text.rlike(WELL_FORMED).alias("_formed"))
        .select("*", *[_typed(F.get(fields, i), f.dataType).alias(f.name) for i, f in enumerate(EXPORT_SCHEMA.fields)])
    )
    named = F.arrays_zip(fields.alias("text"), F.array(*[F.lit(None if c in _TEXTS else c) for c in EXPORT_COLUMNS]).alias("name"))
    bad = F.filter(named, lambda f: f["name"].isNotNull() & ~f["text"].rlike(rf"\A{NUMBER}\z"))
    unfit = F.coalesce(*[F.when(F.col(c).isNull() & (F.get(fields, EXPORT_COLUMNS.index(c)) != ""), F.lit(c)) for c in _NUMBERS])
    reason = (
        F.when(text == HEADER, "header")
        .when(text == "", "empty line")
        .when(F.size(fields) != len(EXPORT_COLUMNS), F.concat(F.lit(f"expected {len(EXPORT_COLUMNS)} fields, found "), F.size(fields).cast("string")))
        .when(~F.col("_formed"), F.concat(F.lit("not a number in "), F.get(bad, F.lit(0))["name"]))
        .otherwise(F.concat(F.lit("not a whole number in range in "), unfit))
    )
    judged = staged.withColumn("reason", reason)
    outcome = F.when(text.isin(HEADER, ""), SKIPPED).when(F.col("reason").isNotNull(), QUARANTINED).otherwise(VALID)
    values = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in EXPORT_COLUMNS]
    return judged.select("LINE_NO", "FILE_NAME", "LINE", outcome.alias(OUTCOME), "reason", *values)


def ingest(lines: DataFrame, out_dir: str) -> None:
    """Parse every line once and write the outcomes to ``out_dir``, partitioned by outcome.

    Valid rows keep no raw text; skipped rows keep only their number and reason.
    """
    parsed = parse_lines(lines)
    keep_text = F.col(OUTCOME) == F.lit(QUARANTINED)
    parsed.select(
        "LINE_NO",
        F.when(keep_text, F.col("FILE_NAME")).alias("FILE_NAME"),
        F.when(keep_text, F.col("LINE")).alias("LINE"),
        "reason", *EXPORT_COLUMNS, OUTCOME,
    ).write.mode("overwrite").partitionBy(OUTCOME).parquet(out_dir)


def typed_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col(OUTCOME) == VALID).select("LINE_NO", *EXPORT_COLUMNS)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col(OUTCOME) == QUARANTINED).select(
        "LINE_NO", "FILE_NAME", "LINE", "reason"
    )


def line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: lines read, valid, quarantined, skipped."""
    by = spark.read.parquet(out_dir).select(OUTCOME)
    return by.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines_read"),
        F.count_if(F.col(OUTCOME) == VALID).cast("bigint").alias("valid"),
        F.count_if(F.col(OUTCOME) == QUARANTINED).cast("bigint").alias("quarantined"),
        F.count_if(F.col(OUTCOME) == SKIPPED).cast("bigint").alias("skipped"),
    )
