"""Readers for the input tables, always with an explicit schema.

``read_table`` checks the stored schema against the expected one before
reading, so a missing or mistyped column fails fast with its name instead of
silently reading as null. Double columns turn NaN into null, so that a NaN
cannot poison a percentile or a scaler mean downstream.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from flightlens.sources.schemas import TABLE_SCHEMAS

# Stored types that may be read as a wider expected type without loss.
_WIDENINGS = {(IntegerType(), LongType())}


class SchemaMismatch(ValueError):
    """A stored table lacks a column or stores it with another type."""


def _check_schema(stored: StructType, expected: StructType, where: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in expected.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"{where}: column {field.name} is missing")
        have = stored_types[field.name]
        if have != field.dataType and (have, field.dataType) not in _WIDENINGS:
            raise SchemaMismatch(
                f"{where}: column {field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    if not doubles:
        return df
    return df.withColumns(
        {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles}
    )


#: The one column that comma-separated files may lack.
DERIVED_ID = "FLIGHT_ID"

#: Quotes inside a field are doubled, blanks around a text belong to it, and an empty field is null.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


#: Files whose header lines are read at the same time.
HEADERS_AT_ONCE = 16


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path`` by the column names of their header lines."""
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = pool.map(lambda f: tuple(spark.read.options(**CSV_OPTIONS).csv(f).columns), files)
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:  # a file without any line has no header either
            found.setdefault(header, []).append(file)
    return found


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read comma-separated files whose headers name the columns, in any order; others are ignored.

    Each file's own header counts. Flights without a FLIGHT_ID get one from their content, which copies share.
    """
    parts = []
    for header, files in _headers(spark, path).items():
        missing = [name for name in schema.fieldNames() if name not in header and name != DERIVED_ID]
        if missing:
            raise SchemaMismatch(f"{files[0]}: column {missing[0]} is missing")
        found = StructType([schema[c] if c in schema.fieldNames() else StructField(c, StringType()) for c in header])
        rows = spark.read.schema(found).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(files)
        if DERIVED_ID in schema.fieldNames() and DERIVED_ID not in header:
            rows = rows.withColumn(DERIVED_ID, F.xxhash64(*[c for c in schema.fieldNames() if c != DERIVED_ID]))
        parts.append(rows.select(*schema.fieldNames()))
    if not parts:
        raise SchemaMismatch(f"{path}: no header line")
    return reduce(DataFrame.unionByName, parts)


def read_table(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", where: Column | None = None
) -> DataFrame:
    """Read ``path`` with ``schema``; columns come out in schema order.

    Parquet: the footer schema is validated first (a metadata read, no data
    scan), then the files are read with the explicit schema so only the
    schema's columns reach the plan and pruning still applies.
    CSV: columns are found by each file's header and typed by ``schema``,
    never inferred.

    ``where`` filters the stored values, so that the scan itself can skip
    rows. NaN is not yet null there and exceeds every number; a caller whose
    rule it would pass filters again.
    """
    if fmt == "parquet":
        _check_schema(spark.read.parquet(path).schema, schema, path)
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = _read_csv(spark, path, schema)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    df = df if where is None else df.where(where)
    return nan_to_null(df.select(*schema.fieldNames()))


class FlightTables:
    """The input tables of one data folder, ``<base>/<table>.<fmt>``."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.{self.fmt}"

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name], self.fmt, where)

    def flights(self, where: Column | None = None) -> DataFrame:
        return self.read("flights", where)

    def airlines(self) -> DataFrame:
        return self.read("airlines")

    def airports(self) -> DataFrame:
        return self.read("airports")

    def feed(self) -> DataFrame:
        return self.read("flight_feed")

    def upcoming(self) -> DataFrame:
        return self.read("upcoming_flights")

    def csv_lines(self) -> DataFrame:
        return self.read("flight_csv_lines")

    def fingerprint(self, names: list[str]) -> str:
        """Short digest of the named inputs' paths, sizes and mtimes.

        Used to key saved models and outputs to the exact input they were
        derived from, so a changed table never reuses stale artefacts.
        """
        import hashlib

        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        parts = []
        for name in names:
            p = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = p.getFileSystem(hconf)
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            parts.append(
                f"{fs.makeQualified(p).toString()}|{summary.getLength()}"
                f"|{summary.getFileCount()}|{status.getModificationTime()}"
            )
        return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
