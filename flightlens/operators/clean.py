"""Cleaning: median imputation, interquartile clamping and UNKNOWN fill.

``RobustCleaner`` is an ML Estimator: ``fit`` runs ONE aggregation (exact or
approximate quartiles of every numeric column) and ``transform`` is a single
projection of ``coalesce`` / ``least`` / ``greatest`` expressions with the
statistics as literals, so cleaning new rows costs no extra job. The fitted
statistics are Params of ``RobustCleanerModel``, saved and loaded with the
rest of the feature pipeline.

Order matters: statistics come from the raw
columns; nulls take the median, then every value is clamped to
``[q1 - 1.5 IQR, q3 + 1.5 IQR]``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.profile import AllNullColumn, column_profile

# Numeric columns imputed and clamped, and categorical columns filled.
NUMERIC_COLUMNS = [
    "DEPARTURE_DELAY", "ARRIVAL_DELAY", "ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE",
]
CATEGORICAL_COLUMNS = [
    "AIRLINE", "AIRLINE_NAME", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
    "ORIGIN_AIRPORT_NAME", "ORIGIN_CITY", "ORIGIN_STATE", "ORIGIN_COUNTRY",
    "DEST_AIRPORT_NAME", "DEST_CITY", "DEST_STATE", "DEST_COUNTRY",
]
UNKNOWN = "UNKNOWN"
IQR_FACTOR = 1.5


def cleaning_stats(df: DataFrame, columns: list[str], approx: bool = False) -> dict[str, tuple[float, float, float]]:
    """``{column: (median, lower_fence, upper_fence)}`` from one aggregation.

    Raises ``AllNullColumn`` naming a column with no non-null value.
    """
    rows = {r["column"]: r for r in column_profile(df, columns, approx=approx).collect()}
    empty = [c for c in columns if rows[c]["median"] is None]
    if empty:
        raise AllNullColumn("no non-null value in column(s): " + ", ".join(empty))
    out = {}
    for c in columns:
        q1, med, q3 = rows[c]["q1"], rows[c]["median"], rows[c]["q3"]
        iqr = q3 - q1
        out[c] = (med, q1 - IQR_FACTOR * iqr, q3 + IQR_FACTOR * iqr)
    return out


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Null -> the column's median."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(float(m))) for c, m in medians.items()})


def clamp(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Values below ``lo`` become ``lo``, above ``hi`` become ``hi``; nulls stay null."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c)
        exprs[c] = F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)
    return df.withColumns(exprs)


def fill_unknown(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Null -> ``value`` in each column; empty and blank strings are left as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


class _CleanerParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns to impute and clamp",
                        TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical columns to fill",
                            TypeConverters.toListString)
    fillValue = Param(Params._dummy(), "fillValue", "text for missing categories", TypeConverters.toString)
    approxQuantiles = Param(Params._dummy(), "approxQuantiles", "use a quantile sketch instead of exact percentiles",
                            TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(
            numericCols=NUMERIC_COLUMNS, categoricalCols=CATEGORICAL_COLUMNS,
            fillValue=UNKNOWN, approxQuantiles=False,
        )


class RobustCleaner(Estimator, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of per-column medians and interquartile fences."""

    def __init__(self, numericCols=None, categoricalCols=None, fillValue=None, approxQuantiles=None):
        super().__init__()
        for name, value in (("numericCols", numericCols), ("categoricalCols", categoricalCols),
                            ("fillValue", fillValue), ("approxQuantiles", approxQuantiles)):
            if value is not None:
                self._set(**{name: value})

    def _fit(self, dataset: DataFrame) -> "RobustCleanerModel":
        cols = self.getOrDefault(self.numericCols)
        stats = cleaning_stats(dataset, cols, approx=self.getOrDefault(self.approxQuantiles))
        model = RobustCleanerModel()
        model._set(
            numericCols=cols,
            categoricalCols=self.getOrDefault(self.categoricalCols),
            fillValue=self.getOrDefault(self.fillValue),
            approxQuantiles=self.getOrDefault(self.approxQuantiles),
            medians=[stats[c][0] for c in cols],
            lowerBounds=[stats[c][1] for c in cols],
            upperBounds=[stats[c][2] for c in cols],
        )
        return model


class RobustCleanerModel(Model, _CleanerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted cleaner: impute with medians, clamp to fences, fill categories."""

    medians = Param(Params._dummy(), "medians", "median per numeric column", TypeConverters.toListFloat)
    lowerBounds = Param(Params._dummy(), "lowerBounds", "lower fence per numeric column", TypeConverters.toListFloat)
    upperBounds = Param(Params._dummy(), "upperBounds", "upper fence per numeric column", TypeConverters.toListFloat)

    def __init__(self):
        super().__init__()

    def stats(self) -> dict[str, tuple[float, float, float]]:
        cols = self.getOrDefault(self.numericCols)
        return {
            c: (m, lo, hi)
            for c, m, lo, hi in zip(
                cols,
                self.getOrDefault(self.medians),
                self.getOrDefault(self.lowerBounds),
                self.getOrDefault(self.upperBounds),
            )
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = self.stats()
        exprs = {}
        for c, (m, lo, hi) in stats.items():
            x = F.coalesce(F.col(c).cast("double"), F.lit(float(m)))
            exprs[c] = F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))
        value = self.getOrDefault(self.fillValue)
        for c in self.getOrDefault(self.categoricalCols):
            exprs[c] = F.coalesce(F.col(c), F.lit(value))
        return dataset.withColumns(exprs)
