"""Feature engineering and the persisted feature pipeline.

``FeatureEngineer`` adds DELAY_RATIO, HAVERSINE_DISTANCE, integer calendar
columns and scheduled hours as one projection of built-in expressions.

``feature_pipeline`` chains cleaning, engineering and encoding in one ML
``Pipeline``: RobustCleaner -> FeatureEngineer -> StringIndexer (all twelve
categorical columns in one multi-column stage, so one counting job instead
of twelve) -> OneHotEncoder -> Bucketizer(DISTANCE) -> VectorAssembler ->
StandardScaler. The fitted ``PipelineModel`` therefore turns enriched raw
rows into scaled features by itself, and saving it saves the cleaning
statistics and vocabularies with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.expressions import delay_ratio, haversine_km, hhmm_hour
from flightlens.operators.clean import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, RobustCleaner

ENGINEERED_COLUMNS = [
    "DELAY_RATIO", "HAVERSINE_DISTANCE", "DAY_OF_WEEK", "MONTH", "DEPARTURE_HOUR", "ARRIVAL_HOUR",
]
# Distance classes in miles: [0,500), [500,1000), [1000,1500), [1500,2000), [2000, inf].
DISTANCE_SPLITS = [0.0, 500.0, 1000.0, 1500.0, 2000.0, float("inf")]

# Numeric slots after the one-hot blocks and DISTANCE_BUCKET, in vector order.
ALL_NUMERIC_FEATURES = [
    "DEPARTURE_DELAY", "ARRIVAL_DELAY", "ELAPSED_TIME", "AIR_TIME", "DISTANCE",
    "HAVERSINE_DISTANCE", "DEPARTURE_HOUR", "ARRIVAL_HOUR", "DELAY_RATIO", "DAY_OF_WEEK", "MONTH",
]
# Known only after the flight (or derived from the labels): excluded from leak-free models.
POST_FLIGHT_COLUMNS = ["DEPARTURE_DELAY", "ARRIVAL_DELAY", "DELAY_RATIO", "ELAPSED_TIME", "AIR_TIME"]

INDEX_SUFFIX = "_indexer"
ENCODED_SUFFIX = "_encoded"
FEATURES = "features"
SCALED_FEATURES = "scaled_features"
TREE_FEATURES = "tree_features"


def numeric_features(feature_set: str = "all") -> list[str]:
    if feature_set == "all":
        return list(ALL_NUMERIC_FEATURES)
    if feature_set == "leak_free":
        return [c for c in ALL_NUMERIC_FEATURES if c not in POST_FLIGHT_COLUMNS]
    raise ValueError(f"unknown feature_set {feature_set!r}")


def engineer(df: DataFrame) -> DataFrame:
    """Add the six engineered columns in one projection (over cleaned rows)."""
    return df.withColumns(
        {
            "DELAY_RATIO": delay_ratio("ARRIVAL_DELAY", "SCHEDULED_TIME"),
            "HAVERSINE_DISTANCE": haversine_km(
                "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE"
            ),
            "DAY_OF_WEEK": F.col("DAY_OF_WEEK").cast("int"),
            "MONTH": F.col("MONTH").cast("int"),
            "DEPARTURE_HOUR": hhmm_hour("SCHEDULED_DEPARTURE"),
            "ARRIVAL_HOUR": hhmm_hour("SCHEDULED_ARRIVAL"),
        }
    )


class FeatureEngineer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage wrapping :func:`engineer`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return engineer(dataset)


class _ColumnsParams(Params):
    cols = Param(Params._dummy(), "cols", "columns", TypeConverters.toListString)


class NullToNaN(Transformer, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Cast numeric assembler inputs to double so a null is assembled as NaN."""

    def __init__(self, cols=None):
        super().__init__()
        if cols is not None:
            self._set(cols=cols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.col(c).cast("double") for c in self.getOrDefault(self.cols)})


class _TreeFeatureParams(Params):
    blockSizes = Param(Params._dummy(), "blockSizes", "slots of each one-hot block", TypeConverters.toListInt)
    numericSlots = Param(Params._dummy(), "numericSlots", "slots after the one-hot blocks", TypeConverters.toInt)
    nominal = Param(Params._dummy(), "nominal", "mark digits as categories", TypeConverters.toBoolean)
    labelColumns = Param(Params._dummy(), "labelColumns", "columns with the labels' places, read if the rows have them",
                         TypeConverters.toListString)


class TreeFeatures(Transformer, _TreeFeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """The scaled feature vector in the short form that forests read.

    A one-hot block becomes the place of its label (the block's size if the label is unknown), written in digits of base
    ``BASE`` that are categories of their own; the other slots are copied. This says the same as the wide vector, and two
    splits single out any label, but a row takes some 30 numbers instead of thousands, and a tree node as many
    statistics. Trees need at least ``BASE`` rows for categories; with fewer, ``nominal`` is off and digits are numbers.
    Rows just encoded still have the places as columns (``labelColumns``); only for stored vectors are they looked up.
    """

    BASE = 32

    def __init__(self, blockSizes=None, numericSlots=None, nominal=None, labelColumns=None):
        super().__init__()
        self._setDefault(labelColumns=[])
        for name, value in (("blockSizes", blockSizes), ("numericSlots", numericSlots), ("nominal", nominal),
                            ("labelColumns", labelColumns)):
            if value is not None:
                self._set(**{name: value})

    def digits(self) -> list[tuple[int, int, int]]:
        """(block, unit, number of values) of every digit."""
        found = []
        for block, size in enumerate(self.getOrDefault(self.blockSizes)):
            unit = 1
            while unit == 1 or size >= unit:
                found.append((block, unit, min(self.BASE, size // unit + 1)))
                unit *= self.BASE
        return found

    def columns(self) -> list[int]:
        """For every number in the short vector, which input column it belongs to."""
        blocks = len(self.getOrDefault(self.blockSizes))
        return [block for block, *_ in self.digits()] + list(range(blocks, blocks + self.getOrDefault(self.numericSlots)))

    def _places(self, vector: Column) -> Column:
        """The place of each one-hot block's label by the block's number, for the blocks with a known label."""
        sizes = self.getOrDefault(self.blockSizes)
        starts = [sum(sizes[:i]) for i in range(len(sizes))]

        def block(slot):
            found = F.lit(0)
            for i, start in enumerate(starts):
                found = F.when(slot >= start, F.lit(i)).otherwise(found)
            return found

        slots = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
        used = F.filter(F.arrays_zip(slots.alias("slot"), vector["values"].alias("value")),
                        lambda x: (x["slot"] < sum(sizes)) & (x["value"] > 0))
        first = F.array(*[F.lit(start) for start in starts])
        return F.map_from_entries(F.transform(
            used, lambda x: F.struct(block(x["slot"]), (x["slot"] - F.get(first, block(x["slot"]))).cast("double"))
        ))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes, numerics = self.getOrDefault(self.blockSizes), self.getOrDefault(self.numericSlots)
        labels = self.getOrDefault(self.labelColumns)
        vector = F.unwrap_udt(F.col(SCALED_FEATURES))
        if labels and set(labels) <= set(dataset.columns):
            rows, places = dataset, [F.col(c) for c in labels]
        else:
            rows = dataset.withColumn("_places", self._places(vector))
            places = [F.coalesce(F.try_element_at("_places", F.lit(i)), F.lit(float(size))) for i, size in enumerate(sizes)]
        digits = self.digits()
        numbers = [F.floor(places[block] / unit).cast("double") % self.BASE for block, unit, _ in digits]
        for slot in range(sum(sizes), sum(sizes) + numerics):
            at = F.when(vector["indices"].isNull(), F.lit(slot)).otherwise(F.array_position(vector["indices"], slot).cast("int") - 1)
            numbers.append(F.coalesce(F.get(vector["values"], at), F.lit(0.0)))  # sparse vectors leave out zeros
        kinds = {
            "nominal": [{"idx": i, "num_vals": values} for i, (*_, values) in enumerate(digits)],
            "numeric": [{"idx": i} for i in range(len(digits), len(numbers))],
        }
        metadata = {"ml_attr": {"attrs": kinds, "num_attrs": len(numbers)}} if self.getOrDefault(self.nominal) else {}
        short = array_to_vector(F.array(*numbers)).alias(TREE_FEATURES, metadata=metadata)
        return rows.select(*dataset.columns, short)


def feature_pipeline(
    feature_set: str = "all",
    approx_quantiles: bool = False,
    with_mean: bool = True,
    categorical_columns: list[str] = CATEGORICAL_COLUMNS,
) -> Pipeline:
    """Cleaning + engineering + encoding + scaling, as one Pipeline.

    ``with_mean=False`` keeps one-hot blocks sparse (centring makes every
    vector dense).
    """
    idx = [c + INDEX_SUFFIX for c in categorical_columns]
    enc = [c + ENCODED_SUFFIX for c in categorical_columns]
    numerics = numeric_features(feature_set)
    stages = [
        RobustCleaner(numericCols=NUMERIC_COLUMNS, categoricalCols=categorical_columns,
                      approxQuantiles=approx_quantiles),
        FeatureEngineer(),
        StringIndexer(inputCols=categorical_columns, outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=enc, dropLast=True),
        Bucketizer(splits=DISTANCE_SPLITS, inputCol="DISTANCE", outputCol="DISTANCE_BUCKET"),
        NullToNaN(cols=numerics),
        VectorAssembler(inputCols=enc + ["DISTANCE_BUCKET"] + numerics, outputCol=FEATURES,
                        handleInvalid="keep"),
        StandardScaler(inputCol=FEATURES, outputCol=SCALED_FEATURES, withMean=with_mean, withStd=True),
    ]
    return Pipeline(stages=stages)


def stage_of(model, cls):
    """The first stage of a fitted PipelineModel that is an instance of ``cls``."""
    for s in model.stages:
        if isinstance(s, cls):
            return s
    raise KeyError(cls.__name__)
