"""Readable views of a fitted feature pipeline: vocabularies, one-hot slots, vector layout.

The feature vector's layout is fixed by the pipeline: the twelve one-hot
blocks (each as wide as its vocabulary; the unknown slot is dropped), then
DISTANCE_BUCKET, then the numeric features. These helpers rebuild that layout
from the pipeline's own stages and express per-row slot values as plain
columns, so long-form reports run as projections and ``inline`` -- O(24)
work per row however wide the vector is -- instead of expanding every
(mostly zero) slot of a wide vector.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators.features import ENCODED_SUFFIX, INDEX_SUFFIX, stage_of

BUCKET = "DISTANCE_BUCKET"


@dataclass(frozen=True)
class Layout:
    categorical: list[str]
    vocab: dict[str, list[str]]
    numeric: list[str]  # DISTANCE_BUCKET first, then the numeric features

    def size(self, column: str) -> int:
        return len(self.vocab[column])

    def offset(self, column: str) -> int:
        """First slot of a categorical block."""
        off = 0
        for c in self.categorical:
            if c == column:
                return off
            off += self.size(c)
        raise KeyError(column)

    @property
    def one_hot_width(self) -> int:
        return sum(self.size(c) for c in self.categorical)

    def numeric_slot(self, column: str) -> int:
        return self.one_hot_width + self.numeric.index(column)

    @property
    def width(self) -> int:
        return self.one_hot_width + len(self.numeric)

    def slots(self, column: str) -> slice:
        """All slots that a categorical or numeric column takes up."""
        if column in self.vocab:
            return slice(self.offset(column), self.offset(column) + self.size(column))
        return slice(self.numeric_slot(column), self.numeric_slot(column) + 1)

    def slot_names(self) -> list[str]:
        names = [f"{c}={label}" for c in self.categorical for label in self.vocab[c]]
        return names + list(self.numeric)


def layout(model: PipelineModel) -> Layout:
    indexer = stage_of(model, StringIndexerModel)
    assembler = stage_of(model, VectorAssembler)
    categorical = [c[: -len(INDEX_SUFFIX)] for c in indexer.getOutputCols()]
    vocab = dict(zip(categorical, [list(labels) for labels in indexer.labelsArray]))
    inputs = assembler.getInputCols()
    encoded = [c + ENCODED_SUFFIX for c in categorical]
    if inputs[: len(encoded)] != encoded:
        raise ValueError("assembler inputs do not start with the one-hot blocks in indexer order")
    return Layout(categorical, vocab, list(inputs[len(encoded):]))


def vocabulary(spark: SparkSession, lay: Layout) -> DataFrame:
    """column, label, label_index: the encoder's vocabulary (a few thousand rows at most)."""
    rows = [(c, label, i) for c in lay.categorical for i, label in enumerate(lay.vocab[c])]
    return spark.createDataFrame(rows, "column string, label string, label_index int")


def label_counts(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """column, label, rows over all categorical columns in one grouped aggregation."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in columns])
    return (
        cleaned.select(F.inline(pairs))
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def one_hot_long(indexed: DataFrame, lay: Layout) -> DataFrame:
    """FLIGHT_ID, column, size, slot (null for an unknown label) per row and categorical column."""
    items = []
    for c in lay.categorical:
        idx = F.col(c + INDEX_SUFFIX)
        size = lay.size(c)
        items.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(size).cast("int").alias("size"),
                F.when(idx < size, idx.cast("int")).alias("slot"),
            )
        )
    return indexed.select("FLIGHT_ID", F.inline(F.array(*items)))


def _numeric_value(column: str) -> Column:
    return F.coalesce(F.col(column).cast("double"), F.lit(float("nan")))


def assembled_long(indexed: DataFrame, lay: Layout) -> DataFrame:
    """FLIGHT_ID, slot, name, value for every non-zero slot of each row's feature vector.

    A one-hot slot is named 'COLUMN=label' (the row's cleaned label); a null
    numeric is NaN and listed, as the assembler keeps it.
    """
    items = []
    for c in lay.categorical:
        idx = F.col(c + INDEX_SUFFIX)
        items.append(
            F.when(
                idx < lay.size(c),
                F.struct(
                    (F.lit(lay.offset(c)) + idx.cast("int")).alias("slot"),
                    F.concat(F.lit(f"{c}="), F.col(c)).alias("name"),
                    F.lit(1.0).alias("value"),
                ),
            )
        )
    for c in lay.numeric:
        v = _numeric_value(c)
        items.append(
            F.when(v != 0.0, F.struct(F.lit(lay.numeric_slot(c)).alias("slot"), F.lit(c).alias("name"), v.alias("value")))
        )
    nonzero = F.filter(F.array(*items), lambda x: x.isNotNull())
    return indexed.select("FLIGHT_ID", F.inline(nonzero))


def standardized_numeric(indexed: DataFrame, lay: Layout, scaler: StandardScalerModel) -> DataFrame:
    """FLIGHT_ID and ``<column>_Z`` = (x - mean) / sd for each non-one-hot slot (0.0 when sd = 0)."""
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    cols = []
    for c in lay.numeric:
        s = lay.numeric_slot(c)
        z = (_numeric_value(c) - F.lit(float(mean[s]))) / F.lit(float(std[s])) if std[s] != 0 else F.lit(0.0)
        cols.append(z.cast("double").alias(f"{c}_Z"))
    return indexed.select("FLIGHT_ID", *cols)


def slot_statistics(spark: SparkSession, lay: Layout, scaler: StandardScalerModel) -> DataFrame:
    """slot, name, mean, sd of every feature slot, as the scaler measured them."""
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    rows = [(i, n, float(mean[i]), float(std[i])) for i, n in enumerate(lay.slot_names())]
    return spark.createDataFrame(rows, "slot int, name string, mean double, sd double")
