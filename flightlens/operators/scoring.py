"""Scoring raw flights with a saved feature pipeline and the delay regressors.

The feature pipeline contains the cleaning and engineering stages, so it
turns an enriched raw row into scaled features by itself. Columns that a
scheduled flight does not have yet (actual delays and times) are added as
nulls and take the saved medians. The given identifying columns are carried
through unchanged next to the cleaned ones.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators import models as mdl
from flightlens.operators.features import SCALED_FEATURES, TreeFeatures, stage_of

# Raw columns the feature pipeline reads, with their types.
PIPELINE_INPUTS = {
    "DEPARTURE_DELAY": "double", "ARRIVAL_DELAY": "double", "ELAPSED_TIME": "double",
    "AIR_TIME": "double", "DISTANCE": "double", "SCHEDULED_TIME": "double",
    "SCHEDULED_DEPARTURE": "int", "SCHEDULED_ARRIVAL": "int", "DAY_OF_WEEK": "int", "MONTH": "int",
    "AIRLINE": "string", "ORIGIN_AIRPORT": "string", "DESTINATION_AIRPORT": "string",
}
GIVEN = "_given"


def conform(df: DataFrame) -> DataFrame:
    """Add every pipeline input the rows lack as a typed null column."""
    missing = {c: F.lit(None).cast(t) for c, t in PIPELINE_INPUTS.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def prepare(enriched: DataFrame, pipeline: PipelineModel, keep: list[str]) -> DataFrame:
    """``keep`` columns as given, and the scaled feature vector."""
    given = enriched.withColumn(GIVEN, F.struct(*keep))
    return pipeline.transform(given).select(*[F.col(f"{GIVEN}.{c}").alias(c) for c in keep], SCALED_FEATURES)


def score(rows: DataFrame, pipeline: PipelineModel, models: mdl.DelayModels, keep: list[str],
          threshold: float = 0.0) -> DataFrame:
    """``keep`` columns as given, then every model's predictions and the two delay flags.

    ``rows`` are enriched flights or rows of :func:`prepare`, which already carry their feature vector. One linear
    chain of transforms over the rows; no join.
    """
    prepared = rows if SCALED_FEATURES in rows.columns else prepare(rows, pipeline, keep)
    prepared = stage_of(pipeline, TreeFeatures).transform(prepared)
    scored = mdl.with_prediction_flags(mdl.predict(prepared, models), threshold)
    outputs = [c for c in scored.columns if c.startswith(("PREDICTED_", "LIKELY_"))
               or c in {"DEPARTURE_DELAYED_PRED", "ARRIVAL_DELAYED_PRED"}]
    return scored.select(*keep, *outputs)
