"""Delay models: two logistic-regression classifiers and two random-forest regressors.

All four read the scaled feature vector, the forests in a short form
that says the same (``TreeFeatures``). Scoring chains the models' own
``transform`` calls on one DataFrame, each writing a differently named output
column, so departure and arrival predictions stay on the same row; no join on
the non-unique FLIGHT_NUMBER is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.expressions import binary_target, delay_flag
from flightlens.operators.features import SCALED_FEATURES, TREE_FEATURES, TreeFeatures

LR_MAX_ITER = 10
RF_TREES = 50
RF_DEPTH = 10

# Model name -> (label column, output column(s)).
DEP_CLASS, ARR_CLASS, DEP_REG, ARR_REG = "lr_departure", "lr_arrival", "rf_departure", "rf_arrival"
MODEL_NAMES = [DEP_CLASS, ARR_CLASS, DEP_REG, ARR_REG]
LABELS = {
    DEP_CLASS: "DEPARTURE_DELAYED",
    ARR_CLASS: "ARRIVAL_DELAYED",
    DEP_REG: "DEPARTURE_DELAY",
    ARR_REG: "ARRIVAL_DELAY",
}
FEATURES = {
    DEP_CLASS: SCALED_FEATURES,
    ARR_CLASS: SCALED_FEATURES,
    DEP_REG: TREE_FEATURES,
    ARR_REG: TREE_FEATURES,
}
PREDICTED = {DEP_REG: "PREDICTED_DEPARTURE_DELAY", ARR_REG: "PREDICTED_ARRIVAL_DELAY"}
CLASS_OUT = {
    DEP_CLASS: ("DEPARTURE_DELAYED_PROBABILITY", "DEPARTURE_DELAYED_PRED"),
    ARR_CLASS: ("ARRIVAL_DELAYED_PROBABILITY", "ARRIVAL_DELAYED_PRED"),
}


def with_targets(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """DEPARTURE_DELAYED / ARRIVAL_DELAYED = 1.0 when the cleaned delay exceeds ``threshold``."""
    return df.withColumns(
        {
            "DEPARTURE_DELAYED": binary_target("DEPARTURE_DELAY", threshold),
            "ARRIVAL_DELAYED": binary_target("ARRIVAL_DELAY", threshold),
        }
    )


def estimators(seed: int = 42) -> dict:
    """Unfitted estimators, keyed by model name."""
    def lr(label):
        return LogisticRegression(featuresCol=SCALED_FEATURES, labelCol=label, maxIter=LR_MAX_ITER,
                                  regParam=0.0, fitIntercept=True, threshold=0.5)

    def rf(label):
        return RandomForestRegressor(featuresCol=TREE_FEATURES, labelCol=label, numTrees=RF_TREES,
                                     maxDepth=RF_DEPTH, maxBins=TreeFeatures.BASE, seed=seed, cacheNodeIds=True)

    return {
        DEP_CLASS: lr(LABELS[DEP_CLASS]),
        ARR_CLASS: lr(LABELS[ARR_CLASS]),
        DEP_REG: rf(LABELS[DEP_REG]),
        ARR_REG: rf(LABELS[ARR_REG]),
    }


MODEL_CLASSES = {
    DEP_CLASS: LogisticRegressionModel,
    ARR_CLASS: LogisticRegressionModel,
    DEP_REG: RandomForestRegressionModel,
    ARR_REG: RandomForestRegressionModel,
}


@dataclass
class DelayModels:
    """The four fitted models (any may be None when not needed)."""

    lr_departure: LogisticRegressionModel | None = None
    lr_arrival: LogisticRegressionModel | None = None
    rf_departure: RandomForestRegressionModel | None = None
    rf_arrival: RandomForestRegressionModel | None = None

    def get(self, name: str):
        return getattr(self, name)


def _classify(df: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    prob_col, pred_col = CLASS_OUT[name]
    tmp_prob, tmp_raw = f"_{name}_probability", f"_{name}_raw"
    model = model.copy()
    model.setProbabilityCol(tmp_prob).setRawPredictionCol(tmp_raw).setPredictionCol(pred_col)
    out = model.transform(df)
    return out.withColumn(prob_col, vector_to_array(F.col(tmp_prob))[1]).drop(tmp_prob, tmp_raw)


def _regress(df: DataFrame, model: RandomForestRegressionModel, name: str) -> DataFrame:
    model = model.copy()
    model.setPredictionCol(PREDICTED[name])
    return model.transform(df)


def predict(df: DataFrame, models: DelayModels) -> DataFrame:
    """Add every available model's outputs to ``df`` (which holds ``scaled_features`` and ``tree_features``)."""
    out = df
    for name in (DEP_CLASS, ARR_CLASS):
        if models.get(name) is not None:
            out = _classify(out, models.get(name), name)
    for name in (DEP_REG, ARR_REG):
        if models.get(name) is not None:
            out = _regress(out, models.get(name), name)
    return out


def with_prediction_flags(df: DataFrame, threshold: float = 0.0) -> DataFrame:
    """LIKELY_DEPARTURE_DELAY / LIKELY_ARRIVAL_DELAY: 'SIM' when the prediction is > threshold."""
    return df.withColumns(
        {
            "LIKELY_DEPARTURE_DELAY": delay_flag(PREDICTED[DEP_REG], threshold),
            "LIKELY_ARRIVAL_DELAY": delay_flag(PREDICTED[ARR_REG], threshold),
        }
    )
