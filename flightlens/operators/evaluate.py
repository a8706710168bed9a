"""Model-quality metrics: area under the ROC curve, RMSE, correlation.

AUC uses Spark's ``BinaryClassificationEvaluator``: it groups rows by
distinct score, sorts the distinct scores with a distributed range sort and
integrates the curve, so ties count one half and no single task ever holds
all rows. ``num_bins=0`` keeps every distinct score (exact); the default of
1000 down-samples the curve as the evaluator does by default.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from flightlens.functions.expressions import pearson


def auc(df: DataFrame, score: str, label: str, num_bins: int = 0) -> float | None:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``; None if a class is empty."""
    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    counts = data.agg(F.count_if(F.col("y") == 1.0).alias("p"), F.count_if(F.col("y") != 1.0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(data))


def one_value_frame(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    """A one-row, one-column double DataFrame holding a computed metric."""
    return spark.createDataFrame([(value,)], StructType([StructField(name, DoubleType(), True)]))


def rmse(df: DataFrame, target: str, prediction: str, name: str = "rmse") -> DataFrame:
    """One row: sqrt(mean((target - prediction)^2)) over rows with both non-null."""
    both = df.where(F.col(target).isNotNull() & F.col(prediction).isNotNull())
    return both.agg(F.sqrt(F.avg(F.pow(F.col(target) - F.col(prediction), 2))).cast("double").alias(name))


def rmse_value(df: DataFrame, target: str, prediction: str) -> float | None:
    return rmse(df, target, prediction).first()[0]


def metrics_frame(spark: SparkSession, predictions: DataFrame, include_correlations: bool = True) -> DataFrame:
    """Rows (metric, value) over scored test rows.

    Two exact AUCs (classifier probability against its 0/1 label), two RMSEs
    (regressor against its cleaned label) and, optionally, the Pearson
    correlation of actual and of predicted departure/arrival delays. The
    RMSEs and correlations come from one aggregation pass.
    """
    one = predictions.agg(
        F.sqrt(F.avg(F.pow(F.col("DEPARTURE_DELAY") - F.col("PREDICTED_DEPARTURE_DELAY"), 2))).alias("d"),
        F.sqrt(F.avg(F.pow(F.col("ARRIVAL_DELAY") - F.col("PREDICTED_ARRIVAL_DELAY"), 2))).alias("a"),
        pearson("DEPARTURE_DELAY", "ARRIVAL_DELAY").alias("c"),
        pearson("PREDICTED_DEPARTURE_DELAY", "PREDICTED_ARRIVAL_DELAY").alias("pc"),
    ).first()
    values = [
        ("departure_classification_auc",
         auc(predictions, "DEPARTURE_DELAYED_PROBABILITY", "DEPARTURE_DELAYED", num_bins=0)),
        ("arrival_classification_auc",
         auc(predictions, "ARRIVAL_DELAYED_PROBABILITY", "ARRIVAL_DELAYED", num_bins=0)),
        ("departure_regression_rmse", one["d"]),
        ("arrival_regression_rmse", one["a"]),
    ]
    if include_correlations:
        values += [
            ("departure_arrival_correlation", one["c"]),
            ("predicted_departure_arrival_correlation", one["pc"]),
        ]
    return metric_rows(spark, values)


METRIC_SCHEMA = StructType([StructField("metric", StringType(), False), StructField("value", DoubleType(), True)])


def metric_rows(spark: SparkSession, values: list[tuple[str, float | None]]) -> DataFrame:
    """A (metric, value) DataFrame from a handful of computed numbers."""
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values], METRIC_SCHEMA)
