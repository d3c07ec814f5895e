"""Score candidate models and check each run's best score against the accuracy threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scores go up to 10, and a run is accurate if its best score is above 8.
TOP_SCORE = 10
ACCURACY_THRESHOLD = 8


def verdict(best_score: Column) -> Column:
    """Label a run as accurate or inaccurate from its best score; null if no model has a score."""
    is_accurate = best_score > ACCURACY_THRESHOLD
    return F.when(is_accurate, "accurate").when(~is_accurate, "inaccurate")


def get_best_scores(scores: DataFrame) -> DataFrame:
    """Return each run's `best_score` and `verdict`."""
    runs = scores.groupBy("run_id").agg(F.max("score").alias("best_score"))
    return runs.withColumn("verdict", verdict(F.col("best_score")))


def compare_models(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per model and `id`, with the model's `score`, `is_best` and the `verdict`.

    `predictions` has the true `label` and one column per model, and is read twice. The score is
    accuracy on a scale of 0 to 10. Ties go to the first model listed.
    """
    correct_counts = (F.count_if(F.col(model) == F.col("label")) for model in models)
    accuracies = predictions.agg(
        *(F.try_divide(TOP_SCORE * n, F.count("*")) for n in correct_counts)
    ).first()
    scores = {
        model: accuracy or 0.0
        for model, accuracy in zip(models, accuracies, strict=True)
    }
    best_model = max(models, key=scores.get)
    model_results = [
        F.struct(
            F.lit(model).alias("model"),
            "id",
            "label",
            F.col(model).alias("predicted"),
            F.lit(score).alias("score"),
            F.lit(model == best_model).alias("is_best"),
        )
        for model, score in scores.items()
    ]
    return predictions.select(
        F.inline(F.array(*model_results)),
        verdict(F.lit(scores[best_model])).alias("verdict"),
    )
