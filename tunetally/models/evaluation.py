"""Evaluation results and score reports for predictive jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for held-out data, and a one-row report with the ``model`` and ``baseline`` scores."""

    predictions: DataFrame
    report: DataFrame


def build_score_report(
    df: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Aggregate the model and baseline scores over the same rows into a one-row report."""
    return df.agg(
        lit(metric).alias("metric"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )
