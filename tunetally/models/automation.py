"""Supervised detection of automated accounts from moderator labels."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, pmod, size, xxhash64

from tunetally.models.evaluation import EvaluationResult, build_score_report
from tunetally.models.promotion import (
    SIGNALS,
    compute_account_signals,
    deduplicate_posts,
    fit_outlier_thresholds,
    signals_above_thresholds,
)
from tunetally.sources.workspace import materialize

_NUM_FOLDS = 4


def classify_accounts(
    shares: DataFrame, labels: DataFrame, num_trees: int = 30
) -> EvaluationResult:
    """Return each account's ``probability`` of being automated, along with its signals and its label, if any.

    A random forest is trained on labeled accounts, excluding a ``held_out`` quarter that is used to measure
    accuracy. The baseline is the unsupervised rule from ``detect_promotion``, which is also the fallback when the
    training set does not contain both classes. Expects the output of ``shares.extract_account_shares``.
    """
    signals = materialize(compute_account_signals(deduplicate_posts(shares)))
    accounts = signals.join(
        labels.select("user_id", "automated"), "user_id", "left"
    ).withColumns(
        {
            "held_out": pmod(xxhash64("user_id"), lit(_NUM_FOLDS)) == 0,
            "is_unusual": size(
                signals_above_thresholds(fit_outlier_thresholds(signals))
            )
            > 0,
            "features": array_to_vector(
                array(*SIGNALS, col("lockstep") / col("volume"))
            ),
            "label": col("automated").cast("double"),
        }
    )
    training = materialize(
        accounts.filter(~col("held_out")).select("features", "label").dropna()
    )
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        # A regressor trained on 0/1 labels predicts the probability. Spark's random forest classifier keeps a
        # reference to its session and cannot be serialized for tasks once that session has used an Observation.
        forest = RandomForestRegressor(
            numTrees=num_trees, maxDepth=6, featureSubsetStrategy="sqrt", seed=0
        )
        scored = (
            forest.setPredictionCol("probability").fit(training).transform(accounts)
        )
    else:
        scored = accounts.withColumn("probability", col("is_unusual").cast("double"))

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("automated")).cast("double"))

    accuracies = accuracy(col("probability") >= 0.5), accuracy(col("is_unusual"))
    return EvaluationResult(
        scored.select("user_id", "probability", "automated", "held_out", *SIGNALS),
        build_score_report(scored.filter("held_out"), "accuracy", *accuracies),
    )
